"""Quality rules: text statistics, fixed limits and robust multivariate outliers.

Statistics are counted over whole texts.  Texts that break a fixed limit are
rejected.  The others are compared with texts of their own language and source:
their transformed statistics form a vector, the minimum-covariance-determinant
estimate gives the group's robust centre and scatter, and texts whose Mahalanobis
distance from it is too large are rejected.  The fewer texts a group has, the more
its estimate leans on that of its whole language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstore.session import WorkTables

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_STAT_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])

# In a group of this many texts its own estimate weighs as much as its language's.
EVEN_GROUP = 200
# Share of a group that the robust estimate rests on, and how often it is refined.
CORE_SHARE = 0.75
STEPS = 3


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in an eight-word window found at least twice in the text."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(windows, np.uint64)
    for i in range(WINDOW):
        mixed = (mixed ^ ids[i : i + windows]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(windows, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The statistics of one whole text; a null text has none of anything."""
    if not text:
        return (0,) * len(STATISTICS)
    # bytes.split() parts words at exactly the space and the control characters 9 to 13.
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.pandas_udf(_STAT_TYPE)
def statistics_of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_statistics(text) for text in batch], columns=list(STATISTICS), dtype="int64")


def breaks_limits() -> Column:
    """Too few words, or more than 30% of them in repeated windows."""
    words = F.col("_stats.n_words")
    return (words < 20) | (F.col("_stats.n_repeat_words") * 100 > words * 30)


def features() -> list[Column]:
    """The transformed statistics: logarithms tame the long tails, pseudo-counts steady short texts."""
    words = F.col("_stats.n_words").cast("double")
    per_hundred = lambda name: F.log1p(F.col(f"_stats.{name}") / (words + 50) * 100)
    return [
        F.log((F.col("_stats.word_chars") + 1) / (words + 1)),
        per_hundred("n_symbols"),
        F.log1p(F.col("_stats.n_dup_lines").cast("double")),
        per_hundred("n_repeat_words"),
    ]


# Standard deviations every group is granted at least, one per feature.  Counts that
# are zero in most texts have no scatter of their own, and one symbol is no outlier.
LEAST_SPREAD = (0.15, 0.3, 0.5, 1.0)
DIMS = len(LEAST_SPREAD)
# The core of a normal cloud understates its scatter: 0.75 / P(chi2(6) <= q), where q is the
# 0.75 quantile of chi2(4).
CORE_SCALE = 1.49
# A normal text exceeds this squared distance once in ten thousand (chi2 with 4 degrees).
MAX_DISTANCE = 23.5


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def inverse_scatter(scatter: pd.Series) -> pd.Series:
    """Inverse of each group's scatter matrix, widened by the least spread."""
    least = np.diag(np.square(LEAST_SPREAD))
    return scatter.map(lambda s: np.linalg.inv(np.reshape(np.asarray(s, float), (DIMS, DIMS)) + least).ravel())


def distance(point: str = "_point") -> Column:
    """Squared Mahalanobis distance of a text from its group's centre."""
    off = [F.col(point)[i] - F.col("_centre")[i] for i in range(DIMS)]
    terms = [off[i] * off[j] * F.col("_inverse")[i * DIMS + j] for i in range(DIMS) for j in range(DIMS)]
    return sum(terms[1:], terms[0])


def _estimate(points: DataFrame, scale: float) -> DataFrame:
    """Mean and scatter of each group's points."""
    x = [F.col("_point")[i] for i in range(DIMS)]
    scatter = [F.coalesce(F.covar_pop(a, b), F.lit(0.0)) * scale for a in x for b in x]
    grouped = points.groupBy("_group").agg(F.array(*map(F.avg, x)).alias("_centre"), F.array(*scatter).alias("_scatter"))
    return grouped.select("_group", "_centre", "_scatter", inverse_scatter("_scatter").alias("_inverse"))


def robust_models(points: DataFrame, work: WorkTables) -> DataFrame:
    """Centre, scatter and inverse scatter of each ``_group`` of ``_point`` vectors, resting on its densest core.

    Starts from medians and quartiles.  Each step keeps the nearest texts of a group
    and estimates centre and scatter again from them, which never raises the
    scatter's determinant.  All texts take part, through aggregates only.
    """
    x = [F.col("_point")[i] for i in range(DIMS)]
    quartiles = points.groupBy("_group").agg(
        *[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(x)]
    )
    zero = F.lit(0.0)
    start = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) if i == j else zero for i in range(DIMS) for j in range(DIMS)]
    models = work.save(
        quartiles.select(
            "_group",
            F.array(*[F.col(f"q{i}")[1] for i in range(DIMS)]).alias("_centre"),
            inverse_scatter(F.array(*start)).alias("_inverse"),
        )
    )
    for _ in range(STEPS):
        far = points.join(models, "_group").select("_group", "_point", distance().alias("_far"))
        limits = work.save(far.groupBy("_group").agg(F.percentile_approx("_far", CORE_SHARE, 1000).alias("_limit")))
        core = far.join(limits, "_group").filter(F.col("_far") <= F.col("_limit"))
        models = work.save(_estimate(core, CORE_SCALE))
    return models


def leaning_models(groups: DataFrame, models: DataFrame) -> DataFrame:
    """(_own, _centre, _inverse): each group's model, mixed with its language's by the group's ``count``."""
    own = models.select(F.col("_group").alias("_own"), F.col("_centre").alias("_near"), F.col("_scatter").alias("_tight"))
    whole = models.select(F.col("_group").alias("_language"), "_centre", "_scatter")
    weight = F.col("count") / (F.col("count") + EVEN_GROUP)
    mixed = lambda a, b: F.zip_with(a, b, lambda x, y: x * weight + y * (1 - weight))
    return groups.join(own, "_own").join(whole, "_language").select(
        "_own", mixed("_near", "_centre").alias("_centre"), inverse_scatter(mixed("_tight", "_scatter")).alias("_inverse")
    )


def judge_texts(measured: DataFrame, work: WorkTables) -> DataFrame:
    """``measured`` (lang, source, ``_stats``, ..) with ``_failed`` and ``_kept``.

    Texts are compared within their language and source, where null is a value of
    its own; small groups lean on their language.  Null and empty texts fail the word
    limit.  Repeated rows are judged alike.
    """
    own = F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")
    language = F.xxhash64(F.col("lang").isNull(), "lang")
    counted = measured.withColumns({"_own": own, "_language": language, "_failed": breaks_limits(), "_point": F.array(*features())})
    counted = work.save(counted)
    sound = counted.filter(~F.col("_failed"))
    groups = work.save(sound.groupBy("_own", "_language").count())
    # The group and model tables have a row per language and source and are read from
    # files, so Spark broadcasts them by size and splits large groups otherwise.
    models = robust_models(sound.select(F.explode(F.array("_own", "_language")).alias("_group"), "_point"), work)
    near = leaning_models(groups, models)
    judged = counted.join(work.save(near), "_own", "left")
    kept = ~F.col("_failed") & (distance() <= MAX_DISTANCE)
    return judged.withColumn("_kept", F.coalesce(kept, F.lit(False))).drop("_own", "_language", "_point", "_centre", "_inverse")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = docs.select("doc_id", "lang", "source", statistics_of("text").alias("_stats"))
    judged = judge_texts(measured, WorkTables(spark, "document-quality"))
    return judged.select("doc_id", "_stats.*", F.col("_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def keep_sound(docs: DataFrame, work: WorkTables) -> DataFrame:
    """The rows of ``docs`` whose text passes, with the columns of ``docs``."""
    return judge_texts(docs.withColumn("_stats", statistics_of("text")), work).filter("_kept").select(*docs.columns)
