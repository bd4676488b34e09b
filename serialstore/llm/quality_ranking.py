"""Rank documents by quality, learned from preference pairs.

Each pair of a good and a bad labelled document is a comparison that the good one
should win.  The Bradley-Terry model gives every document a strength, here linear in
features of its text, and a pair's odds are the difference of the strengths, so
logistic loss on feature differences fits the weights, from a bounded sample.  The
strength that best parts all labelled documents becomes the threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstore.llm.labels import held_out, lessons, taught
from serialstore.llm.quality_rules import SPACES, SYMBOLS, repeated_words
from serialstore.session import WorkTables

# Labelled documents per class that the ranking learns from, and pairs drawn from them.
PER_CLASS = 10_000
PAIRS = 100_000
THRESHOLD = 0.7
# Steps in which each class's strengths are ranked to find the cut.
RANKS = 2_000
FEATURES = 7


def text_features(text: str | None) -> tuple[float, ...]:
    """Features of a whole text: rates per hundred words, on a logarithmic scale, and word shape."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    count = len(words)
    if not count:
        return (0.0,) * FEATURES
    ids = np.fromiter(map(hash, words), np.int64, count)
    rate = lambda n: float(np.log1p(100.0 * n / (count + 10)))
    chars = len(text) - sum(map(text.count, SPACES))
    return (
        rate(sum(map(text.count, SYMBOLS))),
        rate(int((ids[1:] == ids[:-1]).sum())),
        rate(repeated_words(words)),
        rate(count - len(np.unique(ids))),
        float(np.log(chars / count)),
        float(np.log1p(count)),
        1.0 / count,
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


def fit_strengths(features: np.ndarray, labels: np.ndarray, steps: int = 15, ridge: float = 1e-3) -> np.ndarray:
    """Weights that make good documents win their pairs, by Newton's method."""
    good, bad = features[labels == 1], features[labels == 0]
    draw = np.random.default_rng(0)
    gap = good[draw.integers(0, len(good), PAIRS)] - bad[draw.integers(0, len(bad), PAIRS)]
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        lost = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ lost / PAIRS - ridge * weights
        curve = (gap * (lost * (1 - lost))[:, None]).T @ gap / PAIRS + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def best_cut(known: DataFrame) -> float:
    """The strength that parts good from bad in ``known`` (strength, label) with the fewest errors."""
    ranks = np.linspace(0, 1, RANKS + 1).tolist()
    ranked = F.percentile_approx("strength", ranks, 10 * RANKS).alias("strengths")
    classes = {row["label"]: row for row in known.groupBy("label").agg(F.count("*").alias("size"), ranked).collect()}
    values = np.unique(np.concatenate([row["strengths"] for row in classes.values()]))
    cuts = np.concatenate((values[:1], (values[1:] + values[:-1]) / 2))
    below = lambda label: np.searchsorted(classes[label]["strengths"], cuts) / (RANKS + 1) * classes[label]["size"]
    errors = below(1) + classes[0]["size"] - below(0)
    return float(cuts[errors.argmin()])


def quality_score(described: DataFrame, labels: DataFrame) -> Column:
    """Column over ``described`` (doc_id, features): quality from 0 to 1, THRESHOLD at the cut.

    With no labelled document of one class there is nothing to compare, and every
    document scores THRESHOLD.
    """
    known = described.join(F.broadcast(lessons(labels, "quality", PER_CLASS)), "doc_id").select("features", "label")
    sample = known.toPandas()
    if sample["label"].nunique() < 2:
        return F.lit(THRESHOLD)
    x, y = np.array(sample["features"].tolist()), sample["label"].to_numpy()
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = fit_strengths((x - centre) / spread, y) / spread
    strength = sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    cut = best_cut(described.join(taught(labels, "quality"), "doc_id").select(strength.alias("strength"), "label"))
    return 1 / (1 + F.exp(F.lit(cut - float(np.log(THRESHOLD / (1 - THRESHOLD)))) - strength))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    described = docs.select("doc_id", features_of("text").alias("features"))
    described = WorkTables(spark, "ranked-documents").save(described)
    score = quality_score(described, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = described.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
