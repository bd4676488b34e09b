"""Filter URLs by host and path rules, and all others by a character language-model ratio.

URLs that a rule decides teach two character models, one of accepted and one of
rejected URLs.  Each predicts a character from up to three before it and falls back
to shorter contexts where it has seen little.  A URL's score is the mean difference
of its characters' log-likelihoods, and the limit is set on taught URLs held back
from the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.session import WorkTables

# (verdict, host, path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
GRAM = 4
# Weight of the shorter context's prediction, in characters seen.
BACK_OFF = 2.0
ALPHABET = 256
# One in so many taught URLs sets the limit, which this share of the accepted ones passes.
HELD_BACK = 5
PASS_SHARE = 0.95

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def spelling(url: Column, host: Column) -> Column:
    """The whole URL as the models read it, with its host in lower case; empty for null."""
    scheme, rest = F.regexp_extract(url, r"(?s)^.*?://", 0), F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    return F.coalesce(F.concat(scheme, host, rest), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    chosen = F.lit(None)
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        chosen = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def grams(text: Column) -> Column:
    """Each character with the three before it, from a padded start to an end mark."""
    padded = F.concat(F.lit("\x02" * (GRAM - 1)), text, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(GRAM)))


def log_ratios(taught: DataFrame, work: WorkTables) -> DataFrame:
    """(gram, ratio): log-likelihood of each gram's last character, accepted minus rejected.

    ``taught`` has a row per gram with the counts ``good`` and ``bad``, zero for grams that
    only other URLs hold.
    """
    total = taught.agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    table = taught.select("gram")
    for kind in ("good", "bad"):
        table = table.withColumn(kind, F.lit(1.0 / ALPHABET))
    for size in range(1, GRAM + 1):
        key, context = F.right("gram", F.lit(size)), F.substring(F.right("gram", F.lit(size)), 1, size - 1)
        seen = taught.groupBy(key.alias("_key")).agg(F.sum("good").alias("_good"), F.sum("bad").alias("_bad"))
        around = taught.groupBy(context.alias("_context")).agg(F.sum("good").alias("_all_good"), F.sum("bad").alias("_all_bad"))
        table = table.withColumns({"_key": key, "_context": context}).join(seen, "_key").join(around, "_context")
        for kind in ("good", "bad"):
            rate = (F.col(f"_{kind}") + BACK_OFF * F.col(kind)) / (F.col(f"_all_{kind}") + BACK_OFF)
            table = table.withColumn(kind, rate)
        table = work.save(table.select("gram", "good", "bad"))
    return table.select("gram", (F.log("good") - F.log("bad")).alias("ratio"))


def judge_urls(pages: DataFrame, work: WorkTables, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict (allow or block) of its ``url``.

    A null URL, or one without ``://``, has an empty host and path, which fit no rule
    and are scored by all their characters.  Where no rule accepts any held-back URL, the
    models have no limit and block nothing.  Columns named like the new ones are replaced.
    """
    host, path = host_and_path(F.col("url"))
    named = pages.drop("host", "path", "rule", "score", "verdict")
    rows = named.withColumns({"host": host, "path": path, "_row": F.monotonically_increasing_id()})
    rows = work.save(rows.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)))
    held_back = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_BACK)) == 0
    spelled = rows.select(
        "_row", F.when(~held_back, F.col("_rule.verdict")).alias("lesson"), F.explode(grams(spelling(F.col("url"), F.col("host")))).alias("gram")
    )
    count = lambda verdict: F.count_if(F.col("lesson") == verdict)
    taught = work.save(spelled.groupBy("gram").agg(count("allow").alias("good"), count("block").alias("bad")))
    # Both sides are read as they are, so Spark can split a gram that most URLs hold.
    scored = spelled.join(work.save(log_ratios(taught, work)), "gram").groupBy("_row").agg(F.avg("ratio").alias("score"))
    scored = work.save(rows.join(scored, "_row"))
    accepted = scored.filter(held_back & (F.col("_rule.verdict") == "allow"))
    limit = accepted.agg(F.percentile_approx("score", 1 - PASS_SHARE)).head()[0]
    own = F.when(F.col("score") < F.lit(limit), "block").otherwise("allow")
    return scored.select(
        *named.columns, "host", "path", F.col("_rule.rule").alias("rule"), "score",
        F.coalesce("_rule.verdict", own).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, WorkTables(spark, "page-verdicts")).select("page_id", "host", "path", "rule", "verdict", "score")
