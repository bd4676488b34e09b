"""Insert-if-absent on a unique key: first arrival wins, stored keys are skipped.

Rows are applied in arrival order, so among the candidates that share a key
only the earliest (by the order columns) can be inserted, and only when the
key is not already stored.  Keys compare exactly; a null key never conflicts.

The earliest arrival per key is a grouped ``min`` over a struct that starts with
the order columns and carries the rest of the row, so no join back is needed
and a key repeated by a third of all arrivals is folded map-side before the
shuffle.  The stored keys are removed with a left anti join, which AQE turns
into a broadcast when the stored side is measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialstore.session import cut_lineage


def first_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The earliest row per non-null ``key`` by ``order_cols``; null-key rows all pass."""
    rest = [c for c in df.columns if c != key and c not in order_cols]
    keyed = df.filter(F.col(key).isNotNull())
    first = keyed.groupBy(key).agg(F.min(F.struct(*order_cols, *rest)).alias("_first"))
    firsts = first.select(key, *[F.col(f"_first.{c}").alias(c) for c in order_cols + rest])
    nulls = df.filter(F.col(key).isNull())
    return firsts.select(*df.columns).unionByName(nulls)


def insert_if_absent(candidates: DataFrame, stored: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Rows of ``candidates`` to insert: first arrival per key whose key is not in ``stored``."""
    stored_keys = stored.select(key).filter(F.col(key).isNotNull())
    firsts = first_per_key(candidates, key, order_cols)
    return firsts.join(stored_keys, on=key, how="left_anti")


def key_conflicts(candidates: DataFrame, stored: DataFrame, key: str, order_cols: list[str], id_col: str) -> DataFrame:
    """Candidates that insert-if-absent skips, with ``reason`` 'stored' or 'repeated'.

    Per key (one small row each): the id of the first arrival and whether the key
    is stored.  They are written before the join back: only then can Spark split the
    partition of a key with very many rows.
    """
    keyed = candidates.filter(F.col(key).isNotNull())
    carried = order_cols + ([id_col] if id_col not in order_cols else [])
    per_key = keyed.groupBy(key).agg(F.min(F.struct(*carried)).alias("_first"))
    stored_keys = stored.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_stored", F.lit(True))
    per_key = per_key.join(stored_keys, on=key, how="left").select(
        key, F.col(f"_first.{id_col}").alias("_first_id"), F.coalesce("_stored", F.lit(False)).alias("_stored")
    )
    per_key = cut_lineage(per_key)
    joined = keyed.join(per_key, on=key, how="inner")
    skipped = joined.filter(F.col("_stored") | (F.col(id_col) != F.col("_first_id")))
    return skipped.withColumn("reason", F.when(F.col("_stored"), F.lit("stored")).otherwise(F.lit("repeated")))


def unique_key_report(rows: DataFrame, stored: DataFrame, key: str, count_col: str = "arrivals") -> DataFrame:
    """Keys that a plain append of ``rows`` would repeat: stored already, or carried twice or more.

    ``rows`` holds one row per arrival; null keys are ignored.
    """
    per_key = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    stored_keys = stored.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("stored", F.lit(True))
    report = per_key.join(stored_keys, on=key, how="left").select(
        key, F.coalesce("stored", F.lit(False)).alias("stored"), count_col
    )
    return report.filter(F.col("stored") | (F.col(count_col) >= 2))
