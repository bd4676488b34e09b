"""Constraint audit of a stored table: which rows break the rules the files do not enforce.

Parquet keeps no NOT NULL, primary key or unique constraint, so a table written
by other tools can hold rows a load would never have produced.  The audit
reports one row per (id, rule) broken with the number of rows involved.  All
counts are partial-then-final aggregates; the repeated-key rule joins rows to
the repeated keys, written first so that Spark can split a very hot one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serialstore.session import cut_lineage
from serialstore.spec import TableSpec


def _row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    rules = [(f"{name}_null", F.col(name).isNull()) for name in spec.required]
    rules += [(f"{name}_too_long", F.length(F.col(name)) > limit) for name, limit in spec.max_length.items()]
    return rules


def constraint_audit(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (id, rule) broken: ``id``, ``rule``, ``rows``; null ids form one group."""
    serial = spec.serial or "id"
    names = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in _row_rules(spec)])
    per_row = (
        df.select(serial, F.explode(F.filter(names, lambda r: r.isNotNull())).alias("rule"))
        .groupBy(serial, "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    repeated_ids = (
        df.filter(F.col(serial).isNotNull())
        .groupBy(serial)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2)
        .select(serial, F.lit(f"{serial}_repeated").alias("rule"), "rows")
    )
    result = per_row.unionByName(repeated_ids)
    if spec.key:
        key = spec.key
        repeated_keys = (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
            .select(key)
        )
        repeated_key_rows = (
            df.select(serial, key)
            .join(cut_lineage(repeated_keys), on=key, how="left_semi")
            .groupBy(serial)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(serial, F.lit(f"{key}_repeated").alias("rule"), "rows")
        )
        result = result.unionByName(repeated_key_rows)
    return result.select(F.col(serial).alias("id"), "rule", F.col("rows").cast("long"))
