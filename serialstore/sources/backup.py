"""Copies of whole tables: several tables as one backup, restored elsewhere and compared.

A backup is a folder with one table folder each and a manifest, written last.  So a backup
that was stopped has no manifest and cannot be restored.  The manifest holds each table's
row count, fingerprint and last drawn id.  A fingerprint adds up hashes of all rows: equal
tables have equal ones in whatever order their rows are stored, and no join is needed to
compare them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.sources.draws import Draw, last_drawn, record_draw, row_hash
from serialstore.sources.tables import (
    PROVENANCE_FIELDS,
    TableExistsError,
    append_segment,
    new_segment_name,
    read_table,
    read_table_with_provenance,
    table_exists,
)
from serialstore.spec import TableSpec

MANIFEST = "table string, rows long, fingerprint string, last_id long"


class DamagedCopy(RuntimeError):
    """A copy of a table does not hold the same rows as the table."""


def fingerprint(rows: DataFrame) -> tuple[int, str]:
    """(row count, fingerprint): two 64-bit hashes of each row, each summed over all rows."""
    sums = [F.sum(row_hash(rows.columns, F.lit(salt)).cast("decimal(38,0)")) for salt in (1, 2)]
    count, *totals = rows.agg(F.count("*"), *sums).head()
    return count, ":".join(str(total or 0) for total in totals)


def _copy(spark: SparkSession, spec: TableSpec, source: str, target: str, last_id: int) -> None:
    """Copy a table's rows, with the run and arrival they came from, and its last drawn id to a new place."""
    if table_exists(spark, target):
        raise TableExistsError(f"{target} is not empty")
    rows = read_table_with_provenance(spark, spec, source)
    record_draw(spark, target, Draw("copied", 0, last_id, 0, 0))
    append_segment(rows, spec, target, new_segment_name("copy"), extra=tuple(f.name for f in PROVENANCE_FIELDS))


def back_up(spark: SparkSession, tables: Mapping[str, tuple[TableSpec, str]], backup: str) -> None:
    """Copy ``tables`` (name: spec and location) into the new folder ``backup``.

    Nothing may write to the tables meanwhile, else the copy fails the comparison.
    """
    found = []
    for name, (spec, path) in tables.items():
        last_id = last_drawn(spark, spec, path)
        _copy(spark, spec, path, f"{backup}/{name}", last_id)
        rows, content = fingerprint(read_table(spark, spec, path))
        found.append((name, rows, content, last_id))
    spark.createDataFrame(found, MANIFEST).coalesce(1).write.parquet(f"{backup}/_manifest")


def restore(spark: SparkSession, specs: Mapping[str, TableSpec], backup: str, target: str) -> DataFrame:
    """Restore a backup into the folder ``target``, where none of its tables may exist yet.

    Reads each restored table from a new session and fails if it differs from the table
    that was backed up.  Returns table, rows and next_id, the id its next insert draws.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{backup}/_manifest")
    for name, rows, content, last_id in manifest.collect():
        _copy(spark, specs[name], f"{backup}/{name}", f"{target}/{name}", last_id)
        if fingerprint(read_table(spark.newSession(), specs[name], f"{target}/{name}")) != (rows, content):
            raise DamagedCopy(f"the restored table {name!r} differs from the original")
    return manifest.select("table", "rows", (F.col("last_id") + 1).alias("next_id"))
