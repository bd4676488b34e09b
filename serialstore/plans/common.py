"""Shared plumbing for the jobs: input locations, staged tables, ordered text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.session import workspace
from serialstore.sources.batches import read_load_runs, read_signup_batches, read_visit_batches
from serialstore.sources.tables import create_table, read_table
from serialstore.spec import TableSpec


def table_file(data_dir: str, name: str) -> str:
    """Location of the table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def given_table(spark: SparkSession, spec: TableSpec, data_dir: str) -> DataFrame:
    return read_table(spark, spec, table_file(data_dir, spec.name))


def signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_signup_batches(spark, table_file(data_dir, "signup_batches"))


def visit_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_visit_batches(spark, table_file(data_dir, "visit_batches"))


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_load_runs(spark, table_file(data_dir, "load_runs"))


def staged_table(spark: SparkSession, spec: TableSpec, data_dir: str, job: str) -> str:
    """A writable copy of the given table in a fresh job folder; returns its location.

    The given tables are inputs and never written; a job that appends works on
    its own table, created from the given rows.
    """
    path = f"{workspace(spark, job)}/{spec.name}"
    create_table(spark, spec, path, rows=given_table(spark, spec, data_dir))
    return path


def write_ordered_text(df: DataFrame, pos_col: str, line_col: str, path: str) -> str:
    """Write ``line_col`` as text files whose lines, read file by file in name order, follow ``pos_col``.

    Range partitioning on ``pos`` gives part files in position order; each is
    sorted within.  No single task ever holds the whole export.
    """
    (
        df.repartitionByRange(F.col(pos_col))
        .sortWithinPartitions(pos_col)
        .select(F.col(line_col).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return path
