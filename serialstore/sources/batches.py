"""Incoming batch files and the run log, read with declared schemas.

Batch files are never schema-inferred: a declared schema keeps types stable
across files and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serialstore.spec import LOAD_RUNS, SIGNUP_BATCH, VISIT_BATCH


def read_signup_batches(spark: SparkSession, path: str) -> DataFrame:
    """Sign-up arrivals: run_id, seq, full_name, email, age (age not yet range-checked)."""
    return spark.read.schema(SIGNUP_BATCH).parquet(path)


def read_visit_batches(spark: SparkSession, path: str) -> DataFrame:
    """Visit arrivals: run_id, seq, message, created_at (null when the client omitted it)."""
    return spark.read.schema(VISIT_BATCH).parquet(path)


def read_load_runs(spark: SparkSession, path: str) -> DataFrame:
    """One row per client load run: run_id, target, started_at, host, app_version."""
    return spark.read.schema(LOAD_RUNS).parquet(path)
