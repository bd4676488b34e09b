"""Every job with a SQL statement returns exactly what the statement returns (DuckDB)."""

from __future__ import annotations

import os

import pytest

from serialstore.plans import  signups
from serialstore.plans.sql import statement


def test_approx_distinct_within_two_percent(spark, small_dir):
    import duckdb

    est = signups.approx_distinct_signup_emails(spark, small_dir).collect()[0]["emails"]
    exact = duckdb.sql(
        f"SELECT count(DISTINCT email) FROM '{small_dir}/signup_batches.parquet'"
    ).fetchall()[0][0]
    assert abs(est - exact) <= 0.02 * exact
