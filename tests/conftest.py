"""Shared fixtures: one local Spark session, the test data folders and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["users", "visits", "signup_batches", "visit_batches", "load_runs", "contacts", "notes"]


@pytest.fixture(scope="session")
def spark():
    from serialstore.session import local_session

    session = local_session(cores=4, shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(records) -> list:
    """Rows as sorted tuples with comparable timestamps, for order-free comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duck_rows(data_dir: str, sql: str) -> list:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return normalized(con.execute(sql).fetchall())
