"""Reads: projection, count, ordered listing, latest-N and one page by id.

Order-sensitive results carry a ``pos`` column instead of relying on the
order rows come back in, because a distributed result has no order of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serialstore.operators.serial import with_rank

def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """The named columns; the scan reads only these."""
    return df.select(*cols)


def row_count(df: DataFrame, name: str = "total") -> DataFrame:
    """One row with the number of rows (0 for an empty input, never null)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def ordered(df: DataFrame, by: str, pos_col: str = "pos") -> DataFrame:
    """All rows with ``pos``, the 1-based rank of the unique column ``by`` (ascending)."""
    return with_rank(df, by, pos_col)


def latest(df: DataFrame, by: str, k: int = 5, pos_col: str = "pos") -> DataFrame:
    """The ``k`` rows with the highest ``by`` (fewer if the input is smaller), ``pos`` 1 = highest.

    Sort plus limit plans as a per-partition top-k merged into one small result,
    so only ``k`` rows per partition move; the window then numbers at most ``k`` rows.
    """
    top = df.orderBy(F.col(by).desc_nulls_first()).limit(k)
    return top.withColumn(pos_col, F.row_number().over(Window.orderBy(F.col(by).desc_nulls_first())))


def latest_values(df: DataFrame, by: str, k: int = 5) -> list:
    """The ``k`` highest values of ``by``, highest first (a bounded result for the driver)."""
    return [r[0] for r in df.select(by).orderBy(F.col(by).desc()).limit(k).collect()]


def page(df: DataFrame, by: str, offset: int, size: int, pos_col: str = "pos") -> DataFrame:
    """Rows ranked ``offset + 1 .. offset + size`` by the unique column ``by``.

    Only the key column is ranked (one long per row through the range exchange);
    the page's keys are then joined back to fetch the other columns.
    """
    if offset < 0 or size < 1:
        raise ValueError("offset must be at least 0 and size at least 1")
    ranks = with_rank(df.select(by), by, pos_col)
    keys = ranks.filter((F.col(pos_col) > offset) & (F.col(pos_col) <= offset + size))
    return df.join(keys, on=by, how="inner").select(pos_col, *df.columns)
