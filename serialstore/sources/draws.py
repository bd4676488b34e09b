"""The ids that a table's writers have drawn, kept with the table.

An id once drawn is never drawn again, even if its row was skipped or its run rejected.
So each writer records the range it draws before it stores a row.  A writer that stopped
finds its range again by its name, and gives the same rows the same ids.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.sources.tables import is_missing_path, max_value, read_table
from serialstore.spec import TableSpec

DRAWS = "name string, start_after long, last_id long, rows long, content long"


@dataclass(frozen=True)
class Draw:
    """Ids ``start_after`` + 1 to ``last_id``, drawn by the writer ``name`` for rows with this content."""

    name: str
    start_after: int
    last_id: int
    rows: int
    content: int


def row_hash(columns: list[str], *salt: Column) -> Column:
    """A hash of a row's values that tells which of them are null."""
    return F.xxhash64(*salt, *columns, *[F.col(c).isNull() for c in columns])


def draws(spark: SparkSession, table_path: str) -> DataFrame:
    """All ranges of ids that the table's writers have drawn."""
    try:
        return spark.read.schema(DRAWS).parquet(f"{table_path.rstrip('/')}/_draws")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], DRAWS)


def last_drawn(spark: SparkSession, spec: TableSpec, table_path: str) -> int:
    """The highest id that is drawn or stored; 0 for a table that never had a row."""
    stored = max_value(read_table(spark, spec, table_path), spec.serial or "id")
    return max(stored, max_value(draws(spark, table_path), "last_id"))


def known_draw(spark: SparkSession, table_path: str, name: str) -> Draw | None:
    """The latest range that the writer ``name`` recorded."""
    own = draws(spark, table_path).filter(F.col("name") == name)
    rows = own.orderBy(F.col("last_id").desc()).limit(1).collect()
    return Draw(*rows[0]) if rows else None


def draw_for(arrivals: DataFrame, columns: list[str], name: str, start_after: int) -> Draw:
    """The range that numbered ``arrivals`` take after ``start_after``; not recorded yet."""
    rows, content = arrivals.agg(F.count("*"), F.coalesce(F.bit_xor(row_hash(columns)), F.lit(0))).head()
    return Draw(name, start_after, start_after + rows, rows, content)


def record_draw(spark: SparkSession, table_path: str, draw: Draw) -> None:
    row = spark.createDataFrame([astuple(draw)], DRAWS)
    row.coalesce(1).write.mode("append").parquet(f"{table_path.rstrip('/')}/_draws")
