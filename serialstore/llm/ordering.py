"""Global positions and running totals over a sort order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialstore.session import WorkTables

# monotonically_increasing_id() holds the partition above bit 33, the row's place below it.
_PARTITION_BITS = 33


def range_sorted(df: DataFrame, keys: Sequence[Column], work: WorkTables) -> DataFrame:
    """``df`` written in the global order of ``keys``, with ``_at`` (sorted place) and ``_part``.

    Range bounds are sampled, so the sorted rows are written once: positions
    read from them cannot move when a task runs again.
    """
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    written = work.save(ordered.withColumn("_at", F.monotonically_increasing_id()))
    return written.withColumn("_part", F.shiftright("_at", _PARTITION_BITS))


def part_offsets(ordered: DataFrame, value: Column) -> DataFrame:
    """One row per range partition: ``_part``, its total and the total of all earlier ones."""
    totals = ordered.groupBy("_part").agg(F.min("_at").alias("_first"), F.sum(value).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))


def row_numbers(df: DataFrame, keys: Sequence[Column], work: WorkTables, out: str = "row_number") -> DataFrame:
    """``df`` with its 0-based place in the global order of ``keys``."""
    ordered = range_sorted(df, keys, work)
    # One row per partition, so the broadcast is bounded by the partition count.
    offsets = part_offsets(ordered, F.lit(1)).select("_part", "_first", "_before")
    joined = ordered.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias(out))


def running_totals(df: DataFrame, keys: Sequence[Column], value: str, work: WorkTables, out: str) -> DataFrame:
    """``df`` with the sum of ``value`` up to and including each row in the order of ``keys``."""
    ordered = range_sorted(df, keys, work)
    offsets = part_offsets(ordered, F.col(value)).select("_part", "_before")
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    summed = ordered.withColumn("_sum", F.sum(value).over(within)).join(F.broadcast(offsets), "_part")
    return summed.select(*df.columns, (F.col("_before") + F.col("_sum")).alias(out))
