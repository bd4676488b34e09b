"""Serial numbering and running totals without a single-partition window.

``row_number()`` over a window with no partition moves every row into one task.
Here rows are range-partitioned on the order column instead, each partition is
sorted, and a row's number is its position in its partition plus the number of
rows in all earlier partitions.  Only one small row per partition (its count)
is combined globally, and that frame is broadcast back: its size is bounded by
the partition count, not by the data.

Range bounds are sampled, so a recomputation could move rows between
partitions.  The tagged frame is therefore written as a table in the shared
folder before positions are read from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialstore.session import cut_lineage

_TAG = "_serial_tag"
_PART = "_serial_part"

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position within its partition below it.
_PARTITION_SHIFT = 33


def _ranged(df: DataFrame, order_col: str, partitions: int | None, dedupe: bool = False) -> DataFrame:
    # Without an explicit count the exchange uses spark.sql.shuffle.partitions and
    # AQE may merge neighbouring ranges at run time; merged partitions are still
    # contiguous ranges, so positions stay in order.
    key = F.col(order_col).asc_nulls_last()
    ranged = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    if dedupe:
        # Equal order values land in the same range partition, so collapsing
        # them here needs no second exchange.
        ranged = ranged.dropDuplicates([order_col])
    return ranged.sortWithinPartitions(F.col(order_col).asc_nulls_last())


def _partition_offsets(tagged: DataFrame, value: Column | None) -> DataFrame:
    """One row per partition: its first tag, row count and the sum of earlier partitions."""
    aggs = [F.min(_TAG).alias("_first_tag")]
    aggs.append((F.sum(value) if value is not None else F.count(F.lit(1))).alias("_part_total"))
    per_part = tagged.groupBy(F.shiftright(F.col(_TAG), _PARTITION_SHIFT).alias(_PART)).agg(*aggs)
    # At most one row per range partition, so this window runs on a tiny frame.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        _PART,
        "_first_tag",
        F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_before"),
    )


def with_serial(
    df: DataFrame,
    order_col: str,
    start_after: int | Column = 0,
    id_col: str = "id",
    partitions: int | None = None,
    dedupe: bool = False,
    save: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Number the rows ``start_after + 1, start_after + 2, ...`` in ascending ``order_col``.

    ``order_col`` must be unique in ``df``, or ``dedupe`` must be set: rows with
    an equal ``order_col`` are then copies and only one of them is kept.  The result
    is dense and increases with ``order_col``; it is read from a table written
    once by ``save``, so it is stable under recomputation and may feed several downstream jobs.
    """
    tagged = save(
        _ranged(df, order_col, partitions, dedupe).withColumn(_TAG, F.monotonically_increasing_id())
    )
    offsets = _partition_offsets(tagged, None)
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = tagged.join(
        F.broadcast(offsets),
        F.shiftright(tagged[_TAG], _PARTITION_SHIFT) == offsets[_PART],
    )
    serial = (start + offsets["_before"] + (tagged[_TAG] - offsets["_first_tag"]) + 1).cast("long")
    return numbered.select(*[tagged[c] for c in df.columns], serial.alias(id_col))


def with_running_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows up to this one in ``order_col``.

    ``order_col`` must be unique.  Each range partition is summed on its own
    (a window per partition, so no group is larger than one range partition)
    and the totals of earlier partitions are added from a broadcast frame with
    one row per partition.
    """
    tagged = cut_lineage(
        _ranged(df, order_col, partitions).withColumn(_TAG, F.monotonically_increasing_id())
    )
    offsets = _partition_offsets(tagged, F.col(value_col))
    part = F.shiftright(F.col(_TAG), _PARTITION_SHIFT)
    within = Window.partitionBy(part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local_sum", F.sum(value_col).over(within))
    joined = local.join(F.broadcast(offsets), part == offsets[_PART])
    return joined.select(
        *[local[c] for c in df.columns],
        (offsets["_before"] + local["_local_sum"]).alias(out_col),
    )


def with_rank(df: DataFrame, order_col: str, pos_col: str = "pos", partitions: int | None = None) -> DataFrame:
    """1-based rank of a unique ``order_col``: ``with_serial`` starting after 0."""
    return with_serial(df, order_col, 0, pos_col, partitions)
