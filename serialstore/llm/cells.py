"""Bring rows with equal keys together in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialstore.session import WorkTables


def deal(keyed: DataFrame, value: str, size: int, work: WorkTables) -> DataFrame:
    """(cell, value): rows of ``keyed`` (key, value) such that each two rows of a key share a cell.

    A key with more than ``size`` rows is split into parts of about that size, and
    each pair of parts gets a cell.  Partitions come sorted by cell.
    """
    large = keyed.groupBy("key").count().filter(F.col("count") > size)
    large = work.save(large.select("key", F.ceil(F.col("count") / size).alias("_parts")))
    dealt = keyed.join(large, "key", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(value), F.col("_parts")))
    # Keys whose hashes collide share a cell: more rows to compare, but the same links.
    cell = lambda other: F.xxhash64("key", F.least("_part", other), F.greatest("_part", other))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), cell)
    return dealt.select(value, F.explode(cells).alias("cell"))


def deal_once(keyed: DataFrame, value: str, size: int, common: int) -> DataFrame:
    """(cell, value): each value in one cell of about ``size`` rows, under the largest of its keys.

    ``keyed`` holds key, value and ``rows``, the key's number of rows.  About ``common`` rows
    of a key are in all of its cells, so that groups found in different cells can meet in them.
    """
    largest = keyed.groupBy(value).agg(F.max(F.struct("rows", "key")).alias("_of"))
    parts = F.ceil(F.col("_of.rows") / size)
    everywhere = F.pmod(F.xxhash64(value, F.lit("common")), parts * (size // common)) == 0
    part = F.when(everywhere, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64(value), parts)))
    return largest.select(value, "_of.key", F.explode(part).alias("_part")).select(value, F.xxhash64("key", "_part").alias("cell"))


def _long_chains(keyed: DataFrame) -> DataFrame:
    """(key, _chain, _long, _all): each key's longest chain, its rows and those of the key; keys with one chain go."""
    chains = keyed.groupBy("key", "chain").agg(F.count("*").alias("rows"))
    keys = chains.groupBy("key").agg(F.max(F.struct("rows", "chain")).alias("_most"), F.sum("rows").alias("_all"))
    keys = keys.select("key", F.col("_most.chain").alias("_chain"), F.col("_most.rows").alias("_long"), "_all")
    return keys.filter("_long < _all")


def merge_keys(keyed: DataFrame, value: str, size: int, work: WorkTables) -> DataFrame:
    """``keyed`` (key, value, chain) with one key for all large keys that consist mostly of the same chain.

    Two rows that shared several such keys then meet once.
    """
    keys = work.save(_long_chains(keyed))
    merged = F.when((F.col("_all") > size) & (2 * F.col("_long") > F.col("_all")), F.col("_chain")).otherwise(F.col("key"))
    return keyed.join(keys, "key").select(merged.alias("key"), value, "chain").distinct()


def deal_chains(keyed: DataFrame, value: str, size: int, work: WorkTables) -> DataFrame:
    """(cell, value, chain): rows of ``keyed`` (key, value, chain) such that each two of a key in different chains share a cell.

    In large keys the rows of the longest chain need not meet each other, so they are copied
    only as often as the other rows fill cells.
    """
    large = F.col("_all") > size
    others = F.when(large, F.ceil((F.col("_all") - F.col("_long")) / size)).otherwise(1)
    longest = F.when(large, F.ceil(F.col("_long") / size)).otherwise(0)
    keys = work.save(_long_chains(keyed).select("key", "_chain", others.alias("_others"), longest.alias("_longest")))
    dealt = keyed.join(keys, "key")
    in_long = (F.col("chain") == F.col("_chain")) & (F.col("_longest") > 0)
    part = F.pmod(F.xxhash64(value), F.when(in_long, F.col("_longest")).otherwise(F.col("_others")))
    dealt = dealt.withColumn("_part", part + F.when(in_long, F.col("_others")).otherwise(0))
    met = F.when(in_long, F.col("_others")).otherwise(F.col("_others") + F.col("_longest"))
    cell = lambda other: F.xxhash64("key", F.least("_part", other), F.greatest("_part", other))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), met - 1), cell)
    return dealt.select(value, "chain", F.explode(cells).alias("cell"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Arrow batches sorted by ``cell``, cut anew so that no cell is split between two."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        cells = held["cell"].to_numpy()
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if whole:
            yield held.slice(0, whole)
            held = held.slice(whole)
    if held is not None and len(held):
        yield held
