"""Shuffle rows into shards by a keyed permutation of their global row numbers.

Row numbers follow a fixed order of the rows.  A Feistel network over the grid
``side x side`` (the smallest square that holds all rows) permutes them, and
numbers that land outside the table are permuted again until they land inside
(cycle walking).  The result is a permutation of ``0 .. rows - 1``, so shard
``p % shards`` and slot ``p div shards`` follow from a row number alone, shard
sizes differ by one row at most, and the same rows, seed and shard count always
give the same shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serialstore.llm.ordering import row_numbers
from serialstore.session import WorkTables

ROUNDS = 6


def feistel(number: Column, side: int, seed: int) -> Column:
    """One pass of the network: a permutation of ``0 .. side * side - 1``."""
    width = F.lit(side).cast("long")

    def turn(state: Column, step: Column) -> Column:
        left, right = state["left"], state["right"]
        mixed = F.pmod(F.xxhash64(right, step, F.lit(seed)), width)
        return F.struct(right.alias("left"), F.pmod(left + mixed, width).alias("right"))

    halves = F.struct(F.floor(number / width).alias("left"), F.pmod(number, width).alias("right"))
    last = F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), halves, turn)
    # A struct's fields are read through transform so that the rounds run once, not once per field.
    return F.transform(F.array(last), lambda s: s["left"] * width + s["right"])[0]


def walk_length(spark: SparkSession, rows: int, side: int, seed: int) -> int:
    """Passes after which every row number has landed inside the table.

    Only the ``side * side - rows`` numbers outside the table can prolong a walk
    (at most about twice the square root of the rows), so their walks are
    followed until no more of them end.  Numbers left then form closed cycles
    outside the table, which no row ever enters.
    """
    outside = spark.range(rows, side * side).select("id", F.col("id").alias("at"))
    left, passes = side * side - rows, 1
    while left:
        outside = outside.select("id", feistel(F.col("at"), side, seed).alias("at")).filter(F.col("at") >= rows)
        still = outside.count()
        passes += 1
        if still == left:
            break
        left = still
    return passes


def permuted(spark: SparkSession, number: Column, rows: int, seed: int) -> Column:
    """The place of row ``number`` (0-based) in the shuffle of ``rows`` rows."""
    side = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    again = F.sequence(F.lit(1), F.lit(walk_length(spark, rows, side, seed)))
    return F.aggregate(
        again, number, lambda at, i: F.when((i > 1) & (at < rows), at).otherwise(feistel(at, side, seed))
    )


def shard_rows(
    df: DataFrame, order: Sequence[Column], shards: int, work: WorkTables, seed: int = 0
) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` (int) and ``slot`` (gapless from 0 in each shard).

    ``order`` fixes the row numbers; rows equal in all of it are interchangeable.
    Nulls sort first and repeated rows each get a place of their own.  An empty
    table gives an empty result.  Columns of ``df`` named like the new ones are replaced.
    """
    kept = df.drop("row_number", "shard", "slot")
    numbered = row_numbers(kept, order, work)
    rows = kept.count()
    place = permuted(df.sparkSession, F.col("row_number"), rows, seed)
    placed = numbered.withColumn("_place", place)
    return placed.select(
        *kept.columns,
        "row_number",
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).alias("slot"),
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in shuffled shards of equal row counts.

    ``size`` counts the text's UTF-8 bytes plus one (a null text has none), and
    ``text_crc32`` is the checksum of those bytes.
    """
    work = WorkTables(spark, "shard-documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("_arrival"),
    )
    docs = work.save(docs)
    order = [F.col("doc_id"), F.col("text_crc32"), F.col("size"), F.col("_arrival")]
    placed = shard_rows(docs, order, shards, work)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
