"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Documents with equal fingerprints count as one from the start.  Fingerprints that
can differ in few bits agree in whole blocks of bits, so they meet under a key
made of the blocks that must agree.  Among those that meet, a table of Hamming
distances to fixed reference fingerprints (pivots) discards most pairs: by the
triangle inequality, two fingerprints within d bits of each other differ by at
most d in every column.  The survivors' bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serialstore.llm.cells import deal, whole_cells
from serialstore.llm.components import components, spread_tree
from serialstore.session import WorkTables

SHINGLE = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = 24
# Fingerprints that meet in one task at once; keys with more are dealt to several tasks.
CELL = 1024
SMALL_CELL = 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles: a bit is 1 if over half of the shingle hashes set it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words)) - 1
    pairs = zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in pairs], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = SHINGLE):
    """Column function: the fingerprint of a text as a signed 64-bit number."""

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return of


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distance of each fingerprint to each pivot."""
    pivots = np.random.default_rng(0).integers(0, 2**64, PIVOTS, dtype=np.uint64)
    return np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)


def near(prints: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Places among the pairs (a, b) that differ in at most ``bits`` bits."""
    alive = np.arange(len(b))
    for column in table.T:
        if not len(alive):
            return alive
        alive = alive[np.abs(column[a[alive]] - column[b[alive]]) <= bits]
    return alive[np.bitwise_count(prints[a[alive]] ^ prints[b[alive]]) <= bits]


def linked_groups(prints: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The groups of two or more fingerprints that links within ``bits`` bits connect.

    A fingerprint already reached is never compared again, so a group of copies
    takes few comparisons for its size.
    """
    table = pivot_table(prints)
    rest = np.arange(len(prints))
    while len(rest) > 1:
        group, todo, rest = [rest[0]], [rest[0]], rest[1:]
        while todo and len(rest):
            found = near(prints, table, np.full(len(rest), todo.pop()), rest, bits)
            reached = rest[found]
            group.extend(reached)
            todo.extend(reached)
            rest = np.delete(rest, found)
        if len(group) > 1:
            yield prints[np.array(group)]


def links_in(cells: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the near fingerprints of each cell; ``cells`` is sorted."""
    starts = np.flatnonzero(np.diff(cells, prepend=cells[:1] - 1))
    sizes = np.diff(np.append(starts, len(cells)))
    # Cells of a few rows are compared all at once: each row with the next, the one after, ...
    few = np.repeat(np.where(sizes <= SMALL_CELL, sizes, 0), sizes) - (np.arange(len(cells)) - np.repeat(starts, sizes))
    table = pivot_table(prints)
    for step in range(1, SMALL_CELL):
        a = np.flatnonzero(few > step)
        if not len(a):
            break
        found = a[near(prints, table, a, a + step, bits)]
        yield prints[found], prints[found + step]
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL], strict=True):
        for group in linked_groups(prints[start : start + size], bits):
            yield spread_tree(np.sort(group))


def link_prints(prints: DataFrame, work: WorkTables, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints (one row each, ``print``) within ``bits`` bits.

    Blocks of bits are the keys: of ``bits`` + 2 blocks, two always agree.
    """
    blocks, agree = bits + 2, 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen) for chosen in combinations(range(blocks), agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    dealt = deal(keyed, "print", CELL, work)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            values = table["print"].to_numpy().view(np.uint64)
            for a, b in links_in(table["cell"].to_numpy(), values, bits):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def near_duplicates(printed: DataFrame, work: WorkTables, bits: int = MAX_BITS) -> DataFrame:
    """(print, component, first): each fingerprint's component and that component's smallest doc_id.

    ``printed`` has a row per document: doc_id and ``print``.  Null ids are never a
    component's first unless it has no other.  An empty table gives an empty result.
    """
    distinct = work.save(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    linked = components(work.save(link_prints(distinct.select("print"), work, bits)), work)
    labelled = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left")
    labelled = work.save(labelled.withColumn("component", F.coalesce("component", "print")))
    firsts = work.save(labelled.groupBy("component").agg(F.min("first").alias("first")))
    return work.save(labelled.drop("first").join(firsts, "component").select("print", "component", "first"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    work = WorkTables(spark, "document-components")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    printed = work.save(docs.select("doc_id", fingerprints()("text").alias("print")))
    classes = near_duplicates(printed, work)
    return printed.join(classes, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, work: WorkTables) -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: the one with the smallest doc_id.

    Among repeated rows of that id, the first one read stays.
    """
    marked = work.save(
        docs.withColumns({"_print": fingerprints()("text"), "_arrival": F.monotonically_increasing_id()})
    )
    printed = marked.select("doc_id", F.col("_print").alias("print"), "_arrival")
    classes = near_duplicates(printed, work)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_arrival")
    firsts = printed.join(classes, "print").groupBy("component").agg(F.min(order)["_arrival"].alias("_arrival"))
    return marked.join(work.save(firsts), "_arrival", "left_semi").select(*docs.columns)
