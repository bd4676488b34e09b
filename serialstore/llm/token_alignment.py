"""Alignment of two tokenizers over the same texts, by sparse products of incidence matrices.

Over a text's bytes, each tokenizer's tokens form a matrix with a row per token and a
column per byte.  The product of one with the other's transpose, row by row (Gustavson),
holds for each pair of tokens the bytes they share: the overlap links.  Places where
tokens of both end cut the text into groups; with a column per group instead of a byte,
the product links all tokens that share a group.

How often two ids are linked in the whole corpus tells which alignment is usual.  These
counts are looked up for all links: the commonest pairs, a bounded table, in each task,
the rest by a join.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from serialstore.llm.token_ids import byte_letters, default_tokenizer, text_encoder
from serialstore.session import WorkTables

# Bytes of text aligned at once; a longer text is aligned alone.  Each takes about a hundred bytes of memory.
BATCH_BYTES = 1 << 17
# Entries of a product held at once.
BLOCK_ENTRIES = 1 << 18
# Pairs of ids looked up in each task (24 MB): the most linked ones.
COMMON_PAIRS = 1 << 20

ALIGNED = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links")]
    + [("groups_sha256", pa.string()), ("links", pa.binary())]
)
SCORED = pa.schema([(name, pa.int64()) for name in ("row", "link", "times", "n_best", "count_sum")])


class Incidence(NamedTuple):
    """A sparse 0/1 matrix: row i has ones in ``columns[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def incidence(columns: np.ndarray, sizes: np.ndarray, width: int) -> Incidence:
    return Incidence(np.append(0, np.cumsum(sizes)), columns, width)


def transposed(matrix: Incidence) -> Incidence:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    return incidence(rows[order], np.bincount(matrix.columns, minlength=matrix.width), len(matrix.starts) - 1)


def row_products(a: Incidence, b: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, column, value) of each entry of ``a`` · ``b``, in order, for a block of rows at a time.

    By Gustavson's method, row i is the sum of the rows of ``b`` that row i of ``a`` names.
    """
    named = np.diff(b.starts)[a.columns]
    before = np.append(0, np.cumsum(named))[a.starts]
    begin = 0
    while begin < len(a.starts) - 1:
        end = max(begin + 1, int(np.searchsorted(before, before[begin] + BLOCK_ENTRIES, "right")) - 1)
        entries = slice(a.starts[begin], a.starts[end])
        many = named[entries]
        at = np.repeat(b.starts[a.columns[entries]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        row = np.repeat(np.arange(begin, end), np.diff(before[begin : end + 1]))
        key = row * b.width + b.columns[at]
        if (key[1:] < key[:-1]).any():
            key.sort()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        yield key[first] // b.width, key[first] % b.width, np.diff(np.append(first, len(key)))
        begin = end


class Vocabulary:
    """A tokenizer's ids for texts, and the bytes that each id stands for.

    ``listed`` holds each id as text, first with a comma after it and then with ``end``.
    """

    def __init__(self, entries: list[bytes], end: bytes) -> None:
        self.entries = entries
        self.sizes = np.array([len(entry) for entry in entries], np.int64)
        self.listed = [b"%d%b" % (i, sign) for i in range(len(entries)) for sign in (b",", end)]

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.entries.__getitem__, ids.tolist())) == text


class ByteTokens(Vocabulary):
    """The byte-level tokenizer of ``path``."""

    def __init__(self, path: str) -> None:
        self.encoder = text_encoder(path, special=False)
        tokenizer, byte = self.encoder.tokenizer, {letter: b for b, letter in byte_letters().items()}
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        special = tokenizer.get_added_tokens_decoder()
        super().__init__([n.encode() if i in special else bytes(byte[c] for c in n) for i, n in enumerate(names)], b"|")

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(self.encoder(" " + text), self.encoder.dtype) for text in texts]


class PieceTokens(Vocabulary):
    """The piece model of ``path``, which puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        spelled = lambda i, n: bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
        super().__init__([spelled(i, name) for i, name in enumerate(names)], b";")

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def vocabularies(byte_path: str, piece_path: str) -> tuple[Vocabulary, Vocabulary]:
    return ByteTokens(byte_path), PieceTokens(piece_path)


def in_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, others: int) -> np.ndarray:
    """Places in the vocabularies' joined ``listed`` that write all ids, group by group, as ``a1,a2|b1;a3|b2,b3;``.

    ``others`` is the length of the first vocabulary's part.
    """
    last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
    listed = np.empty(len(a) + len(b), np.int64)
    listed[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + last(group_a)
    listed[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = others + 2 * b + last(group_b)
    return listed


def align(a: list[np.ndarray], b: list[np.ndarray], known: tuple[Vocabulary, Vocabulary]) -> Iterator[tuple]:
    """(n_a, n_b, n_groups, n_links, n_group_links, groups_sha256, links) of texts given as ids.

    A link is the number a * (size of the second vocabulary) + b.
    """
    ids, counts = [np.concatenate(x).astype(np.int64) for x in (a, b)], [np.array([len(i) for i in x]) for x in (a, b)]
    sizes = [vocabulary.sizes[i] for vocabulary, i in zip(known, ids, strict=True)]
    ends = [np.cumsum(size) for size in sizes]
    width = int(ends[0][-1])
    over_bytes = [incidence(np.arange(width), size, width) for size in sizes]
    shared = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
    group = [np.searchsorted(shared, end) for end in ends]
    over_groups = [incidence(g, np.ones(len(g), np.int64), len(shared)) for g in group]

    first = [np.append(0, np.cumsum(count)) for count in counts]
    text_of = np.repeat(np.arange(len(a)), counts[0])
    linked, n_group_links = [], np.zeros(len(a), np.int64)
    for row, column, _ in row_products(over_bytes[0], transposed(over_bytes[1])):
        linked.append((text_of[row], ids[0][row] * len(known[1].entries) + ids[1][column]))
    for row, _, _ in row_products(over_groups[0], transposed(over_groups[1])):
        n_group_links += np.bincount(text_of[row], minlength=len(a))
    of, links = (np.concatenate(x) for x in zip(*linked, strict=True))
    link_ends = np.append(0, np.cumsum(np.bincount(of, minlength=len(a))))
    links = links.astype(link_type(known))

    names = known[0].listed + known[1].listed
    written = in_groups(*ids, *group, len(known[0].listed))
    group_ends = np.append(0, np.searchsorted(shared, ends[0][first[0][1:] - 1], "right"))
    for i in range(len(a)):
        begin, end = first[0][i] + first[1][i], first[0][i + 1] + first[1][i + 1]
        groups = b"".join(map(names.__getitem__, written[begin:end].tolist()))
        digest = hashlib.sha256(groups[:-1]).hexdigest()
        own = links[link_ends[i] : link_ends[i + 1]]
        yield len(a[i]), len(b[i]), int(group_ends[i + 1] - group_ends[i]), len(own), int(n_group_links[i]), digest, own.tobytes()


def link_type(known: tuple[Vocabulary, Vocabulary]) -> np.dtype:
    return np.dtype("<u4" if len(known[0].entries) * len(known[1].entries) <= 1 << 32 else "<i8")


def align_batches(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Rows of ALIGNED for rows (doc_id, text)."""
    known = vocabularies(*paths)
    nothing = (0, 0, 0, 0, 0, "", b"")
    for batch in batches:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        spelled = [(" " + text).encode() for text in texts]
        parts = np.flatnonzero(np.diff(np.cumsum([len(s) for s in spelled]) // BATCH_BYTES, prepend=-1)).tolist()
        for begin, end in zip(parts, [*parts[1:], len(texts)], strict=True):
            a, b = (vocabulary.ids(texts[begin:end]) for vocabulary in known)
            same = [
                bool(texts[begin + i]) and known[0].spells(a[i], spelled[begin + i]) and known[1].spells(b[i], spelled[begin + i])
                for i in range(end - begin)
            ]
            chosen = [i for i, whole in enumerate(same) if whole]
            found = align([a[i] for i in chosen], [b[i] for i in chosen], known) if chosen else iter(())
            columns = zip(*(next(found) if whole else nothing for whole in same), strict=True)
            arrays = [pa.array(column, field.type) for column, field in zip(columns, list(ALIGNED)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, end - begin), *arrays], schema=ALIGNED)


def count_links(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """(link, n): how often each link occurs in a batch of texts."""
    for batch in batches:
        found, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), kind), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["link", "n"])


def score_links(batches: Iterator[pa.RecordBatch], kind: np.dtype, common: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of SCORED: each text's sums over its common links, and each of its other links with its number."""
    links, counts, best = common
    for batch in batches:
        rows, texts = batch.column("row").to_numpy(), batch.column("links").to_pylist()
        own = np.frombuffer(b"".join(texts), kind).astype(np.int64)
        ends = np.append(0, np.cumsum([len(text) // kind.itemsize for text in texts]))
        at = np.minimum(np.searchsorted(links, own), max(0, len(links) - 1))
        hit = links[at] == own if len(links) else np.zeros(len(own), bool)
        sums = []
        for values in (best, counts):
            total = np.append(0, np.cumsum(np.where(hit, values[at], 0) if len(links) else np.zeros(len(own), np.int64)))
            sums.append(np.diff(total[ends]))
        none = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(rows), none, none, *map(pa.array, sums)], schema=SCORED)
        row, link = np.repeat(rows, np.diff(ends))[~hit], own[~hit]
        order = np.lexsort((link, row))
        row, link = row[order], link[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (link[1:] != link[:-1]))[: len(row)])
        none = pa.nulls(len(new), pa.int64())
        rest = [pa.array(row[new]), pa.array(link[new]), pa.array(np.diff(np.append(new, len(row)))), none, none]
        yield pa.RecordBatch.from_arrays(rest, schema=SCORED)


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, work: WorkTables, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how its tokens of both tokenizers align.

    n_a, n_b, n_groups, n_links (overlaps) and n_group_links (pairs in one group) count
    its tokens, groups and links.  A pair of ids counts once for each overlap in the corpus:
    ``count_sum`` adds these counts over the text's overlaps, ``n_best`` is how many of
    them are the most frequent ones of their second id.  ``groups_sha256`` stands for the
    ids of all groups.  A null or empty text, and one that a tokenizer changes, has no
    tokens: all is 0 and the hash is empty.  Repeated rows count each.
    """
    known = vocabularies(byte_path, piece_path)
    kind, second = link_type(known), len(known[1].entries)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    aligned = rows.mapInArrow(partial(align_batches, paths=(byte_path, piece_path)), from_arrow_schema(ALIGNED))
    aligned = work.save(aligned.withColumn("row", F.monotonically_increasing_id()), compression="zstd")

    counts = aligned.select("links").mapInArrow(partial(count_links, kind=kind), "link long, n long")
    pairs = work.save(counts.groupBy("link").agg(F.sum("n").alias("n")).withColumn("b", F.col("link") % second))
    highest = work.save(pairs.groupBy("b").agg(F.max("n").alias("highest")))
    pairs = work.save(pairs.join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")))
    table = pairs.orderBy(F.col("n").desc(), "link").limit(common_pairs).toArrow().sort_by("link")
    common = [table[name].to_numpy() for name in ("link", "n", "best")]

    scored = aligned.select("row", "links").mapInArrow(partial(score_links, kind=kind, common=common), from_arrow_schema(SCORED))
    scored = work.save(scored)
    rest = scored.filter("link is not null").select("row", "link", "times").join(pairs, "link")
    rest = rest.select("row", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = scored.filter("link is null").select("row", "n_best", "count_sum").unionByName(rest)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(sums, "row").drop("row")


def aligned_documents(spark: SparkSession, data_dir: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer align in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    byte_path = byte_path or default_tokenizer()
    piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokenizers(docs, byte_path, piece_path, WorkTables(spark, "aligned-documents"))
