"""Ranked lexical search: the best documents for each query by the weights of the terms they share.

Each document is a vector of impacts over the queries' terms.  The vectors are ordered
by length, longest first, and cut into buckets.  A query keeps the score of its k-th best
document so far.  By the Cauchy-Schwarz inequality no score exceeds the product of both
lengths, so the short vectors of a bucket, and all buckets after it, can be skipped.  Of
the rest, the query's heaviest coordinates are added up exactly and only the remaining
ones are bounded, which discards most documents.  Survivors are scored again in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstore.session import WorkTables

TOP = 20
# Queries searched in one pass over the documents.
QUERY_BLOCK = 2_000
# The longest vectors, which give each query its first threshold.
FIRST_BUCKET = 1_024
# Heaviest coordinates of a query that are added up before the rest is bounded.
FOCUS = 12
# Bounds are computed in doubles: a little more than their rounding errors.
SLACK = 1 + 1e-9

# Letters and digits of ASCII, A-Z as a-z, and all bytes of other characters are parts of terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The text's terms in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts) of each document with a term: all its terms counted, those of the vocabulary listed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(text) for text in batch.column("text").to_pylist()]
            listed = [Counter(map(vocabulary.get, words)) for words in found]
            for counts in listed:
                counts.pop(None, None)
            columns = [
                batch.column("doc_id"),
                pa.array(map(len, found), pa.int64()),
                pa.array([list(counts) for counts in listed], pa.list_(pa.int32())),
                pa.array([list(counts.values()) for counts in listed], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>").filter("n > 0")


@dataclass
class Corpus:
    """Totals that decide a document's impacts, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of terms that occur ``counts`` times in documents of ``n`` terms."""
        length = 75 + 25 * n * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Query:
    """A query's term numbers, heaviest coordinate first, with whole weights and scaled coordinates."""

    terms: np.ndarray
    weights: np.ndarray
    scaled: np.ndarray

    @classmethod
    def of(cls, counts: Counter, corpus: Corpus) -> Query:
        numbers = np.fromiter(counts, np.int64, len(counts))
        repeats = np.fromiter(counts.values(), np.int64, len(counts))
        # Both vectors hold the root of a term's weight, which keeps the product of their lengths low.
        scaled = repeats * np.sqrt(corpus.weights[numbers])
        order = np.argsort(-scaled, kind="stable")
        return cls(numbers[order], (repeats * corpus.weights[numbers])[order], scaled[order])


class Bucket:
    """Documents in descending vector length, with the list of documents that hold each term."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus) -> None:
        lists, n = batch.column("terms"), batch.column("n").to_numpy()
        self.ids = batch.column("doc_id").to_numpy()
        doc = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        term, counts = lists.flatten().to_numpy().astype(np.int64), batch.column("counts").flatten().to_numpy()
        impact = corpus.impacts(n[doc], counts)
        squares = impact.astype(float) ** 2 * corpus.weights[term]
        self.squares = np.bincount(doc, squares, len(n))
        order = np.argsort(term, kind="stable")
        self.docs, self.impacts, self.part = doc[order], impact[order], squares[order]
        self.starts = np.searchsorted(term[order], np.arange(len(corpus.weights) + 1))

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(score, place) of every document whose score can be among the best: above 0 and not under ``least``."""
        length = math.sqrt((query.scaled**2).sum()) * SLACK
        longest = np.sqrt(self.squares)
        # Cauchy-Schwarz: lengths descend, so the documents in reach come first.
        reach = int(np.searchsorted(-longest, -least / length, "right")) if length else 0
        if not reach:
            return np.array([], np.int64), np.array([], np.int64)
        exact, left = np.zeros(reach, np.int64), self.squares[:reach].copy()
        lists = [slice(self.starts[t], self.starts[t + 1]) for t in query.terms]
        for at, weight in zip(lists[:FOCUS], query.weights[:FOCUS], strict=False):
            docs = self.docs[at]
            docs = docs[: np.searchsorted(docs, reach)]
            exact[docs] += weight * self.impacts[at][: len(docs)]
            left[docs] -= self.part[at][: len(docs)]
        rest = math.sqrt((query.scaled[FOCUS:] ** 2).sum()) * SLACK
        # Subtracting rounds as well, by no more than a small part of the whole.
        bound = exact * SLACK + rest * np.sqrt(np.maximum(left, 0) + self.squares[:reach] * 1e-9)
        alive = np.flatnonzero(bound >= max(1, least))
        place = np.full(reach, -1)
        place[alive] = np.arange(len(alive))
        score = exact[alive]
        for at, weight in zip(lists[FOCUS:], query.weights[FOCUS:], strict=False):
            docs = self.docs[at]
            to = place[docs[: np.searchsorted(docs, reach)]]
            score[to[to >= 0]] += weight * self.impacts[at][: len(to)][to >= 0]
        good = score >= max(1, least)
        return score[good], alive[good]


def best(score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc, -score))[:k]
    return score[order], doc[order]


def search_buckets(batches: Iterator[pa.RecordBatch], queries: list[Query], corpus: Corpus, k: int, least: list[int]) -> Iterator[pa.RecordBatch]:
    """(query, doc_id, score): the best ``k`` documents of each query among ``batches``, the longest vectors first."""
    nothing = np.array([], np.int64)
    found, least = [(nothing, nothing) for _ in queries], list(least)
    for batch in batches:
        bucket = Bucket(batch, corpus)
        for i, query in enumerate(queries):
            score, place = bucket.search(query, least[i])
            if len(score):
                found[i] = best(np.append(found[i][0], score), np.append(found[i][1], bucket.ids[place]), k)
                if len(found[i][0]) == k:
                    least[i] = max(least[i], int(found[i][0][-1]))
    number = np.repeat(np.arange(len(queries)), [len(score) for score, _ in found])
    columns = [number, np.concatenate([d for _, d in found] or [nothing]), np.concatenate([s for s, _ in found] or [nothing])]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])


def search_block(docs: DataFrame, items: list[tuple], work: WorkTables, k: int) -> DataFrame:
    """(query, doc_id, score) for the queries (number, id, text) of one block; no more than ``k`` rows a query and task."""
    asked = [Counter(terms(text)) for *_, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    counted = work.save(term_counts(docs, vocabulary))
    totals = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).head()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(totals[0], holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    corpus = Corpus(totals[0], totals[1], weights)
    queries = [Query.of(Counter({vocabulary[t]: n for t, n in counts.items()}), corpus) for counts in asked]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("length", pa.array(np.sqrt(Bucket(batch, corpus).squares)))

    listed = counted.filter("size(terms) > 0 and doc_id is not null")
    measured = work.save(listed.mapInArrow(measure, "doc_id long, n long, terms array<int>, counts array<long>, length double"))
    order = [F.col("length").desc(), F.col("doc_id")]
    # Only vectors near the first bucket's shortest are sorted for it, so few rows leave each task.
    share = 1 - FIRST_BUCKET / max(totals[0], FIRST_BUCKET)
    shortest = measured.agg(F.percentile_approx("length", share, 100_000)).head()[0] or 0.0
    first = measured.filter(F.col("length") >= shortest).orderBy(*order).limit(FIRST_BUCKET).toArrow()
    head = search_buckets(iter(first.to_batches()), queries, corpus, k, [0] * len(queries))
    start = next(head).to_pandas().groupby("query")["score"].agg(["size", "min"])
    least = [int(start["min"].get(i, 0)) if start["size"].get(i, 0) == k else 0 for i in range(len(queries))]
    search = partial(search_buckets, queries=queries, corpus=corpus, k=k, least=least)
    ordered = measured.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, work: WorkTables, k: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each row of ``queries`` (item_id, text).

    Equal scores go to the smaller doc_id.  Documents that share no term with a query are
    not ranked for it, so queries without terms have no rows.  Null texts have no terms.
    Documents without an id count towards the terms' weights, but are not ranked.
    Repeated rows of either table are documents or queries of their own.
    """
    items = [(i, *row) for i, row in enumerate(queries.select("item_id", "text").collect())]
    spark, schema = docs.sparkSession, f"query long, item_id {dict(queries.dtypes)['item_id']}"
    blocks = [items[at : at + QUERY_BLOCK] for at in range(0, len(items), QUERY_BLOCK)]
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for number, block in enumerate(blocks):
        one = search_block(docs, block, work, k)
        found = found.union(one.withColumn("query", F.col("query") + number * QUERY_BLOCK))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, item, _ in items], schema)
    return top.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items, WorkTables(spark, "benchmark-matches"))
