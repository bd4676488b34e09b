"""Pack tokenised documents into fixed-length sequences that hold every source in its target share.

Each source is a queue of its documents' tokens.  Deficit round-robin serves the
queues: in every round, one round per sequence length, a source earns its share
of the sequence, spends it in whole packets, and carries what is left, its
deficit, into the next round.  The served tokens form one stream, cut into
sequences without gaps.

What a source has been served after a number of rounds follows from the number
alone.  So a task that knows where its documents stand in their queues knows
where each packet lands, deficits cross partitions without being passed on, and
tokens are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serialstore.llm.ordering import running_totals
from serialstore.llm.token_ids import default_tokenizer, text_encoder
from serialstore.session import WorkTables

SEQUENCE = 1024
PACKET = 128
END_OF_TEXT = 0
# Shares are counted in this fraction of a token.
FINE = 1024
# The largest sources have a queue each, all others share the last one.
QUEUES = 256
# Tokens put into one output batch.
BATCH_TOKENS = 4_000_000


def tokenised(docs: DataFrame, tokenizer: str, end: int = END_OF_TEXT) -> DataFrame:
    """(doc_id, source, part, queued, size, ids): each text's ids and then ``end``.

    ``queued`` counts the tokens of the same source before it in its partition.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, queued = text_encoder(tokenizer), Counter()
        tail = np.array([end], encoder.dtype).tobytes()
        for batch in batches:
            ids = [(encoder(text) if text else b"") + tail for text in batch.column("text").to_pylist()]
            sizes = [len(i) // encoder.dtype.itemsize for i in ids]
            before = []
            for source, size in zip(batch.column("source").to_pylist(), sizes, strict=True):
                before.append(queued[source])
                queued[source] += size
            columns = [batch.column(c) for c in ("doc_id", "source", "part")]
            columns += [pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "part", "queued", "size", "ids"])

    kind = dict(docs.dtypes)
    rows = docs.select("doc_id", F.col("source"), F.spark_partition_id().alias("part"), "text")
    schema = f"doc_id {kind['doc_id']}, source {kind['source']}, part int, queued long, size long, ids binary"
    return rows.mapInArrow(encode, schema)


class RoundRobin:
    """Where deficit round-robin puts each token of each queue."""

    def __init__(self, totals: list[int], weights: list[float], sequence: int, packet: int) -> None:
        self.totals = np.array(totals, np.int64)
        share = np.array(weights, float) / (sum(weights) or 1)
        self.earned = np.maximum(1, np.round(share * sequence * FINE)).astype(np.int64)
        # Sources start with staggered deficits, else equal shares would all be spent in the same round.
        self.carried = np.arange(len(totals)) * packet // max(1, len(totals)) * FINE
        self.packet = packet

    def served(self, source: int, rounds: np.ndarray) -> np.ndarray:
        """Tokens of a source that the first ``rounds`` rounds have served."""
        packets = (rounds * self.earned[source] + self.carried[source]) // (self.packet * FINE)
        return np.minimum(self.totals[source], packets * self.packet)

    def place(self, source: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Place in the stream of each queue's ``token``-th token."""
        due = (token // self.packet + 1) * self.packet * FINE - self.carried[source]
        rounds = -(-due // self.earned[source])
        at = token.copy()
        for other in range(len(self.totals)):
            before = self.served(other, rounds - 1)
            at += np.where(other < source, self.served(other, rounds), np.where(other == source, 0, before))
        return at


def cut(plan: RoundRobin, source: np.ndarray, first: np.ndarray, size: np.ndarray, sequence: int) -> tuple:
    """Pieces of documents that stand at ``first`` in their queues: (document, start, length, place)."""
    packets = (first + size - 1) // plan.packet - first // plan.packet + 1
    doc = np.repeat(np.arange(len(size)), packets)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(packets) - packets, packets)
    start = np.maximum(0, (first[doc] // plan.packet + nth) * plan.packet - first[doc])
    place = plan.place(source[doc], first[doc] + start)
    length = np.append(start[1:], 0)
    length = np.where(np.append(doc[1:] != doc[:-1], True), size[doc], length) - start
    # A packet may run over the end of its sequence, once or, if it is long, more often.
    over = (place + length - 1) // sequence - place // sequence + 1
    piece = np.repeat(np.arange(len(doc)), over)
    nth = np.arange(len(piece)) - np.repeat(np.cumsum(over) - over, over)
    shift = np.maximum(0, (place[piece] // sequence + nth) * sequence - place[piece])
    doc, start, place = doc[piece], start[piece] + shift, place[piece] + shift
    # Neighbours in a document that stay neighbours in one sequence are one piece.
    apart = (np.diff(doc) != 0) | (np.diff(place) != np.diff(start)) | (np.diff(place // sequence) != 0)
    new = np.append(True, apart)[: len(doc)]
    doc, start, place = doc[new], start[new], place[new]
    end = np.where(np.append(doc[1:] != doc[:-1], True)[: len(doc)], size[doc], np.append(start[1:], 0)[: len(doc)])
    return doc, start, end - start, place


def pack(
    docs: DataFrame,
    tokenizer: str,
    work: WorkTables,
    weights: Mapping[str | None, float] | None = None,
    sequence: int = SEQUENCE,
    packet: int = PACKET,
) -> DataFrame:
    """Pack ``docs`` (doc_id, source, text); every token lands in exactly one piece.

    ``weights`` are the sources' target shares of each sequence (a source without
    one gets the least), by default their shares of all tokens, which drains all
    queues together.  A queue that runs dry leaves its place to the others.  Any
    stretch of the stream is within a packet per source of the targets.  Only the
    last sequence can be short.

    Returns (doc_id, source, start, length, doc_tokens, sequence_id, offset, ids),
    ids being little-endian 32-bit.  A null or empty text is its end token, a null
    source is a source, repeated rows are packed each, an empty table gives no rows.
    Of more than QUEUES sources the smallest share one queue and their weights.
    """
    spark = docs.sparkSession
    tokens = work.save(tokenised(docs, tokenizer))
    sums = work.save(tokens.groupBy("source", "part").agg(F.sum("size").alias("_held")))
    totals = work.save(sums.groupBy("source").agg(F.sum("_held").alias("total")))
    largest = totals.orderBy(F.col("total").desc(), "source").limit(QUEUES - 1).collect()
    largest.sort(key=lambda row: (row["source"] is not None, row["source"]))
    number = {row["source"]: i for i, row in enumerate(largest)}
    shared = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).head()[0] - sum(row["total"] for row in largest)
    queued_tokens = [row["total"] for row in largest] + [shared] * (shared > 0)
    shares: list[float] = queued_tokens
    if weights:
        shares = [weights.get(source, 0.0) for source in number]
        shares += [sum(weight for source, weight in weights.items() if source not in number)] * (shared > 0)
    plan = RoundRobin(queued_tokens, shares, sequence, packet)

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    own = spark.createDataFrame([(source,) for source in number], f"_own {dict(tokens.dtypes)['source']}")
    here = sums["source"].eqNullSafe(own["_own"])
    queues = sums.join(F.broadcast(own), here, "left_semi").withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
    if shared:
        # In the shared queue the sources take turns by partition.
        rest = sums.join(F.broadcast(own), here, "left_anti")
        rest = running_totals(rest, [F.col("part"), F.col("source")], "_held", work, "_through")
        queues = queues.union(rest.select("source", "part", "_held", F.col("_through") - F.col("_held")))
    queues = work.save(queues)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            parts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_TOKENS, prepend=-1))
            for begin, end in zip(parts, [*parts[1:], len(sizes)], strict=True):
                yield from _pieces(batch.slice(begin, end - begin))

    def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size = batch.column("size").to_numpy()
        source = np.array([number.get(s, len(number)) for s in batch.column("source").to_pylist()], np.int64)
        doc, start, length, at = cut(plan, source, batch.column("first").to_numpy(), size, sequence)
        raw = b"".join(batch.column("ids").to_pylist())
        ids = np.frombuffer(raw, f"<u{len(raw) // int(size.sum())}").astype("<u4")
        # The pieces tile the documents in order, so their ids are slices of one buffer.
        ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        taken = pa.array(doc)
        columns = [batch.column("doc_id").take(taken), batch.column("source").take(taken)]
        columns += [pa.array(c) for c in (start, length, size[doc], at // sequence, at % sequence)] + [pieces]
        names = ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        yield pa.RecordBatch.from_arrays(columns, names)

    # One row per source and partition, read from files: Spark broadcasts it only while it is small.
    here = (tokens["part"] == queues["part"]) & tokens["source"].eqNullSafe(queues["source"])
    queued = tokens.join(queues, here).select(
        "doc_id", tokens["source"], "size", "ids", (F.col("queued") + F.col("_before")).alias("first")
    )
    kind = dict(tokens.dtypes)
    return queued.mapInArrow(
        place,
        f"doc_id {kind['doc_id']}, source {kind['source']}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary",
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in the sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack(docs, tokenizer or default_tokenizer(), WorkTables(spark, "packed-documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
