"""Token id files: each document compressed on its own, with a dictionary that all documents share.

A token dataset is a folder of Parquet tables, so that any Spark reader can open it:

* ``dictionary``: the compression dictionary and its SHA-256;
* ``blocks``: runs of documents in ascending id order.  A row holds the documents' ids,
  token counts and frame ends, their compressed frames one after the other, and the hash
  of the dictionary that they need;
* ``parts``: how many tokens come before each part, a range of blocks that one task wrote.

The ends are an offset index: a reader of one short document reads its block's row and
decompresses its frame alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from serialstore.llm.token_ids import default_tokenizer, text_encoder
from serialstore.session import WorkTables, workspace

END_OF_DOCUMENT = 2
# The dictionary learns from so many documents at most, and from so many tokens of each.
# It only decides how small the files get.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_TOKENS = 2_048
DICTIONARY_BYTES = 112_640
LEVEL = 3
# A block ends after so many compressed bytes or documents.
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 4_096

BLOCKS = pa.schema(
    [(name, pa.int64()) for name in ("part", "block", "start", "tokens", "first_id", "last_id", "width")]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "sizes", "ends")]
    + [("dictionary", pa.string()), ("frames", pa.binary())]
)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary of common id sequences, learnt from a bounded sample; empty if there is too little text."""
    # Characters are no fewer than tokens, but for a few rare scripts.
    # The hash first thins the table out, so few rows leave each task.
    share = max(1, docs.count() // (2 * SAMPLE_DOCUMENTS))
    some = docs.filter("text != ''").filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    starts = some.select("doc_id", F.left("text", F.lit(SAMPLE_TOKENS)).alias("text"))
    sample = starts.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(SAMPLE_DOCUMENTS)
    encoder, texts = text_encoder(tokenizer), [row["text"] for row in sample.collect()]
    rows = [encoder(text) for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, rows).as_bytes()
    except zstandard.ZstdError:
        return b""


def compressed(docs: DataFrame, tokenizer: str, dictionary: bytes, end: int) -> DataFrame:
    """(doc_id, size, frame): each text's ids and ``end``, compressed as little-endian numbers."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        packer = zstandard.ZstdCompressor(LEVEL, zstandard.ZstdCompressionDict(dictionary))
        tail = np.array([end], encoder.dtype).tobytes()
        for batch in batches:
            ids = [(encoder(text) if text else b"") + tail for text in batch.column("text").to_pylist()]
            sizes = pa.array([len(i) // encoder.dtype.itemsize for i in ids], pa.int64())
            frames = pa.array([packer.compress(i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, frames], ["doc_id", "size", "frame"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compress, "doc_id long, size long, frame binary")


def gathered(frames: DataFrame, width: int, dictionary: str) -> DataFrame:
    """One row per block of the documents (doc_id, size, frame), in ascending id order."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        kept = number = start = 0

        def block() -> pa.RecordBatch:
            ids, sizes, packed = zip(*held, strict=True)
            known = [i for i in ids if i is not None]
            row = {
                "part": part, "block": number, "start": start, "tokens": sum(sizes), "width": width,
                "first_id": min(known, default=None), "last_id": max(known, default=None), "doc_ids": ids,
                "sizes": sizes, "ends": np.cumsum([len(frame) for frame in packed]), "dictionary": dictionary,
                "frames": b"".join(packed),
            }
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for part, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and (kept + len(row[2]) > BLOCK_BYTES or len(held) == BLOCK_DOCUMENTS):
                    yield block()
                    start += sum(size for _, size, _ in held)
                    held, kept, number = [], 0, number + 1
                held.append(row)
                kept += len(row[2])
        if held:
            yield block()

    # Copies of an id may be many, so a row's place among the frames comes second.
    keys = ["doc_id", "_row"]
    ordered = frames.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "size", "frame")
    return rows.mapInArrow(gather, from_arrow_schema(BLOCKS))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, work: WorkTables, end: int = END_OF_DOCUMENT) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each document followed by ``end``, to the new folder ``path``.

    A null or empty text is its end token.  Documents without an id come first, repeated
    rows are written each, and an empty table gives a dataset without documents.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "hash string, bytes binary").coalesce(1).write.parquet(f"{path}/dictionary")
    # Written first, since finding the ranges of ids reads the frames once more.
    frames = work.save(compressed(docs, tokenizer, dictionary, end))
    gathered(frames, text_encoder(tokenizer).dtype.itemsize, name).write.parquet(f"{path}/blocks")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("tokens").alias("tokens"))
    # One row per task that wrote blocks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    parts.coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents in ``path``, or of those in ``doc_ids``.

    ``start`` counts the tokens of all documents before; ``ids`` are little-endian 32-bit.
    For chosen documents only their blocks are read and only their frames decompressed.
    """
    known = {row["hash"]: bytes(row["bytes"]) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    wanted = None if doc_ids is None else frozenset(doc_ids)
    stored = spark.read.parquet(f"{path}/blocks")
    if wanted is not None:
        if not wanted:
            return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
        inside = F.exists(F.lit(sorted(wanted)), lambda i: (i >= F.col("first_id")) & (i <= F.col("last_id")))
        stored = stored.filter((F.col("first_id") <= max(wanted)) & (F.col("last_id") >= min(wanted)) & inside)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers: dict[str, zstandard.ZstdDecompressor] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            name = row["dictionary"]
            if name not in readers:
                if name not in known or hashlib.sha256(known[name]).hexdigest() != name:
                    raise ValueError(f"the dictionary {name} of these blocks is missing or damaged")
                readers[name] = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(known[name]))
            sizes = np.array(row["sizes"], np.int64)
            starts = row["before"] + row["start"] + np.cumsum(sizes) - sizes
            frames, ends = memoryview(row["frames"]), row["ends"]
            chosen = [i for i, doc_id in enumerate(row["doc_ids"]) if wanted is None or doc_id in wanted]
            ids = [readers[name].decompress(frames[ends[i - 1] if i else 0 : ends[i]]) for i in chosen]
            ids = [np.frombuffer(i, f"<u{row['width']}").astype("<u4").tobytes() for i in ids]
            columns = [pa.array([row["doc_ids"][i] for i in chosen], pa.int64()), pa.array(starts[chosen]), pa.array(sizes[chosen])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    placed = stored.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files, and return what the files hold: each one's place, size and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = workspace(spark, "token-files")
    work = WorkTables(spark, "token-frames")
    write_token_files(docs, path, tokenizer or default_tokenizer(), work)
    work.drop()
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
