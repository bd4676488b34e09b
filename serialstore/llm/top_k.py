"""Exact nearest vectors by inner product: tiled matrix products and merged top lists.

Queries are dealt into blocks and all vectors into shards.  Each pair of a block and
a shard is one tile: one matrix product and a selection of the best few per query.
The tiles' short lists are then merged in a tree, a fixed number of shards at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 1024
SHARD = 8192
FAN_IN = 32
SCALE = 256


def best_in_tile(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores; of equal scores the first columns win."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as whole numbers."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in vectors.chunks]).to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64) * SCALE).reshape(len(vectors), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: doubles hold whole numbers up to 2^53, long integers up to 2^63."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return a @ b.T if largest < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def usable(vector: Column) -> Column:
    """Neither null nor holding a null, an infinity or a NaN."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query.

    ``vectors`` holds vec_id and embedding; components count as floor(256 * x).  Equal
    scores go to the smaller vec_id.  A query's own id is never its neighbour, and only
    vectors of equal length are compared.  Unusable vectors take no part; a query without
    any other vector gives no rows.
    """
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", "embedding", F.size("embedding").alias("length"), is_query.alias("asks"))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).head()
    blocks, shards = max(1, math.ceil(asked / BLOCK)), max(1, math.ceil(total / SHARD))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    vector = [F.col(c).alias(c) for c in ("vec_id", "embedding", "length")]
    queries = rows.filter("asks").select(*vector, dealt(blocks).alias("block"), numbers(shards).alias("shard"))
    others = rows.select(*vector, dealt(shards).alias("shard"), numbers(blocks).alias("block"))

    def tile(asked: pa.Table, there: pa.Table) -> pa.Table:
        schema = pa.schema([(n, pa.int64()) for n in ("query_id", "shard", "vec_id", "score")])
        if not len(asked) or not len(there):
            return schema.empty_table()
        there = there.sort_by("vec_id")
        query, vec = asked["vec_id"].to_numpy(), there["vec_id"].to_numpy()
        # One place more than asked for, since the query's own row may take one.
        own = int(np.unique(vec, return_counts=True)[1].max())
        scores = _products(_matrix(asked["embedding"]), _matrix(there["embedding"]))
        row, column = best_in_tile(scores, k + own)
        other = query[row] != vec[column]
        row, column = row[other], column[other]
        shard = np.full(len(row), there["shard"][0].as_py())
        return pa.table([query[row], shard, vec[column], scores[row, column].astype(np.int64)], schema=schema)

    keys = ["block", "shard", "length"]
    lists = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(
        tile, "query_id long, shard long, vec_id long, score long"
    )
    best = [F.col("score").desc(), "vec_id"]
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        merged = F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*best))
        lists = lists.withColumn("rank", merged).filter(F.col("rank") <= k).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*best))
    return lists.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_neighbours(vectors, F.col("vec_id") % 50 == 0)
