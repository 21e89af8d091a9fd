"""Exact search for the largest inner products by reading sorted lists, without random access.

A shard keeps one list for each dimension, sorted by the vectors' values, and reads all
lists in step from both ends. What has been read of a vector adds up to a partial score;
each value not yet read lies between those last read at the two ends. Every vector thus
has a lower and an upper bound for each query. Vectors whose upper bound is below the
lower bounds of as many others as are asked for cannot qualify. Once few others are
left, a query stops reading, and only the scores of these few are worked out.

Queries share what is read, so that bounds are products of matrices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 20_000  # vectors in one task
ASKING = 5_000  # queries that a task answers
TOGETHER = 100  # queries whose bounds are held at once
STOPS = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)  # shares of the lists after which bounds are compared
FEW = 0.01  # share of the vectors that may still qualify when a query stops reading


def _read(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What has been read at each stop: values, places not read, and their least and largest possible values."""
    order = np.argsort(vectors, 0, kind="stable")
    known, unknown = np.zeros(vectors.shape), np.ones(vectors.shape)
    dims, depth = np.arange(vectors.shape[1]), 0
    for stop in STOPS:
        upto = -int(-stop * len(vectors) // 2)
        for rows in (order[depth:upto], order[len(vectors) - upto:len(vectors) - depth]):
            known[rows, dims] = vectors[rows, dims]
            unknown[rows, dims] = 0
        depth = upto
        yield known, unknown, vectors[order[depth - 1], dims], vectors[order[len(vectors) - depth], dims]


def search_lists(ids: np.ndarray, vectors: np.ndarray, asking: np.ndarray, queries: np.ndarray,
                 count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place, and the best ``count`` other vectors with their scores. All values are whole numbers."""
    left = np.arange(len(asking))
    largest = np.abs(vectors).max(0).astype(float)
    for known, unknown, low, high in _read(vectors):
        on = [left[:0]]
        for a in range(0, len(left), TOGETHER):
            some = left[a:a + TOGETHER]
            q = queries[some].astype(float)
            part, ends = q @ known.T, (q * low, q * high)
            own = asking[some][:, None] == ids
            lower = part + np.minimum(*ends) @ unknown.T
            lower[own] = -np.inf
            least = np.partition(lower, -count, 1)[:, -count] if count < len(ids) else np.full(len(some), -np.inf)
            least -= 1e-12 * (np.abs(q) @ largest)  # sums beyond 2 ** 53 are rounded
            part += np.maximum(*ends) @ unknown.T
            able = (part >= least[:, None]) & ~own
            done = (able.sum(1) <= max(FEW * len(ids), count)) | (not unknown.any())
            for k in np.flatnonzero(done).tolist():
                rows = np.flatnonzero(able[k])
                score = vectors[rows] @ queries[some[k]]
                best = rows[order := np.lexsort((ids[rows], -score))[:count]]
                yield int(some[k]), best, score[order]
            on.append(some[~done])
        left = np.concatenate(on)
        if not len(left):
            return


def _answer(count: int):
    def run(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = [(np.zeros(0, np.int64),) * 3]
        if asks.any() and not asks.all():
            known, asking = ids[~asks], ids[asks]
            for k, rows, score in search_lists(known, vectors[~asks], asking, vectors[asks], count):
                found.append((np.full(len(rows), asking[k]), known[rows], score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, count: int = 5, shard: int = SHARD, asking: int = ASKING) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, exactly.

    Both inputs hold ``vec_id`` and ``vector``, an array of whole numbers; other columns
    are ignored and repeated rows count once. A vector is no answer to the query with its
    own id. Vectors that are null, hold a null or have another length than most take no
    part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    are ranked by ``vec_id``. Scores have to fit in 64 bits.
    """
    def usable(rows: DataFrame, asks: bool) -> DataFrame:
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), F.lit(asks).alias("asks"))
                .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)").distinct())

    known, asked = usable(vectors, False), usable(queries, True)
    shape = known.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).where("dims > 0").orderBy(F.desc("n"), "dims").first()
    dims, n = shape or (1, 0)
    shards, turns = -(-n // shard) or 1, -(-asked.count() // asking) or 1
    # A vector lies in one shard and meets every turn of queries; a query visits every shard in its turn.
    own = lambda parts: F.array(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    every = lambda parts: F.sequence(F.lit(0), F.lit(parts - 1))
    met = (known.unionByName(asked).where(F.size("vector") == dims)
           .withColumn("shard", F.explode(F.when(F.col("asks"), every(shards)).otherwise(own(shards))))
           .withColumn("turn", F.explode(F.when(F.col("asks"), own(turns)).otherwise(every(turns)))))
    found = met.groupBy("shard", "turn").applyInArrow(_answer(count), "query_id long, vec_id long, score long").distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """Embeddings in whole numbers of ``1 / steps``, rounded down; those with a null or non-finite component are left out."""
    return (embeddings.where("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("vector")))


def exact_embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """Five best embeddings for every fiftieth one, by their inner product in whole steps."""
    vectors = scaled(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
