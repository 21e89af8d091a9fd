"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector with a few Gaussian projections, each cut into cells of
equal width. A query does not only visit its own cell: for every projection the
chance that a neighbour falls into each cell follows from the query's projection
and the likeness expected of a neighbour, and cells are visited in the order of the
product of these chances until enough of it is covered. Candidates of all tables
are merged and ranked by their exact inner product.

Cells grow in number with the table, as long as a query can weigh all of them. Vectors and queries meet in districts of
neighbouring cells, to which a query goes once however many of their cells it visits.
Crowded districts are split into blocks of vectors and of queries, so that no task
holds more than a bounded number of either.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 2
WIDTH = 1.5
CELLS = 7  # of each projection, the outer ones open
HASHES = 5  # at most; more cells than these would not spare a query any more vectors
BLOCK = 10_000  # vectors, and queries, of a district that one task holds at once


def _projections(table: int, dims: int, hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng((seed, table))
    return draw.normal(size=(dims, hashes)), draw.uniform(0, WIDTH, hashes)


def _cells(points: np.ndarray, turn: np.ndarray, shift: np.ndarray) -> np.ndarray:
    place = np.clip(np.floor((points @ turn + shift) / WIDTH).astype(np.int64) + CELLS // 2, 0, CELLS - 1)
    return place @ CELLS ** np.arange(turn.shape[1])


def hash_count(vectors: int) -> int:
    """Projections of each table; they grow with the number of vectors up to ``HASHES``."""
    return min(HASHES, max(2, round(math.log(max(vectors / 500, 1), 3))))


def probes(points: np.ndarray, turn: np.ndarray, shift: np.ndarray, likeness: float, cover: float) -> list[np.ndarray]:
    """Cells that each unit query visits, likeliest first, until they hold a neighbour with chance ``cover``."""
    edge = (np.arange(1, CELLS) - CELLS // 2) * WIDTH
    spread = math.sqrt(2 * (1 - likeness ** 2))
    normal = np.vectorize(math.erf, otypes=[float])
    chance, cell = np.ones((len(points), 1)), np.zeros((len(points), 1), np.int64)
    for i in range(turn.shape[1]):
        below = 0.5 + 0.5 * normal((edge - shift[i] - likeness * (points @ turn[:, i])[:, None]) / spread)
        own = np.diff(below, axis=1, prepend=0, append=1)
        shape = len(points), chance.shape[1] * CELLS
        chance = (chance[:, :, None] * own[:, None, :]).reshape(shape)
        cell = (cell[:, :, None] + np.arange(CELLS) * CELLS ** i).reshape(shape)
    best = np.argsort(-chance, 1)
    chance, cell = np.take_along_axis(chance, best, 1), np.take_along_axis(cell, best, 1)
    count = (np.cumsum(chance, 1) < cover).sum(1) + 1
    return [c[:n] for c, n in zip(cell, count.tolist())]


def _place(dims: int, hashes: int, districts: int, longest: float, seed: int, likeness: float, cover: float):
    """Each vector with its cell, or the cells that it visits, once for each table and district.

    Vectors lie on a sphere where the nearest point has the largest product. The
    first projections, with ``districts`` cells between them, name the district.
    """

    def run(batches):
        tables = [_projections(t, dims + 1, hashes, seed) for t in range(TABLES)]
        for batch in batches:
            asks = batch.column(2).to_numpy(zero_copy_only=False)
            vectors = np.array(batch.column(1).flatten().to_numpy(), float).reshape(-1, dims)
            size = np.sqrt((vectors ** 2).sum(1))
            scale = np.where(asks, size, longest)
            rest = np.where(asks, 0, np.sqrt(np.maximum(1 - (size / longest) ** 2, 0)))
            points = np.concatenate([vectors / scale[:, None], rest[:, None]], 1)
            for t, (turn, shift) in enumerate(tables):
                visited = [c[None] for c in _cells(points, turn, shift)]
                some = np.flatnonzero(asks)
                for a in range(0, len(some), 100):  # every cell is weighed for each query
                    few = some[a:a + 100]
                    for i, own in zip(few.tolist(), probes(points[few], turn, shift, likeness, cover)):
                        visited[i] = own
                cell = np.concatenate(visited) if visited else np.zeros(0, np.int64)
                row = np.repeat(np.arange(len(asks)), [len(v) for v in visited])
                order = np.lexsort((cell, cell % districts, row))
                cell, row = cell[order], row[order]
                start = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(cell % districts, prepend=-1))
                end = np.append(start[1:], len(cell))
                for a in range(0, len(start), 10_000):
                    first, last = start[a:a + 10_000], end[a:a + 10_000]
                    own = pa.ListArray.from_arrays(pa.array(np.append(first, last[-1]) - first[0], pa.int32()),
                                                   pa.array(cell[first[0]:last[-1]]))
                    part = pa.array(row[first])
                    yield pa.record_batch([pa.array(np.full(len(part), t), pa.int32()),
                                           pa.array(cell[first] % districts), own,
                                           *(batch.column(i).take(part) for i in range(3))],
                                          names=["table", "district", "cells", "vec_id", "vector", "asks"])

    return run


def _best(ids: np.ndarray, vectors: np.ndarray, asking: np.ndarray, here: np.ndarray, count: int):
    """Rows ``asking`` with the best ``count`` of the rows ``here`` for each, and their inner products."""
    near = vectors[asking] @ vectors[here].T
    near[ids[asking][:, None] == ids[here]] = -np.inf
    few = min(count, len(here))
    least = np.partition(near, -few, 1)[:, -few]
    # Products of matrices are rounded in another order than single ones, so all that may tie are worked out.
    slack = 1e-12 * np.sqrt((vectors[asking] ** 2).sum(1) * (vectors[here] ** 2).sum(1).max())
    query, vec = np.nonzero((near >= (least - slack)[:, None]) & (near > -np.inf))
    exact = np.concatenate([np.zeros(0), *((vectors[asking[query[a:a + 50_000]]] * vectors[here[vec[a:a + 50_000]]]).sum(1)
                                           for a in range(0, len(query), 50_000))])
    order = np.lexsort((ids[here[vec]], -exact, query))
    query, vec, exact = query[order], vec[order], exact[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < count
    return asking[query[keep]], here[vec[keep]], exact[keep]


def _rank(count: int):
    """The best ``count`` vectors of a block for each query, from the cells that it visits."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        vectors = np.array(table["vector"].combine_chunks().flatten().to_numpy(), float).reshape(len(ids), -1)
        cells = table["cells"].combine_chunks()
        row = np.repeat(np.arange(len(ids)), np.diff(cells.offsets.to_numpy()))
        cell = cells.flatten().to_numpy()
        order = np.argsort(cell, kind="stable")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for rows in np.split(row[order], np.flatnonzero(np.diff(cell[order])) + 1):
            here, asking = rows[~asks[rows]], rows[asks[rows]]
            for a in range(0, len(asking) if len(here) else 0, 500):
                found.append(_best(ids, vectors, asking[a:a + 500], here, count))
        query, vec, score = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((ids[vec], -score, query))
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < count
        return pa.table({"query_id": ids[query[keep]], "vec_id": ids[vec[keep]], "score": score[keep]})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, likeness: float = 0.4,
                       cover: float = 0.78, seed: int = 11) -> DataFrame:
    """The ``count`` vectors with the largest inner product found for each query.

    Both inputs hold ``vec_id`` and ``embedding``; other columns are ignored. A
    vector is no neighbour of the query with its own id. ``likeness`` is the cosine
    expected between a query and its neighbours; a smaller one visits more cells.
    Vectors that are null, zero, hold a null or non-finite component or have another
    length than most take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores are ranked by ``vec_id``.
    """
    def usable(rows: DataFrame, asks: bool) -> DataFrame:
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("vector"), F.lit(asks).alias("asks"))
                .where("""vec_id IS NOT NULL AND exists(vector, x -> x <> 0)
                    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))""").distinct())

    known, asking = usable(vectors, False), usable(queries, True)
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    shape = (known.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max(square).alias("square"))
             .orderBy(F.desc("n"), "dims").first())
    dims, n, longest = (shape.dims, shape.n, math.sqrt(shape.square)) if shape else (1, 1, 1.0)
    # Of equal vectors only the smallest ids can be ranked.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    known = known.withColumn("copy", copies).where(F.col("copy") <= count + 1).drop("copy")
    hashes = hash_count(n)
    districts = CELLS ** max(1, min(hashes, round(math.log(max(n / BLOCK, 1), 3))))
    placed = (known.unionByName(asking).where(F.size("vector") == dims)
              .mapInArrow(_place(dims, hashes, districts, longest, seed, likeness, cover),
                          "table int, district long, cells array<long>, vec_id long, vector array<double>, asks boolean"))
    blocks = placed.groupBy("table", "district").agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK).cast("int").alias("held"),
        F.ceil(F.count_if("asks") / BLOCK).cast("int").alias("asked")).where("held > 0 AND asked > 0")
    # A row lies in one block of its own kind and meets every block of the other kind.
    own = lambda parts: F.array(F.pmod(F.xxhash64("vec_id"), F.col(parts)).cast("int"))
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    met = (placed.join(blocks, ["table", "district"])
           .withColumn("part", F.explode(F.when(F.col("asks"), every("held")).otherwise(own("held"))))
           .withColumn("turn", F.explode(F.when(F.col("asks"), own("asked")).otherwise(every("asked")))))
    found = (met.groupBy("table", "district", "part", "turn")
             .applyInArrow(_rank(count), "query_id long, vec_id long, score double").distinct())
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """Twenty nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
