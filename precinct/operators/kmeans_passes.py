"""One pass of k-means over weighted points: nearest centroids and exact sums, inside the tasks.

A task adds up its points for each centroid and returns one row for each, so the size
of what leaves it does not depend on its points. Coordinates are added as whole numbers
of 1e-15 degrees in three parts, which makes sums exact in any order.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.functions.geometry import Centroids, centroid_arrays, nearest_block

PARTS = [f"_{axis}{k}" for axis in ("lat", "lon") for k in range(3)]
_WHOLE = ["n", *PARTS, "moved"]
_SUMS = "fit int, cluster int, " + ", ".join(f"{name} long" for name in _WHOLE) + ", sse double, sd double"


class ClusterSum(NamedTuple):
    """What one pass adds up for a centroid: its points, their coordinates and distances.

    ``moved`` counts points that another centroid held before.
    """

    cluster: int
    n: int
    lat: Decimal
    lon: Decimal
    moved: int
    sse: float
    sd: float


def _exact_parts(coordinate: str) -> list[Column]:
    """A coordinate as whole degrees, 1e-8 and 1e-15 degrees, none of it lost."""
    value = F.col(coordinate).cast("decimal(25,15)")
    small = (value - F.floor(value)) * F.lit(10 ** 8)
    return [F.floor(value).cast("long"), F.floor(small).cast("long"), ((small - F.floor(small)) * F.lit(10 ** 7)).cast("long")]


def with_exact_parts(points: DataFrame) -> DataFrame:
    """Weighted points ``(lat, lon, w)`` with the parts of their coordinates that passes add up."""
    if PARTS[0] in points.columns:
        return points
    return points.select("lat", "lon", F.col("w").cast("long").alias("w"),
                         *[part.alias(name) for name, part in zip(PARTS, _exact_parts("lat") + _exact_parts("lon"))])


def degrees(whole: int, middle: int, last: int) -> Decimal:
    """The sum whose parts were added up apart."""
    return Decimal(f"{int(whole) * 10 ** 15 + int(middle) * 10 ** 7 + int(last)}E-15")


def add_up(sums: np.ndarray, best: np.ndarray, values: np.ndarray) -> None:
    """Add each column of ``values`` to the row of ``sums`` that ``best`` names for it."""
    order = np.argsort(best, kind="stable")
    start = np.flatnonzero(np.diff(best[order], prepend=-1))
    sums[best[order][start]] += np.add.reduceat(values[:, order], start, axis=1).T


def run_pass(points: DataFrame, fits: Sequence[Centroids], previous: Centroids | None = None) -> list[list[ClusterSum]]:
    """Assign every point to the nearest centroid of each fit, in one job, and add them up.

    Takes points as ``with_exact_parts`` returns them. Without a point a centroid has no
    entry. ``previous`` are the centroids that the only fit had before, for counting the
    points that change.
    """
    sets = [centroid_arrays(c) for c in fits]
    before = centroid_arrays(previous) if previous else None
    names = ["lat", "lon", "w", *PARTS]

    def run(batches):
        whole = [np.zeros((len(c), len(_WHOLE)), np.int64) for c in fits]
        real = [np.zeros((len(c), 2)) for c in fits]
        for batch in batches:
            lat, lon, w, *parts = (batch.column(batch.schema.get_field_index(name)).to_numpy() for name in names)
            for k, (ids, clat, clon) in enumerate(sets):
                if not len(ids) or not len(lat):
                    continue
                best, d2 = nearest_block(lat, lon, clat, clon)
                moved = np.zeros(len(lat), np.int64)
                if before is not None:
                    moved = w * (before[0][nearest_block(lat, lon, *before[1:])[0]] != ids[best])
                add_up(whole[k], best, np.stack([w, *(w * part for part in parts), moved]))
                real[k] += np.stack([np.bincount(best, x * w, len(real[k])) for x in (d2, np.sqrt(d2))], 1)
        for k, (ids, *_) in enumerate(sets):
            some = np.flatnonzero(whole[k][:, 0])
            if len(some):
                yield pa.record_batch([pa.array(np.full(len(some), k, np.int32)), pa.array(ids[some]),
                                       *map(pa.array, whole[k][some].T), *map(pa.array, real[k][some].T)],
                                      names=["fit", "cluster", *_WHOLE, "sse", "sd"])

    sums = points.mapInArrow(run, _SUMS).groupBy("fit", "cluster").agg(
        *[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in _WHOLE], F.sum("sse").alias("sse"), F.sum("sd").alias("sd"))
    out: list[list[ClusterSum]] = [[] for _ in fits]
    for r in sums.collect():
        lat, lon = (degrees(*(r[f"_{axis}{k}"] for k in range(3))) for axis in ("lat", "lon"))
        out[r.fit].append(ClusterSum(r.cluster, int(r.n), lat, lon, int(r.moved), r.sse, r.sd))
    return [sorted(own) for own in out]
