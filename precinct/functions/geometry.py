"""Planar point geometry: distances in raw degrees and nearest-centroid lookup.

Finding the nearest of k centroids is the inner loop of every k-means pass,
so it runs as a vectorised NumPy kernel over Arrow batches (a pandas UDF):
each batch computes a (rows x k) squared-distance matrix and its row-wise
argmin. Spark still partitions the points and aggregates the result; only the
distance kernel is NumPy.

Centroid sets are small (k rows) and travel with the function. Centroids
are ordered by cluster number, and ``argmin`` returns the first minimum, so
ties go to the smaller cluster number. Inputs must be finite points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Centroids = Sequence[tuple[int, float, float]]

# Rows per block so that a block's distance matrix stays around 32 MB.
_BLOCK_CELLS = 4_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def centroid_arrays(centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ordered = sorted(centroids, key=lambda c: c[0])
    ids = np.array([c[0] for c in ordered], dtype=np.int32)
    lat = np.array([c[1] for c in ordered], dtype=np.float64)
    lon = np.array([c[2] for c in ordered], dtype=np.float64)
    return ids, lat, lon


def nearest_block(lat: np.ndarray, lon: np.ndarray, clat: np.ndarray, clon: np.ndarray):
    """Index and squared distance of the nearest centroid for every point."""
    n = len(lat)
    best = np.empty(n, dtype=np.int64)
    d2 = np.empty(n, dtype=np.float64)
    step = max(1, _BLOCK_CELLS // len(clat))
    for s in range(0, n, step):
        dlat = lat[s:s + step, None] - clat[None, :]
        dlon = lon[s:s + step, None] - clon[None, :]
        d = dlat * dlat + dlon * dlon
        i = np.argmin(d, axis=1)
        best[s:s + step] = i
        d2[s:s + step] = d[np.arange(len(i)), i]
    return best, d2


def nearest_slack(lat: np.ndarray, lon: np.ndarray, clat: np.ndarray, clon: np.ndarray, way: np.ndarray):
    """Index of the nearest centroid for every point, and how many times its ``way`` each centroid may move before another can be nearest."""
    best, d2 = nearest_block(lat, lon, clat, clon)
    near, own, slack = np.sqrt(d2), way[best], np.full(len(lat), np.inf)
    for i in range(len(clat)):
        # Rounded down, so that rounding never makes a point look safe.
        gap = np.sqrt((lat - clat[i]) ** 2 + (lon - clon[i]) ** 2) * (1 - 1e-12) - near
        np.minimum(slack, gap / (own + way[i]), out=slack, where=best != i)
    return best, slack


def nearest(lat: Column | str, lon: Column | str, centroids: Centroids) -> Column:
    """Struct ``(cluster, d2)`` of the nearest centroid; ties go to the smaller cluster.

    ``cluster`` is NULL when the centroid set is empty.
    """
    ids, clat, clon = centroid_arrays(centroids)

    @F.pandas_udf("struct<cluster:int,d2:double>")
    def nearest_centroid(la: pd.Series, lo: pd.Series) -> pd.DataFrame:
        a, o = la.to_numpy(np.float64), lo.to_numpy(np.float64)
        if len(ids) == 0:
            return pd.DataFrame({"cluster": pd.array([None] * len(la), dtype="Int32"), "d2": np.full(len(la), np.nan)})
        i, d2 = nearest_block(a, o, clat, clon)
        return pd.DataFrame({"cluster": ids[i], "d2": d2})

    return nearest_centroid(_col(lat), _col(lon))
