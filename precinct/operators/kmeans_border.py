"""K-means passes that look again only at points which may still change their centroid.

While all centroids stay close to where they were, most points keep theirs: the second
nearest is too far away. The tasks add those settled points up once, exactly, and return
only the few near a border between centroids. Passes then run over these, until a
centroid has moved too far and the tasks sort the points anew. How far each may go
follows from its latest move, as few centroids move much at a time. A pass gives
exactly the centroids that one over all points would give.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from precinct.functions.geometry import Centroids, centroid_arrays, nearest_block, nearest_slack
from precinct.operators.kmeans_passes import PARTS, ClusterSum, add_up, degrees, run_pass

# About as many points are kept near borders, and never more than a share of all; as many are sampled to find how near that is.
BORDER_POINTS, BORDER_SHARE, SAMPLE = 100_000, 1 / 8, 50_000

_ROWS = "cluster int, n long, " + ", ".join(f"{name} long" for name in PARTS) + ", lat double, lon double"


class BorderPasses:
    """Passes over weighted points as ``with_exact_parts`` returns them."""

    def __init__(self, points: DataFrame):
        self._points = points
        n = max(1, points.count())
        self._share = min(BORDER_SHARE, BORDER_POINTS / n)
        some = points.select("lat", "lon").sample(min(1.0, SAMPLE / n), seed=11).toPandas()
        self._sample = some.lat.to_numpy(), some.lon.to_numpy()
        self._last: Centroids = []
        self._start: Centroids = []
        self._room = np.zeros(0)

    def run(self, centroids: Centroids) -> list[ClusterSum]:
        """What a pass from ``centroids`` adds up for each; moved points and distances are not measured."""
        step, self._last = _moves(self._last, centroids), centroids
        if step is None or not step.any():
            return run_pass(self._points, [centroids])[0]
        moved = _moves(self._start, centroids)
        if moved is None or (moved > self._room).any():
            self._settle(centroids, step + step.max() / 20)
        ids, lat, lon = centroid_arrays(centroids)
        own = np.zeros((len(ids), 1 + len(PARTS)), np.int64)
        if len(self._lat):
            add_up(own, nearest_block(self._lat, self._lon, lat, lon)[0], self._values)
        total = self._settled + own
        return [ClusterSum(int(c), int(t[0]), degrees(*t[1:4]), degrees(*t[4:7]), 0, 0.0, 0.0)
                for c, t in zip(ids, total) if t[0]]

    def _settle(self, centroids: Centroids, way: np.ndarray) -> None:
        """Add up the points that keep their centroid while each moves some times its ``way``, and fetch the others.

        The sample says how many times, so that only the wanted share of points can change.
        """
        ids, clat, clon = centroid_arrays(centroids)
        slack = nearest_slack(*self._sample, clat, clon, way)[1]
        times = max(0.0, float(np.quantile(slack, self._share, method="lower"))) if len(slack) else 0.0
        times = min(times, 1e6)
        names = ["lat", "lon", "w", *PARTS]

        def split(batches):
            settled = np.zeros((len(ids), 1 + len(PARTS)), np.int64)
            for batch in batches:
                lat, lon, w, *parts = (batch.column(batch.schema.get_field_index(name)).to_numpy() for name in names)
                if not len(lat):
                    continue
                best, slack = nearest_slack(lat, lon, clat, clon, way)
                values, near = np.stack([w, *(w * part for part in parts)]), slack <= times * (1 + 1e-9)
                if not near.all():
                    add_up(settled, best[~near], values[:, ~near])
                yield _record(np.full(near.sum(), -1, np.int32), values[:, near], lat[near], lon[near])
            none = np.zeros(len(ids))
            yield _record(np.arange(len(ids), dtype=np.int32), settled.T, none, none)

        rows = self._points.mapInArrow(split, _ROWS).toArrow()
        cluster, *values, lat, lon = (column.to_numpy() for column in rows.columns)
        border = cluster < 0
        self._values = np.stack(values)[:, border]
        self._lat, self._lon = lat[border], lon[border]
        self._settled = np.zeros((len(ids), len(values)), object)  # whole numbers of any size
        np.add.at(self._settled, cluster[~border], np.stack(values, 1)[~border].astype(object))
        self._start, self._room = centroids, times * way


def _record(cluster: np.ndarray, values: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in (cluster, *values, lat, lon)],
                           names=["cluster", "n", *PARTS, "lat", "lon"])


def _moves(before: Centroids, after: Centroids) -> np.ndarray | None:
    """How far each centroid went; None where some were dropped or none were known."""
    if not before or len(before) != len(after):
        return None
    (_, lat, lon), (_, new_lat, new_lon) = centroid_arrays(before), centroid_arrays(after)
    return np.hypot(new_lat - lat, new_lon - lon)
