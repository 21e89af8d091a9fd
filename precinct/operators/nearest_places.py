"""Exact nearest place for many points.

Up to a checked number of places, a search tree over them travels to every task, and
rows get their place where they lie. Beyond it, places are dealt to tiles of near ones,
and each distinct point is searched for in the tiles that can hold its nearest place.
A bounded sample of the places, the scouts, says which: a place belongs to the tile of
its nearest scout, and no point's nearest place lies farther away than its nearest scout.
Nearly all points need one tile. Tiles have the bounds of their own places, so neither
the sample nor rounding ever loses a place or a tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.functions.place_tree import PlaceTree, halved
from precinct.operators.joins import salted_join
from precinct.session import stored

# Distinct places whose search tree is sent to every task: at most some 60 MB.
TREE_PLACES = 1_000_000

# About as many places are drawn as scouts, and dealt to 2^TILE_BITS tiles.
SCOUTS, TILE_BITS = 250_000, 8

_BLOCK = 4_000  # points compared with all tiles at once


def _scouts(places: DataFrame, most: int) -> PlaceTree | None:
    """A search tree over about ``most`` of the places, all if fewer, that gives tiles instead of areas."""
    n = places.count()
    drawn = (places if n <= most else places.sample(most / n, seed=7)).select("x", "y").toPandas()
    if drawn.empty:
        return None
    x, y = drawn.x.to_numpy(), drawn.y.to_numpy()
    rows = halved(x, y, np.resize(np.arange(len(x)), -(-len(x) >> TILE_BITS) << TILE_BITS), TILE_BITS)
    tile = np.empty(len(x), np.int32)
    tile[rows] = np.arange(len(rows))[:, None]
    return PlaceTree(x, y, tile)


def nearest_places(points: DataFrame, places: DataFrame, scouts: int = SCOUTS) -> DataFrame:
    """``(x, y, cluster, distance)``: the nearest of ``places`` for every distinct point.

    Both sides hold finite ``x`` and ``y``, places also ``cluster``; distances are
    planar, and of equally near places the smallest ``cluster`` counts. Repeated
    points give one row; without places there are none.
    """
    found_scouts = _scouts(places, scouts)
    if found_scouts is None:
        return points.select("x", "y", F.lit(None).cast("int").alias("cluster"),
                             F.lit(None).cast("double").alias("distance")).limit(0)
    tree = places.sparkSession.sparkContext.broadcast(found_scouts)

    @F.pandas_udf("int")
    def tile_of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(tree.value.nearest(x.to_numpy(), y.to_numpy())[0])

    tiled = stored(places.select("x", "y", "cluster", tile_of("x", "y").alias("tile")), "tiled-places")
    bounds = tiled.groupBy("tile").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                       F.min("y").alias("y0"), F.max("y").alias("y1")).toPandas()
    tiles, (x0, x1, y0, y1) = bounds.tile.to_numpy(), bounds[["x0", "x1", "y0", "y1"]].to_numpy().T

    def to_tiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _BLOCK):
                x, y = frame.x.to_numpy()[start:start + _BLOCK], frame.y.to_numpy()[start:start + _BLOCK]
                most = tree.value.nearest(x, y)[1]
                px, py = x[:, None], y[:, None]
                least = np.maximum(np.maximum(x0 - px, px - x1), 0) ** 2 + np.maximum(np.maximum(y0 - py, py - y1), 0) ** 2
                point, tile = np.nonzero(least <= most[:, None])
                yield pd.DataFrame({"x": x[point], "y": y[point], "tile": tiles[tile]})

    def search(own: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame({"x": [], "y": [], "d2": [], "cluster": []})
        area, square = PlaceTree(near.x.to_numpy(), near.y.to_numpy(), near.cluster.to_numpy(np.int32)).nearest(
            own.x.to_numpy(), own.y.to_numpy())
        return pd.DataFrame({"x": own.x, "y": own.y, "d2": square, "cluster": area})

    sent = points.select("x", "y").distinct().mapInPandas(to_tiles, "x double, y double, tile int")
    met = sent.groupBy("tile").cogroup(tiled.groupBy("tile")).applyInPandas(search, "x double, y double, d2 double, cluster int")
    best = met.groupBy("x", "y").agg(F.min(F.struct("d2", "cluster")).alias("b"))
    return best.select("x", "y", F.col("b.cluster").alias("cluster"), F.sqrt("b.d2").alias("distance"))


def attach_nearest(rows: DataFrame, places: DataFrame, most: int = TREE_PLACES) -> DataFrame:
    """``rows`` with ``cluster`` and ``distance`` of the nearest of ``places``, which are as in :func:`nearest_places`.

    With at most ``most`` distinct places no row is shuffled. Without places there are no rows.
    """
    distinct = stored(places.groupBy("x", "y").agg(F.min("cluster").alias("cluster")), "distinct-places")
    if distinct.count() > most:
        nearest = stored(nearest_places(rows, distinct), "nearest-places")
        return salted_join(rows, nearest, ["x", "y"]).select(*rows.columns, "cluster", "distance")
    table = distinct.toPandas()
    if table.empty:
        return rows.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}).limit(0)
    tree = rows.sparkSession.sparkContext.broadcast(PlaceTree(table.x.to_numpy(), table.y.to_numpy(), table.cluster.to_numpy(np.int32)))

    @F.pandas_udf("struct<cluster:int,distance:double>")
    def nearest_place(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        area, square = tree.value.nearest(x.to_numpy(), y.to_numpy())
        return pd.DataFrame({"cluster": area, "distance": np.sqrt(square)})

    return rows.withColumn("_near", nearest_place("x", "y")).select(*rows.columns, "_near.cluster", "_near.distance")
