"""Lloyd's k-means on planar (lat, lon) points, as DataFrame aggregations.

Design for scale:

* Points are reduced once to distinct locations with a multiplicity ``w``
  (one shuffle of distinct points, combined map-side), and persisted. A
  location that holds a tenth of all rows becomes one weighted row, and
  every pass scans the (usually much smaller) distinct set.
* A pass is one Spark job: every task finds its points' nearest centroids and
  adds the points up, so only ``k`` rows per task are shuffled and ``k`` rows
  reach the driver.
* Coordinate sums are exact, so a pass gives the same centroids
  whatever the partitioning or the order in which partial sums arrive. A
  recomputed partition after an executor loss, or a run resumed from saved
  centroids, reproduces an unbroken run exactly.
* Several values of k advance together in one job per pass (elbow curve).

Semantics: distance is Euclidean in raw degrees; ties go to the smaller
cluster number; clusters left without points are dropped and the rest
renumbered 1..k' in their previous order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from precinct.functions.draws import seeded_order, uniform_draw
from precinct.functions.geometry import nearest
from precinct.functions.parsing import usable_point
from precinct.operators.kmeans_border import BorderPasses
from precinct.operators.kmeans_passes import ClusterSum, run_pass, with_exact_parts
from precinct.session import checkpoint_root

Centroids = list[tuple[int, float, float]]

# Exact coordinate sums: values below 1e10 kept to 1e-15, weights below 1e12.
COORDINATE = "decimal(25,15)"


def points_of(incidents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows with a usable point, as ``(*keep, lat, lon)`` with lat = y and lon = x."""
    return incidents.filter(usable_point("x", "y")).select(
        *keep, F.col("y").alias("lat"), F.col("x").alias("lon"))


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct ``(lat, lon)`` with their multiplicity ``w``."""
    return points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))


def seed_centroids(distinct_points: DataFrame, k: int, seed: int = 2300) -> DataFrame:
    """Up to ``k`` distinct points in seeded-hash order, numbered 1, 2, ...

    The order depends only on the seed and the point values. Each task keeps
    its own best ``k`` (a top-k, not a sort), so the cost does not grow with k
    times the data.
    """
    keyed = distinct_points.select("lat", "lon").withColumn("_h", seeded_order(seed, "lat", "lon"))
    best = keyed.orderBy("_h", "lat", "lon").limit(k)
    # Numbering runs on the k chosen rows only.
    numbered = best.withColumn("cluster", F.row_number().over(Window.orderBy("_h", "lat", "lon")))
    return numbered.select(F.col("cluster").cast("int"), "lat", "lon")


def seed_distant(points_w: DataFrame, k: int, seed: int = 2300, rounds: int = 5) -> Centroids:
    """Up to ``k`` starting centroids that lie far from each other, drawn by weighted oversampling.

    From one point on, each round draws about ``2 * k`` further points, each with a
    chance in proportion to its weight and its squared distance from those drawn
    before. The candidates, some ``10 * k`` points weighted by how many others they
    are nearest to, are then reduced to ``k`` on the driver, again by distance, taking
    the best of a few draws each time. The draws depend only on the seed and the points. Points have to be distinct.
    """
    first = seed_centroids(points_w, 1, seed).first()
    if first is None:
        return []
    drawn = [(first["lat"], first["lon"])]
    for turn in range(rounds):
        d2 = nearest("lat", "lon", [(i, *point) for i, point in enumerate(drawn)]).getField("d2") * F.col("w")
        far = points_w.select("lat", "lon", d2.alias("cost"))
        total = far.agg(F.sum("cost")).first()[0]
        if not total:
            break
        chance = F.col("cost") * (2 * k / total)
        new = far.where(uniform_draw(seed + turn + 1, "lat", "lon") < chance).select("lat", "lon").orderBy("lat", "lon").collect()
        drawn += [(r["lat"], r["lon"]) for r in new]
    (near,) = run_pass(with_exact_parts(points_w), [[(i, *point) for i, point in enumerate(drawn)]])
    points, weight = np.array([drawn[r.cluster] for r in near]), np.array([float(r.n) for r in near])
    draw, chosen, cost = np.random.default_rng(seed), [], np.ones(len(points))
    tries = 2 + int(np.log(k))
    while len(chosen) < k and (cost * weight).any():
        some = draw.choice(len(points), tries, p=cost * weight / (cost * weight).sum())
        away = ((points - points[some][:, None]) ** 2).sum(2)
        left = away if not chosen else np.minimum(cost, away)
        best = int(np.argmin(left @ weight))
        chosen.append(int(some[best]))
        cost = left[best]
    return [(i + 1, float(points[c, 0]), float(points[c, 1])) for i, c in enumerate(chosen)]


def collect_centroids(df: DataFrame) -> Centroids:
    """Driver-side centroid list from a small ``(cluster, lat, lon)`` table, ordered by cluster."""
    rows = df.select("cluster", "lat", "lon").orderBy("cluster").collect()
    return [(int(r[0]), float(r[1]), float(r[2])) for r in rows]


@dataclass
class PassStats:
    """What one pass measured on the assignment it made, before moving centroids."""

    pass_no: int
    clusters: int
    points: int
    sse: float
    distortion: float | None
    moved: int | None


@dataclass
class KMeansResult:
    centroids: Centroids
    passes: int
    sizes: dict[int, int]
    trace: list[PassStats] = field(default_factory=list)
    # Final cluster number -> number of the starting centroid it descends from.
    origins: dict[int, int] = field(default_factory=dict)


def _mean(total: Decimal, n: int) -> float:
    return float(total / Decimal(n))


def _advance(rows: list[ClusterSum]) -> tuple[Centroids, dict[int, int], dict[int, int]]:
    """New centroids renumbered 1..k' by previous id; also old-id -> new-id and sizes."""
    renumber = {r.cluster: i + 1 for i, r in enumerate(rows)}
    new = [(renumber[r.cluster], _mean(r.lat, r.n), _mean(r.lon, r.n)) for r in rows]
    return new, renumber, {renumber[r.cluster]: r.n for r in rows}


def lloyd(points_w: DataFrame, start: Centroids, max_passes: int | None, *,
          until_stable: bool = False, track_moves: bool = False, traced: bool = True, first_pass: int = 1,
          on_pass: Callable[[int, Centroids], None] | None = None) -> KMeansResult:
    """Run Lloyd passes from ``start`` over weighted points ``(lat, lon, w)``.

    ``until_stable`` stops after the first pass in which no point changes
    centroid. Without ``max_passes`` it also stops if rounding makes the
    centroids return to an earlier state, which would repeat for ever. ``on_pass(p, centroids)`` is called after every pass (to save
    state). ``first_pass`` numbers passes when resuming.

    Sums are exact, so a pass that gives back the centroids it started from
    is a fixed point: every later pass makes the same assignment and the
    same centroids. The remaining passes are then recorded without running
    them (no point moves in them), which leaves every result unchanged.

    Without ``traced`` no error or moved points are measured and the trace stays
    empty. Passes then visit only points that may still change, which suits fits
    that take hundreds of passes; centroids, sizes and the number of passes are the same.
    """
    points_w = with_exact_parts(points_w)
    current = list(start)
    origins = {c: c for c, _, _ in current}
    previous = None
    trace: list[PassStats] = []
    sizes: dict[int, int] = {}
    last = first_pass + (sys.maxsize // 2 if max_passes is None else max_passes) - 1
    states = {tuple(current)}
    passes_run = first_pass - 1
    need_moves = traced and (until_stable or track_moves)
    border = None if traced else BorderPasses(points_w)
    for p in range(first_pass, last + 1):
        rows = border.run(current) if border else run_pass(points_w, [current], previous if need_moves else None)[0]
        new, renumber, sizes_p = _advance(rows)
        origins = {renumber[c]: origins[c] for c in renumber}
        points = sum(r.n for r in rows)
        sse = float(sum(r.sse for r in rows))
        sd = float(sum(r.sd for r in rows))
        if need_moves:
            moved = points if previous is None else sum(r.moved for r in rows)
        elif until_stable and previous is not None and new == current:  # only then can all points have stayed
            moved = sum(r.moved for r in run_pass(points_w, [current], previous)[0])
        else:
            moved = None
        stats = PassStats(p, len(new), points, sse, sd / points if points else None, moved)
        if traced:
            trace.append(stats)
        passes_run = p
        # Ids of the centroids just used, in the new numbering: next pass's "previous".
        previous = [(renumber[c], a, o) for c, a, o in current if c in renumber]
        fixed = new == current
        current, sizes = new, sizes_p
        if until_stable and moved == 0:
            if on_pass is not None:
                on_pass(p, current)
            break
        if fixed and p < last:
            # Later passes repeat this one exactly, with no point moving.
            stop = p + 1 if until_stable else last
            for q in range(p + 1, stop + 1) if traced else ():
                trace.append(PassStats(q, stats.clusters, stats.points, stats.sse,
                                       stats.distortion, 0 if need_moves else None))
            passes_run = stop
            if on_pass is not None:
                on_pass(stop, current)
            break
        if on_pass is not None:
            on_pass(p, current)
        if not current or max_passes is None and tuple(current) in states:
            break
        if max_passes is None:
            states.add(tuple(current))
    return KMeansResult(current, passes_run, sizes, trace, origins)


def nearest_sizes(points_w: DataFrame, centroids: Centroids) -> dict[int, int]:
    """Points whose nearest centroid is each cluster (ties to the smaller number)."""
    best = nearest("lat", "lon", centroids).getField("cluster")
    rows = points_w.groupBy(best.alias("cluster")).agg(F.sum("w").alias("n")).collect()
    return {int(r["cluster"]): int(r["n"]) for r in rows}


def assign(points: DataFrame, centroids: Centroids, out: str = "cluster",
           distance: str | None = None) -> DataFrame:
    """Add the nearest centroid's number (and optionally the distance) to every row."""
    df = points.withColumn("_b", nearest("lat", "lon", centroids)).withColumn(out, F.col("_b.cluster"))
    if distance:
        df = df.withColumn(distance, F.sqrt(F.col("_b.d2")))
    return df.drop("_b")


def centroids_frame(spark: SparkSession, centroids: Centroids, sizes: dict[int, int] | None = None,
                    name: str = "cluster") -> DataFrame:
    """Small DataFrame of driver-side centroids, optionally with sizes."""
    fields = [StructField(name, IntegerType(), False), StructField("lat", DoubleType(), False),
              StructField("lon", DoubleType(), False)]
    if sizes is not None:
        fields.append(StructField("n", LongType(), False))
        data = [(c, a, o, int(sizes.get(c, 0))) for c, a, o in centroids]
    else:
        data = list(centroids)
    return spark.createDataFrame(data, StructType(fields))


# -- several k at once ----------------------------------------------------------------------


def lloyd_many(points_w: DataFrame, starts: dict[int, Centroids], max_passes: int
               ) -> dict[int, Centroids]:
    """Advance one k-means fit per key of ``starts`` together: one job per pass for all of them.

    A fit stops moving once a pass leaves its centroids unchanged.
    """
    points_w = with_exact_parts(points_w)
    current = {k: list(c) for k, c in starts.items()}
    active = set(current)
    for _ in range(max_passes):
        if not active:
            break
        keys = sorted(active)
        sums = dict(zip(keys, run_pass(points_w, [current[k] for k in keys])))
        for k in keys:
            new, _, _ = _advance(sums[k])
            if new == current[k]:
                active.discard(k)
            current[k] = new
    return current


def mean_distances(points_w: DataFrame, fits: dict[int, Centroids]) -> dict[int, float | None]:
    """Mean plain distance from the points to their nearest centroid, for every fit, in one job."""
    keys = sorted(fits)
    sums = run_pass(with_exact_parts(points_w), [fits[k] for k in keys])
    return {k: sum(r.sd for r in own) / sum(r.n for r in own) if own else None for k, own in zip(keys, sums)}


# Partitions of the persisted point set: a pass costs about 20 ns per point
# and centroid, so small sets are cut into enough pieces to use every core,
# and large sets into pieces of about a million points.
MIN_ROWS_PER_PARTITION = 20_000
MAX_ROWS_PER_PARTITION = 1_000_000


def fit_kmeans_library(points_w: DataFrame, k: int, seed: int = 2300,
                       max_iter: int = 30) -> Centroids:
    """Spark ML's k-means (k-means|| seeding) on weighted points; centres numbered from 1.

    Its fits are distributed aggregations too, but it takes no starting
    centroids, so it serves comparisons (elbow curves) rather than the
    reproducible area fits above.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points_w)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, weightCol="w").fit(vectors)
    return [(i + 1, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]


def persist_points(points_w: DataFrame) -> DataFrame:
    """Keep weighted points for the passes, in partitions sized to the point count.

    Each point also keeps the exact parts of its coordinates, computed once
    here instead of in every pass.
    The point set is first written to the session's checkpoint folder, so a
    block lost with an executor during the passes is rebuilt from those
    files rather than from a new scan of the whole input; the lineage does
    not grow with the passes, which all start from this same DataFrame.
    """
    checkpoint_root(points_w.sparkSession)
    saved = with_exact_parts(points_w).checkpoint(eager=True)
    n = saved.count()
    cores = saved.sparkSession.sparkContext.defaultParallelism
    want = max(1, min(-(-n // MIN_ROWS_PER_PARTITION),
                      max(2 * cores, -(-n // MAX_ROWS_PER_PARTITION))))
    sized = saved if saved.rdd.getNumPartitions() == want else saved.repartition(want)
    sized = sized.persist(StorageLevel.MEMORY_AND_DISK)
    sized.count()
    return sized
