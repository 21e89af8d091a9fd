"""Area clustering jobs: points, nearest centroids, k-means fits, elbow curves, cluster merge.

Each job takes ``(spark, data_dir)`` and reads ``incidents`` (and, where
named, ``area_centroids`` or ``area_assignments``) from that folder. K-means
fits run over weighted distinct points persisted once; each pass is one
Spark job that returns only ``k`` rows to the driver.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.draws import uniform_draw
from precinct.functions.geometry import nearest
from precinct.functions.parsing import usable_point
from precinct.operators import kmeans as km
from precinct.operators.counts import row_count as count_rows
from precinct.operators.joins import BROADCAST_ROWS, lookup_join
from precinct.operators.places import areas_of_places, attach_saved_places, save_places
from precinct.plans.sql_parts import USABLE_POINT
from precinct.schemas import AREA_ASSIGNMENTS
from precinct.session import path_kind, run_together, scratch_path, stored
from precinct.sources import writers
from precinct.sources.tables import read_assignments, read_centroids, read_incidents

SEED = 2300
ELBOW_KS = tuple(range(10, 101, 10))


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident row's coordinates as ``(lat, lon)``, unchanged (NULL and NaN kept)."""
    return read_incidents(spark, data_dir).select(F.col("y").alias("lat"), F.col("x").alias("lon"))


READ_POINTS_SQL = "SELECT y AS lat, x AS lon FROM incidents"


def drop_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows whose x and y are both present and not NaN, all columns unchanged."""
    return read_incidents(spark, data_dir).filter(usable_point("x", "y"))


DROP_MISSING_COORDINATES_SQL = f"SELECT * FROM incidents WHERE {USABLE_POINT}"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, rows with a usable point and distinct incident ids."""
    return count_rows(read_incidents(spark, data_dir))


ROW_COUNT_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE {USABLE_POINT}) AS point_rows,
       count(DISTINCT incident_id) AS incident_ids
FROM incidents
"""

# Every usable point against every saved centroid, in DuckDB.
_NEAREST_SAVED = f"""
WITH p AS (SELECT row_number() OVER () AS rid, incident_id, y AS lat, x AS lon
           FROM incidents WHERE {USABLE_POINT}),
d AS (SELECT p.rid, p.incident_id, p.lat, p.lon, c.cluster,
             (p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon) AS d2
      FROM p CROSS JOIN area_centroids c),
a AS (SELECT rid, incident_id, lat, lon, arg_min(cluster, (d2, cluster)) AS cluster,
             min(d2) AS d2 FROM d GROUP BY rid, incident_id, lat, lon)"""


def _saved_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    points = km.points_of(read_incidents(spark, data_dir), keep=["incident_id"])
    # The saved centroid table has a fixed, small size (one row per area).
    cents = km.collect_centroids(read_centroids(spark, data_dir))
    return points.withColumn("_b", nearest("lat", "lon", cents))


def assign_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved area centroid and the distance to it, for every usable incident point."""
    df = _saved_assignment(spark, data_dir)
    return df.select("incident_id", "lat", "lon", F.col("_b.cluster").alias("cluster"),
                     F.sqrt(F.col("_b.d2")).alias("distance"))


ASSIGN_NEAREST_CENTROID_SQL = _NEAREST_SAVED + """
SELECT incident_id, lat, lon, cluster, sqrt(d2) AS distance FROM a
"""


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means update from the saved centroids: mean point of each centroid's nearest points."""
    df = _saved_assignment(spark, data_dir)
    return df.groupBy(F.col("_b.cluster").alias("cluster")).agg(
        (F.sum(F.col("lat").cast(km.COORDINATE)) / F.count(F.lit(1))).cast("double").alias("lat"),
        (F.sum(F.col("lon").cast(km.COORDINATE)) / F.count(F.lit(1))).cast("double").alias("lon"),
        F.count(F.lit(1)).alias("n"))


UPDATE_CENTROIDS_SQL = _NEAREST_SAVED + """
SELECT cluster, avg(lat) AS lat, avg(lon) AS lon, count(*) AS n FROM a GROUP BY cluster
"""


def distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of points, mean distance and squared error to the nearest saved centroid."""
    df = _saved_assignment(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("points"),
                  F.avg(F.sqrt(F.col("_b.d2"))).alias("distortion"),
                  F.sum(F.col("_b.d2")).alias("sse"))


DISTORTION_SQL = _NEAREST_SAVED + """
SELECT count(*) AS points, avg(sqrt(d2)) AS distortion, sum(d2) AS sse FROM a
"""


def _weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    points = km.points_of(read_incidents(spark, data_dir))
    return km.persist_points(km.weighted_points(points))


def seed_centroids(spark: SparkSession, data_dir: str, k: int = 40, seed: int = SEED) -> DataFrame:
    """Up to ``k`` distinct incident points, chosen by a seeded hash of their values."""
    points = km.points_of(read_incidents(spark, data_dir))
    return km.seed_centroids(points.select("lat", "lon").distinct(), k, seed)


def sample_points(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                  seed: int = SEED) -> DataFrame:
    """Seeded Bernoulli sample of usable incident points, fixed by the seed and each row."""
    inc = read_incidents(spark, data_dir).filter(usable_point("x", "y"))
    draw = uniform_draw(seed, "incident_id", "offence_no", "reported_at", "x", "y")
    return inc.filter(draw < F.lit(fraction)).select(
        "incident_id", F.col("y").alias("lat"), F.col("x").alias("lon"))


def compare_area_seeding(spark: SparkSession, data_dir: str, k: int = 40, passes: int = 30,
                         seed: int = SEED) -> DataFrame:
    """How well areas fit the incident points, by the way their starting centroids are chosen.

    ``hashed`` seeds are distinct points in a fixed pseudo-random order, as
    :func:`kmeans_area_job` uses them; ``distant`` ones are drawn far from each other.
    Returns ``(seeding, areas, passes, start_distortion, distortion, sse)``: the mean distance
    to the nearest centroid in the first pass, then mean distance and squared error in
    the last of at most ``passes`` passes.
    """
    points_w = _weighted(spark, data_dir)
    starts = {"hashed": km.collect_centroids(km.seed_centroids(points_w, k, seed)), "distant": km.seed_distant(points_w, k, seed)}
    rows = []
    for name, start in starts.items():
        trace = km.lloyd(points_w, start, passes).trace
        if trace:
            rows.append((name, trace[-1].clusters, trace[-1].pass_no, trace[0].distortion, trace[-1].distortion, trace[-1].sse))
    points_w.unpersist()
    return spark.createDataFrame(rows, "seeding STRING, areas INT, passes INT, start_distortion DOUBLE, distortion DOUBLE, sse DOUBLE")


def kmeans_area_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    k: int = 40, passes: int = 30, seed: int = SEED) -> DataFrame:
    """Fit ``k`` areas by k-means seeded from the data and give every usable row its area.

    Writes the assignment folder (headerless CSV: area, lat, lon) to
    ``output_dir``, or to a fresh folder under the checkpoint folder.
    Returns ``(incident_id, lat, lon, area)`` for every usable input row.
    """
    points_w = _weighted(spark, data_dir)
    start = km.collect_centroids(km.seed_centroids(points_w, k, seed))
    fit = km.lloyd(points_w, start, passes)
    points_w.unpersist()
    rows = km.points_of(read_incidents(spark, data_dir), keep=["incident_id"])
    out = stored(km.assign(rows, fit.centroids, out="area").select("incident_id", "lat", "lon", "area"), "areas")
    target = output_dir or scratch_path(spark, "area-assignments")
    writers.write_headerless_csv(out.select("area", "lat", "lon"), target)
    return out


class _PassStore:
    """Centroids saved after every pass as a small table, so a stopped fit resumes.

    Each save is complete before the next pass begins, so a failed one stops the fit.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def latest(self, up_to: int) -> tuple[int, km.Centroids] | None:
        """The last saved pass not beyond ``up_to``."""
        if path_kind(self.spark, self.state_dir) is None:
            return None
        saved = self.spark.read.schema("cluster int, lat double, lon double, pass int").parquet(self.state_dir)
        last = saved.filter(F.col("pass") <= up_to).agg(F.max("pass").alias("p")).first()["p"]
        if last is None:
            return None
        return int(last), km.collect_centroids(saved.filter(F.col("pass") == last))

    def save(self, pass_no: int, centroids: km.Centroids) -> None:
        df = km.centroids_frame(self.spark, centroids).coalesce(1)
        df.write.mode("overwrite").parquet(f"{self.state_dir}/pass={pass_no}")


def kmeans_resume_job(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                      passes: int = 30) -> DataFrame:
    """Run ``passes`` k-means passes from the saved area centroids, resumable after a stop.

    Centroids are saved to ``state_dir`` after every pass; a new run with the
    same ``state_dir`` continues after the last saved pass, and because sums
    are exact it ends with the same centroids as an unbroken run. Returns
    ``(area, lat, lon, n)`` with ``n`` the points nearest to each final centroid.
    """
    store = _PassStore(spark, state_dir or scratch_path(spark, "kmeans-state"))
    saved = store.latest(passes)
    if saved is None:
        done, start = 0, km.collect_centroids(read_centroids(spark, data_dir))
    else:
        done, start = saved
    points_w = _weighted(spark, data_dir)
    if done < passes:
        fit = km.lloyd(points_w, start, passes - done, first_pass=done + 1, on_pass=store.save)
        final = fit.centroids
    else:
        final = start
    sizes = km.nearest_sizes(points_w, final)
    points_w.unpersist()
    return km.centroids_frame(spark, final, sizes, name="area")


def kmeans_until_stable(spark: SparkSession, data_dir: str, max_passes: int = 100) -> DataFrame:
    """K-means from the saved centroids until no point changes area (at most ``max_passes``)."""
    points_w = _weighted(spark, data_dir)
    start = km.collect_centroids(read_centroids(spark, data_dir))
    fit = km.lloyd(points_w, start, max_passes, until_stable=True, traced=False)
    sizes = km.nearest_sizes(points_w, fit.centroids)
    points_w.unpersist()
    out = km.centroids_frame(spark, fit.centroids, sizes)
    return out.withColumn("passes", F.lit(fit.passes).cast("int"))


def kmeans_converged_fit(spark: SparkSession, data_dir: str, k: int = 40, seed: int = SEED) -> DataFrame:
    """Fit ``k`` centroids from data seeds until the assignment no longer changes."""
    points_w = _weighted(spark, data_dir)
    start = km.collect_centroids(km.seed_centroids(points_w, k, seed))
    fit = km.lloyd(points_w, start, None, until_stable=True, traced=False)
    sizes = km.nearest_sizes(points_w, fit.centroids)
    points_w.unpersist()
    return km.centroids_frame(spark, fit.centroids, sizes)


def kmeans_convergence_trace(spark: SparkSession, data_dir: str, passes: int = 30) -> DataFrame:
    """Error, size and moved points of each of ``passes`` passes from the saved centroids."""
    points_w = _weighted(spark, data_dir)
    start = km.collect_centroids(read_centroids(spark, data_dir))
    fit = km.lloyd(points_w, start, passes, track_moves=True)
    points_w.unpersist()
    rows = [(s.pass_no, s.clusters, s.sse, s.distortion, s.moved) for s in fit.trace]
    return spark.createDataFrame(
        rows, "pass INT, clusters INT, sse DOUBLE, distortion DOUBLE, moved BIGINT")


def area_centroid_drift(spark: SparkSession, data_dir: str, passes: int = 30) -> DataFrame:
    """How far each saved area centroid moves when refitted on the current incidents.

    Runs ``passes`` k-means passes from the saved centroids over the current
    usable points (the same fit as :func:`kmeans_resume_job`) and follows
    each saved area to the centroid it became. Returns one row per saved
    area: ``(area, saved_lat, saved_lon, lat, lon, n, drift)`` where ``drift``
    is the distance in degrees between the two positions and ``n`` the points
    nearest the refitted centroid. An area that lost all its points has NULL
    position and drift and ``n`` = 0. Large drifts say the saved areas no
    longer describe where incidents happen and the areas should be refitted.
    """
    points_w = _weighted(spark, data_dir)
    saved = km.collect_centroids(read_centroids(spark, data_dir))
    fit = km.lloyd(points_w, saved, passes)
    sizes = km.nearest_sizes(points_w, fit.centroids)
    points_w.unpersist()
    final_of = {origin: c for c, origin in fit.origins.items()}
    position = {c: (a, o) for c, a, o in fit.centroids}
    rows = []
    for area, lat, lon in saved:
        c = final_of.get(area)
        new_lat, new_lon = position[c] if c is not None else (None, None)
        drift = (None if c is None else
                 float(((new_lat - lat) ** 2 + (new_lon - lon) ** 2) ** 0.5))
        rows.append((area, lat, lon, new_lat, new_lon,
                     0 if c is None else int(sizes.get(c, 0)), drift))
    return spark.createDataFrame(rows, "area INT, saved_lat DOUBLE, saved_lon DOUBLE, lat DOUBLE, "
                                       "lon DOUBLE, n BIGINT, drift DOUBLE")


def elbow_curve(points_w: DataFrame, ks=ELBOW_KS, passes: int = 30, seed: int = SEED) -> list[tuple]:
    """``(k, distortion)`` for each k, all fits advanced together over the same points."""
    seeds = km.collect_centroids(km.seed_centroids(points_w, max(ks), seed))
    starts = {k: seeds[:k] for k in ks}
    fits = km.lloyd_many(points_w, starts, passes)
    dist = km.mean_distances(points_w, fits)
    return [(k, dist[k]) for k in ks]


def elbow_curve_job(spark: SparkSession, data_dir: str, passes: int = 30) -> DataFrame:
    """Mean distance to the nearest centroid after fitting k = 10, 20, ..., 100 areas."""
    points_w = _weighted(spark, data_dir)
    curve = elbow_curve(points_w, ELBOW_KS, passes)
    points_w.unpersist()
    return spark.createDataFrame(curve, "k INT, distortion DOUBLE")


def elbow_curve_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                        passes: int = 30, seed: int = SEED) -> DataFrame:
    """The elbow curve fitted and measured on a seeded sample of the points."""
    inc = read_incidents(spark, data_dir).filter(usable_point("x", "y"))
    draw = uniform_draw(seed, "incident_id", "offence_no", "reported_at", "x", "y")
    sample = inc.filter(draw < F.lit(fraction)).select(F.col("y").alias("lat"), F.col("x").alias("lon"))
    points_w = km.persist_points(km.weighted_points(sample))
    curve = elbow_curve(points_w, ELBOW_KS, passes, seed)
    points_w.unpersist()
    return spark.createDataFrame(curve, "k INT, distortion DOUBLE")


def write_assignments_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save area assignments as headerless CSV and return the folder read back."""
    target = output_dir or scratch_path(spark, "assignments-csv")
    writers.write_assignments(read_assignments(spark, data_dir), target)
    return writers.read_headerless_csv(spark, target, AREA_ASSIGNMENTS)


WRITE_ASSIGNMENTS_CSV_SQL = "SELECT cluster, lat, lon FROM area_assignments"


def attach_clusters(incidents: DataFrame, assignments: DataFrame,
                    broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Incident rows whose point has a saved area, with that area as ``cluster``.

    Assignment rows repeat per point; they are reduced to one row per point
    first, so incident rows are never repeated. That per-point table is
    broadcast when its exact size is at most ``broadcast_rows`` (the incidents
    are then not shuffled at all); otherwise the join shuffles both sides and
    spreads the rows of very frequent points over several tasks (see
    :func:`precinct.operators.joins.lookup_join`).
    """
    rows = incidents.filter(usable_point("x", "y")).select(*writers.CLUSTERED_COLUMNS[:-1])
    joined = lookup_join(rows, areas_of_places(assignments), ["y", "x"], "inner", broadcast_rows)
    return joined.select(*writers.CLUSTERED_COLUMNS)


def attach_clusters_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        parts: int | None = None) -> DataFrame:
    """Merge saved areas into the incidents by location and write the clustered export.

    Writes CSV parts with a header line to ``output_dir`` (or a fresh folder
    under the checkpoint folder), one per partition unless ``parts`` is given,
    and returns the merged rows as written.
    """
    merged = attach_clusters(read_incidents(spark, data_dir), read_assignments(spark, data_dir))
    target = output_dir or scratch_path(spark, "clustered-export")
    writers.write_clustered_parts(merged, target, parts)
    return writers.read_clustered_parts(spark, target)


def attach_clusters_by_month(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The clustered export, merged month by month of reporting from areas that are kept in buckets.

    The areas are written once as a table in buckets by place; each month's incidents are
    then merged without shuffling the areas again, as a daily or monthly run would do.
    Writes one folder of Parquet files for each month to ``output_dir`` (or a fresh folder
    under the checkpoint folder) and returns all merged rows as written.
    """
    target = (output_dir or scratch_path(spark, "monthly-exports")).rstrip("/")
    path = scratch_path(spark, "places")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    save_places(read_assignments(spark, data_dir), table, path)
    incidents = read_incidents(spark, data_dir).withColumn("reported_month", F.date_format("reported_at", "yyyy-MM"))
    merged = attach_saved_places(spark, incidents.select(*writers.CLUSTERED_COLUMNS[:-1], "reported_month"), table)
    merged.write.partitionBy("reported_month").parquet(target)
    return spark.read.parquet(target).select(*writers.CLUSTERED_COLUMNS)


ATTACH_CLUSTERS_JOB_SQL = f"""
WITH a AS (SELECT lat, lon, min(cluster) AS cluster FROM area_assignments
           WHERE NOT isnan(lat) AND NOT isnan(lon) GROUP BY lat, lon)
SELECT i.incident_id, i.category, i.day_of_week, i.date_text, i.time_text, i.district, i.x, i.y,
       a.cluster
FROM incidents i JOIN a ON i.y = a.lat AND i.x = a.lon
WHERE i.x IS NOT NULL AND i.y IS NOT NULL AND NOT isnan(i.x) AND NOT isnan(i.y)
"""


def write_clustered_parts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          parts: int = 4) -> DataFrame:
    """Write the clustered export as ``parts`` CSV files with a header; return them read back."""
    from precinct.sources.tables import read_clustered

    target = output_dir or scratch_path(spark, "clustered-parts")
    writers.write_clustered_parts(read_clustered(spark, data_dir), target, parts)
    return writers.read_clustered_parts(spark, target)


WRITE_CLUSTERED_PARTS_SQL = "SELECT * FROM clustered_incidents"


def _lloyd_sql(passes: int) -> str:
    """DuckDB statement: ``passes`` Lloyd passes from the saved centroids, one CTE per pass."""
    dist = "(p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon)"
    parts = [f"pts AS (SELECT y AS lat, x AS lon, count(*) AS w FROM incidents "
             f"WHERE {USABLE_POINT} GROUP BY y, x)",
             "c0 AS (SELECT cluster, lat, lon FROM area_centroids)"]
    for i in range(1, passes + 1):
        parts.append(
            f"a{i} AS (SELECT p.lat, p.lon, p.w, arg_min(c.cluster, ({dist}, c.cluster)) AS cluster "
            f"FROM pts p CROSS JOIN c{i - 1} c GROUP BY p.lat, p.lon, p.w)")
        parts.append(
            f"c{i} AS (SELECT CAST(row_number() OVER (ORDER BY cluster) AS INTEGER) AS cluster, "
            f"sum(lat * w) / sum(w) AS lat, sum(lon * w) / sum(w) AS lon FROM a{i} GROUP BY cluster)")
    parts.append(
        f"fin AS (SELECT p.w, arg_min(c.cluster, ({dist}, c.cluster)) AS cluster "
        f"FROM pts p CROSS JOIN c{passes} c GROUP BY p.lat, p.lon, p.w)")
    return ("WITH " + ",\n".join(parts) +
            f"\nSELECT c.cluster AS area, c.lat, c.lon, coalesce(sum(f.w), 0) AS n "
            f"FROM c{passes} c LEFT JOIN fin f ON f.cluster = c.cluster GROUP BY ALL")


KMEANS_RESUME_JOB_SQL = _lloyd_sql(30)


def elbow_curve_library(spark: SparkSession, data_dir: str, ks=ELBOW_KS, seed: int = SEED,
                        max_iter: int = 30) -> DataFrame:
    """The elbow curve with Spark ML's k-means (k-means|| seeding) instead of Lloyd from data seeds.

    Fits run on the weighted distinct points (``weightCol``), so repeated
    locations cost one row. Distortion is the mean plain distance to the
    nearest fitted centre over all points, measured for every k in one pass.
    The fits run side by side: one alone has too little work for all cores.
    """
    points_w = _weighted(spark, data_dir)
    fits = run_together(spark, {k: partial(km.fit_kmeans_library, points_w, k, seed, max_iter) for k in ks})
    dist = km.mean_distances(points_w, fits)
    points_w.unpersist()
    return spark.createDataFrame([(k, dist[k]) for k in ks], "k INT, distortion DOUBLE")
