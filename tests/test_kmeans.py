"""K-means: small fixed cases, laws on the test tables, resume, and the DuckDB pass chain."""

from __future__ import annotations

import math

import pytest

from precinct.operators import kmeans as km
from precinct.plans import clustering_jobs as cl
from precinct.sources.tables import read_incidents
from tests.conftest import assert_same_rows, data_dir

SQUARE = [(0.0, 0.0), (0.0, 6.0), (8.0, 0.0), (8.0, 6.0)]


def _points(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lon double")
    return km.weighted_points(df)


@pytest.mark.parametrize("start,final,dist,sse", [
    ([(1, 0.0, 0.0)], [(1, 4.0, 3.0)], 5.0, 100.0),
    ([(1, 0.0, 0.0), (2, 8.0, 0.0)], [(1, 0.0, 3.0), (2, 8.0, 3.0)], 3.0, 36.0),
    ([(1, 0.0, 0.0), (2, 0.0, 6.0)], [(1, 4.0, 0.0), (2, 4.0, 6.0)], 4.0, 64.0),
    ([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 8.0, 0.0)], [(1, 0.0, 3.0), (2, 8.0, 3.0)], 3.0, 36.0),
])
def test_square_cases(spark, start, final, dist, sse):
    pts = _points(spark, SQUARE)
    fit = km.lloyd(pts, start, 10, until_stable=True, track_moves=True)
    assert fit.centroids == final
    last = fit.trace[-1]
    assert math.isclose(last.distortion, dist) and math.isclose(last.sse, sse)
    assert km.mean_distances(pts, {len(final): final})[len(final)] == pytest.approx(dist)


def test_tie_goes_to_smaller_cluster(spark):
    pts = spark.createDataFrame([(4.0, 3.0)], "lat double, lon double")
    out = km.assign(pts, [(1, 0.0, 3.0), (2, 8.0, 3.0)]).first()
    assert out["cluster"] == 1


def test_repeated_points_weigh(spark):
    pts = _points(spark, [(0.0, 0.0)] * 3 + [(4.0, 0.0)])
    fit = km.lloyd(pts, [(1, 0.0, 0.0)], 1)
    assert fit.centroids == [(1, 1.0, 0.0)]


def test_resume_matches_unbroken_and_sql(spark, sf, duck, tmp_path):
    whole = cl.kmeans_resume_job(spark, sf, state_dir=str(tmp_path / "a"))
    cl.kmeans_resume_job(spark, sf, state_dir=str(tmp_path / "b"), passes=11)
    resumed = cl.kmeans_resume_job(spark, sf, state_dir=str(tmp_path / "b"))
    assert sorted(whole.collect()) == sorted(resumed.collect())
    assert_same_rows(whole, duck, cl.KMEANS_RESUME_JOB_SQL, rel=1e-9)


def test_trace_laws(spark, sf):
    rows = cl.kmeans_convergence_trace(spark, sf).orderBy("pass").collect()
    assert [r["pass"] for r in rows] == list(range(1, 31))
    points = cl.row_count(spark, sf).first()["point_rows"]
    assert rows[0]["moved"] == points
    for a, b in zip(rows, rows[1:]):
        assert b["sse"] <= a["sse"] * (1 + 1e-12)


def test_until_stable_is_fixed_point(spark, sf):
    out = cl.kmeans_until_stable(spark, sf).orderBy("cluster").collect()
    passes = out[0]["passes"]
    assert all(r["passes"] == passes for r in out)
    cents = [(r["cluster"], r["lat"], r["lon"]) for r in out]
    upd = cl.km.lloyd(cl._weighted(spark, sf), cents, 1)
    if passes < 100:
        for (c, a, o), (c2, a2, o2) in zip(cents, upd.centroids):
            assert c == c2 and math.isclose(a, a2, abs_tol=1e-12) and math.isclose(o, o2, abs_tol=1e-12)
    assert sum(r["n"] for r in out) == cl.row_count(spark, sf).first()["point_rows"]


def test_elbow_curve_shape(spark, sf):
    rows = cl.elbow_curve_job(spark, sf).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(10, 101, 10))
    assert all(r["distortion"] >= 0 for r in rows)
    assert rows[-1]["distortion"] < rows[0]["distortion"]


def test_library_elbow_curve(spark, sf):
    rows = cl.elbow_curve_library(spark, sf, ks=(10, 40)).orderBy("k").collect()
    assert [r["k"] for r in rows] == [10, 40]
    assert 0 <= rows[1]["distortion"] < rows[0]["distortion"]


def _lloyd_numpy(points, start, passes):
    """Plain Lloyd passes with NumPy: empty clusters dropped, the rest kept in order."""
    import numpy as np

    pts = np.array(points, dtype=float)
    cents = [(c, a, o) for c, a, o in start]
    origin = {c: c for c, _, _ in cents}
    for _ in range(passes):
        arr = np.array([[a, o] for _, a, o in cents])
        d = ((pts[:, None, :] - arr[None, :, :]) ** 2).sum(axis=2)
        best = d.argmin(axis=1)
        new, new_origin = [], {}
        for i, (c, _, _) in enumerate(cents):
            members = pts[best == i]
            if len(members):
                new.append((len(new) + 1, *members.mean(axis=0)))
                new_origin[len(new)] = origin[c]
        cents, origin = new, new_origin
    return cents, origin


def test_centroid_drift_follows_each_saved_area(spark, tmp_path):
    from precinct.schemas import AREA_CENTROIDS, INCIDENTS
    import datetime

    # Made-up incidents around two places; saved area 2 lies far from every point.
    pts = [(37.70, -122.40), (37.71, -122.41), (37.72, -122.40),
           (37.80, -122.50), (37.81, -122.49), (37.80, -122.51), (37.80, -122.50)]
    when = datetime.datetime(2016, 1, 1)
    rows = [(i, 1, "THEFT", "T", "Friday", "01/01/2016", "10:00", "C", "NONE", "A", lon, lat, when)
            for i, (lat, lon) in enumerate(pts)]
    rows.append((99, 1, "THEFT", "T", "Friday", "01/01/2016", "10:00", "C", "NONE", "A", None, None, when))
    saved = [(1, 37.70, -122.40), (2, 10.0, 10.0), (3, 37.81, -122.50)]
    folder = tmp_path / "data"
    spark.createDataFrame(rows, INCIDENTS).write.parquet(str(folder / "incidents.parquet"))
    spark.createDataFrame(saved, AREA_CENTROIDS).write.parquet(str(folder / "area_centroids.parquet"))
    got = {r["area"]: r for r in cl.area_centroid_drift(spark, str(folder), passes=5).collect()}
    cents, origin = _lloyd_numpy(pts, saved, 5)
    assert got[2]["lat"] is None and got[2]["drift"] is None and got[2]["n"] == 0
    for c, lat, lon in cents:
        r = got[origin[c]]
        s_lat, s_lon = saved[origin[c] - 1][1:]
        assert r["lat"] == pytest.approx(lat) and r["lon"] == pytest.approx(lon)
        assert r["drift"] == pytest.approx(math.hypot(lat - s_lat, lon - s_lon))
    assert sum(r["n"] for r in got.values()) == len(pts)


def test_centroid_drift_matches_resumed_fit(spark):
    from tests.conftest import data_dir

    sf = data_dir("sf0.001")
    drift = {r["area"]: r for r in cl.area_centroid_drift(spark, sf, passes=3).collect()}
    resumed = cl.kmeans_resume_job(spark, sf, passes=3).collect()
    assert len(drift) == 40
    live = sorted((r for r in drift.values() if r["lat"] is not None), key=lambda r: r["area"])
    assert [(r["lat"], r["lon"], r["n"]) for r in live] == [(r["lat"], r["lon"], r["n"]) for r in resumed]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distant_seeds_end_no_worse_than_hashed_ones(spark, scale):
    rows = {r.seeding: r for r in cl.compare_area_seeding(spark, data_dir(scale)).collect()}
    assert rows["distant"].sse <= rows["hashed"].sse
    assert rows["distant"].start_distortion < rows["hashed"].start_distortion


def test_distant_seeds_are_distinct_points_and_repeat_themselves(spark):
    pts = _points(spark, SQUARE * 3 + [(100.0, 100.0)])
    seeds = km.seed_distant(pts, 10)
    assert sorted((a, o) for _, a, o in seeds) == sorted([*SQUARE, (100.0, 100.0)])
    assert km.seed_distant(pts.repartition(3), 10) == seeds
    assert (100.0, 100.0) in [(a, o) for _, a, o in km.seed_distant(pts, 2)]
    assert km.seed_distant(pts.limit(0), 3) == []


def test_passes_over_changing_points_give_the_same_fit_with_fewer_jobs(spark, sf):
    points = km.persist_points(km.weighted_points(km.points_of(read_incidents(spark, sf))))
    for k in (1, 25):
        start = km.collect_centroids(km.seed_centroids(points, k))
        want = km.lloyd(points, start, None, until_stable=True)
        spark.sparkContext.setJobGroup(f"fit-{k}", "a fit until nothing changes")
        got = km.lloyd(points, start, None, until_stable=True, traced=False)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{k}"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (got.centroids, got.sizes, got.passes, got.origins) == (want.centroids, want.sizes, want.passes, want.origins)
        assert k == 1 or jobs < want.passes
    points.unpersist()
