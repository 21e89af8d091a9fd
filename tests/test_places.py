"""Areas kept in buckets: merges equal the plain join, repeat without shuffling the areas, and stand skew."""

from __future__ import annotations

from precinct.operators import joins, places
from precinct.plans import clustering_jobs as cl
from tests.conftest import assert_same_rows
from tests.test_plans import nodes, plan_of


def test_monthly_merge_matches_sql(spark, sf, duck, tmp_path):
    out = cl.attach_clusters_by_month(spark, sf, str(tmp_path / "months"))
    assert_same_rows(out, duck, cl.ATTACH_CLUSTERS_JOB_SQL)


def _save(spark, rows, path, name):
    places.save_places(spark.createDataFrame(rows, "lat double, lon double, cluster int"), name, str(path), 4)


def test_busy_places_and_odd_points(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_SAMPLED", 3)
    _save(spark, [(1.0, 2.0, 7), (1.0, 2.0, 5), (0.0, 3.0, 4), (8.0, 8.0, 1), (None, 1.0, 2)], tmp_path / "p", "busy_places")
    rows = [(i, 1.0, 2.0) for i in range(3000)] + [(5000, -0.0, 3.0), (5001, 9.0, 9.0), (5002, None, 2.0), (5003, float("nan"), 2.0)]
    merged = places.attach_saved_places(spark, spark.createDataFrame(rows, "id int, y double, x double"), "busy_places")
    assert merged.columns == ["id", "y", "x", "cluster"]
    assert sorted((r.id, r.cluster) for r in merged.collect()) == [(i, 5) for i in range(3000)] + [(5000, 4)]


def test_a_merge_shuffles_only_the_incidents(spark, tmp_path):
    _save(spark, [(float(i), 1.0, i) for i in range(50)], tmp_path / "p", "still_places")
    rows = spark.range(100).selectExpr("id", "cast(id AS double) AS y", "1D AS x")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        plan = plan_of(places.attach_saved_places(spark, rows, "still_places"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert nodes(plan, "Exchange") == 1 and "Bucketed: true" in plan
