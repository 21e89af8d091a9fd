"""Laws the results obey: shares sum to one, splits partition the rows, layout does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from precinct.functions.parsing import hour_of
from precinct.operators import hotspots
from precinct.operators import kmeans as km
from precinct.operators.features import classifier_rows
from precinct.plans import classifier_jobs as cj
from precinct.plans import hotspot_jobs as hj
from precinct.sources.tables import read_clustered, read_incidents


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_area_priors_sum_to_one(spark, sf):
    assert _sum(hj.cluster_priors(spark, sf), "prior") == pytest.approx(1.0)


def test_hour_priors_and_missing_hours_sum_to_one(spark, sf):
    rows = read_clustered(spark, sf)
    missing = rows.filter(hour_of("time_text").isNull()).count() / rows.count()
    assert _sum(hj.hour_priors(spark, sf), "prior") + missing == pytest.approx(1.0)


def test_category_priors_sum_to_one(spark, sf):
    assert _sum(cj.category_priors(spark, sf), "prior") == pytest.approx(1.0)


def test_likelihoods_sum_to_one_per_class_and_feature(spark, sf):
    table = cj.fit_categorical_nb(spark, sf).filter(F.col("value").isNotNull())
    sums = table.groupBy("category", "feature").agg(F.sum("likelihood").alias("s")).collect()
    assert len(sums) > 0
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_week_parity_split_is_disjoint_and_complete(spark, sf):
    split = cj.week_parity_split(spark, sf)
    counts = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count("*").alias("n")).collect()}
    dated = split.filter(F.col("incident_date").isNotNull()).count()
    assert set(counts) <= {"train", "test", None}
    assert counts["train"] + counts["test"] == dated
    assert counts.get(None, 0) == split.count() - dated


def test_top_up_only_moves_test_rows_into_training(spark, sf):
    parity = cj.week_parity_split(spark, sf).filter(F.col("split").isNotNull())
    topped = cj.top_up_training(spark, sf)
    by = {r["split"]: r["n"] for r in topped.groupBy("split").agg(F.count("*").alias("n")).collect()}
    before = {r["split"]: r["n"] for r in parity.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert by["train"] + by["test"] == before["train"] + before["test"]
    assert by["train"] > before["train"] and by["test"] < before["test"]
    assert topped.filter((F.col("iso_week") % 2 == 1) & (F.col("split") != "train")).count() == 0


def test_hotspot_report_ignores_layout(spark, sf):
    rows = read_clustered(spark, sf)
    dims = {"area": F.col("cluster"), "hour": hour_of("time_text")}
    plain = hotspots.hotspot_report(rows, "THEFT", dims).collect()
    shuffled = hotspots.hotspot_report(rows.repartition(7, "category"), "THEFT", dims).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, shuffled))


def test_kmeans_passes_ignore_layout(spark):
    from tests.conftest import data_dir

    points = km.points_of(read_incidents(spark, data_dir("sf0.001")))
    start = km.collect_centroids(km.seed_centroids(km.weighted_points(points), 10))
    results = []
    for layout in (points, points.repartition(13), points.repartition(3, "lon")):
        pw = km.persist_points(km.weighted_points(layout))
        results.append(km.lloyd(pw, start, 5).centroids)
        pw.unpersist()
    assert results[0] == results[1] == results[2]


def test_classifier_ignores_layout(spark, sf):
    rows = classifier_rows(read_clustered(spark, sf))
    plain = cj.categorical_predictions(rows).select("incident_id", "actual", "predicted")
    moved = cj.categorical_predictions(rows.repartition(5)).select("incident_id", "actual", "predicted")
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, moved.collect()), key=str)
