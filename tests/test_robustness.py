"""Inputs that once lost rows or stopped a job: part folders, long fields, time zones, odd text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from precinct.operators import kmeans as km
from precinct.plans import classifier_jobs, clustering_jobs, ingest_jobs, report_jobs, stream_jobs
from precinct.sources import writers
from precinct.sources.csv_lines import HEADER
from precinct.streaming.runner import read_batches

from .conftest import rows_of

TABLES = ("incidents", "clustered_incidents", "incident_lines", "area_centroids", "area_assignments")


@pytest.fixture(scope="module")
def part_folders(spark, sf, tmp_path_factory):
    """The test tables, each as a folder of several part files."""
    base = str(tmp_path_factory.mktemp("parts"))
    for table in TABLES:
        rows = spark.read.parquet(os.path.join(sf, f"{table}.parquet"))
        (rows if table == "incident_lines" else rows.limit(3000)).repartition(3).write.parquet(f"{base}/{table}.parquet")
    return base


def test_streams_read_tables_stored_as_part_folders(spark, part_folders):
    incidents = spark.read.parquet(f"{part_folders}/incidents.parquet")
    counted = stream_jobs.stream_category_hour_counts(spark, part_folders)
    assert counted.agg(F.sum("n")).first()[0] == incidents.count() > 0
    current = stream_jobs.stream_current_offences(spark, part_folders)
    assert current.count() == incidents.select("incident_id", "offence_no").distinct().count()
    typed = stream_jobs.incident_stream_ingest(spark, part_folders)
    assert typed.count() == ingest_jobs.incident_csv_ingest(spark, part_folders).count() > 0
    daily = stream_jobs.stream_daily_offence_counts(spark, part_folders)
    assert 0 < daily.agg(F.sum("offences")).first()[0] <= current.count()
    for job in (stream_jobs.stream_area_assignment, stream_jobs.stream_late_reports,
                stream_jobs.stream_hotspot_hours, stream_jobs.stream_nb_scoring):
        assert job(spark, part_folders).count() > 0


def test_damaged_output_is_an_error_and_missing_output_is_empty(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path / "bad"), "a int").collect()


def test_long_quoted_fields_are_loaded(spark, tmp_path):
    long = "x" * 200_000 + '""' * 50_000
    lines = [("f", 1, HEADER), ("f", 2, f'1,"{long}",Monday,01/02/2015,10:00,D,1.5,2.5'), ("f", 3, "cut,short")]
    target = str(tmp_path / "out")
    typed = ingest_jobs.ingest_lines(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"), target)
    assert [len(r.category) for r in typed.collect()] == [250_000]
    assert tuple(ingest_jobs.read_line_counts(spark, target).first()) == (3, 1, 1)


def test_delays_do_not_depend_on_the_session_time_zone(spark, sf):
    zone = spark.conf.get("spark.sql.session.timeZone")
    want = sorted(rows_of(report_jobs.approx_report_delay_quantiles(spark, sf)), key=str)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(rows_of(report_jobs.approx_report_delay_quantiles(spark, sf)), key=str) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_clustered_parts_keep_text_exactly(spark, tmp_path):
    schema = ("incident_id long, category string, day_of_week string, date_text string, time_text string, "
              "district string, x double, y double, cluster int")
    rows = [(1, "", 'say "hi"', "a,b", "back\\slash", None, 1.0, 2.0, 3), (2, " pad ", '"', "\\", '\\"', "é", 0.1, -2.0, 4)]
    path = str(tmp_path / "parts")
    writers.write_clustered_parts(spark.createDataFrame(rows, schema), path, None)
    assert sorted(tuple(r) for r in writers.read_clustered_parts(spark, path).collect()) == rows
    broken = spark.createDataFrame([(1, "two\nlines", "", "", "", "", 1.0, 2.0, 3)], schema)
    with pytest.raises(Exception, match="line break"):
        writers.write_clustered_parts(broken, str(tmp_path / "broken"), None)


def test_converged_fit_is_stable_and_far_points_are_summed(spark, part_folders):
    found = clustering_jobs.kmeans_converged_fit(spark, part_folders, k=5)
    start = km.collect_centroids(found)
    points = km.weighted_points(km.points_of(spark.read.parquet(f"{part_folders}/incidents.parquet")))
    assert km.lloyd(km.persist_points(points), start, 1).centroids == start
    far = km.weighted_points(spark.createDataFrame([(250_000.5, 1.0), (250_001.5, 1.0)], "lat double, lon double"))
    assert km.lloyd(far, [(1, 0.0, 0.0)], 2).centroids == [(1, 250_001.0, 1.0)]


def test_resumed_fit_ignores_passes_beyond_the_ones_asked_for(spark, part_folders, tmp_path):
    state = str(tmp_path / "state")
    two = rows_of(clustering_jobs.kmeans_resume_job(spark, part_folders, passes=2))
    clustering_jobs.kmeans_resume_job(spark, part_folders, state, passes=4)
    assert rows_of(clustering_jobs.kmeans_resume_job(spark, part_folders, state, passes=2)) == two


def test_multinomial_job_without_training_rows_predicts_nothing(spark, part_folders, tmp_path):
    rows = spark.read.parquet(f"{part_folders}/clustered_incidents.parquet").withColumn("date_text", F.lit("01/08/2015"))
    rows.write.parquet(str(tmp_path / "clustered_incidents.parquet"))  # all in an even week
    report = str(tmp_path / "accuracy")
    out = classifier_jobs.multinomial_nb_job(spark, str(tmp_path), report)
    assert out.count() > 0 and out.where("predicted IS NOT NULL").count() == 0
    assert spark.read.parquet(report).count() == 1


def test_categorical_job_keeps_its_accuracy_beside_the_predictions(spark, part_folders, tmp_path):
    out = classifier_jobs.categorical_nb_job(spark, part_folders, str(tmp_path / "predictions"))
    row = spark.read.parquet(str(tmp_path / "predictions-accuracy")).first()
    assert row.total == out.where("split = 'test'").count() > 0
