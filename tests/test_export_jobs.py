"""Raw exports of several layouts, and the way from export lines to hotspots and predictions."""

from __future__ import annotations

from precinct.plans import classifier_jobs
from precinct.plans.export_jobs import export_to_hotspots_job, ingest_mixed_lines, mixed_export_ingest
from precinct.plans.hotspot_jobs import hotspot_report_from_parts
from precinct.operators import features
from precinct.sources.writers import read_clustered_parts

from .conftest import rows_of


def test_columns_are_found_by_name(spark, tmp_path):
    files = {"a": ["Id,Category,Date,Time,X,Y,Beat", '7,"A, ""B""",1/2/2015,7:05,1.5,2.5,9\r', "", "Id,Category,Date,Time,X,Y,Beat",
                   "8,C,,,nan,,1", "9,cut", '9,"open,,,,,', '9,"a"b,,,,,'],
             "b": ["Y,X,Time,Date,Category,Id,Address", '2.5,1.5,7:05,1/2/2015,"A, ""B""",7,5" pipe']}
    lines = [(f, i + 1, line) for f, own in files.items() for i, line in enumerate(own)]
    target = str(tmp_path / "out")
    got = ingest_mixed_lines(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"), target)
    rows = {(r.file_name, r.line_no): r for r in got.collect()}
    assert sorted(rows) == [("a", 2), ("a", 5), ("b", 2)]
    assert rows["a", 2][2:11] == rows["b", 2][2:11] and rows["a", 2][12:] == rows["b", 2][12:] == (1.5, 2.5)
    assert (rows["a", 2].category, rows["a", 2].hour, rows["b", 2].address) == ('A, "B"', 7, '5" pipe')
    assert rows["a", 5].lon is None and rows["a", 5].description is None
    counts = {tuple(r) for r in spark.read.parquet(f"{target}/_line_counts").collect()}
    assert counts == {("a", 8, 2, 3), ("b", 2, 1, 0)}


def test_every_data_line_is_loaded_or_set_aside(spark, sf, tmp_path):
    target = str(tmp_path / "out")
    loaded = mixed_export_ingest(spark, sf, target).count()
    counts = spark.read.parquet(f"{target}/_line_counts").groupBy().sum("read", "loaded", "quarantined").first()
    assert loaded == counts[1] > 0.9 * counts[0] and counts[2] > 0


def test_export_lines_lead_to_hotspots_and_predictions(spark, sf, tmp_path):
    target = str(tmp_path / "out")
    report = rows_of(export_to_hotspots_job(spark, sf, passes=3, output_dir=target))
    assert {(d, r) for d, r, _, _ in report} == {(d, r) for d in ("area", "hour") for r in range(1, 11)}
    assert sorted(rows_of(hotspot_report_from_parts(spark, f"{target}/clustered"))) == sorted(report)
    rows = features.classifier_rows(read_clustered_parts(spark, f"{target}/clustered"))
    assert classifier_jobs.multinomial_predictions(rows).where("predicted IS NOT NULL").count() > 0
