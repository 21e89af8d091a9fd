"""Physical plans: pruned and filtered scans, map-side combining, no shuffle where none is needed."""

from __future__ import annotations

import contextlib
import io
import re

from precinct.operators.versions import latest_versions
from precinct.plans import classifier_jobs as cj
from precinct.plans import clustering_jobs as cl
from precinct.plans import hotspot_jobs as hj
from precinct.plans import report_jobs as rj
from precinct.sources.csv_lines import classify_lines, ingest_rows, read_export_lines
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def nodes(plan: str, name: str) -> int:
    """How many plan nodes are called ``name`` (one detail header per node)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def read_schemas(plan: str) -> list[str]:
    return [line.split(":", 1)[1].strip() for line in plan.splitlines() if line.startswith("ReadSchema:")]


def test_relational_jobs_stay_in_the_jvm(spark):
    sf = data_dir("sf0.001")
    for job in (hj.hotspot_report_job, hj.hotspot_all_categories, hj.category_counts,
                hj.hotspot_report_by_year, hj.hotspot_report_by_district, cj.contingency_counts,
                rj.category_monthly_trend, rj.incident_validation_report):
        plan = plan_of(job(spark, sf))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_hotspot_scan_reads_only_its_columns_and_combines_map_side(spark):
    plan = plan_of(hj.hotspot_report_job(spark, data_dir("sf0.001")))
    assert read_schemas(plan) == ["struct<category:string,time_text:string,cluster:int>"]
    assert "partial_count" in plan


def test_category_filter_reaches_the_scan(spark):
    plan = plan_of(hj.filter_category(spark, data_dir("sf0.001")))
    assert "EqualTo(category,ASSAULT)" in plan


def test_nearest_centroid_does_not_shuffle(spark):
    plan = plan_of(cl.assign_nearest_centroid(spark, data_dir("sf0.001")))
    assert nodes(plan, "Exchange") == 0
    assert read_schemas(plan) == ["struct<incident_id:bigint,x:double,y:double>"]


def test_prediction_joins_rows_to_broadcast_tables(spark):
    plan = plan_of(cj.predict_categorical_nb(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_latest_versions_reduces_before_the_shuffle(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/incidents.parquet")
    plan = plan_of(latest_versions(rows))
    assert nodes(plan, "WindowGroupLimit") == 2 and "Partial" in plan
    assert nodes(plan, "Exchange") == 1


def test_location_join_broadcasts_under_its_bound(spark):
    from precinct.sources.tables import read_assignments, read_incidents

    sf = data_dir("sf0.001")
    incidents, assignments = read_incidents(spark, sf), read_assignments(spark, sf)
    # Spark's own size-based broadcast is off, so the plans show the library's choice.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan_of(cl.attach_clusters(incidents, assignments))
        big = plan_of(cl.attach_clusters(incidents, assignments, broadcast_rows=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert nodes(small, "BroadcastHashJoin") == 1 and nodes(small, "SortMergeJoin") == 0
    assert nodes(big, "SortMergeJoin") + nodes(big, "ShuffledHashJoin") == 1


def test_measures_of_the_classifier_come_from_counts(spark):
    # What is left to run reads only the counts of alike rows, never the export.
    for job in (cj.categorical_nb_accuracy, cj.nb_confusion_matrix, cj.nb_per_category_metrics, cj.nb_accuracy_by_week):
        plan = plan_of(job(spark, data_dir("sf0.001")))
        assert "clustered_incidents" not in plan and "classifier-counts" in plan, job.__name__


def test_export_files_are_read_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("one\ntwo\n")
    plan = plan_of(read_export_lines(spark, str(tmp_path / "a.csv")))
    assert "Scan text" not in plan and "export-lines" in plan


def test_parsing_of_export_lines_is_compiled(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/incident_lines.parquet")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ingest_rows(classify_lines(lines)).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", buf.getvalue())]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods
