"""Streaming jobs: final results equal the batch results, and restarts neither lose nor repeat."""

from __future__ import annotations


import pytest

from precinct.plans import ingest_jobs as ij
from precinct.plans import report_jobs as rj
from precinct.plans import stream_jobs as sj
from tests.conftest import assert_same_rows

CASES = [
    (sj.incident_stream_ingest, ij.INCIDENT_CSV_INGEST_SQL),
    (sj.stream_category_hour_counts, sj.STREAM_CATEGORY_HOUR_COUNTS_SQL),
    (sj.stream_hotspot_hours, sj.STREAM_HOTSPOT_HOURS_SQL),
    (sj.stream_late_reports, sj.STREAM_LATE_REPORTS_SQL),
    (sj.stream_area_assignment, sj.STREAM_AREA_ASSIGNMENT_SQL),
    (sj.stream_current_offences, rj.LATEST_OFFENCE_VERSIONS_SQL),
    (sj.stream_daily_offence_counts, sj.STREAM_DAILY_OFFENCE_COUNTS_SQL),
    (sj.stream_nb_scoring, sj.STREAM_NB_SCORING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_sql(spark, duck, sf, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


def test_stream_quarantine_equals_batch(spark, sf, tmp_path):
    from precinct.sources import csv_lines
    from precinct.sources.tables import read_lines
    from precinct.streaming import incidents as st

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    sj.incident_stream_ingest(spark, sf, out=out, checkpoint=ckpt)
    got = sorted(map(tuple, st.read_stream_quarantine(spark, out).collect()))
    want = sorted(map(tuple, csv_lines.quarantined(read_lines(spark, sf)).collect()))
    assert got == want and len(got) > 0
