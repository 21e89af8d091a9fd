"""Streaming restarts: stop after part of the files, resume, replay a batch; nothing lost or doubled."""

from __future__ import annotations

import glob
import os
import random
import shutil

import pytest

from precinct.plans import ingest_jobs as ij
from precinct.plans import report_jobs as rj
from precinct.plans import stream_jobs as sj
from precinct.schemas import INCIDENT_LINES, INCIDENTS
from precinct.sources.tables import read_incidents, read_lines
from precinct.streaming import incidents as st
from precinct.streaming.runner import file_stream
from tests.conftest import assert_same_rows


def _staged_files(df, folder, parts, seed=5):
    staging = os.path.join(folder, "staging")
    df.repartition(parts).write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "*.parquet")))
    random.Random(seed).shuffle(files)
    return files


def _feed(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


def _drop_last_commit(checkpoint):
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("name", ["daily", "current", "ingest", "counts"])
def test_resume_and_replay(spark, sf, duck, tmp_path, name):
    source, out, ckpt = (str(tmp_path / d) for d in ("source", "out", "ckpt"))
    if name == "ingest":
        files = _staged_files(read_lines(spark, sf), str(tmp_path), 6)
        schema, sql = INCIDENT_LINES, ij.INCIDENT_CSV_INGEST_SQL
        run, read = st.ingest_lines, st.read_ingested
    else:
        files = _staged_files(read_incidents(spark, sf), str(tmp_path), 6)
        schema = INCIDENTS
        run, read, sql = {
            "daily": (st.daily_offence_counts, st.read_daily_offence_counts,
                      sj.STREAM_DAILY_OFFENCE_COUNTS_SQL),
            "current": (st.current_offences, st.read_current_offences,
                        rj.LATEST_OFFENCE_VERSIONS_SQL),
            "counts": (st.category_hour_counts, st.read_category_hour_counts,
                       sj.STREAM_CATEGORY_HOUR_COUNTS_SQL),
        }[name]
    more = [f"restarted_{name}"] if name in ("daily", "current") else []
    _feed(files[:3], source)
    run(file_stream(spark, source, schema), out, ckpt, *more)
    _drop_last_commit(ckpt)
    _feed(files[3:], source)
    run(file_stream(spark, source, schema), out, ckpt, *more)
    assert_same_rows(read(spark, out, *more), duck, sql)
    if name == "current":  # the table itself has one row for each offence
        assert_same_rows(spark.table(*more), duck, sql)


@pytest.mark.parametrize("job, table, sql", [
    (sj.stream_area_assignment, "incidents", sj.STREAM_AREA_ASSIGNMENT_SQL),
    (sj.stream_late_reports, "incidents", sj.STREAM_LATE_REPORTS_SQL),
    (sj.stream_nb_scoring, "incidents", sj.STREAM_NB_SCORING_SQL),
    (sj.stream_hotspot_hours, "clustered_incidents", sj.STREAM_HOTSPOT_HOURS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_go_on_where_they_stopped(spark, sf, duck, tmp_path, job, table, sql):
    folder, out, ckpt = (str(tmp_path / d) for d in ("data", "out", "ckpt"))
    os.makedirs(folder)
    for other in {"incidents", "clustered_incidents", "area_centroids", "area_assignments"} - {table}:
        os.symlink(os.path.join(sf, f"{other}.parquet"), os.path.join(folder, f"{other}.parquet"))
    files = _staged_files(spark.read.parquet(f"{sf}/{table}.parquet"), str(tmp_path), 4)
    _feed(files[:2], f"{folder}/{table}.parquet")
    job(spark, folder, out=out, checkpoint=ckpt)
    _drop_last_commit(ckpt)
    _feed(files[2:], f"{folder}/{table}.parquet")
    assert_same_rows(job(spark, folder, out=out, checkpoint=ckpt), duck, sql)
