"""CSV export ingestion against DuckDB statements, plus the raw-file reader."""

from __future__ import annotations

import pytest

from precinct.plans import ingest_jobs as ij
from precinct.sources import csv_lines
from tests.conftest import assert_same_rows

CASES = [
    (ij.drop_header_rows, ij.DROP_HEADER_ROWS_SQL),
    (ij.parse_incident_lines, ij.PARSE_INCIDENT_LINES_SQL),
    (ij.incident_csv_ingest, ij.INCIDENT_CSV_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    from tests.conftest import duck_for
    assert_same_rows(job(spark, odd), duck_for("odd"), sql)


# Made-up export lines for the test: quoting, a mid-file header, CR endings, junk.
DIRTY = [
    "Id,Category,DayOfWeek,Date,Time,District,X,Y\r",
    '1,"FRAUD, CARD",Friday,1/2/2015,7:30,NORTH,-122.41,37.79\r',
    "Id,Category,DayOfWeek,Date,Time,District,X,Y",
    "2,THEFT,Friday,02/30/2015,24:00,NORTH,nan,\r",
    "",
    "3,THEFT,\r",
    '4,"say ""hi""",Monday,12/29/2014,00:05,SOUTH,1e2,-0.5',
    '5,"unclosed,Monday,12/29/2014,00:05,SOUTH,1,2',
    "6,THEFT,Monday,12/29/2014,00:05,SOUTH,1,2\r\r",
]


def test_dirty_lines(spark):
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(DIRTY)],
                                  "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in
            csv_lines.typed_incidents(csv_lines.parse_incident_lines(lines)).collect()}
    assert sorted(rows) == [2, 4, 7, 9]
    assert rows[9]["lat"] is None  # only one final carriage return is removed
    assert rows[2]["category"] == "FRAUD, CARD" and rows[2]["hour"] == 7
    assert str(rows[2]["incident_date"]) == "2015-01-02"
    assert rows[4]["incident_date"] is None and rows[4]["hour"] is None and rows[4]["lon"] is None
    assert rows[7]["category"] == 'say "hi"' and rows[7]["lon"] == 100.0 and rows[7]["hour"] == 0
    bad = sorted(r["line_no"] for r in csv_lines.quarantined(lines).collect())
    assert bad == [6, 8]
    kept = csv_lines.drop_header_rows(lines).collect()
    assert len(kept) == len(DIRTY) - 2
    for r in kept:
        original = DIRTY[r["line_no"] - 1]
        assert r["line"] == (original[:-1] if original.endswith("\r") else original)


def test_ingest_job_strips_one_carriage_return(spark, tmp_path):
    from pyspark.sql import functions as F
    from precinct.schemas import INCIDENT_LINES

    folder = tmp_path / "data"
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(DIRTY)], INCIDENT_LINES)
    lines.write.parquet(str(folder / "incident_lines.parquet"))
    out = ij.incident_csv_ingest(spark, str(folder), output_dir=str(tmp_path / "out"))
    row = out.filter(F.col("line_no") == 9).first()
    assert row["lon"] == 1.0 and row["lat"] is None
    assert out.count() == 4


def test_read_export_lines_numbers_lines(spark, tmp_path):
    body_a = "".join(t + "\n" for t in DIRTY)
    body_b = "x,y\r\nlast"
    (tmp_path / "a.csv").write_text(body_a)
    (tmp_path / "b.csv").write_text(body_b)
    got = csv_lines.read_export_lines(spark, str(tmp_path)).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["line"]
    assert by_file["a.csv"] == {i + 1: t for i, t in enumerate(DIRTY)}
    assert by_file["b.csv"] == {1: "x,y\r", 2: "last"}


@pytest.mark.parametrize("broadcast_splits", [100_000, 0])
def test_read_export_lines_numbers_lines_across_splits(spark, tmp_path, broadcast_splits):
    body = "".join(f"{i},line {i}\n" for i in range(1, 3001))
    (tmp_path / "big.csv").write_text(body)
    (tmp_path / "small.csv").write_text("a\nb\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = csv_lines.read_export_lines(spark, str(tmp_path), broadcast_splits=broadcast_splits)
        got = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("big.csv", i, f"{i},line {i}") for i in range(1, 3001)} | {("small.csv", 1, "a"), ("small.csv", 2, "b")}
    assert got == want


def test_read_points_csv_by_header(spark, tmp_path):
    (tmp_path / "p.csv").write_text("Id,X,Y,Note\n1,-122.4,37.7,a\n2,,37.8,b\n3,nan,x,c\n")
    rows = sorted(csv_lines.read_points_csv(spark, str(tmp_path / "p.csv")).collect(),
                  key=lambda r: (r["lat"] is None, r["lat"] or 0))
    assert [tuple(r) for r in rows] == [(37.7, -122.4), (37.8, None), (None, None)]


def test_ingest_writes_typed_rows_and_quarantine_in_one_dataset(spark, sf, tmp_path):
    from precinct.sources.tables import read_lines

    out = str(tmp_path / "ingest")
    typed = ij.incident_csv_ingest(spark, sf, output_dir=out)
    lines = read_lines(spark, sf)
    want_bad = sorted(map(tuple, csv_lines.quarantined(lines).collect()))
    assert sorted(map(tuple, ij.read_quarantine(spark, out).collect())) == want_bad
    assert typed.count() == csv_lines.parse_incident_lines(lines).count()
    both = spark.read.parquet(out)
    assert {r["table"] for r in both.select("table").distinct().collect()} == {"incidents", "quarantine"}
    assert both.filter("table = 'incidents' AND line IS NOT NULL").count() == 0


def test_export_files_ingest_like_the_lines_table(spark, tmp_path):
    files = tmp_path / "exports"
    files.mkdir()
    body = "".join(t + "\n" for t in DIRTY)
    (files / "a.csv").write_text(body)
    (files / "b.csv").write_text(body + "7,ARSON,Sunday,3/4/2016,23:59,EAST,-122.5,37.7")
    from_files = ij.ingest_export_files(spark, str(files), output_dir=str(tmp_path / "out-files"))
    lines = csv_lines.read_export_lines(spark, str(files))
    table = tmp_path / "table"
    lines.write.parquet(str(table / "incident_lines.parquet"))
    from_table = ij.incident_csv_ingest(spark, str(table), output_dir=str(tmp_path / "out-table"))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
    by_line = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]) for r in from_files.collect()}
    assert by_line == {(f, n) for f in ("a.csv", "b.csv") for n in (2, 4, 7, 9)} | {("b.csv", 10)}
    bad = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"])
           for r in ij.read_quarantine(spark, str(tmp_path / "out-files")).collect()}
    assert bad == {(f, n) for f in ("a.csv", "b.csv") for n in (6, 8)}


def test_ingest_of_headers_and_junk_only(spark, tmp_path):
    from precinct.schemas import PARSED_INCIDENTS

    files = tmp_path / "exports"
    files.mkdir()
    # Made-up export holding no data line: headers, a blank line and cut-short lines.
    (files / "empty.csv").write_text(csv_lines.HEADER + "\n\n" + csv_lines.HEADER + "\r\n1,THEFT\n2,\n")
    out = str(tmp_path / "out")
    typed = ij.ingest_export_files(spark, str(files), out)
    assert typed.count() == 0 and typed.schema.fieldNames() == PARSED_INCIDENTS.fieldNames()
    assert sorted(r["line_no"] for r in ij.read_quarantine(spark, out).collect()) == [4, 5]
