"""Loading raw incident CSV exports into the typed incident table.

Jobs take ``(spark, data_dir)`` and read ``incident_lines`` (one row per
text line of the export files) from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from precinct.session import path_kind, scratch_path
from precinct.sources import csv_lines
from precinct.sources.tables import read_lines


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line except copies of the header, with one final carriage return removed."""
    return csv_lines.drop_header_rows(read_lines(spark, data_dir))


# Export lines in DuckDB: final carriage return removed, then classified.
_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
_LINES = f"""
l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM incident_lines),
d AS (SELECT file_name, line_no, regexp_extract_all(',' || line, ',({_FIELD})', 1) AS f FROM l
      WHERE line <> '{csv_lines.HEADER}' AND line <> ''
        AND regexp_full_match(line, '{_FIELD}(?:,{_FIELD}){{7}}')),
u AS (SELECT file_name, line_no,
             list_transform(f, lambda x: nullif(CASE WHEN starts_with(x, '"')
                  THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS f
      FROM d)"""

_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _double(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, {_NUMBER}) AND isfinite(TRY_CAST({expr} AS DOUBLE)) "
            f"THEN TRY_CAST({expr} AS DOUBLE) END")


_PARSED = f"""
p AS (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
             f[2] AS category, f[3] AS day_of_week, f[4] AS date, f[5] AS time, f[6] AS district,
             {_double('f[7]')} AS x, {_double('f[8]')} AS y
      FROM u)"""

DROP_HEADER_ROWS_SQL = f"""
WITH {_LINES.split(',d AS')[0].strip()}
SELECT file_name, line_no, line FROM l WHERE line IS DISTINCT FROM '{csv_lines.HEADER}'
"""


def parse_incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of the exports split into typed fields (CSV quoting, malformed values NULL)."""
    return csv_lines.parse_incident_lines(read_lines(spark, data_dir))


PARSE_INCIDENT_LINES_SQL = f"""
WITH {_LINES}, {_PARSED}
SELECT file_name, line_no, id, category, day_of_week, date, time, district, x, y FROM p
"""


def incident_csv_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the export lines into the typed incident table and set malformed lines aside.

    Reads ``incident_lines`` from ``data_dir`` and runs :func:`ingest_lines`
    into ``output_dir`` (or a fresh folder under the checkpoint folder);
    returns the typed table as written.
    """
    target = output_dir or scratch_path(spark, "incident-ingest")
    return ingest_lines(spark, read_lines(spark, data_dir), target)


def ingest_export_files(spark: SparkSession, paths: str | list[str],
                        output_dir: str | None = None) -> DataFrame:
    """The same load from raw export CSV files (a folder, a glob or a list of paths).

    Files are read as text in parallel splits with exact line numbers (see
    :func:`precinct.sources.csv_lines.read_export_lines`), then loaded by
    :func:`ingest_lines`.
    """
    target = output_dir or scratch_path(spark, "incident-ingest")
    return ingest_lines(spark, csv_lines.read_export_lines(spark, paths), target)


def ingest_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Load ``(file_name, line_no, line)`` export lines in one pass.

    Writes one Parquet dataset under ``target``, partitioned by ``table``:
    ``table=incidents`` holds the typed rows and ``table=quarantine`` the
    malformed lines (``file_name``, ``line_no`` and the raw ``line``; their
    typed columns are NULL). Header copies and empty lines are dropped.
    The counts of lines read, loaded and quarantined are kept beside them (see
    :func:`read_line_counts`). Returns the typed table as written.
    """
    target = target.rstrip("/")
    # Line counts are gathered while the table is written (no extra scan).
    seen = Observation("export lines")
    classified = csv_lines.classify_lines(lines).observe(
        seen, F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("status") == "data").alias("loaded"),
        F.count_if(F.col("status") == "malformed").alias("quarantined"))
    out = csv_lines.ingest_rows(classified)
    out.write.mode("overwrite").partitionBy("table").parquet(target)
    spark.createDataFrame([seen.get], "read long, loaded long, quarantined long").coalesce(1).write.parquet(
        f"{target}/_line_counts")
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The typed incident table written by :func:`incident_csv_ingest` under ``target``."""
    from precinct.schemas import PARSED_INCIDENTS

    return _read(spark, f"{target}/table=incidents", PARSED_INCIDENTS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the lines :func:`incident_csv_ingest` set aside."""
    return _read(spark, f"{target}/table=quarantine", "file_name string, line_no bigint, line string")


def read_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """``(read, loaded, quarantined)``: the line counts of the load into ``target``."""
    return spark.read.parquet(f"{target}/_line_counts")


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A part of the dataset, empty where no line belonged to it."""
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


INCIDENT_CSV_INGEST_SQL = f"""
WITH {_LINES}, {_PARSED}
SELECT file_name, line_no, id AS incident_id, category, day_of_week,
       CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS incident_date,
       time,
       CASE WHEN regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN CAST(split_part(time, ':', 1) AS INTEGER) END AS hour,
       district, x AS lon, y AS lat
FROM p
"""

