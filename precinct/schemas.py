"""Declared schemas of the incident tables the jobs read and write.

Reading with a declared schema skips inference and keeps a job's columns
stable whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per offence version as it landed in the incident store.
INCIDENTS = _schema(
    ("incident_id", LongType()), ("offence_no", IntegerType()), ("category", StringType()),
    ("description", StringType()), ("day_of_week", StringType()), ("date_text", StringType()),
    ("time_text", StringType()), ("district", StringType()), ("resolution", StringType()),
    ("address", StringType()), ("x", DoubleType()), ("y", DoubleType()),
    ("reported_at", TimestampNTZType()),
)

# Incidents that an area fit has given an area number: the analysis export.
CLUSTERED_INCIDENTS = _schema(
    ("incident_id", LongType()), ("category", StringType()), ("day_of_week", StringType()),
    ("date_text", StringType()), ("time_text", StringType()), ("district", StringType()),
    ("x", DoubleType()), ("y", DoubleType()), ("cluster", IntegerType()),
)

# Raw CSV export files, one row per text line in file order.
INCIDENT_LINES = _schema(
    ("file_name", StringType()), ("line_no", LongType()), ("line", StringType()),
)

# Centroids of an area fit.
AREA_CENTROIDS = _schema(("cluster", IntegerType()), ("lat", DoubleType()), ("lon", DoubleType()))

# Saved output of an area fit: one row per clustered point.
AREA_ASSIGNMENTS = _schema(("cluster", IntegerType()), ("lat", DoubleType()), ("lon", DoubleType()))

# Typed incidents parsed from CSV export lines.
PARSED_INCIDENTS = _schema(
    ("file_name", StringType()), ("line_no", LongType()), ("incident_id", LongType()),
    ("category", StringType()), ("day_of_week", StringType()), ("incident_date", DateType()),
    ("time", StringType()), ("hour", IntegerType()), ("district", StringType()),
    ("lon", DoubleType()), ("lat", DoubleType()),
)

TABLES = {
    "incidents": INCIDENTS,
    "clustered_incidents": CLUSTERED_INCIDENTS,
    "incident_lines": INCIDENT_LINES,
    "area_centroids": AREA_CENTROIDS,
    "area_assignments": AREA_ASSIGNMENTS,
}
