"""Complete the clustered export: every located incident gets the area of the nearest saved place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators.nearest_places import attach_nearest
from precinct.session import scratch_path, stored
from precinct.sources import writers
from precinct.sources.tables import read_assignments, read_incidents


def _finite(*names: str) -> Column:
    """True where all coordinates are finite numbers (NaN sorts above infinity)."""
    each = [F.abs(F.col(name)) < float("inf") for name in names]
    return each[0] & each[1]


def attach_nearest_area_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Incident rows with the area of the nearest assigned point and the distance to it, in degrees.

    Rows of either table without two finite coordinates are left out; repeated
    incident rows are kept. The clustered export is written as CSV parts with a
    header line to ``output_dir`` (or a fresh folder under the checkpoint folder).
    """
    incidents = read_incidents(spark, data_dir).where(_finite("x", "y")).select(*writers.CLUSTERED_COLUMNS[:-1])
    places = read_assignments(spark, data_dir).select(F.col("lon").alias("x"), F.col("lat").alias("y"), "cluster")
    rows = stored(attach_nearest(incidents, places.where(_finite("x", "y"))), "nearest-areas")
    writers.write_clustered_parts(rows, output_dir or scratch_path(spark, "completed-export"), None)
    return rows


ATTACH_NEAREST_AREA_SQL = """
WITH places AS (SELECT lon, lat, min(cluster) AS cluster FROM area_assignments
                WHERE isfinite(lon) AND isfinite(lat) GROUP BY ALL),
points AS (SELECT DISTINCT x, y FROM incidents WHERE isfinite(x) AND isfinite(y)),
pairs AS (SELECT x, y, cluster, (x - lon) * (x - lon) + (y - lat) * (y - lat) AS d2 FROM points CROSS JOIN places),
nearest AS (SELECT x, y, min((d2, cluster)) AS b FROM pairs GROUP BY x, y)
SELECT incident_id, category, day_of_week, date_text, time_text, district, i.x, i.y, b[2] AS cluster, sqrt(b[1]) AS distance
FROM incidents i JOIN nearest n ON i.x = n.x AND i.y = n.y
"""
