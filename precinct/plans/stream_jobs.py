"""Streaming jobs over the incident tables, run until all available files are processed.

Each job takes ``(spark, data_dir)``, streams the named table's files from
that folder, keeps its progress and state in a
checkpoint under the session's checkpoint folder, and returns its result
table. ``out`` and ``checkpoint`` may be given to resume an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators import kmeans as km
from precinct.operators import naive_bayes as nb
from precinct.operators.features import time_features
from precinct.functions.parsing import usable_point
from precinct.plans import classifier_jobs as cj
from precinct.plans.sql_parts import DATE, HOUR, MINUTES, USABLE_POINT
from precinct.schemas import CLUSTERED_INCIDENTS, INCIDENT_LINES, INCIDENTS
from precinct.session import path_kind, scratch_path
from precinct.sources.tables import read_assignments, read_centroids, read_clustered, table_path
from precinct.streaming import incidents as st
from precinct.streaming.runner import file_stream


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    base = scratch_path(spark, name) if out is None or checkpoint is None else None
    return (out or f"{base}/out").rstrip("/"), (checkpoint or f"{base}/checkpoint").rstrip("/")


def _stream(spark: SparkSession, data_dir: str, table: str, schema,
            files_per_batch: int | None = None) -> DataFrame:
    """Stream a table that is a folder of part files, or a single file beside other tables."""
    path = table_path(data_dir, table)
    if path_kind(spark, path) == "file":  # a stream's path must be a folder
        return file_stream(spark, data_dir, schema, f"{table}.parquet", files_per_batch)
    return file_stream(spark, path, schema, None, files_per_batch)


def incident_stream_ingest(spark: SparkSession, data_dir: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Typed incidents from export lines streamed a file at a time (bad lines quarantined)."""
    out, checkpoint = _paths(spark, "stream-ingest", out, checkpoint)
    st.ingest_lines(_stream(spark, data_dir, "incident_lines", INCIDENT_LINES, 1), out, checkpoint)
    return st.read_ingested(spark, out)


def stream_category_hour_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Running row counts per category and hour of streamed incidents."""
    out, checkpoint = _paths(spark, "stream-category-hours", out, checkpoint)
    st.category_hour_counts(_stream(spark, data_dir, "incidents", INCIDENTS), out, checkpoint)
    return st.read_category_hour_counts(spark, out)


STREAM_CATEGORY_HOUR_COUNTS_SQL = f"""
SELECT category, {HOUR} AS hour, count(*) AS n FROM incidents GROUP BY ALL
"""


def stream_hotspot_hours(spark: SparkSession, data_dir: str, category: str = "THEFT",
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Top ten hours of ``category`` maintained over streamed clustered rows."""
    out, checkpoint = _paths(spark, "stream-hotspot-hours", out, checkpoint)
    src = _stream(spark, data_dir, "clustered_incidents", CLUSTERED_INCIDENTS)
    st.hotspot_hours(src, category, out, checkpoint)
    return st.read_hotspot_hours(spark, out)


def _top_hours_sql() -> str:
    from precinct.plans.hotspot_jobs import TOP_HOURS_SQL
    return TOP_HOURS_SQL


STREAM_HOTSPOT_HOURS_SQL = _top_hours_sql()


def stream_late_reports(spark: SparkSession, data_dir: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Streamed incident rows reported more than 30 days after they happened."""
    out, checkpoint = _paths(spark, "stream-late-reports", out, checkpoint)
    st.late_reports(_stream(spark, data_dir, "incidents", INCIDENTS), out, checkpoint)
    return st.read_late_reports(spark, out)


STREAM_LATE_REPORTS_SQL = f"""
SELECT incident_id, offence_no, category, occurred, reported_at,
       epoch_us(reported_at - occurred) / 86400e6 AS delay_days
FROM (SELECT *, CAST(d AS TIMESTAMP) + to_minutes(coalesce(m, 0)) AS occurred
      FROM (SELECT *, {DATE} AS d, {MINUTES} AS m FROM incidents) WHERE d IS NOT NULL)
WHERE epoch_us(reported_at - occurred) > 30 * 86400e6
"""


def stream_area_assignment(spark: SparkSession, data_dir: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Streamed incident rows with a usable point, tagged with the nearest saved area."""
    out, checkpoint = _paths(spark, "stream-areas", out, checkpoint)
    cents = km.collect_centroids(read_centroids(spark, data_dir))
    st.area_assignment(_stream(spark, data_dir, "incidents", INCIDENTS), cents, out, checkpoint)
    return st.read_area_assignment(spark, out)


STREAM_AREA_ASSIGNMENT_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, incident_id, offence_no, reported_at, y AS lat, x AS lon
           FROM incidents WHERE {USABLE_POINT}),
d AS (SELECT p.*, c.cluster,
             (p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon) AS d2
      FROM p CROSS JOIN area_centroids c)
SELECT incident_id, offence_no, reported_at, lat, lon, arg_min(cluster, (d2, cluster)) AS cluster
FROM d GROUP BY rid, incident_id, offence_no, reported_at, lat, lon
"""


def stream_current_offences(spark: SparkSession, data_dir: str, out: str | None = None,
                            checkpoint: str | None = None, table: str = "current_offences") -> DataFrame:
    """Current version of every offence after upserting streamed incident rows into ``table``."""
    out, checkpoint = _paths(spark, "stream-current", out, checkpoint)
    st.current_offences(_stream(spark, data_dir, "incidents", INCIDENTS), out, checkpoint, table)
    return st.read_current_offences(spark, out, table)


def stream_daily_offence_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                                checkpoint: str | None = None, table: str = "offence_days") -> DataFrame:
    """Offences per day and category, each in its latest version, kept under revisions in ``table``."""
    out, checkpoint = _paths(spark, "stream-daily", out, checkpoint)
    st.daily_offence_counts(_stream(spark, data_dir, "incidents", INCIDENTS), out, checkpoint, table)
    return st.read_daily_offence_counts(spark, out, table)


STREAM_DAILY_OFFENCE_COUNTS_SQL = f"""
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id, offence_no ORDER BY reported_at DESC) AS rn
  FROM incidents) WHERE rn = 1)
SELECT d AS day, category, count(*) AS offences
FROM (SELECT category, {DATE} AS d FROM cur) WHERE d IS NOT NULL GROUP BY ALL
"""


def stream_nb_scoring(spark: SparkSession, data_dir: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Category predictions for streamed incidents, from a model fitted on the clustered export."""
    out, checkpoint = _paths(spark, "stream-nb", out, checkpoint)
    rows = time_features(read_clustered(spark, data_dir)).filter(
        F.col("incident_date").isNotNull() & F.col("hour").isNotNull())
    features = cj.nb_features()
    model = nb.fit_categorical_nb(rows, features)
    points = (read_assignments(spark, data_dir).filter(usable_point("lon", "lat"))
              .groupBy(F.col("lat").alias("y"), F.col("lon").alias("x"))
              .agg(F.min("cluster").alias("cluster")))
    st.nb_scoring(_stream(spark, data_dir, "incidents", INCIDENTS), model, features, points,
                  out, checkpoint)
    return st.read_nb_scoring(spark, out)


STREAM_NB_SCORING_SQL = f"""
WITH train AS (
  SELECT category, day_of_week AS weekday, CAST(month(d) AS VARCHAR) AS month,
         CAST(h AS VARCHAR) AS hour, CAST(cluster AS VARCHAR) AS cluster
  FROM (SELECT *, {DATE} AS d, {HOUR} AS h FROM clustered_incidents)
  WHERE d IS NOT NULL AND h IS NOT NULL),
a AS (SELECT lat, lon, min(cluster) AS cluster FROM area_assignments
      WHERE NOT isnan(lat) AND NOT isnan(lon) GROUP BY lat, lon),
test AS (
  SELECT row_number() OVER () AS rid, i.incident_id, i.offence_no, i.category AS actual,
         i.day_of_week AS weekday, CAST(month(i.d) AS VARCHAR) AS month,
         CAST(i.h AS VARCHAR) AS hour, CAST(a.cluster AS VARCHAR) AS cluster
  FROM (SELECT *, {DATE} AS d, {HOUR} AS h FROM incidents) i
  JOIN a ON i.y = a.lat AND i.x = a.lon
  WHERE i.d IS NOT NULL AND i.h IS NOT NULL AND i.x IS NOT NULL AND i.y IS NOT NULL
    AND NOT isnan(i.x) AND NOT isnan(i.y)),
cls AS (SELECT category, count(*) AS nc FROM train WHERE category IS NOT NULL GROUP BY category),
tot AS (SELECT sum(nc) AS total FROM cls),
card AS (SELECT count(DISTINCT weekday) AS vw, count(DISTINCT month) AS vm,
                count(DISTINCT hour) AS vh, count(DISTINCT cluster) AS vc FROM train
         WHERE category IS NOT NULL),
cw AS (SELECT category, weekday AS value, count(*) AS n FROM train GROUP BY ALL),
cm AS (SELECT category, month AS value, count(*) AS n FROM train GROUP BY ALL),
ch AS (SELECT category, hour AS value, count(*) AS n FROM train GROUP BY ALL),
cc AS (SELECT category, cluster AS value, count(*) AS n FROM train GROUP BY ALL),
scores AS (
  SELECT t.rid, t.incident_id, t.offence_no, t.actual, c.category,
         ln(c.nc / tot.total)
         + ln((coalesce(cw.n, 0) + 1) / (c.nc + card.vw))
         + ln((coalesce(cm.n, 0) + 1) / (c.nc + card.vm))
         + ln((coalesce(ch.n, 0) + 1) / (c.nc + card.vh))
         + ln((coalesce(cc.n, 0) + 1) / (c.nc + card.vc)) AS log_score
  FROM test t CROSS JOIN cls c CROSS JOIN tot CROSS JOIN card
  LEFT JOIN cw ON cw.category = c.category AND cw.value = t.weekday
  LEFT JOIN cm ON cm.category = c.category AND cm.value = t.month
  LEFT JOIN ch ON ch.category = c.category AND ch.value = t.hour
  LEFT JOIN cc ON cc.category = c.category AND cc.value = t.cluster)
SELECT incident_id, offence_no, actual,
       arg_min(category, (-round(log_score, 9), category)) AS predicted
FROM scores GROUP BY rid, incident_id, offence_no, actual
"""
