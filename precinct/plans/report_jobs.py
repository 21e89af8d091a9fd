"""Reports over the incident store and the clustered export.

Offence-level reports count each offence once, in its latest version. The
approximate reports trade exactness for one-pass, mergeable sketches; their
error bounds are stated on each job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.functions.parsing import WEEKDAYS, date_of, hour_of, occurred_at, seconds_between, usable_point
from precinct.operators import sketches
from precinct.operators.joins import BROADCAST_ROWS
from precinct.operators.versions import OFFENCE_KEY, latest_versions
from precinct.plans.sql_parts import DATE, HOUR, MINUTES
from precinct.session import scratch_path
from precinct.sources.tables import read_clustered, read_incidents


def latest_offence_versions(spark: SparkSession, data_dir: str, output_dir: str | None = None
                            ) -> DataFrame:
    """One current row per offence (latest ``reported_at``); written as the current-version table."""
    current = latest_versions(read_incidents(spark, data_dir))
    target = output_dir or scratch_path(spark, "current-offences")
    current.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


LATEST_OFFENCE_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id, offence_no ORDER BY reported_at DESC) AS rn
  FROM incidents) WHERE rn = 1
"""


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offences per month and category, each offence counted in its latest version."""
    slim = read_incidents(spark, data_dir).select(*OFFENCE_KEY, "reported_at", "category",
                                                  "date_text")
    current = latest_versions(slim)
    month = F.trunc(date_of("date_text"), "month")
    return (current.withColumn("month", month).filter(F.col("month").isNotNull())
                   .groupBy("month", "category").agg(F.count(F.lit(1)).alias("offences")))


CATEGORY_MONTHLY_TREND_SQL = f"""
WITH cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id, offence_no ORDER BY reported_at DESC) AS rn
  FROM incidents) WHERE rn = 1)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, category, count(*) AS offences
FROM (SELECT category, {DATE} AS d FROM cur) WHERE d IS NOT NULL GROUP BY ALL
"""


def incident_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field the jobs use: rows, missing values and unusable values, in one scan."""
    df = read_incidents(spark, data_dir)
    checks = {
        "category": F.lit(False),
        "day_of_week": ~F.col("day_of_week").isin(*WEEKDAYS),
        "date_text": date_of("date_text").isNull(),
        "time_text": hour_of("time_text").isNull(),
        "x": F.isnan("x"),
        "y": F.isnan("y"),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, bad in checks.items():
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"m_{name}"))
        aggs.append(F.count_if(F.col(name).isNotNull() & bad).alias(f"i_{name}"))
    one = df.agg(*aggs)
    stacked = ", ".join(f"'{n}', m_{n}, i_{n}" for n in checks)
    return one.selectExpr(f"stack({len(checks)}, {stacked}) AS (field, missing, invalid)", "rows") \
              .select("field", "rows", "missing", "invalid")


INCIDENT_VALIDATION_REPORT_SQL = f"""
SELECT field, rows, missing, invalid FROM (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE category IS NULL) AS mc, 0 AS ic,
    count(*) FILTER (WHERE day_of_week IS NULL) AS mw,
    count(*) FILTER (WHERE day_of_week IS NOT NULL AND day_of_week NOT IN
      ('Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday')) AS iw,
    count(*) FILTER (WHERE date_text IS NULL) AS md,
    count(*) FILTER (WHERE date_text IS NOT NULL AND ({DATE}) IS NULL) AS id,
    count(*) FILTER (WHERE time_text IS NULL) AS mt,
    count(*) FILTER (WHERE time_text IS NOT NULL AND ({HOUR}) IS NULL) AS it,
    count(*) FILTER (WHERE x IS NULL) AS mx, count(*) FILTER (WHERE isnan(x)) AS ix,
    count(*) FILTER (WHERE y IS NULL) AS my, count(*) FILTER (WHERE isnan(y)) AS iy
  FROM incidents) t,
LATERAL (VALUES ('category', mc, ic), ('day_of_week', mw, iw), ('date_text', md, id),
                ('time_text', mt, it), ('x', mx, ix), ('y', my, iy)) v(field, missing, invalid)
"""


def category_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category, weekday and hour, with each combination's share of its category."""
    df = read_clustered(spark, data_dir).select("category", "day_of_week",
                                                hour_of("time_text").alias("hour"))
    counted = df.groupBy("category", "day_of_week", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_category = F.sum("n").over(Window.partitionBy("category"))
    return counted.withColumn("share", F.col("n") / per_category)


CATEGORY_WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT category, day_of_week, hour, n, n / sum(n) OVER (PARTITION BY category) AS share
FROM (SELECT category, day_of_week, {HOUR} AS hour, count(*) AS n FROM clustered_incidents
      GROUP BY ALL)
"""


def area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share, centre, spread, category count and most common category of each area.

    Pass one aggregates per (area, category), a table bounded by the two
    domains, which gives sizes, centres and category counts. Pass two
    measures each row's distance to its area's centre, joining the per-area
    centres (one row per area, kept and counted) as a broadcast when there
    are at most ``BROADCAST_ROWS`` areas.
    """
    df = read_clustered(spark, data_dir)
    per_cat = df.groupBy("cluster", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum("x").alias("sx"))
    # Most rows first, then the smallest category; NULL categories never win.
    rank_key = F.when(F.col("category").isNotNull(), F.struct(-F.col("n"), F.col("category")))
    areas = per_cat.groupBy("cluster").agg(
        F.sum("n").alias("n"), (F.sum("sy") / F.sum("n")).alias("lat"),
        (F.sum("sx") / F.sum("n")).alias("lon"),
        F.count("category").alias("categories"),
        F.min_by("category", rank_key).alias("top_category"))
    # The share's total is taken over the per-area table (one row per area).
    areas = (areas.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
                  .persist(StorageLevel.MEMORY_AND_DISK))
    centres = areas.select(F.col("cluster").alias("_c"), F.col("lat").alias("_la"),
                           F.col("lon").alias("_lo"))
    if areas.count() <= BROADCAST_ROWS:
        centres = F.broadcast(centres)
    spread = (df.join(centres, df["cluster"].eqNullSafe(centres["_c"]))
                .groupBy("cluster").agg(F.avg(F.sqrt(
                    (F.col("y") - F.col("_la")) ** 2 + (F.col("x") - F.col("_lo")) ** 2))
                    .alias("mean_distance")))
    out = areas.join(spread, areas["cluster"].eqNullSafe(spread["cluster"])).drop(spread["cluster"])
    return out.select("cluster", F.col("n").cast("bigint"), "share", "lat", "lon", "mean_distance",
                      F.col("categories").cast("bigint"), "top_category")


AREA_PROFILE_SQL = """
WITH c AS (SELECT cluster, count(*) AS n, avg(y) AS lat, avg(x) AS lon,
                  count(DISTINCT category) AS categories FROM clustered_incidents GROUP BY cluster),
t AS (SELECT cluster, arg_min(category, (-n, category)) AS top_category FROM (
        SELECT cluster, category, count(*) AS n FROM clustered_incidents
        WHERE category IS NOT NULL GROUP BY ALL) GROUP BY cluster),
d AS (SELECT i.cluster, avg(sqrt((i.y - c.lat) ^ 2 + (i.x - c.lon) ^ 2)) AS mean_distance
      FROM clustered_incidents i JOIN c ON i.cluster IS NOT DISTINCT FROM c.cluster GROUP BY i.cluster)
SELECT c.cluster, c.n, c.n / (SELECT count(*) FROM clustered_incidents) AS share, c.lat, c.lon,
       d.mean_distance, c.categories, t.top_category
FROM c JOIN d ON c.cluster IS NOT DISTINCT FROM d.cluster
LEFT JOIN t ON c.cluster IS NOT DISTINCT FROM t.cluster
"""


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact usable-point rows and an estimate of distinct points (within 2%)."""
    df = read_incidents(spark, data_dir).filter(usable_point("x", "y"))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  sketches.approx_distinct(F.struct("y", "x"), sketches.POINTS_RSD)
                  .cast("double").alias("points"))


def approx_distinct_incidents_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and an estimate of distinct incident numbers (within 5%) per area."""
    df = read_clustered(spark, data_dir)
    return df.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        sketches.approx_distinct(F.col("incident_id"), sketches.PER_GROUP_RSD)
        .cast("double").alias("incidents"))


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reporting delay in hours, per category."""
    df = read_incidents(spark, data_dir).filter(date_of("date_text").isNotNull())
    occurred = occurred_at("date_text", "time_text")
    delay = seconds_between(occurred, "reported_at").cast("double") / F.lit(3600.0)
    q = sketches.approx_quantiles(delay, [0.5, 0.9, 0.99])
    out = df.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# Exact delays in DuckDB, for checking the quantile rank bounds.
REPORT_DELAYS_SQL = f"""
SELECT category, epoch_us(reported_at - (d + to_minutes(coalesce(m, 0)))) / 3.6e9 AS delay_hours
FROM (SELECT *, {DATE} AS d, {MINUTES} AS m FROM incidents) WHERE d IS NOT NULL
"""


def approx_top_addresses(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Addresses holding at least ``min_share`` of all incident rows, with their row counts."""
    return sketches.frequent_values(read_incidents(spark, data_dir), "address", min_share)


APPROX_TOP_ADDRESSES_SQL = """
SELECT address, count(*) AS n FROM incidents WHERE address IS NOT NULL GROUP BY address
HAVING count(*) >= 0.01 * (SELECT count(*) FROM incidents)
"""
