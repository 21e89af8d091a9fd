"""Hotspot and marginal-count jobs over the clustered incident export.

Each job takes ``(spark, data_dir)`` and reads ``clustered_incidents`` from
that folder; optional keyword arguments carry the report parameters. Beside
each job, a DuckDB statement states what it returns (used by the tests).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.parsing import date_of, hour_of
from precinct.operators import counts, hotspots
from precinct.plans.sql_parts import DATE, HOUR
from precinct.sources.tables import read_clustered


def _area_hour(df: DataFrame) -> dict:
    return {"area": F.col("cluster"), "hour": hour_of("time_text")}


def cluster_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of clustered incident rows per area."""
    out = counts.priors(read_clustered(spark, data_dir), F.col("cluster"), "cluster")
    return out.select(F.col("cluster").cast("int"), "n", "prior")


CLUSTER_PRIORS_SQL = """
SELECT cluster, count(*) AS n, count(*) / (SELECT count(*) FROM clustered_incidents) AS prior
FROM clustered_incidents WHERE cluster IS NOT NULL GROUP BY cluster
"""


def hour_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of rows per hour of day; rows without a valid hour count in N only."""
    out = counts.priors(read_clustered(spark, data_dir), hour_of("time_text"), "hour")
    return out.select(F.col("hour").cast("int"), "n", "prior")


HOUR_PRIORS_SQL = f"""
SELECT hour, count(*) AS n, count(*) / (SELECT count(*) FROM clustered_incidents) AS prior
FROM (SELECT {HOUR} AS hour FROM clustered_incidents) WHERE hour IS NOT NULL GROUP BY hour
"""


def category_counts(spark: SparkSession, data_dir: str, category: str = "VANDALISM") -> DataFrame:
    """Rows of one category per area and per hour, zero for observed values it never hits."""
    df = read_clustered(spark, data_dir)
    m = counts.marginal_counts(df, _area_hour(df), category=category)
    return m.select("dimension", F.col("value").cast("int"), F.col("n_c").cast("bigint").alias("n"))


CATEGORY_COUNTS_SQL = f"""
WITH base AS (SELECT category, cluster AS area, {HOUR} AS hour FROM clustered_incidents)
SELECT 'area' AS dimension, area AS value, count(*) FILTER (WHERE category = 'VANDALISM') AS n
FROM base WHERE area IS NOT NULL GROUP BY area
UNION ALL
SELECT 'hour', hour, count(*) FILTER (WHERE category = 'VANDALISM') FROM base
WHERE hour IS NOT NULL GROUP BY hour
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct categories, weekdays, months, hours and areas."""
    df = read_clustered(spark, data_dir)
    return counts.distinct_counts(df, {
        "categories": F.col("category"), "weekdays": F.col("day_of_week"),
        "months": F.month(date_of("date_text")), "hours": hour_of("time_text"),
        "clusters": F.col("cluster")})


DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT category) AS categories, count(DISTINCT day_of_week) AS weekdays,
       count(DISTINCT month({DATE})) AS months, count(DISTINCT {HOUR}) AS hours,
       count(DISTINCT cluster) AS clusters
FROM clustered_incidents
"""


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense grid of row counts for every observed category and hour, zeros included."""
    df = read_clustered(spark, data_dir).select("category", hour_of("time_text").alias("hour"))
    out = counts.dense_counts(df, "category", "hour")
    return out.select("category", F.col("hour").cast("int"), "n")


FILL_MISSING_COUNTS_SQL = f"""
WITH base AS (SELECT category, {HOUR} AS hour FROM clustered_incidents),
cats AS (SELECT DISTINCT category FROM base WHERE category IS NOT NULL),
hrs AS (SELECT DISTINCT hour FROM base WHERE hour IS NOT NULL),
cnt AS (SELECT category, hour, count(*) AS n FROM base GROUP BY ALL)
SELECT c.category, h.hour, coalesce(cnt.n, 0) AS n
FROM cats c CROSS JOIN hrs h LEFT JOIN cnt ON cnt.category = c.category AND cnt.hour = h.hour
"""


def filter_category(spark: SparkSession, data_dir: str, category: str = "ASSAULT") -> DataFrame:
    """Every clustered incident row whose category equals ``category`` exactly."""
    return read_clustered(spark, data_dir).filter(F.col("category") == F.lit(category))


FILTER_CATEGORY_SQL = "SELECT * FROM clustered_incidents WHERE category = 'ASSAULT'"


def _scores(spark: SparkSession, data_dir: str, category: str, dim: str) -> DataFrame:
    df = read_clustered(spark, data_dir)
    dims = {dim: _area_hour(df)[dim]}
    return hotspots.score_values(df, category, dims)


def score_areas(spark: SparkSession, data_dir: str, category: str = "BURGLARY") -> DataFrame:
    """Smoothed hotspot score of ``category`` for every observed area."""
    s = _scores(spark, data_dir, category, "area")
    return s.select(F.col("value").cast("int").alias("cluster"), "score")


def _score_sql(dim_expr: str, out_name: str, category: str) -> str:
    return f"""
WITH base AS (SELECT category, {dim_expr} AS v FROM clustered_incidents),
tot AS (SELECT count(*) AS total, count(DISTINCT category) AS categories FROM base),
cnt AS (SELECT v, count(*) AS n, count(*) FILTER (WHERE category = '{category}') AS n_c
        FROM base WHERE v IS NOT NULL GROUP BY v)
SELECT CAST(v AS INTEGER) AS {out_name},
       CAST((n_c + 1) * n AS DOUBLE) / CAST((n + categories) * total AS DOUBLE) AS score
FROM cnt, tot
"""


SCORE_AREAS_SQL = _score_sql("cluster", "cluster", "BURGLARY")


def score_hours(spark: SparkSession, data_dir: str, category: str = "BURGLARY") -> DataFrame:
    """Smoothed hotspot score of ``category`` for every observed hour."""
    s = _scores(spark, data_dir, category, "hour")
    return s.select(F.col("value").cast("int").alias("hour"), "score")


SCORE_HOURS_SQL = _score_sql(HOUR, "hour", "BURGLARY")


def top_areas(spark: SparkSession, data_dir: str, category: str = "THEFT", n: int = 10) -> DataFrame:
    """The ``n`` areas with the highest hotspot score for ``category``."""
    s = _scores(spark, data_dir, category, "area")
    ranked = hotspots.rank_within(s, [], "score", ["value"], n)
    return ranked.select(F.col("rank").cast("int"), F.col("value").cast("int").alias("cluster"), "score")


def _top_sql(dim_expr: str, out_name: str, category: str, n: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, {out_name}) AS INTEGER) AS rank, {out_name}, score
FROM ({_score_sql(dim_expr, out_name, category)}) QUALIFY rank <= {n}
"""


TOP_AREAS_SQL = _top_sql("cluster", "cluster", "THEFT", 10)


def top_hours(spark: SparkSession, data_dir: str, category: str = "THEFT", n: int = 10) -> DataFrame:
    """The ``n`` hours of day with the highest hotspot score for ``category``."""
    s = _scores(spark, data_dir, category, "hour")
    ranked = hotspots.rank_within(s, [], "score", ["value"], n)
    return ranked.select(F.col("rank").cast("int"), F.col("value").cast("int").alias("hour"), "score")


TOP_HOURS_SQL = _top_sql(HOUR, "hour", "THEFT", 10)


def hotspot_report(clustered: DataFrame, category: str, n: int = 10) -> DataFrame:
    """Top ``n`` areas and top ``n`` hours of ``category``: ``(dimension, rank, value, score)``."""
    return hotspots.hotspot_report(clustered, category, _area_hour(clustered), n)


def hotspot_report_job(spark: SparkSession, data_dir: str, category: str = "THEFT",
                       n: int = 10) -> DataFrame:
    """The two independent rankings of the hotspot report: ten areas and ten hours."""
    return hotspot_report(read_clustered(spark, data_dir), category, n)


HOTSPOT_REPORT_JOB_SQL = f"""
WITH base AS (SELECT category, cluster AS area, {HOUR} AS hour FROM clustered_incidents),
tot AS (SELECT count(*) AS total, count(DISTINCT category) AS categories FROM base),
dims AS (
  SELECT 'area' AS dimension, area AS value, count(*) AS n,
         count(*) FILTER (WHERE category = 'THEFT') AS n_c
  FROM base WHERE area IS NOT NULL GROUP BY area
  UNION ALL
  SELECT 'hour', hour, count(*), count(*) FILTER (WHERE category = 'THEFT')
  FROM base WHERE hour IS NOT NULL GROUP BY hour),
scored AS (
  SELECT dimension, value,
         CAST((n_c + 1) * n AS DOUBLE) / CAST((n + categories) * total AS DOUBLE) AS score
  FROM dims, tot)
SELECT dimension, CAST(rank AS INTEGER) AS rank, CAST(value AS INTEGER) AS value, score
FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY score DESC, value) AS rank
      FROM scored)
WHERE rank <= 10
"""


def district_name() -> Column:
    """Police district as one spelling: trimmed and upper case (exports carry variants)."""
    return F.upper(F.trim(F.col("district")))


def hotspot_report_by_district(spark: SparkSession, data_dir: str, category: str = "THEFT",
                               n: int = 10) -> DataFrame:
    """The ``n`` police districts where ``category`` is most likely, by the hotspot score.

    Same smoothed score as the area and hour rankings (N all rows, C the
    distinct categories); districts are compared after trimming and upper
    casing, and rows without a district count in N only. Ties go to the
    alphabetically smaller district.
    """
    df = read_clustered(spark, data_dir)
    s = hotspots.score_values(df, category, {"district": district_name()})
    ranked = hotspots.rank_within(s, [], "score", ["value"], n)
    return ranked.select(F.col("rank").cast("int"), F.col("value").alias("district"), "score")


HOTSPOT_REPORT_BY_DISTRICT_SQL = """
WITH base AS (SELECT category, upper(trim(district)) AS district FROM clustered_incidents),
tot AS (SELECT count(*) AS total, count(DISTINCT category) AS categories FROM base),
cnt AS (SELECT district, count(*) AS n, count(*) FILTER (WHERE category = 'THEFT') AS n_c
        FROM base WHERE district IS NOT NULL GROUP BY district)
SELECT CAST(row_number() OVER (ORDER BY score DESC, district) AS INTEGER) AS rank, district, score
FROM (SELECT district,
             CAST((n_c + 1) * n AS DOUBLE) / CAST((n + categories) * total AS DOUBLE) AS score
      FROM cnt, tot)
QUALIFY rank <= 10
"""


def hotspot_report_by_year(spark: SparkSession, data_dir: str, category: str = "THEFT",
                           n: int = 10) -> DataFrame:
    """The top ``n`` areas and hours of ``category`` for each incident year.

    Each year is scored on its own rows (its row count and distinct
    categories), so the rankings show whether hotspots move over time. Rows
    without a valid date belong to no year.
    """
    df = read_clustered(spark, data_dir)
    year = F.year(date_of("date_text"))
    return hotspots.hotspot_report_by(df, category, year, "year", _area_hour(df), n)


HOTSPOT_REPORT_BY_YEAR_SQL = f"""
WITH base AS (SELECT category, cluster AS area, {HOUR} AS hour,
                     CAST(year({DATE}) AS INTEGER) AS year FROM clustered_incidents),
b AS (SELECT * FROM base WHERE year IS NOT NULL),
tot AS (SELECT year, count(*) AS total, count(DISTINCT category) AS categories FROM b GROUP BY year),
dims AS (
  SELECT year, 'area' AS dimension, area AS value, count(*) AS n,
         count(*) FILTER (WHERE category = 'THEFT') AS n_c
  FROM b WHERE area IS NOT NULL GROUP BY year, area
  UNION ALL
  SELECT year, 'hour', hour, count(*), count(*) FILTER (WHERE category = 'THEFT')
  FROM b WHERE hour IS NOT NULL GROUP BY year, hour),
scored AS (
  SELECT d.year, dimension, value,
         CAST((n_c + 1) * n AS DOUBLE) / CAST((n + categories) * total AS DOUBLE) AS score
  FROM dims d JOIN tot t ON d.year = t.year)
SELECT year, dimension, CAST(rank AS INTEGER) AS rank, CAST(value AS INTEGER) AS value, score
FROM (SELECT *, row_number() OVER (PARTITION BY year, dimension ORDER BY score DESC, value) AS rank
      FROM scored)
WHERE rank <= 10
"""


def hotspot_all_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The hotspot report for every category at once."""
    df = read_clustered(spark, data_dir)
    return hotspots.hotspots_for_all(df, _area_hour(df), n)


HOTSPOT_ALL_CATEGORIES_SQL = f"""
WITH base AS (SELECT category, cluster AS area, {HOUR} AS hour FROM clustered_incidents),
tot AS (SELECT count(*) AS total, count(DISTINCT category) AS categories FROM base),
cats AS (SELECT DISTINCT category FROM base WHERE category IS NOT NULL),
vals AS (
  SELECT 'area' AS dimension, area AS value, count(*) AS n FROM base WHERE area IS NOT NULL GROUP BY area
  UNION ALL
  SELECT 'hour', hour, count(*) FROM base WHERE hour IS NOT NULL GROUP BY hour),
pairs AS (
  SELECT 'area' AS dimension, area AS value, category, count(*) AS n_c FROM base
  WHERE area IS NOT NULL AND category IS NOT NULL GROUP BY area, category
  UNION ALL
  SELECT 'hour', hour, category, count(*) FROM base
  WHERE hour IS NOT NULL AND category IS NOT NULL GROUP BY hour, category),
scored AS (
  SELECT c.category, v.dimension, v.value,
         CAST((coalesce(p.n_c, 0) + 1) * v.n AS DOUBLE) / CAST((v.n + t.categories) * t.total AS DOUBLE) AS score
  FROM cats c CROSS JOIN vals v CROSS JOIN tot t
  LEFT JOIN pairs p ON p.dimension = v.dimension AND p.value = v.value AND p.category = c.category)
SELECT category, dimension, CAST(rank AS INTEGER) AS rank, CAST(value AS INTEGER) AS value, score
FROM (SELECT *, row_number() OVER (PARTITION BY category, dimension ORDER BY score DESC, value) AS rank
      FROM scored)
WHERE rank <= 10
"""


def area_hour_hotspots(spark: SparkSession, data_dir: str, category: str = "ROBBERY",
                       n: int = 10) -> DataFrame:
    """Top ``n`` (area, hour) pairs of ``category``, each pair scored as one value."""
    df = read_clustered(spark, data_dir)
    return hotspots.pair_hotspots(df, category, F.col("cluster"), hour_of("time_text"),
                                  ("cluster", "hour"), n)


AREA_HOUR_HOTSPOTS_SQL = f"""
WITH base AS (SELECT category, cluster, {HOUR} AS hour FROM clustered_incidents),
tot AS (SELECT count(*) AS total, count(DISTINCT category) AS categories FROM base),
cnt AS (SELECT cluster, hour, count(*) AS n, count(*) FILTER (WHERE category = 'ROBBERY') AS n_c
        FROM base WHERE cluster IS NOT NULL AND hour IS NOT NULL GROUP BY cluster, hour)
SELECT CAST(row_number() OVER (ORDER BY score DESC, cluster, hour) AS INTEGER) AS rank,
       cluster, hour, score
FROM (SELECT cluster, hour,
             CAST((n_c + 1) * n AS DOUBLE) / CAST((n + categories) * total AS DOUBLE) AS score
      FROM cnt, tot)
QUALIFY rank <= 10
"""


def hotspot_report_from_parts(spark: SparkSession, parts: str | list[str], category: str = "THEFT",
                              n: int = 10) -> DataFrame:
    """The hotspot report over clustered export CSV parts read as one table.

    ``parts`` is a folder, a glob, a list of files or a comma-separated list.
    """
    from precinct.sources.writers import read_clustered_parts

    return hotspot_report(read_clustered_parts(spark, parts), category, n)
