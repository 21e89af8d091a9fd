"""Reports that follow areas over time: tested rankings, weekly alerts, and old area numbers in new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.functions.parsing import date_of, hour_of, usable_point
from precinct.operators import kmeans as km
from precinct.operators.counts import over_all_groups
from precinct.plans.sql_parts import DATE, HOUR
from precinct.session import checkpoint_root
from precinct.sources.tables import read_assignments, read_centroids, read_clustered

# Days from a week's start back to the start of the 52nd week before it.
YEAR_DAYS = 52 * 7


def _exact_score(n_c: str, n: str, categories: str) -> list[Column]:
    """Parts of (n_c + 1) * n / (n + C) that order like the exact fraction.

    The whole part and two groups of 13 decimals tell any two different
    fractions apart while counts stay below 10^13.
    """
    den = f"CAST({n} + {categories} AS DECIMAL(19,0))"
    rest = f"(CAST({n_c} + 1 AS DECIMAL(19,0)) * CAST({n} AS DECIMAL(19,0)))"
    parts = []
    for _ in range(3):
        parts.append(F.expr(f"{rest} div {den}"))
        rest = f"(({rest} % {den}) * CAST(10000000000000 AS DECIMAL(14,0)))"
    return parts


def hotspot_backtest(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """How many incidents of each category and year fell in the areas and hours ranked highest before.

    For every year with earlier rows, areas and hours are ranked per category by
    the hotspot score over all earlier years, and the top ``n`` are held against
    the year's own rows. Returns ``(year, category, dimension, incidents, hits,
    hit_pct)``. The incidents are scanned once; all else runs on their counts per
    year, category and value. Rows without a valid date belong to no year, rows
    without a valid hour are in no ranking of hours.
    """
    checkpoint_root(spark)
    dims = {"area": F.col("cluster"), "hour": hour_of("time_text")}
    values = F.array(*[F.struct(F.lit(k).alias("dimension"), v.alias("value")) for k, v in dims.items()])
    counts = (read_clustered(spark, data_dir)
              .select(F.year(date_of("date_text")).alias("year"), "category", F.inline(values))
              .where("year IS NOT NULL")
              .groupBy("year", "category", "dimension", "value").agg(F.count("*").alias("n")).checkpoint())
    years = F.collect_set("year").over(over_all_groups())
    past = (counts.withColumn("later", F.filter(years, lambda y: y > F.col("year")))
            .select(F.explode("later").alias("year"), "category", "dimension", "value", "n")
            .groupBy("year", "category", "dimension", "value").agg(F.sum("n").alias("n_c")))
    categories = past.groupBy("year").agg(F.count_distinct("category").alias("categories"))
    values = (past.where("value IS NOT NULL").groupBy("year", "dimension", "value")
              .agg(F.sum("n_c").alias("n")).join(categories, "year"))
    tested = (counts.where("category IS NOT NULL").groupBy("year", "category", "dimension")
              .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("incidents"))
              .join(categories.select("year"), "year"))
    keys = ["year", "category", "dimension", "value"]
    scored = tested.join(values, ["year", "dimension"]).join(past, keys, "left").na.fill(0, ["n_c"])
    best = Window.partitionBy("year", "category", "dimension").orderBy(
        *(part.desc() for part in _exact_score("n_c", "n", "categories")), "value")
    kept = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(*keys)
    hits = kept.join(counts, keys).groupBy(*keys[:3]).agg(F.sum("n").alias("hits"))
    out = tested.join(hits, keys[:3], "left").na.fill(0, ["hits"])
    return out.select(*keys[:3], "incidents", "hits",
                      F.try_divide(F.col("hits") * F.lit(100.0), F.col("incidents").cast("double")).alias("hit_pct"))


HOTSPOT_BACKTEST_SQL = f"""
WITH dated AS (SELECT CAST(year({DATE}) AS INTEGER) AS year, category, cluster, {HOUR} AS hour
               FROM clustered_incidents WHERE {DATE} IS NOT NULL),
own AS (SELECT year, category, 'area' AS dimension, cluster AS value FROM dated
        UNION ALL SELECT year, category, 'hour', hour FROM dated),
past AS (SELECT y.year, category, dimension, value
         FROM own JOIN (SELECT DISTINCT year FROM own) y ON own.year < y.year),
cats AS (SELECT year, count(DISTINCT category) AS categories FROM past GROUP BY year),
vals AS (SELECT year, dimension, value, count(*) AS n FROM past WHERE value IS NOT NULL GROUP BY ALL),
pairs AS (SELECT year, category, dimension, value, count(*) AS n_c FROM past GROUP BY ALL),
tested AS (SELECT year, category, dimension, count(value) AS incidents FROM own
           WHERE category IS NOT NULL AND year IN (SELECT year FROM cats) GROUP BY ALL),
ranked AS (
  SELECT t.year, t.category, t.dimension, v.value, row_number() OVER (
           PARTITION BY t.year, t.category, t.dimension
           ORDER BY CAST((coalesce(n_c, 0) + 1) * n AS DOUBLE) / (n + categories) DESC, v.value) AS rank
  FROM tested t JOIN cats c ON c.year = t.year
  JOIN vals v ON v.year = t.year AND v.dimension = t.dimension
  LEFT JOIN pairs p ON p.year = t.year AND p.category = t.category AND p.dimension = t.dimension
                   AND p.value = v.value),
hits AS (SELECT year, category, dimension, count(*) AS hits
         FROM own SEMI JOIN (SELECT * FROM ranked WHERE rank <= 10) USING (year, category, dimension, value)
         GROUP BY ALL)
SELECT year, category, dimension, incidents, coalesce(hits, 0) AS hits,
       CASE WHEN incidents > 0 THEN 100.0 * coalesce(hits, 0) / incidents END AS hit_pct
FROM tested LEFT JOIN hits USING (year, category, dimension)
"""


def weekly_area_alerts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per week, the ``n`` pairs of area and category furthest above their average of the past year.

    An incident counts once however often it was exported; weeks start on Monday.
    ``expected`` is the pair's weekly average over the 52 weeks before, quiet weeks
    included, so the first 52 weeks of the data give no alerts. Ties go to the
    smaller area, then category. Returns ``(week_start, rank, cluster, category, n,
    expected)``.
    """
    weekly = (read_clustered(spark, data_dir)
              .select("incident_id", F.trunc(date_of("date_text"), "week").alias("week_start"), "cluster", "category")
              .where("week_start IS NOT NULL").distinct()
              .groupBy("week_start", "cluster", "category").agg(F.count("*").alias("n")))
    year_before = (Window.partitionBy("cluster", "category").orderBy(F.unix_date("week_start"))
                   .rangeBetween(-YEAR_DAYS, -1))
    risen = (weekly.withColumn("past", F.coalesce(F.sum("n").over(year_before), F.lit(0)))
             .withColumn("first", F.min("week_start").over(over_all_groups()))
             .withColumn("excess", F.col("n") * 52 - F.col("past"))
             .where((F.datediff("week_start", "first") >= YEAR_DAYS) & (F.col("excess") > 0)))
    best = Window.partitionBy("week_start").orderBy(F.desc("excess"), "cluster", "category")
    return (risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("week_start", "rank", "cluster", "category", "n", (F.col("past") / 52).alias("expected")))


WEEKLY_AREA_ALERTS_SQL = f"""
WITH once AS (SELECT DISTINCT incident_id, CAST(date_trunc('week', {DATE}) AS DATE) AS week_start, cluster, category
              FROM clustered_incidents WHERE {DATE} IS NOT NULL),
weekly AS (SELECT week_start, cluster, category, count(*) AS n FROM once GROUP BY ALL),
held AS (SELECT w.week_start, w.cluster, w.category, w.n, coalesce(sum(p.n), 0) AS past
         FROM weekly w LEFT JOIN weekly p ON p.cluster = w.cluster AND p.category = w.category
              AND p.week_start < w.week_start AND p.week_start >= w.week_start - {YEAR_DAYS}
         GROUP BY ALL)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start
                        ORDER BY 52 * n - past DESC, cluster, category) AS INTEGER) AS rank,
       cluster, category, n, past / 52 AS expected
FROM held WHERE 52 * n > past AND week_start >= (SELECT min(week_start) FROM weekly) + {YEAR_DAYS}
QUALIFY rank <= 10
"""


def area_number_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area numbers of the saved assignments in terms of the saved centroids.

    Every assignment moves to its nearest centroid. Returns one row per pair of old
    and new number that occurs, with its assignments ``n``, their ``share`` of the
    old area, and ``best`` on the new number that took most of it (ties: the smaller).
    """
    saved = read_assignments(spark, data_dir).where(usable_point("lon", "lat")).withColumnRenamed("cluster", "old_area")
    moved = km.assign(saved, km.collect_centroids(read_centroids(spark, data_dir)), "new_area")
    pairs = moved.groupBy("old_area", "new_area").agg(F.count("*").alias("n"))
    area = Window.partitionBy("old_area")
    return pairs.select("old_area", "new_area", "n", (F.col("n") / F.sum("n").over(area)).alias("share"),
                        (F.row_number().over(area.orderBy(F.desc("n"), "new_area")) == 1).alias("best"))


AREA_NUMBER_CROSSWALK_SQL = """
WITH saved AS (SELECT row_number() OVER () AS id, * FROM area_assignments WHERE NOT isnan(lat) AND NOT isnan(lon)),
moved AS (SELECT a.id, a.cluster AS old_area, arg_min(c.cluster, (
                 (a.lat - c.lat) * (a.lat - c.lat) + (a.lon - c.lon) * (a.lon - c.lon), c.cluster)) AS new_area
          FROM saved a CROSS JOIN area_centroids c GROUP BY ALL),
pairs AS (SELECT old_area, new_area, count(*) AS n FROM moved GROUP BY ALL)
SELECT old_area, new_area, n, n / sum(n) OVER (PARTITION BY old_area) AS share,
       row_number() OVER (PARTITION BY old_area ORDER BY n DESC, new_area) = 1 AS best
FROM pairs
"""
