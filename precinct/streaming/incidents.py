"""Streaming versions of the incident jobs.

Every function takes a streaming DataFrame (or the folder it comes from),
runs until all currently available input is processed, and leaves its
result in an exactly-once table under ``out``; ``read_*`` functions return
those tables as batch DataFrames. Per-batch logic reuses the batch
operators, so a streamed result equals the batch job over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.functions.geometry import Centroids, nearest
from precinct.functions.parsing import date_of, hour_of, occurred_at, seconds_between, usable_point
from precinct.operators.versions import OFFENCE_KEY, latest_versions
from precinct.schemas import INCIDENTS, PARSED_INCIDENTS
from precinct.sources import csv_lines
from precinct.streaming.runner import (
    batch_sink, merged_table, merging_sink, read_batches, read_latest_snapshot, run_available, write_batch,
)

# -- export lines -> typed incidents -------------------------------------------------------


def ingest_lines(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse streamed export lines into ``out``, setting bad lines aside, in one pass per batch.

    Each micro-batch is written once, partitioned by ``table`` (typed rows
    under ``table=incidents``, malformed lines under ``table=quarantine``)
    and by batch. The header text is fixed and known, so each line is
    classified on its own: files may arrive in any order and a header copy
    anywhere is dropped.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = csv_lines.ingest_rows(csv_lines.classify_lines(batch))
        write_batch(rows, batch_id, out, by=("table",))

    run_available(lines.writeStream.foreachBatch(per_batch), checkpoint)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/table=incidents", PARSED_INCIDENTS)
    return rows.select(*PARSED_INCIDENTS.fieldNames())


def read_stream_quarantine(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/table=quarantine", "file_name string, line_no bigint, line string")
    return rows.select("file_name", "line_no", "line")


# -- running counts ------------------------------------------------------------------------


def category_hour_counts(incidents: DataFrame, out: str, checkpoint: str) -> None:
    """Keep counts per (category, hour) in operator state; each batch writes the full table.

    The table is bounded by categories x hours, so a complete snapshot per
    batch is small; the newest snapshot is the current result.
    """
    counts = (incidents.select("category", hour_of("time_text").alias("hour"))
              .groupBy("category", "hour").agg(F.count(F.lit(1)).alias("n")))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(batch_sink(out)),
                  checkpoint)


def read_category_hour_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_snapshot(spark, out, "category string, hour int, n bigint")


def top_hours_from_counts(counts: DataFrame, category: str, n: int = 10) -> DataFrame:
    """Hotspot ranking of hours from a (category, hour, n) count table.

    N is every row (NULL hours included), C the distinct non-null
    categories; scores and ties as in the batch report. The count table is
    bounded by categories x hours.
    """
    w_all = Window.partitionBy()
    scored = (counts.withColumn("total", F.sum("n").over(w_all))
                    .withColumn("categories", F.size(F.collect_set("category").over(w_all)))
                    .filter(F.col("hour").isNotNull())
                    .groupBy("hour", "total", "categories")
                    .agg(F.sum("n").alias("n_v"),
                         F.sum(F.when(F.col("category") == F.lit(category), F.col("n"))
                               .otherwise(F.lit(0))).alias("n_cv")))
    score = (((F.col("n_cv") + 1) * F.col("n_v")).cast("double")
             / ((F.col("n_v") + F.col("categories")) * F.col("total")).cast("double"))
    ranked = scored.withColumn("score", score).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("hour"))))
    return (ranked.filter(F.col("rank") <= n)
                  .select(F.col("rank").cast("int"), F.col("hour").cast("int"), "score"))


def hotspot_hours(clustered: DataFrame, category: str, out: str, checkpoint: str,
                  n: int = 10) -> None:
    """Maintain the top ``n`` hours of ``category`` as clustered rows stream in."""
    counts = (clustered.select("category", hour_of("time_text").alias("hour"))
              .groupBy("category", "hour").agg(F.count(F.lit(1)).alias("n")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(top_hours_from_counts(batch, category, n), batch_id, out)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint)


def read_hotspot_hours(spark: SparkSession, out: str) -> DataFrame:
    return read_latest_snapshot(spark, out, "rank int, hour int, score double")


# -- row-by-row flags and tags ---------------------------------------------------------------


def late_reports(incidents: DataFrame, out: str, checkpoint: str, days: float = 30.0) -> None:
    """Append rows reported more than ``days`` after the incident (rows without a date skipped)."""
    occurred = occurred_at("date_text", "time_text")
    delay = seconds_between(occurred, "reported_at").cast("double") / F.lit(86_400.0)
    flagged = (incidents.filter(date_of("date_text").isNotNull())
               .select("incident_id", "offence_no", "category", occurred.alias("occurred"),
                       "reported_at", delay.alias("delay_days"))
               .filter(F.col("delay_days") > F.lit(days)))
    run_available(flagged.writeStream.foreachBatch(batch_sink(out)), checkpoint)


def read_late_reports(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "incident_id bigint, offence_no int, category string, "
                                    "occurred timestamp_ntz, reported_at timestamp_ntz, "
                                    "delay_days double")


def area_assignment(incidents: DataFrame, centroids: Centroids, out: str, checkpoint: str) -> None:
    """Append every row with a usable point, tagged with its nearest centroid's area."""
    tagged = (incidents.filter(usable_point("x", "y"))
              .select("incident_id", "offence_no", "reported_at", F.col("y").alias("lat"),
                      F.col("x").alias("lon"))
              .withColumn("_b", nearest("lat", "lon", centroids))
              .withColumn("cluster", F.col("_b.cluster")).drop("_b"))
    run_available(tagged.writeStream.foreachBatch(batch_sink(out)), checkpoint)


def read_area_assignment(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "incident_id bigint, offence_no int, reported_at timestamp_ntz, "
                                    "lat double, lon double, cluster int")


# -- current versions and counts under revisions -------------------------------------------


def current_offences(incidents: DataFrame, out: str, checkpoint: str, table: str) -> None:
    """Merge arriving rows into ``table``, which holds the latest row of each offence.

    An older revision that arrives late never replaces a newer one, and replayed
    batches change nothing. Each batch writes the table anew under ``out`` and then
    puts it in place at once.
    """
    run_available(incidents.writeStream.foreachBatch(merging_sink(out, table, latest_versions)), checkpoint)


def read_current_offences(spark: SparkSession, out: str, table: str) -> DataFrame:
    return merged_table(spark, out, table, INCIDENTS)


_VERSION_SCHEMA = ("incident_id bigint, offence_no int, reported_at timestamp_ntz, "
                   "incident_date date, category string")


def daily_offence_counts(incidents: DataFrame, out: str, checkpoint: str, table: str) -> None:
    """Keep per-day offence counts correct under late rows and revisions.

    ``table`` holds day and category of each offence in its latest version, one row
    each; the counts follow from it, so that a revision moves its offence.
    """
    versions = incidents.select(*OFFENCE_KEY, "reported_at", date_of("date_text").alias("incident_date"), "category")
    run_available(versions.writeStream.foreachBatch(merging_sink(out, table, latest_versions)), checkpoint)


def read_daily_offence_counts(spark: SparkSession, out: str, table: str) -> DataFrame:
    return (merged_table(spark, out, table, _VERSION_SCHEMA).filter(F.col("incident_date").isNotNull())
            .groupBy(F.col("incident_date").alias("day"), "category").agg(F.count(F.lit(1)).alias("offences")))


# -- scoring arriving incidents ----------------------------------------------------------------


def nb_scoring(incidents: DataFrame, model, features, area_points: DataFrame, out: str,
               checkpoint: str) -> None:
    """Predict the category of arriving incidents whose point has a saved area.

    ``area_points`` is ``(y, x, cluster)`` with one row per point. Each
    micro-batch is a batch DataFrame, so it reuses the batch lookup join
    (broadcast under a checked size, else a shuffle join that spreads very
    frequent points) and the batch model's broadcast lookups.
    """
    from precinct.operators import naive_bayes as nb
    from precinct.operators.features import time_features
    from precinct.operators.joins import lookup_join

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = time_features(batch.filter(usable_point("x", "y"))).filter(
            F.col("incident_date").isNotNull() & F.col("hour").isNotNull())
        tagged = lookup_join(rows, area_points, ["y", "x"], "inner")
        preds = nb.predict(tagged, model, features)
        write_batch(preds.select("incident_id", "offence_no", F.col("category").alias("actual"),
                                 "predicted"), batch_id, out)

    run_available(incidents.writeStream.foreachBatch(per_batch), checkpoint)


def read_nb_scoring(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "incident_id bigint, offence_no int, actual string, "
                                    "predicted string")
