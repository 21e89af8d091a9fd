"""Areas of places, kept in buckets for merges that are repeated.

Saved areas rarely change, while incidents arrive every day. The areas are reduced to
one row for each place and written once as a table in buckets by place. A merge then
shuffles the incidents to those buckets and reads the areas where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.parsing import usable_point
from precinct.operators.joins import hot_keys


def _place(y: str, x: str) -> Column:
    """A number for each point. Adding zero makes equal what Spark's joins hold equal: 0.0 and -0.0."""
    return F.xxhash64(F.col(y) + 0.0, F.col(x) + 0.0)


def areas_of_places(assignments: DataFrame) -> DataFrame:
    """One row ``(y, x, cluster)`` for each point with a saved area; the smallest of several areas counts."""
    return (assignments.filter(usable_point("lon", "lat"))
            .groupBy(F.col("lat").alias("y"), F.col("lon").alias("x")).agg(F.min("cluster").alias("cluster")))


def save_places(assignments: DataFrame, table: str, path: str, buckets: int | None = None) -> None:
    """Write the areas of places as ``table`` under ``path``, by default in as many buckets as shuffles have partitions."""
    buckets = buckets or int(assignments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (areas_of_places(assignments).withColumn("place", _place("y", "x")).repartition(buckets, "place")
     .write.bucketBy(buckets, "place").sortBy("place").option("path", path).saveAsTable(table))


def attach_saved_places(spark: SparkSession, incidents: DataFrame, table: str) -> DataFrame:
    """Rows of ``incidents`` whose point has an area in a table of :func:`save_places`, with it as ``cluster``.

    Places that hold a large share of the rows, a bounded list from a sample, get their
    areas by a broadcast, and their rows are spread over all buckets.
    """
    places = spark.table(table).select("place", F.col("y").alias("_y"), F.col("x").alias("_x"), F.col("cluster").alias("_area"))
    rows = incidents.filter(usable_point("x", "y")).withColumn("place", _place("y", "x"))
    hot = [key for key, in hot_keys(rows, ["place"])]
    own = places.where(F.col("place").isin(hot)).select("place", F.col("_y").alias("_hot_y"), F.col("_x").alias("_hot_x"), F.col("_area").alias("_hot_area"))
    # Differences instead of equalities, so that the place alone decides where rows meet.
    at = lambda y, x: (F.abs(F.col("y") - F.col(y)) <= 0) & (F.abs(F.col("x") - F.col(x)) <= 0)
    tagged = rows.join(F.broadcast(own).withColumnRenamed("place", "_hot"), (F.col("place") == F.col("_hot")) & at("_hot_y", "_hot_x"), "left")
    spread = F.when(F.col("_hot").isNull(), F.col("place")).otherwise(F.xxhash64(*map(F.col, incidents.columns)))
    tagged = tagged.withColumn("_to", spread)
    met = tagged.join(places, (F.col("_to") == places["place"]) & at("_y", "_x"), "left")
    area = F.coalesce("_hot_area", "_area")
    return met.where(area.isNotNull()).select(*incidents.columns, area.alias("cluster"))
