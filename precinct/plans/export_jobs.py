"""From raw export files to analysis: exports of any layout, and hotspots in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.parsing import date_of, finite_double, hour_of, strip_final_cr, unquote, whole_number
from precinct.operators import kmeans as km
from precinct.plans.hotspot_jobs import hotspot_report
from precinct.plans.ingest_jobs import incident_csv_ingest
from precinct.session import path_kind, scratch_path, stored
from precinct.sources import writers
from precinct.sources.tables import read_centroids, table_path

# A field is quoted, or plain text that does not begin with a quote.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# Column of the typed table, the header's name for it, and its type's parser.
_COLUMNS: dict[str, tuple[str, object]] = {
    "incident_id": ("Id", whole_number), "category": ("Category", None), "description": ("Description", None),
    "day_of_week": ("DayOfWeek", None), "incident_date": ("Date", date_of), "time": ("Time", None),
    "hour": ("Time", hour_of), "district": ("District", None), "resolution": ("Resolution", None),
    "address": ("Address", None), "lon": ("X", finite_double), "lat": ("Y", finite_double),
}
_TYPED = ("file_name string, line_no bigint, incident_id bigint, category string, description string, "
          "day_of_week string, incident_date date, time string, hour int, district string, resolution string, "
          "address string, lon double, lat double")


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def ingest_mixed_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Load ``(file_name, line_no, line)`` of exports whose headers differ, finding columns by name.

    A file's first line is its header; copies of it and empty lines are dropped.
    Lines with an unclosed quote, text after a closing quote or another number of
    fields than their header are set aside. Under ``target`` the typed rows lie in
    ``table=incidents``, the others in ``table=quarantine`` and the lines read,
    loaded and set aside per file in ``_line_counts``. Returns the typed rows;
    columns that a file lacks are NULL.
    """
    lines = lines.select("file_name", "line_no", strip_final_cr("line").alias("line"))
    heads = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("head"))
    rows = lines.join(heads, "file_name").withColumn("f", _fields(F.col("line")))
    # Fields and their commas make up the whole line only if every field is well formed.
    whole = F.aggregate("f", F.lit(0), lambda n, x: n + F.length(x) + 1) == F.length("line") + 1
    rows = rows.withColumn("names", F.transform(_fields(F.col("head")), unquote)).withColumn(
        "table", F.when((F.col("line") == F.col("head")) | (F.col("line") == ""), "dropped")
        .when(whole & (F.size("f") == F.size("names")), "incidents").otherwise("quarantine"))

    def value(name: str, parse) -> Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        text = F.when(at > 0, unquote(F.element_at("f", F.when(at > 0, at))))
        text = F.when(F.col("table") == "incidents", text)
        return parse(text) if parse else text

    typed = rows.select("file_name", "line_no", *(value(*how).alias(c) for c, how in _COLUMNS.items()),
                        F.when(F.col("table") == "quarantine", F.col("line")).alias("line"), "table")
    target = target.rstrip("/")
    typed.where("table <> 'dropped'").write.mode("overwrite").partitionBy("table").parquet(target)
    rows.groupBy("file_name").agg(F.count("*").alias("read"), F.count_if(F.col("table") == "incidents").alias("loaded"),
                                  F.count_if(F.col("table") == "quarantine").alias("quarantined")
                                  ).write.parquet(f"{target}/_line_counts")
    if path_kind(spark, f"{target}/table=incidents") is None:
        return spark.createDataFrame([], _TYPED)
    return spark.read.schema(_TYPED).parquet(f"{target}/table=incidents")


def mixed_export_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the exports of several record systems into one typed incident table."""
    lines = spark.read.parquet(table_path(data_dir, "mixed_export_lines"))
    return ingest_mixed_lines(spark, lines, output_dir or scratch_path(spark, "mixed-ingest"))


def clustered_from_typed(typed: DataFrame, centroids: km.Centroids) -> DataFrame:
    """Loaded incidents with a point as rows of the clustered export, in the area of the nearest centroid."""
    located = km.assign(typed.where("lat IS NOT NULL AND lon IS NOT NULL"), centroids)
    return located.select("incident_id", "category", "day_of_week",
                          F.date_format("incident_date", "MM/dd/yyyy").alias("date_text"),
                          F.col("time").alias("time_text"), "district", F.col("lon").alias("x"), F.col("lat").alias("y"),
                          "cluster")


def export_to_hotspots_job(spark: SparkSession, data_dir: str, category: str = "THEFT", passes: int = 30,
                           output_dir: str | None = None) -> DataFrame:
    """Raw export lines to areas, and on to the likeliest areas and hours of ``category``.

    Loads the lines, refits the saved centroids to their points, and writes the
    assignments and the clustered export as CSV (``areas`` and ``clustered`` under
    ``output_dir``), which the hotspot and classifier jobs read.
    """
    target = (output_dir or scratch_path(spark, "export-hotspots")).rstrip("/")
    typed = incident_csv_ingest(spark, data_dir, f"{target}/loaded")
    points = km.persist_points(km.weighted_points(
        typed.where("lat IS NOT NULL AND lon IS NOT NULL").select("lat", "lon")))
    fit = km.lloyd(points, km.collect_centroids(read_centroids(spark, data_dir)), passes)
    points.unpersist()
    clustered = stored(clustered_from_typed(typed, fit.centroids), "clustered-rows")
    writers.write_assignments(clustered.select("cluster", F.col("y").alias("lat"), F.col("x").alias("lon")), f"{target}/areas")
    writers.write_clustered_parts(clustered, f"{target}/clustered", None)
    return hotspot_report(clustered, category)
