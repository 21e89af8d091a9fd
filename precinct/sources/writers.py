"""CSV sinks for assignments, clustered exports and predictions.

Doubles are written with Java's shortest round-trip text, so a folder read
back with the same schema yields identical values. NULL becomes an empty
field; fields holding commas or quotes are quoted; empty text stays apart from NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Header of the clustered export, in column order.
CLUSTERED_HEADER = ("Id", "Category", "DayOfWeek", "Date", "Time", "District", "X", "Y", "Cluster")
CLUSTERED_COLUMNS = ("incident_id", "category", "day_of_week", "date_text", "time_text",
                     "district", "x", "y", "cluster")


def _csv_writer(df: DataFrame, mode: str):
    # Spark trims field text when writing CSV unless told not to; text must survive as written.
    # Quotes are doubled, as export lines have them, and a line break inside a field is refused.
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            text = F.col(field.name)
            df = df.withColumn(field.name, F.when(text.rlike("[\\r\\n]"), F.raise_error(
                F.lit(f"column {field.name} holds a line break, which a CSV part cannot keep"))).otherwise(text))
    return (df.write.mode(mode).option("ignoreLeadingWhiteSpace", "false").option("escape", '"')
              .option("ignoreTrailingWhiteSpace", "false"))


# Stands for a quoted empty field while reading, where Spark would make it NULL.
_EMPTY = "\x01"


def _csv_reader(spark: SparkSession, schema: StructType):
    return spark.read.schema(schema).option("mode", "FAILFAST").option("escape", '"').option("emptyValue", _EMPTY)


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def write_headerless_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV parts without a header line."""
    _csv_writer(df, mode).option("header", "false").csv(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _restore_empty(_csv_reader(spark, schema).option("header", "false").csv(path))


def write_assignments(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``cluster, lat, lon`` per row as headerless CSV: three plain columns per line."""
    write_headerless_csv(df.select("cluster", "lat", "lon"), path, mode)


def write_clustered_parts(df: DataFrame, path: str, parts: int | None = 4,
                          mode: str = "errorifexists") -> None:
    """Write the clustered export as CSV parts, each starting with the header line.

    ``parts`` fixes the number of files (a round-robin repartition); ``None``
    keeps one file per partition.
    """
    out = df.select(*[df[c].alias(h) for c, h in zip(CLUSTERED_COLUMNS, CLUSTERED_HEADER)])
    if parts:
        out = out.repartition(parts)
    _csv_writer(out, mode).option("header", "true").csv(path)


def read_clustered_parts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read clustered export parts (a folder, a glob, a list, or a comma-separated list) as one table."""
    from precinct.schemas import CLUSTERED_INCIDENTS

    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    header_schema = StructType([
        f.__class__(h, f.dataType, True) for f, h in zip(CLUSTERED_INCIDENTS.fields, CLUSTERED_HEADER)])
    df = _restore_empty(_csv_reader(spark, header_schema).option("header", "true")
                        .option("enforceSchema", "false").csv(paths))
    return df.select(*[df[h].alias(c) for c, h in zip(CLUSTERED_COLUMNS, CLUSTERED_HEADER)])
