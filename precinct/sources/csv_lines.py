"""Raw incident CSV exports: from text lines to a typed incident table.

Exports carry the fields ``Id,Category,DayOfWeek,Date,Time,District,X,Y``.
Files may start with the header, lack it, or repeat it mid-file; lines may
end with a carriage return; some lines are blank, cut short or re-sent.
Every step here is a per-line expression (regular expressions and casts run
in the JVM), so the whole load is one scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.functions.parsing import (
    csv_fields, csv_line_pattern, date_of, finite_double, hour_of, strip_final_cr, unquote,
    whole_number,
)
from precinct.session import stored

# The header line of incident exports, as the export tool writes it.
HEADER = "Id,Category,DayOfWeek,Date,Time,District,X,Y"
N_FIELDS = 8
# A record of eight empty fields: parses to all-NULL values.
EMPTY_RECORD = "," * (N_FIELDS - 1)
# The per-split line counts are broadcast when there can be at most this many
# splits; beyond it they are joined to the lines by a shuffle join.
BROADCAST_SPLITS = 100_000


def read_export_lines(spark: SparkSession, paths: str | list[str],
                      broadcast_splits: int = BROADCAST_SPLITS) -> DataFrame:
    """Read export files as ``(file_name, line_no, line)``, one row per text line.

    Lines split on newline only, so a carriage return before it stays on the
    line. Large files are read in parallel splits: each split's rows keep
    file order, and a line's number is its position in its split plus the
    lines of all earlier splits of the same file (a running sum over the
    per-split counts). The files are read once: their lines go to the checkpoint
    folder, compressed, and are counted and numbered from there.

    The per-split table has one row per (file, split). Every file adds at
    most one split beyond those that fill the scan's partitions, so files
    plus partitions bounds it before any data is read; it is broadcast only
    under ``broadcast_splits`` and shuffle-joined otherwise.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    raw = stored(text.select(F.col("_metadata.file_path").alias("file_name"),
                             F.col("_metadata.file_block_start").alias("_block"),
                             F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")), "export-lines")
    most_splits = len(text.inputFiles()) + text.rdd.getNumPartitions()
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.min("_id").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("file_name").orderBy("_block")
                              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.coalesce(before, F.lit(0)))
    if most_splits <= broadcast_splits:
        blocks = F.broadcast(blocks)
    out = raw.join(blocks, ["file_name", "_block"])
    return out.select("file_name",
                      (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                      "line")


def drop_header_rows(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Lines (final carriage return removed) that differ from ``header``, anywhere in any file."""
    text = strip_final_cr("line")
    return (lines.select("file_name", "line_no", text.alias("line"))
                 .filter(~F.col("line").eqNullSafe(F.lit(header))))


def classify_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Add ``status``: 'header', 'empty', 'data' (8 well-formed fields) or 'malformed'."""
    text = strip_final_cr("line")
    return (lines.withColumn("line", text)
                 .withColumn("status",
                             F.when(F.col("line") == F.lit(header), F.lit("header"))
                              .when(F.col("line") == F.lit(""), F.lit("empty"))
                              .when(F.col("line").rlike(csv_line_pattern(N_FIELDS)), F.lit("data"))
                              .otherwise(F.lit("malformed"))))


def parse_incident_lines(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Data lines split into fields with CSV quoting; malformed values become NULL.

    Returns ``(file_name, line_no, id, category, day_of_week, date, time,
    district, x, y)``; header copies, empty and malformed lines give no row.
    """
    data = classify_lines(lines, header).filter(F.col("status") == "data")
    return parse_data_lines(data)


def parse_data_lines(data: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fields of lines already classified as data by :func:`classify_lines`.

    ``keep`` names further columns carried through unchanged, at the end.
    """
    fields = data.select("file_name", "line_no", *keep, csv_fields("line").alias("_f"))
    # Texts get columns of their own: repeated inside the typed columns, they make
    # generated code too long for the JVM to compile.
    f = [F.col(f"_f{i}") for i in range(N_FIELDS)]
    texts = fields.select("file_name", "line_no", *keep, *[unquote(F.col("_f")[i]).alias(f"_f{i}") for i in range(N_FIELDS)])
    return texts.select(
        "file_name", "line_no", whole_number(f[0]).alias("id"), f[1].alias("category"),
        f[2].alias("day_of_week"), f[3].alias("date"), f[4].alias("time"),
        f[5].alias("district"), finite_double(f[6]).alias("x"), finite_double(f[7]).alias("y"),
        *keep)


def typed_incidents(parsed: DataFrame) -> DataFrame:
    """The typed incident table from parsed fields: dates, hours and coordinates typed.

    Columns after the parsed fields are carried through unchanged, at the end.
    """
    extra = parsed.columns[parsed.columns.index("y") + 1:]
    return parsed.select(
        "file_name", "line_no", F.col("id").alias("incident_id"), "category", "day_of_week",
        date_of("date").alias("incident_date"), "time", hour_of("time").alias("hour"),
        "district", F.col("x").alias("lon"), F.col("y").alias("lat"), *extra)


INGESTED_TABLES = ("incidents", "quarantine")


def ingest_rows(classified: DataFrame) -> DataFrame:
    """Typed rows and quarantined lines of classified export lines, as one table.

    ``classified`` comes from :func:`classify_lines`. Header copies and empty
    lines are dropped. Returns the typed incident columns, ``line`` (the raw
    text, set only on quarantined lines) and ``table``: 'incidents' for data
    lines, 'quarantine' for malformed ones (whose typed columns are NULL).
    Written partitioned by ``table``, both outputs come from one pass.
    """
    loaded = F.col("status") == "data"
    kept = classified.filter(F.col("status").isin("data", "malformed")).select(
        "file_name", "line_no", "status",
        F.when(~loaded, F.col("line")).alias("raw_line"),
        # Only data lines are split; a quarantined line is parsed as empty fields.
        F.when(loaded, F.col("line")).otherwise(F.lit(EMPTY_RECORD)).alias("line"))
    typed = typed_incidents(parse_data_lines(kept, keep=("status", "raw_line")))
    return typed.select(
        *[c for c in typed.columns if c not in ("status", "raw_line")],
        F.col("raw_line").alias("line"),
        F.when(F.col("status") == "data", F.lit(INGESTED_TABLES[0]))
        .otherwise(F.lit(INGESTED_TABLES[1])).alias("table"))


def quarantined(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Lines set aside because they are not 8 well-formed CSV fields, with file and line number."""
    return (classify_lines(lines, header).filter(F.col("status") == "malformed")
            .select("file_name", "line_no", "line"))


def read_points_csv(spark: SparkSession, path: str | list[str], lat: str = "Y",
                    lon: str = "X") -> DataFrame:
    """Coordinates from CSV files with a header, by column name, as ``(lat, lon)``.

    Every other column is ignored; values that are not finite decimals
    become NULL.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return raw.select(finite_double(F.col(lat)).alias("lat"), finite_double(F.col(lon)).alias("lon"))
