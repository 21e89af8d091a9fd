"""Sources, exactly-once sinks and run helpers for the streaming jobs.

Progress (offsets and operator state) lives in a checkpoint folder, so a
stopped query resumes where it stopped. Sinks write every micro-batch into
its own ``batch_id=N`` partition with dynamic partition overwrite: a batch
replayed after a restart replaces its own partition instead of adding rows
again, which makes the output exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from precinct.session import folder_names, path_kind

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally those matching ``glob``) as they arrive."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, batch_id: int, path: str, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch as partition ``batch_id``, replacing it if the batch is replayed.

    ``by`` names further partition columns that come before ``batch_id``.
    """
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by, BATCH).parquet(path))


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that appends each batch idempotently under ``path``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)
    return sink


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by a batch sink (without the batch column); empty if none yet."""
    return _read_all(spark, path, schema).drop(BATCH)


def _read_all(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    empty = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("long"))
    return spark.read.schema(empty.schema).parquet(path) if path_kind(spark, path) else empty


def read_latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the newest batch partition: for sinks that write a full result per batch."""
    df = _read_all(spark, path, schema)
    last = df.agg(F.max(BATCH)).first()[0]
    return df.filter(F.col(BATCH) == F.lit(last)).drop(BATCH)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Batches whose version of a replaced table is complete, in order."""
    found = sorted(int(name.split("=")[1]) for name in folder_names(spark, path) if name.startswith("version="))
    return [n for n in found if path_kind(spark, f"{path}/version={n}/_SUCCESS")]


def _point(spark: SparkSession, table: str, where: str) -> None:
    """Let ``table`` show the files in ``where``: one change of the catalog, which readers see whole or not at all."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{where}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, where, "parquet")


def merging_sink(path: str, table: str, merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that replaces ``table`` by itself and the batch, merged.

    Every version lies in a folder of its own under ``path``. A batch starts from the
    version before it, so one that is replayed after a stop gives the same table.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        before = [n for n in _versions(spark, path) if n < batch_id]
        rows = df.unionByName(spark.read.schema(df.schema).parquet(f"{path}/version={before[-1]}")) if before else df
        merge(rows).write.mode("overwrite").parquet(f"{path}/version={batch_id}")
        _point(spark, table, f"{path}/version={batch_id}")
    return sink


def merged_table(spark: SparkSession, path: str, table: str, schema: StructType | str) -> DataFrame:
    """The table that a merging sink keeps under ``path``; a session that does not know it yet learns it here."""
    versions = _versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    _point(spark, table, f"{path}/version={versions[-1]}")
    return spark.table(table)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
