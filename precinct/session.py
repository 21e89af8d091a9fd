"""Session settings and the shared folder that jobs use for durable state.

Jobs that must survive executor loss or restarts (k-means state, streaming
checkpoints, written exports) keep their files under the cluster's checkpoint
folder, read from the session (``spark.checkpoint.dir``). The library never
invents a machine-local folder: on a cluster that folder must be shared
storage, so it is the operator's setting, not ours.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

Key, Result = TypeVar("Key", bound=Hashable), TypeVar("Result")

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions.
# Streaming state can grow with the data, so it lives in RocksDB on local
# disk, not on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint files of this library's jobs are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Independent jobs that run at the same time share the cores (see run_together).
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "precinct", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the session (``spark.checkpoint.dir``). A cluster must set it to
    shared storage. Only a local session without it falls back to a
    ``_checkpoints`` folder under its warehouse.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.match(r"local(\[|$)", spark.sparkContext.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint folder and read back, to be used several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]], at_once: int = 10) -> dict[Key, Result]:
    """Results of independent jobs that run side by side, each in a scheduler pool of its own.

    Many small stages in sequence leave most cores idle; side by side they fill them.
    The first failure is raised once the jobs already running have ended.
    """
    def run(pool: str, job: Callable[[], Result]) -> Result:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
        return job()

    with ThreadPoolExecutor(max(1, min(at_once, len(jobs)))) as threads:
        started = {key: threads.submit(inheritable_thread_target(spark)(run), f"job-{i}", job)
                   for i, (key, job) in enumerate(jobs.items())}
        try:
            return {key: future.result() for key, future in started.items()}
        finally:
            threads.shutdown(cancel_futures=True)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file``, or None where nothing lies; failures to look are raised."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    return "folder" if files.getFileStatus(where).isDirectory() else "file"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none where nothing lies."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(where) if f.isDirectory()] if files.exists(where) else []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
