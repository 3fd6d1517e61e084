"""Spark session configuration and execution helpers shared by all jobs."""

import functools
import os
import posixpath
import re
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "BEATLENS_LOCAL_FOLDER"
MAX_CONCURRENT_ACTIONS = 8
MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MIN_SPLIT_BYTES = 4 << 20

# These settings only affect performance and cleanup, never results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    MAX_WRITERS_SETTING: "16",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override the SQL defaults."""
    builder = SparkSession.builder.appName("beatlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in an isolated session, so that ``settings`` do not affect other jobs."""
    spark = df.sparkSession
    view = f"beatlens_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    df.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return ``df`` configured so that each write task keeps one file open per output partition.

    By default Spark sorts a task's rows by partition first. A full Parquet split does not fit in
    memory once decompressed, so the sort spills several times the output size. An existing session
    limit on open files is preserved. Beyond the limit, Spark sorts the remaining rows.
    """
    if df.sparkSession.conf.get(MAX_WRITERS_SETTING, None) is not None:
        return df
    return with_settings(df, {MAX_WRITERS_SETTING: SQL_DEFAULTS[MAX_WRITERS_SETTING]})


def get_shared_folder(spark: SparkSession) -> str:
    """Return the executors' shared folder for intermediate data and use it for checkpoints.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode it falls back to
    ``BEATLENS_LOCAL_FOLDER``, then to the warehouse directory.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if posixpath.normpath(urlsplit(folder).path) not in (
        context.getCheckpointDir() or ""
    ):
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared folder."""
    if output_folder:
        return output_folder.rstrip("/")
    return f"{get_shared_folder(spark)}/beatlens-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that it can be reused even after executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = materialize(df.observe(observation, *metric_columns))
    return checkpointed_df, observation.get


class Checkpoint:
    """A checkpoint with optional metrics, used to limit disk usage in long pipelines.

    Upstream shuffle files are cleaned up as soon as ``rows`` is written.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        self.rows = materialize(df)
        self.measured: dict[str, Any] = observation.get if metrics else {}
        df.rdd.cleanShuffleDependencies(blocking=True)

    def discard(self) -> None:
        """Delete this checkpoint's files. ``rows`` cannot be read afterwards."""
        spark = self.rows.sparkSession
        checkpoint_path = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def get_task_count(df: DataFrame) -> int:
    """Return the larger of the partition count of ``df`` and the default parallelism."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores to parallelize expensive downstream work.

    A large scan already has enough tasks and is not shuffled. The size comes from the query plan's
    source statistics, so the check does not trigger a job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    return df.repartition(cores, *keys) if size_bytes < cores * MIN_SPLIT_BYTES else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class LazyValue:
    """A thread-safe value that is computed once, on first use."""

    def __init__(self):
        self._lock = threading.Lock()
        self._held: list[Any] = []

    def fill(self, compute: Callable[[], Any]) -> Any:
        with self._lock:
            if not self._held:
                self._held.append(compute())
        return self._held[0]


def once(compute: Callable) -> Callable:
    """Memoize a function in a thread-safe cache stored on its first argument."""

    @functools.wraps(compute)
    def wrapper(instance, *args):
        cache = vars(instance).setdefault("_remembered", {})
        lazy_value = cache.setdefault((compute, args), LazyValue())
        return lazy_value.fill(lambda: compute(instance, *args))

    return wrapper
