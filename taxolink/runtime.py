"""Spark session setup and the shared directory for checkpoints and intermediate results."""

import contextlib
import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_shared_dir_lock = threading.Lock()
_applied_settings: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("taxolink")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="taxolink-", ignore_cleanup_errors=True)


def shared_dir(spark: SparkSession) -> str:
    """Return this session's folder under ``spark.checkpoint.dir``, which all executors reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    with _shared_dir_lock:
        if configured_dir and _applied_settings.get(sc) != configured_dir:
            sc.setCheckpointDir(configured_dir)
            _applied_settings[sc] = configured_dir
        elif sc.getCheckpointDir() is None:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    f"set {SHARED_DIR_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(_local_temp_dir().name)
        return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared directory as Parquet and read it back.

    A checkpoint inherits its plan's size estimate, whereas Parquet files report their actual size.
    This matters when a small file listing expands into data that is too large to broadcast.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Contexts may overlap across threads; the last one to exit restores the original setting.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if (previous := _saved_cleanup_settings[spark].pop()) is None:
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous)


def store_compactly(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as zstd Parquet in the shared directory and delete its shuffle files.

    For narrow rows a checkpoint is several times larger, and its shuffle files stay on disk until
    the driver runs garbage collection.
    """
    spark = frame.sparkSession
    path = scratch_dir(frame.sparkSession, purpose)
    with dropping_shuffles(spark):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*columns).limit(0)


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that adaptive query execution (AQE) cannot coalesce.

    On a cluster, this is at least ``spark.sql.shuffle.partitions``. In local mode it is the number
    of cores, since more tasks would only add overhead.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``frame`` across all cores before a step that is expensive for its input size.

    AQE would coalesce the small partitions if the partition count were not explicit, or if Spark
    could treat this shuffle as redundant with an earlier one on the unhashed keys.
    """
    return frame.repartition(task_count(frame.sparkSession), xxhash64(*keys))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
