"""Input sources and schemas for the streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxolink.runtime import SHUFFLE_PARTITIONS_SETTING, task_count
from taxolink.schemas import PREDICTION_SCHEMA
from taxolink.sources.folders import Folder, PathLike

CHANGE_FEED_SCHEMA = """change_id bigint, code string, change_type string, title string, kind string,
    parent_code string, changed_at timestamp, received_at timestamp"""
PREDICTION_FEED_SCHEMA = f"run_id string, {PREDICTION_SCHEMA}"
FILE_FEED_SCHEMA = "file_path string, file_bytes binary, modified_at timestamp"

# No job has a watermark, so state grows with the number of keys. RocksDB stores it off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _create_stream_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session so that a stream's config does not affect other queries.

    The session inherits the caller's SQL config. The number of state partitions is fixed
    permanently when a stream first starts, so it is sized to the cluster.
    """
    session = spark.newSession()
    caller_conf = spark.conf.getAll
    partition_conf = {SHUFFLE_PARTITIONS_SETTING: task_count(spark)}
    for key, value in (_STATE_STORE_DEFAULTS | caller_conf | partition_conf).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def read_feed(
    spark: SparkSession, folder: PathLike, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder."""
    reader = _create_stream_session(spark).readStream.option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.schema(schema).parquet(Folder(spark, folder).path)


def replay_feed(
    history_df: DataFrame, folder: PathLike, schema: str, num_batches: int = 3
) -> DataFrame:
    """Replay an archived feed in roughly ``num_batches`` micro-batches to backfill a table."""
    spark = history_df.sparkSession
    feed_dir = Folder(spark, folder)
    writer = history_df.to(StructType.fromDDL(schema)).write
    writer.option(
        "maxRecordsPerFile", math.ceil(history_df.count() / num_batches)
    ).parquet(feed_dir.path)
    return read_feed(
        spark, folder, schema, math.ceil(len(feed_dir.find("*.parquet")) / num_batches)
    )
