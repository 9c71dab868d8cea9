"""A streaming registry of delivered files, deduplicated by content hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from taxolink.sources.folders import PathLike
from taxolink.sources.keyed_table import KeyedTable
from taxolink.streaming.base import StreamingJob

_REGISTRY_SCHEMA = """sha256 string, size_bytes bigint, n_files bigint, first_path string,
    first_seen timestamp"""


class FileIntake(StreamingJob):
    """Maintains one row per content hash, with its file count and earliest file.

    Files are hashed before the shuffle, so their contents are never shuffled or stored in state.
    """

    def __init__(self, spark: SparkSession, folder: PathLike):
        super().__init__(spark, folder)
        self._register = KeyedTable(
            spark, self.path("register"), _REGISTRY_SCHEMA, ["sha256"]
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        earliest_file = F.min(struct("modified_at", "file_path"))
        return (
            stream.selectExpr(
                "sha2(file_bytes, 256) AS sha256",
                "bigint(length(file_bytes)) AS size_bytes",
                "modified_at",
                "file_path",
            )
            .groupBy("sha256", "size_bytes")
            .agg(
                count("*").alias("n_files"),
                earliest_file.file_path.alias("first_path"),
                earliest_file.modified_at.alias("first_seen"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._register.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._register.read()
