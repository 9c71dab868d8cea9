"""Split a shuffle that is larger than its input into passes (waves) to limit disk usage.

Each wave reads the full input but shuffles only the rows of its own groups (Rizk et al., "DSK",
2013). Its result is written to shared storage and Spark then deletes its shuffle files, so only one
wave's shuffle is on disk at a time. The number of waves trades run time for disk space and never
affects the result.
"""

import functools
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData

from taxolink.runtime import dropping_shuffles, scratch_dir

# Hashes and random values do not repeat, so dictionary encoding and a higher compression level
# would not help.
_STORAGE = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
}
_LEAST_WAVE_BYTES = 64 << 20
_MOST_TASKS = 200_000


class Wave(NamedTuple):
    """One pass of a shuffle, covering the group ids in ``range(number, groups, count)``."""

    groups: int
    number: int = 0
    count: int = 1

    def holds(self, group_id):
        """Return whether a group id is in this wave, element-wise for an array or column."""
        return group_id % self.count == self.number

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group rows by the id in ``key``, assigning groups to tasks round-robin to balance load."""
        num_tasks = min(-(-self.groups // self.count), _MOST_TASKS)
        indexed_df = rows.toDF(*rows.columns).selectExpr(
            "*", f"int({key} div {self.count}) AS turn"
        )
        return indexed_df.repartitionById(num_tasks, "turn").groupBy("turn")


def checkpoint_to_storage(
    df: DataFrame, purpose: str, rows_per_file: int = 0
) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that Spark can delete its upstream shuffle files."""
    spark = df.sparkSession
    path = scratch_dir(df.sparkSession, purpose)
    with dropping_shuffles(spark):
        df.write.options(**_STORAGE, maxRecordsPerFile=rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def plan_waves(groups: int, text_bytes: int, most: int) -> list[Wave]:
    """Split the groups into up to ``most`` waves, or fewer if the corpus is not worth rereading."""
    num_waves = max(min(most, groups, text_bytes // _LEAST_WAVE_BYTES), 1)
    return [Wave(groups, i, num_waves) for i in range(num_waves)]


def union_waves(dfs: list[DataFrame]) -> DataFrame:
    """Union the results of all waves into one DataFrame."""
    return functools.reduce(DataFrame.union, dfs)
