"""Write vector blocks to shared storage once so that many tasks can read them.

A shuffle would write a separate copy of a block to disk for every task that receives it.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from taxolink.runtime import dropping_shuffles, materialize, scratch_dir, task_count
from taxolink.sources.files import open_output_stream, open_bytes


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by its non-nested columns."""
    sort_columns = (
        field.name for field in block.schema if not pa.types.is_nested(field.type)
    )
    return block.sort_by([(name, "ascending") for name in sort_columns])


def _choose_codec(block: pa.Table) -> str | None:
    """Return the compression codec for a block, or ``None`` if it contains weights.

    Titles compress well. Weights barely do, and every reader would pay to decompress them.
    """
    return None if "weights" in block["vector"].type.names else "zstd"


def store_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write each group to an Arrow file and return its ``keys`` and ``uri``.

    Each group must fit in a single task's memory.
    """
    spark = df.sparkSession
    output_dir = scratch_dir(spark, "blocks")

    def write_block(group: pa.Table) -> pa.Table:
        # Each task attempt writes its own file, and a URI is returned only for a complete write.
        block = sort_block(group.drop_columns(keys))
        uri = f"{output_dir}/{uuid.uuid4().hex}.arrow"
        options = pa.ipc.IpcWriteOptions(
            compression=_choose_codec(block), use_threads=False
        )
        with (
            open_output_stream(uri) as sink,
            pa.ipc.new_stream(sink, block.schema, options=options) as writer,
        ):
            writer.write_table(block)
        return group.select(keys).slice(0, 1).append_column("uri", [[uri]])

    schema = StructType(
        [*df.select(*keys).schema.toNullable(), StructField("uri", StringType())]
    )
    groups = df.repartition(task_count(spark), *keys).groupBy(*keys)
    with dropping_shuffles(spark):
        return materialize(groups.applyInArrow(write_block, schema))


def read_block(uri: str) -> pa.Table:
    """Read a stored block, which has no key columns and is sorted by :func:`sort_block`."""
    with open_bytes(uri) as stream:
        return pa.ipc.open_stream(stream.raw).read_all()
