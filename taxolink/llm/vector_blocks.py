"""Compare query vectors against all stored vectors, in tiles of bounded size.

Both sides are hash-partitioned into blocks by id, so duplicate vectors or a dominant label cannot
cause skew. A task holds one block of queries and scans a stripe of stored blocks, so results from
one block can prune the search in the next.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    forall,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from taxolink.functions.arrow import parse_row_type, to_record_batch
from taxolink.runtime import task_count, materialize_as_parquet

_TILE_KEY = ["size", "stripe", "query_block"]
_MAX_BLOCKS_PER_STRIPE = 8

TileSearch = Callable[[pa.Table, Iterator[dict]], pa.Table]


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )


def to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Convert ``embedding`` to a matrix. Requires at least one row and equal-length vectors."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), len(values) // len(table))


class Blocks(NamedTuple):
    """Vectors partitioned into ``count`` blocks, with ``size`` (dimension) and ``block`` columns."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, vectors: DataFrame, values_per_block: int) -> "Blocks":
        """Materialize vectors and hash them into blocks of about ``values_per_block`` components.

        ``vectors`` must have a unique ``vec_id`` and an ``embedding``.
        """
        stored_df = materialize_as_parquet(
            vectors.withColumn("size", size("embedding")), "vectors"
        )
        total_values = stored_df.select(F.sum(greatest("size", lit(8)))).first()[0] or 1
        num_blocks = -(-total_values // values_per_block)
        return cls(
            stored_df.withColumn("block", pmod(xxhash64("vec_id"), num_blocks)),
            num_blocks,
        )

    def encoded(self, encode: Callable[[pa.Table], tuple], fields: str) -> "Blocks":
        """Materialize one row per block, encoding its vectors into ``fields`` in id order."""
        schema = f"size int, block long, {fields}"
        output_type = parse_row_type(schema)

        def encode_block(key: tuple, block: pa.Table) -> pa.Table:
            row = *(part.as_py() for part in key), *encode(block.sort_by("vec_id"))
            return pa.table(to_record_batch([row], output_type))

        encoded_df = self.rows.groupBy("size", "block").applyInArrow(
            encode_block, schema
        )
        return self._replace(rows=materialize_as_parquet(encoded_df, "vector_blocks"))

    def scan(self, queries: "Blocks", search: TileSearch, schema: str) -> DataFrame:
        """Run ``search`` per tile, pairing each query once with each encoded block of its size."""
        num_tasks = task_count(self.rows.sparkSession)
        output_type = parse_row_type(schema)
        min_stripes = -(-self.count // _MAX_BLOCKS_PER_STRIPE)
        target_stripes = -(-num_tasks // queries.count)
        num_stripes = max(min_stripes, min(target_stripes, self.count))

        def search_tile(query_rows: pa.Table, blocks: pa.Table) -> pa.Table:
            if not (len(query_rows) and len(blocks)):
                return pa.table(to_record_batch([], output_type))
            block_order = np.argsort(blocks["block"].to_numpy())
            return search(
                query_rows, (blocks.slice(i, 1).to_pylist()[0] for i in block_order)
            )

        def replicate_and_group(
            df: DataFrame, col_name: str, count: int
        ) -> GroupedData:
            replicated_df = df.withColumn(
                col_name, explode(expr(f"sequence(0L, {count - 1})"))
            )
            return replicated_df.repartition(num_tasks, *_TILE_KEY).groupBy(*_TILE_KEY)

        query_groups = replicate_and_group(
            queries.rows.withColumnRenamed("block", "query_block"),
            "stripe",
            num_stripes,
        )
        striped_df = self.rows.withColumn("stripe", col("block") % num_stripes)
        block_groups = replicate_and_group(striped_df, "query_block", queries.count)
        return query_groups.cogroup(block_groups).applyInArrow(search_tile, schema)
