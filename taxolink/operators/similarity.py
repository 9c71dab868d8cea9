"""Exact similarity search of *probe* (query) vectors against *candidate* vectors.

Nearly all title pairs share an n-gram, so joining on n-grams would shuffle about ten rows per
source and target pair. Instead, each side is hash-partitioned into blocks of bounded size. A task
scores one probe block against one candidate block (a *tile*) and emits only the requested result:
the top k or a count. The cross product is never materialized as rows, neither side is broadcast,
and task memory is independent of the input size.

When there are many candidate blocks, replicating them to every tile would use disk space
proportional to the number of pairs. They are stored once instead, and each task reads a subset of
them (a *lane*) sequentially.

With ``by``, a probe is compared only with candidates that match on those columns. Each group gets
a tile grid sized to fit it, so a skewed group is split like any other.

Both inputs have a ``vector`` column and are read twice, first to compute their size, so pass
checkpointed or cheap DataFrames. Packed vectors stay packed until a task calls ``unpack`` on their
block.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from taxolink.functions.blocks import (
    NO_FLOOR,
    Cells,
    count_candidates_reaching,
    split_rows_by_cost,
    top_cells,
)
from taxolink.functions.scores import SCORE_SCALE, quantize_score
from taxolink.functions.vectors import Unpack, not_packed, count_vector_entries
from taxolink.operators.skew import broadcast_join_if_small, top_per_group
from taxolink.operators.stored_blocks import sort_block, read_block, store_blocks
from taxolink.runtime import materialize

# Maximum vector entries per block. The default is about 30,000 titles or 50 MB.
BLOCK_ENTRIES_SETTING = "spark.taxolink.blockEntries"
_DEFAULT_BLOCK_ENTRIES = 4_000_000
# Probe blocks shrink by up to this factor to create tiles for otherwise idle cores.
_MAX_SHRINK = 64
# Per-row overhead excluding the vector, measured in vector entries.
_ROW_ENTRIES = 8
_MAX_PARTITIONS = 200_000
_BATCH_ROWS = 100_000
# Minimum candidate block count at which lanes and threshold pruning outweigh the storage cost.
_FLOORS_FROM = 3
# Maximum blocks per lane, which bounds task duration.
_LANE_BLOCKS = 64

# Takes a probe block and the candidate blocks in its lane.
TileKernel = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.Table]]
# Like :func:`top_cells`: takes the vectors of two blocks, k and the per-probe score thresholds.
TopSearch = Callable[[pa.Array, pa.Array, int, np.ndarray], Iterator[Cells]]


def block_entries(spark: SparkSession) -> int:
    """Return the session's configured maximum number of vector entries per block."""
    return int(spark.conf.get(BLOCK_ENTRIES_SETTING, str(_DEFAULT_BLOCK_ENTRIES)))


def nearest(
    probes: DataFrame,
    candidates: DataFrame,
    k: int,
    by: Sequence[str] = (),
    search: TopSearch = top_cells,
    unpack: Unpack = not_packed,
) -> DataFrame:
    """Return the ``k`` most similar candidates for each probe, with ``score`` and ``rank``.

    Columns other than ``vector`` and ``by`` identify a probe or candidate. They are included in
    the output and must have different names on the two sides. Ties are broken by the candidate's
    columns in ascending order, and zero scores are ranked like any other.

    A probe's current ``k``-th score is its pruning threshold for the next block in a lane, and each
    lane emits at most ``k`` rows per probe. A custom ``search`` can choose which pairs of two
    blocks are scored.
    """
    per_lane, _ = _search_lanes(probes, candidates, k, by, search, unpack)
    return _merge_top_k(
        per_lane, _label_columns(probes, by), _label_columns(candidates, by), k
    )


def explode_neighbor_lists(
    neighbor_lists: DataFrame, candidate_keys: Sequence[str]
) -> DataFrame:
    """Explode the output of :func:`find_neighbor_lists` to one row per candidate, with ``rank``."""
    exploded = neighbor_lists.select("*", posexplode("score").alias("rank", "_score"))
    element_cols = {name: col(name)[col("rank")] for name in (*candidate_keys, "score")}
    return exploded.withColumns(element_cols | {"rank": col("rank") + 1}).drop("_score")


def find_neighbor_lists(
    probes: DataFrame,
    candidates: DataFrame,
    k: int,
    by: Sequence[str] = (),
    search: TopSearch = top_cells,
    unpack: Unpack = not_packed,
) -> DataFrame:
    """Like :func:`nearest`, but one row per probe, with candidate columns and ``score`` as arrays.

    If a single lane holds all candidates, its lists are already final and the shuffle is skipped.
    """
    per_lane, is_final = _search_lanes(probes, candidates, k, by, search, unpack)
    if is_final:
        return per_lane
    probe_keys = _label_columns(probes, by)
    candidate_keys = _label_columns(candidates, by)
    array_cols = [*candidate_keys, "score"]
    return (
        _merge_top_k(per_lane, probe_keys, candidate_keys, k)
        .groupBy(*probe_keys)
        .agg(sort_array(collect_list(struct("rank", *array_cols))).alias("_list"))
        .select(*probe_keys, *(col("_list")[name].alias(name) for name in array_cols))
    )


def _merge_top_k(
    neighbor_lists: DataFrame,
    probe_keys: Sequence[str],
    candidate_keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Merge each probe's neighbor lists and keep the overall top ``k`` rows."""
    order = [quantize_score().desc(), *candidate_keys]
    return top_per_group(
        explode_neighbor_lists(neighbor_lists, candidate_keys).drop("rank"),
        probe_keys,
        order,
        k,
    )


def _search_lanes(
    probes: DataFrame,
    candidates: DataFrame,
    k: int,
    by: Sequence[str],
    search: TopSearch,
    unpack: Unpack,
) -> tuple[DataFrame, bool]:
    """Return a neighbor list per probe and lane, and whether each probe has at most one list."""
    probe_keys = _label_columns(probes, by)
    candidate_keys = _label_columns(candidates, by)
    array_cols = [*candidate_keys, "score"]
    schema = StructType()
    for field in _pair_schema(probes, candidates, by):
        schema.add(
            field.name,
            ArrayType(field.dataType) if field.name in array_cols else field.dataType,
        )

    def find_top_k_in_lane(
        left: pa.Table, lane: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        probe_indices = pa.table({"_probe": np.arange(len(left))})
        thresholds = np.full(len(left), NO_FLOOR)
        pair_tables = []
        n_unmerged = 0
        for right in lane:
            for cells in search(left["vector"], right["vector"], k, thresholds):
                pair_tables.append(
                    _pairs(
                        probe_indices,
                        right,
                        cells.take(cells.scores >= thresholds[cells.rows]),
                    )
                )
                n_unmerged += len(pair_tables[-1])
            if n_unmerged >= len(left):
                top_k, kth_pairs = _top_k_per_probe(pair_tables, candidate_keys, k)
                # Subtract two quantization steps so scores that tie after rounding are not pruned.
                thresholds[kth_pairs["_probe"].to_numpy()] = (
                    kth_pairs["score"].to_numpy() - 2 / SCORE_SCALE
                )
                pair_tables, n_unmerged = [top_k], 0
        if pair_tables:
            top_k = (
                _top_k_per_probe(pair_tables, candidate_keys, k)[0]
                if n_unmerged
                else pair_tables[0]
            )
            probe_rows, starts = np.unique(
                top_k["_probe"].to_numpy(), return_index=True
            )
            offsets, neighbor_lists = np.append(starts, len(top_k)), left.select(
                probe_keys
            ).take(probe_rows)
            for name in array_cols:
                values = pa.ListArray.from_arrays(offsets, top_k[name].combine_chunks())
                neighbor_lists = neighbor_lists.append_column(name, values)
            batch_size = 1 + _BATCH_ROWS // k
            yield from (
                neighbor_lists.slice(start, batch_size)
                for start in range(0, len(neighbor_lists), batch_size)
            )

    grid = TileGrid(probes, candidates, by)
    return grid.map(find_top_k_in_lane, schema, unpack), grid.has_one_lane


def _top_k_per_probe(
    pair_tables: list[pa.Table], keys: Sequence[str], k: int
) -> tuple[pa.Table, pa.Table]:
    """Return each probe's top ``k`` pairs by quantized score and ``keys``, and its ``k``-th pair."""
    pairs = pa.concat_tables(pair_tables).combine_chunks()
    with_sort_key = pairs.append_column(
        "_lag", [-np.rint(pairs["score"].to_numpy() * SCORE_SCALE)]
    )
    order = pc.sort_indices(
        with_sort_key, [(name, "ascending") for name in ("_probe", "_lag", *keys)]
    )
    probe_indices = pairs["_probe"].take(order).to_numpy()
    ranks = np.arange(len(probe_indices)) - np.searchsorted(
        probe_indices, probe_indices
    )
    return pairs.take(order.filter(ranks < k)), pairs.take(order.filter(ranks == k - 1))


def find_similar_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Array, pa.Array], Iterator[Cells]],
    unpack: Unpack = not_packed,
) -> DataFrame:
    """Return every pair that ``search`` finds between two blocks of vectors, with its ``score``."""

    def find_pairs_in_lane(
        left: pa.Table, lane: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        left_bytes = _estimate_label_bytes(left)
        for right in lane:
            right_bytes = _estimate_label_bytes(right)
            for cells in search(left["vector"], right["vector"]):
                for chunk in split_rows_by_cost(
                    left_bytes[cells.rows] + right_bytes[cells.columns]
                ):
                    yield _pairs(left, right, cells.take(chunk))

    return TileGrid(probes, candidates).map(
        find_pairs_in_lane, _pair_schema(probes, candidates, ()), unpack
    )


def _estimate_label_bytes(block: pa.Table) -> np.ndarray:
    """Estimate the bytes that each row of a block contributes to an output pair."""
    string_sizes = (
        pc.binary_length(column).fill_null(0)
        for column in block
        if pa.types.is_string(column.type)
    )
    return sum(
        (sizes.to_numpy() for sizes in string_sizes),
        np.full(len(block), 8 * block.num_columns),
    )


def count_higher_scores(
    probes: DataFrame, candidates: DataFrame, unpack: Unpack = not_packed
) -> DataFrame:
    """For each probe and ``level``, sum the ``copies`` of higher-scoring candidates as ``n_better``.

    Each probe has a short array of distinct quantized scores, ``levels``, all handled in one pass.
    """
    probe_labels = probes.drop("vector")

    def count_in_lane(left: pa.Table, lane: Iterable[pa.Table]) -> Iterator[pa.Table]:
        levels = left["levels"].combine_chunks()
        sizes = levels.value_lengths().to_numpy()
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        thresholds = np.full(valid_mask.shape, np.inf)
        thresholds[valid_mask] = (levels.flatten().to_numpy() + 0.5) / SCORE_SCALE
        counts = sum(
            count_candidates_reaching(
                left["vector"], right["vector"], thresholds, right["copies"].to_numpy()
            )
            for right in lane
        )
        count_lists = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)), counts[valid_mask]
        )
        yield left.drop_columns("vector").append_column("counts", count_lists)

    schema = StructType(
        [*probe_labels.schema, StructField("counts", ArrayType(LongType()))]
    )
    keys = probe_labels.drop("levels").columns
    return (
        TileGrid(probes, candidates)
        .map(count_in_lane, schema, unpack)
        .selectExpr(*keys, "inline(arrays_zip(levels, counts)) AS (level, n)")
        .groupBy(*keys, "level")
        .agg(F.sum("n").alias("n_better"))
    )


class TileGrid:
    """A grid of tiles that pairs each probe with each candidate in its group exactly once.

    Rows are hash-partitioned into blocks by their label columns, or by ``lot`` if the input has
    that column.
    """

    def __init__(
        self, probes: DataFrame, candidates: DataFrame, by: Sequence[str] = ()
    ):
        self._by = by
        self._keys = (_label_columns(probes, by), _label_columns(candidates, by))
        vectors = _tag_side(probes, self._keys[0], True).unionByName(
            _tag_side(candidates, self._keys[1], False), allowMissingColumns=True
        )
        self._gridded, self._partitions, self._widest = _with_grid_shape(vectors, by)

    @property
    def has_one_lane(self) -> bool:
        """Whether each probe is compared with all of its candidates in a single task.

        Always false when grouping with ``by``, because the same probe may appear in several groups.
        """
        return not self._by and (
            self._widest == 1 or _FLOORS_FROM <= self._widest <= _LANE_BLOCKS
        )

    def map(
        self, kernel: TileKernel, schema: StructType, unpack: Unpack = not_packed
    ) -> DataFrame:
        """Apply ``kernel`` to every probe block with each of its lanes.

        Blocks passed to the kernel are non-empty, unpacked and sorted by their scalar columns, and
        exclude the ``by`` columns.
        """
        by, (probe_keys, candidate_keys), n_partitions = (
            self._by,
            self._keys,
            self._partitions,
        )

        def unpack_block(block: pa.Table) -> pa.Table:
            return block.drop_columns("vector").append_column(
                "vector", unpack(block["vector"])
            )

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tile = pa.Table.from_batches(batches)
            left = _block(tile, tile["is_probe"], probe_keys)
            if not 0 < len(left) < len(tile):
                return
            if uris := tile["uri"].drop_null().to_pylist():
                lane = map(read_block, uris)
            else:
                lane = [_block(tile, pc.invert(tile["is_probe"]), candidate_keys)]
            del tile
            for result in kernel(unpack_block(left), map(unpack_block, lane)):
                yield from result.to_batches(_BATCH_ROWS)

        rows = self._gridded.withColumn("uri", lit(None).cast("string"))
        if self._widest >= _FLOORS_FROM:
            is_stored = expr(f"NOT is_probe AND grid_columns >= {_FLOORS_FROM}")
            block_keys = [*by, "is_probe", "lot", "grid_rows", "lanes"]
            rows_to_store = rows.where(is_stored).withColumn(
                "lot", pmod("lot", "grid_columns")
            )
            block_refs = store_blocks(
                rows_to_store.select(*block_keys, *candidate_keys, "vector"), block_keys
            )
            rows = rows.where(~is_stored).unionByName(
                block_refs, allowMissingColumns=True
            )

        # Replicate each probe across its grid row, and each candidate to its lane in every row.
        tile_expr = "IF(is_probe, pmod(lot, grid_rows) * lanes + step, step * lanes + pmod(lot, lanes))"
        # Assign tiles to partitions round-robin; hashing a small number of tiles would cause skew.
        partition_offset = F.hash(*by) if by else lit(0)
        return (
            rows.selectExpr(
                "*", "explode(sequence(0L, IF(is_probe, lanes, grid_rows) - 1L)) step"
            )
            .withColumn("tile", expr(tile_expr))
            .select(
                *by, *probe_keys, *candidate_keys, "vector", "uri", "is_probe", "tile"
            )
            .withColumn(
                "slot",
                pmod(partition_offset + col("tile"), lit(n_partitions)).cast("int"),
            )
            .repartitionById(n_partitions, "slot")
            .groupBy("slot", "tile", *by)
            .applyInArrow(process_tile, schema)
        )


def _with_grid_shape(
    vectors: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return ``vectors`` with each group's grid shape, the task count and the maximum grid width."""
    spark = vectors.sparkSession
    max_entries = block_entries(spark)
    min_entries = max_entries / _MAX_SHRINK

    entries = count_vector_entries(vectors) + float(_ROW_ENTRIES)
    is_probe = col("is_probe")
    group_sizes = (
        vectors.groupBy(*by)
        .agg(
            F.sum(when(is_probe, entries)).alias("probes"),
            F.sum(when(~is_probe, entries)).alias("candidates"),
        )
        .where("probes > 0 AND candidates > 0")
    )
    if by:
        group_sizes = materialize(group_sizes)
    grid_columns = f"ceil(candidates / {max_entries})"
    lanes = (
        f"ceil({grid_columns} / IF({grid_columns} < {_FLOORS_FROM}, 1, {_LANE_BLOCKS}))"
    )
    stats = group_sizes.selectExpr(
        "count(*) AS groups",
        "coalesce(sum(probes), 1) AS probes",
        "coalesce(sum(candidates), 1) AS candidates",
        "coalesce(sum(probes * candidates), 1) AS work",
        f"coalesce(sum(probes * {lanes}), 1) AS probe_copies",
        f"coalesce(max({grid_columns}), 1) AS widest",
    ).first()
    if by:
        with_sizes = broadcast_join_if_small(vectors, group_sizes, by, stats.groups)
    else:
        with_sizes = vectors.withColumns(
            {side: lit(stats[side]) for side in ("probes", "candidates")}
        )

    # Shrink probe blocks until each core has a tile, or several if tile sizes vary. Uniform tiles
    # use the fewest full task waves possible, because each tile prepares its lane's blocks again.
    cores = spark.sparkContext.defaultParallelism
    waves = (
        min(4, stats.candidates / max_entries)
        if by
        else stats.probe_copies / max_entries / cores
    )
    target_tiles = math.ceil(waves) * cores
    proportional_rows = (
        f"ceil(probes * candidates / {stats.work}D * {target_tiles} / {lanes})"
    )
    grid_rows = f"greatest(ceil(probes / {max_entries}), least({proportional_rows}, ceil(probes / {min_entries})))"
    n_tasks = max(
        min(target_tiles, stats.probe_copies / min_entries),
        (stats.probe_copies + stats.candidates) / max_entries,
    )
    shape_exprs = (
        f"{grid_rows} AS grid_rows",
        f"{grid_columns} AS grid_columns",
        f"{lanes} AS lanes",
    )
    return (
        with_sizes.selectExpr("*", *shape_exprs),
        min(math.ceil(n_tasks), _MAX_PARTITIONS),
        stats.widest,
    )


def _label_columns(side: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in side.columns if name not in ("vector", "lot", *by)]


def _tag_side(side: DataFrame, keys: Sequence[str], is_probe: bool) -> DataFrame:
    partition_key = col("lot") if "lot" in side.columns else xxhash64(*keys)
    return side.withColumns({"is_probe": lit(is_probe), "lot": partition_key})


def _pair_schema(
    probes: DataFrame, candidates: DataFrame, by: Sequence[str]
) -> StructType:
    fields = [
        side.schema[name]
        for side in (probes, candidates)
        for name in _label_columns(side, by)
    ]
    label_fields = [StructField(field.name, field.dataType) for field in fields]
    return StructType([*label_fields, StructField("score", DoubleType())])


def _block(tile: pa.Table, mask: pa.ChunkedArray, keys: Sequence[str]) -> pa.Table:
    return sort_block(tile.select([*keys, "vector"]).filter(mask))


def _pairs(left: pa.Table, right: pa.Table, cells: Cells) -> pa.Table:
    columns = {}
    for side, indices in ((left, cells.rows), (right, cells.columns)):
        columns.update(
            {
                name: side[name].take(indices)
                for name in side.column_names
                if name != "vector"
            }
        )
    return pa.table({**columns, "score": np.minimum(cells.scores, 1.0)})
