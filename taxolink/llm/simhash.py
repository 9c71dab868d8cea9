"""Group near-duplicate documents using SimHash (Charikar, STOC 2002) and pivot tables.

A pivot table stores each fingerprint's Hamming distances to a set of reference fingerprints. By
the triangle inequality, the difference between two rows in any column is a lower bound on their
distance (Micó, Oncina and Vidal, 1994). Pairs are pruned by that bound, and the rest are verified.

A table too large for one task is first partitioned, also by pivot distance. Its varying bits are
split into ``max_distance + 1`` parts, so any matching pair agrees on at least one part and has the
same pivot distances on it. Rows with the same distances form a cell, which becomes the next table.
Cells are split recursively, which avoids an all-pairs comparison of a large corpus or of a dense
cluster of near-duplicates.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    log,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from taxolink.llm import chunks
from taxolink.llm.columns import null_to_empty
from taxolink.llm.graph import label_components, find_component_roots
from taxolink.operators.skew import broadcast_join_if_small, split_join
from taxolink.runtime import materialize, task_count, materialize_as_parquet

# Small enough that the per-bit vote counts of a batch fit in 16 bits.
_SHINGLE_BATCH_SIZE = 1 << 13
_TABLES_PER_BUNDLE = 16
# Each additional pivot shrinks the largest cell of a part by roughly this factor.
_REDUCTION_PER_PIVOT = 2.4
_MAX_SPLIT_PIVOTS = 12


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprinting and near-duplicate search.

    Shingles of ``shingle_words`` words are hashed with ``seed``. Two fingerprints match if their
    Hamming distance is at most ``max_distance``. ``pivots`` (the number of pivots) and
    ``table_rows`` (the maximum number of rows compared at once) affect cost, never the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    pivots: int = 32
    table_rows: int = 2_048

    def __post_init__(self):
        if min(self.shingle_words, self.pivots) < 1 or self.max_distance < 0:
            raise ValueError(
                "shingles and pivots must not be empty, nor the distance negative"
            )
        if self.table_rows < 2**self.max_distance:
            raise ValueError(
                "only tables of more than 2^max_distance rows can always be divided"
            )

    def references(self, count: int, stream: int) -> np.ndarray:
        """Generate random reference fingerprints, deterministic for a given seed and ``stream``."""
        return np.random.default_rng([self.seed, stream]).integers(
            1 << 64, size=count, dtype="u8"
        )


def fingerprints(texts: pa.Array, settings: SimHashSettings) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words, word_counts = chunks.split_flat_words(pc.ascii_lower(texts))
    data, offsets = chunks.join_words_with_offsets(words)
    widths = np.minimum(word_counts, settings.shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_starts = chunks.concat_ranges(
        chunks.start_offsets(word_counts), shingle_counts
    )
    shingle_rows = np.repeat(np.arange(len(texts)), shingle_counts)

    votes = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        starts, rows = (
            arr[i : i + _SHINGLE_BATCH_SIZE] for arr in (shingle_starts, shingle_rows)
        )
        slices = map(
            slice,
            offsets[starts].tolist(),
            (offsets[starts + widths[rows]] - 1).tolist(),
        )
        shingles = map(data.__getitem__, slices)
        seeds = itertools.repeat(settings.seed)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, seeds), "<u8", len(rows)
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        run_starts = chunks.find_run_starts(rows)
        # Pack four 16-bit counters into each 64-bit word so one addition updates all four.
        sums = np.add.reduceat(bits.reshape(-1, 64).view(np.uint64), run_starts)
        votes[rows[run_starts]] += sums.view(np.uint16)
    return np.packbits(2 * votes > shingle_counts[:, None], bitorder="little").view(
        "<i8"
    )


def filter_candidate_pairs(distances: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the index pairs whose lower bound on distance is at most ``max_distance``.

    ``distances`` has one row per pivot and one column per fingerprint.
    """
    size = distances.shape[1]
    bounds = np.zeros((size, size), np.int8)
    diffs = np.empty((size, size), np.int8)
    for pivot_distances in distances.astype(np.int8):
        np.subtract(pivot_distances[:, None], pivot_distances, out=diffs)
        np.maximum(bounds, diffs, out=bounds)
    return np.stack(
        np.nonzero(np.triu(np.maximum(bounds, bounds.T) <= max_distance, 1))
    )


def _link_bundle_cells(bundle: pa.Table, settings: SimHashSettings) -> pa.Table:
    """Link each node to the smallest node of its connected component within each ``cell``."""
    bundle = bundle.sort_by([("cell", "ascending"), ("node", "ascending")])
    cells = bundle["cell"].to_numpy()
    nodes = bundle["node"].to_numpy()
    simhashes = bundle["fingerprint"].to_numpy().view(np.uint64)
    roots = nodes.copy()
    distances = np.bitwise_count(
        settings.references(settings.pivots, 0)[:, None] ^ simhashes
    )
    for start, stop in itertools.pairwise([*chunks.find_run_starts(cells), len(cells)]):
        if stop - start > 1:
            pairs = filter_candidate_pairs(
                distances[:, start:stop], settings.max_distance
            )
            left, right = simhashes[start + pairs]
            edges = pairs[:, np.bitwise_count(left ^ right) <= settings.max_distance]
            roots[start:stop] = nodes[start + label_components(edges, stop - start)]
    return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)


def _parts(varying_mask: Column, settings: SimHashSettings, depth: int) -> Column:
    """Split ``varying_mask`` evenly into bit masks, shuffling the bit order at each depth."""
    order = np.argsort(settings.references(64, depth))
    bits = lit((np.int64(1) << order).tolist())
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(varying_mask) != 0)
    num_parts = settings.max_distance + 1

    def build_mask(part: Column) -> Column:
        part_bits = F.filter(varying_bits, lambda _, i: i % num_parts == part)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_parts - 1)), build_mask)


def _find_oversized_cells(
    df: DataFrame, settings: SimHashSettings, depth: int
) -> DataFrame:
    """Return oversized cells with the ``parts`` and number of ``pivots`` to split them by."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    num_pivots = ceil(log(_REDUCTION_PER_PIVOT, col("size") / settings.table_rows))
    return (
        df.groupBy("cell")
        .agg(F.count("*").alias("size"), varying_mask.alias("varying"))
        .where(col("size") > settings.table_rows)
        .select(
            "cell",
            _parts(col("varying"), settings, depth).alias("parts"),
            # A cell that is still oversized after a split is dense and needs more pivots.
            (num_pivots + 3 * (depth - 1)).alias("pivots"),
        )
    )


def _split_cells(df: DataFrame, settings: SimHashSettings, depth: int) -> DataFrame:
    """Explode each row by part and assign it a cell from its pivot distances on that part."""
    pivots = settings.references(_MAX_SPLIT_PIVOTS, depth).view(np.int64).tolist()
    diff_masks = (col("fingerprint").bitwiseXOR(lit(pivot)) for pivot in pivots)
    distances = (
        when(col("pivots") > i, bit_count(bits.bitwiseAND(col("part"))))
        for i, bits in enumerate(diff_masks)
    )
    cell = xxhash64("cell", "part", *distances).alias("cell")
    return df.withColumn("part", explode("parts")).select(cell, "fingerprint", "node")


def build_pivot_tables(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign each ``fingerprint`` and its ``node`` to cells so every matching pair shares a cell.

    No ``cell`` has more than ``table_rows`` rows.
    """
    df = materialize(distinct_df.selectExpr("0L AS cell", "fingerprint", "node"))
    finished_dfs = []
    for depth in itertools.count(1):
        oversized_df = materialize(_find_oversized_cells(df, settings, depth))
        if not (count := oversized_df.count()):
            return functools.reduce(DataFrame.union, finished_dfs, df)
        finished_dfs.append(
            broadcast_join_if_small(
                df, oversized_df.select("cell"), ["cell"], count, "left_anti"
            )
        )
        df = materialize(
            _split_cells(
                broadcast_join_if_small(df, oversized_df, ["cell"], count),
                settings,
                depth,
            )
        )


def _find_edges(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all nodes with matching fingerprints."""
    df = build_pivot_tables(distinct_df, settings)
    num_tasks = task_count(distinct_df.sparkSession)
    num_bundles = max(
        4 * num_tasks, df.count() // (_TABLES_PER_BUNDLE * settings.table_rows)
    )
    return (
        df.withColumn("bundle", pmod("cell", num_bundles))
        .repartition(num_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(
            lambda bundle: _link_bundle_cells(bundle, settings), "a long, b long"
        )
    )


def find_simhash_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Shingles are built from ASCII-lowercased words, and repeated shingles count each time. A text
    shorter than one shingle forms a single shingle, and tied bits are 0. The smallest id in each
    connected component is its ``component_id`` and is the one kept. The search misses no matches.
    Null texts and texts without words have fingerprint zero and match like any other.

    Rows with the same id keep their own fingerprints but share a component. A row with a null id
    matches nothing, has a null component and is kept. Other columns are ignored. Each text is
    hashed on a single worker, which needs about 10 times the text's size in memory.
    """

    @arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                fingerprints(chunk, settings)
                for chunk in chunks.iter_text_chunks(texts)
            ]
            yield pa.array(np.concatenate(results))

    columns = col("doc_id").cast("long"), simhash_udf(null_to_empty("text")).alias(
        "fingerprint"
    )
    fingerprints_df = materialize_as_parquet(docs.select(*columns), "fingerprints")
    with_id_df = fingerprints_df.where("doc_id IS NOT NULL")
    distinct_df = materialize(
        with_id_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    duplicates_df = split_join(with_id_df, distinct_df, ["fingerprint"]).where(
        "doc_id > node"
    )
    roots_df = find_component_roots(
        _find_edges(distinct_df, settings).union(duplicates_df.select("node", "doc_id"))
    )

    component_id = coalesce("root", "doc_id")
    return split_join(
        fingerprints_df, roots_df.toDF("doc_id", "root"), ["doc_id"], "left"
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
