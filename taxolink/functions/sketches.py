"""Blocking keys and bit sketches for finding candidate pairs without comparing full vectors."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from taxolink.functions.blocks import (
    Cells,
    SparseBlock,
    indexed_dot_products,
    to_sparse_block,
    split_rows_by_cost,
)

SKETCH_WORDS = 7
SKETCH_BITS = 64 * SKETCH_WORDS
# Approximate number of vector entries plus bins processed per chunk.
_CELLS_PER_CHUNK = 200_000

# Takes each side's sketches and paired entry indices; returns the indices of the pairs that pass.
PairFilter = Callable[["Sketches", np.ndarray, "Sketches", np.ndarray], np.ndarray]


class Sketches:
    """Accessor for the ``sketch`` fields of a block of vectors. An *entry* is a (row, key) pair."""

    def __init__(self, vectors: pa.Array):
        self.fields = pa.chunked_array(
            pc.struct_field(vectors, "sketch")
        ).combine_chunks()
        self.entries = self.fields.field("keys").flatten()
        self.rows = pc.list_parent_indices(self.fields.field("keys")).to_numpy()

    def per_entry(self, name: str) -> np.ndarray:
        return self.entries.field(name).to_numpy()

    def words(self, name: str) -> np.ndarray:
        packed = self.fields.field(name).flatten().to_numpy()
        return packed.view(np.uint64).reshape(-1, SKETCH_WORDS)


def _long_array_ddl(*names: str) -> str:
    return ", ".join(f"{name} array<long>" for name in names)


def _words(name: str, bits: np.ndarray) -> dict[str, pa.Array]:
    """Pack each row of bits into a list of 64-bit words, returned as the field ``name``."""
    packed = np.packbits(bits, axis=1).view(np.int64)
    offsets = np.arange(len(bits) + 1, dtype=np.int32) * SKETCH_WORDS
    return {name: pa.ListArray.from_arrays(offsets, packed.ravel())}


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).astype(np.float32) @ np.ones(
        SKETCH_WORDS, np.float32
    )


def _to_struct_array(fields: dict) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def with_rare_gram_sketch(vectors: pa.Array, min_cosine: float) -> pa.Array:
    """Add a prefix-filter ``sketch`` for finding all pairs with a cosine of at least ``min_cosine``.

    ``keys`` holds the sparse unit vector's n-grams, except the most frequent ones, whose combined
    L2 norm is below the threshold. Each key's ``reach`` is the norm of the vector up to and
    including that n-gram. The other fields record which n-gram bins are occupied and a 2-bit lower
    bound on each bin's squared weight, in multiples of ``unit``.
    """

    def build_sketch(block: SparseBlock) -> pa.Array:
        rows = block.entry_rows()
        squares = block.weights**2
        prior_nonempty_rows = np.cumsum(np.diff(block.offsets) > 0)[rows] - 1
        prefix_norms = np.sqrt(np.maximum(np.cumsum(squares) - prior_nonempty_rows, 0))
        rare = np.flatnonzero(prefix_norms >= min_cosine)
        keys = _to_struct_array(
            {"key": block.indexes[rare].astype(np.int64), "reach": prefix_norms[rare]}
        )

        bin_ids = rows * SKETCH_BITS + block.indexes % SKETCH_BITS
        bin_weights = np.bincount(bin_ids, squares, block.height * SKETCH_BITS).reshape(
            -1, SKETCH_BITS
        )
        unit = 0.55 / np.maximum((bin_weights > 0).sum(axis=1), 1)
        levels = np.minimum(bin_weights / unit[:, None], 3).astype(np.uint8)
        offsets = np.searchsorted(rare, block.offsets).astype(np.int32)
        return _to_struct_array(
            {"keys": pa.ListArray.from_arrays(offsets, keys), "unit": unit}
            | _words("occupied", bin_weights > 0)
            | _words("ones", levels & 1)
            | _words("twos", levels & 2)
        )

    full_block = to_sparse_block(vectors)
    chunks = split_rows_by_cost(
        np.diff(full_block.offsets) + SKETCH_BITS, _CELLS_PER_CHUNK
    )
    sketches = pa.concat_arrays(
        [build_sketch(full_block.between(rows[0], rows[-1])) for rows in chunks]
    )
    fields = {name: pc.struct_field(vectors, name) for name in ("grams", "weights")}
    return pa.table(fields | {"sketch": sketches}).to_struct_array()


def make_cosine_bound_filter(min_cosine: float) -> PairFilter:
    """Build a filter that keeps pairs whose cosine upper bound is at least ``min_cosine``.

    Requires sketches from :func:`with_rare_gram_sketch`. Weight in a bin that is empty in the other
    vector cannot contribute to the dot product; Cauchy-Schwarz bounds the remainder.
    """

    def bound_shared_norm(
        sketches: Sketches, rows: np.ndarray, other: Sketches, other_rows: np.ndarray
    ):
        empty_bins = ~other.words("occupied").take(other_rows, axis=0)
        ones, twos = (
            _popcount(sketches.words(n).take(rows, 0) & empty_bins)
            for n in ("ones", "twos")
        )
        unshared_weight = sketches.fields.field("unit").to_numpy()[rows] * (
            ones + 2 * twos
        )
        return np.sqrt(np.maximum(1 - unshared_weight, 0))

    def filter_pairs(
        left: Sketches, left_idx: np.ndarray, right: Sketches, right_idx: np.ndarray
    ) -> np.ndarray:
        prefix_bound = (
            left.per_entry("reach")[left_idx] * right.per_entry("reach")[right_idx]
        )
        passed = np.flatnonzero(prefix_bound >= min_cosine)
        rows = left.rows[left_idx[passed]]
        columns = right.rows[right_idx[passed]]
        left_bound = bound_shared_norm(left, rows, right, columns)
        return passed[
            left_bound * bound_shared_norm(right, columns, left, rows) >= min_cosine
        ]

    return filter_pairs


def _min_hash(block: SparseBlock, exp_samples: np.ndarray) -> np.ndarray:
    hashes = exp_samples[block.indexes] / block.weights**2
    # Positive floats sort like their bit patterns, so the n-gram id can go in the low 32 bits.
    packed = (
        hashes.astype(np.float32).view(np.int32).astype(np.int64) << 32 | block.indexes
    )
    return np.minimum.reduceat(packed, block.offsets[:-1]) & 0xFFFFFFFF


def band_sketch(
    vector_col: str, num_bands: int, band_width: int, vocabulary_size: int, seed: int
) -> Column:
    """Compute weighted MinHash LSH band ``keys`` and SimHash bits for a non-empty vector.

    All vectors sample n-grams with the same exponential variates (Moulton and Jiang, ICDM 2018), so
    the collision probability of two vectors approximates their weighted Jaccard similarity.
    """

    def build_sketch(vectors: pa.Array) -> pa.Array:
        block = to_sparse_block(vectors)
        rng = np.random.default_rng(seed)
        keys = np.tile(np.arange(num_bands), (block.height, 1))
        for band, _ in itertools.product(range(num_bands), range(band_width)):
            min_hashes = _min_hash(block, rng.exponential(size=vocabulary_size + 1))
            keys[:, band] = keys[:, band] * (2 * vocabulary_size + 1) + min_hashes

        hyperplanes = rng.integers(
            256, size=(vocabulary_size + 1, SKETCH_BITS // 8), dtype=np.uint8
        )
        sign_bits = np.empty((block.height, SKETCH_BITS), bool)
        for row, (start, stop) in enumerate(itertools.pairwise(block.offsets)):
            weights = block.weights[start:stop].astype(np.float32)
            positive_weight = weights @ np.unpackbits(
                hyperplanes[block.indexes[start:stop]], axis=1
            )
            sign_bits[row] = 2 * positive_weight > weights.sum()
        offsets = np.arange(block.height + 1, dtype=np.int32) * num_bands
        key_lists = pa.ListArray.from_arrays(
            offsets, _to_struct_array({"key": keys.ravel()})
        )
        return _to_struct_array({"keys": key_lists} | _words("sides", sign_bits))

    return arrow_udf(
        build_sketch, f"keys array<struct<key: long>>, {_long_array_ddl('sides')}"
    )(vector_col)


def make_hamming_filter(max_distance: int) -> PairFilter:
    """Build a filter that keeps pairs within a Hamming distance of ``max_distance``.

    Compares the SimHash bits from :func:`band_sketch`; the fraction that differ estimates the angle.
    """

    def filter_pairs(
        left: Sketches, left_idx: np.ndarray, right: Sketches, right_idx: np.ndarray
    ) -> np.ndarray:
        diff_bits = left.words("sides").take(left.rows[left_idx], axis=0)
        diff_bits ^= right.words("sides").take(right.rows[right_idx], axis=0)
        return np.flatnonzero(_popcount(diff_bits) <= max_distance)

    return filter_pairs


def score_pairs_sharing_key(
    probes: pa.Array, candidates: pa.Array, pair_filter: PairFilter, max_rows: int
) -> Iterator[Cells]:
    """Score each distinct pair of sketched vectors that shares a key and passes ``pair_filter``.

    Probes are joined in batches of at most ``max_rows``; batches with hot keys are smaller.
    """
    left = Sketches(probes)
    right = Sketches(candidates)
    left_block = to_sparse_block(probes)
    right_block = to_sparse_block(candidates)
    order = np.argsort(right.per_entry("key"))
    keys, starts, counts = np.unique(
        right.per_entry("key")[order], True, return_counts=True
    )
    key_idx = (
        pc.index_in(left.entries.field("key"), pa.array(keys)).fill_null(-1).to_numpy()
    )
    starts = starts[key_idx]
    counts = np.where(key_idx < 0, 0, counts[key_idx])
    for chunk in split_rows_by_cost(
        np.bincount(left.rows, counts, len(probes)) * 2 * SKETCH_WORDS
    ):
        for batch in np.split(chunk, range(max_rows, len(chunk), max_rows)):
            entries = np.arange(*np.searchsorted(left.rows, [batch[0], batch[-1] + 1]))
            match_counts = counts[entries]
            left_idx = np.repeat(entries, match_counts)
            shifts = np.repeat(
                starts[entries] - np.cumsum(match_counts) + match_counts, match_counts
            )
            right_idx = order[shifts + np.arange(len(left_idx))]
            passed = pair_filter(left, left_idx, right, right_idx)
            pair_ids = np.sort(
                left.rows[left_idx[passed]] * len(candidates)
                + right.rows[right_idx[passed]]
            )
            rows, columns = np.divmod(
                pair_ids[np.diff(pair_ids, prepend=-1) > 0], len(candidates)
            )
            yield Cells(
                rows,
                columns,
                indexed_dot_products(left_block, rows, right_block, columns),
            )
