"""Shingling, MinHash signatures, and pairwise similarity checks within a tile of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxolink.llm import chunks

SIGNATURE_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 1 << 16
_POSTERIOR_GRID_SIZE = 4_000


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``min_percent`` percent. They are candidates if any of ``bands`` bands
    of ``band_hashes`` hashes matches. Signatures are then compared ``batch_hashes`` hashes at a
    time, and a pair is pruned once its posterior probability of being a near-duplicate falls below
    ``miss_probability``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_hashes: int = 6
    batch_hashes: int = 36
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_hashes, self.batch_hashes) < 1:
            raise ValueError("shingles, bands and batches must not be empty")
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must be in (0, 100] and miss_probability in (0, 1)"
            )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_hashes

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """The number of hashes compared and the minimum matches to avoid pruning, after each batch.

        With a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior (BayesLSH: Satuluri and Parthasarathy, VLDB 2012).
        """
        bin_edges = np.linspace(0, 1, _POSTERIOR_GRID_SIZE + 1)
        grid = (bin_edges[1:] + bin_edges[:-1]) / 2
        meets_threshold = bin_edges[1:] >= self.min_percent / 100
        checkpoints = []
        for num_hashes in [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]:
            matches = np.arange(num_hashes + 1)[:, None]
            log_density = matches * np.log(grid) + (num_hashes - matches) * np.log1p(
                -grid
            )
            density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
            posterior = density[:, meets_threshold].sum(axis=1) / density.sum(axis=1)
            checkpoints.append(
                (num_hashes, int(np.argmax(posterior >= self.miss_probability)))
            )
        return checkpoints


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``width`` words is treated as a single shingle.
    """
    words = chunks.split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = chunks.window_hashes(word_hashes, width)
    sets = []
    for start, count in zip(
        chunks.start_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count >= width:
            sorted_hashes = np.sort(shingle_hashes[start : start + count - width + 1])
            sets.append(sorted_hashes[chunks.find_run_starts(sorted_hashes)])
        else:
            sets.append(
                chunks.window_hashes(word_hashes[start : start + count], max(count, 1))
            )
    return sets


def compute_signatures(
    sets: list[np.ndarray], settings: NearDuplicateSettings
) -> np.ndarray:
    """Compute each set's MinHash signature, keeping the low 16 bits of every minimum hash."""
    rng = np.random.default_rng(settings.seed)
    multipliers, offsets = rng.integers(
        1 << 32, size=(2, settings.hashes), dtype=np.uint32
    )
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((settings.hashes, len(sets)), np.uint32)
    for start, stop in chunks.split_balanced_ranges(
        sizes[non_empty], _SHINGLE_BATCH_SIZE
    ):
        batch = non_empty[start:stop]
        shingles = np.concatenate([sets[row] for row in batch]).astype(np.uint32)
        starts = chunks.start_offsets(sizes[batch])
        permuted = np.empty_like(shingles)
        for row, multiplier, offset in zip(
            min_hashes, multipliers | np.uint32(1), offsets
        ):
            np.multiply(shingles, multiplier, out=permuted)
            permuted += offset
            row[batch] = np.minimum.reduceat(permuted, starts)
    return min_hashes.T.astype(SIGNATURE_DTYPE, order="C")


def filter_candidate_pairs(
    signatures: np.ndarray, pair_mask: np.ndarray, settings: NearDuplicateSettings
) -> np.ndarray:
    """Return a mask of the pairs in ``pair_mask`` that pass every checkpoint and share a band."""
    candidate_mask = np.zeros_like(pair_mask)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        candidates = np.flatnonzero(pair_mask[row])
        matches = 0
        start = 0
        for stop, min_matches in settings.checkpoints:
            matches = matches + (
                signatures[candidates, start:stop] == signatures[row, start:stop]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = stop
            if not len(candidates):
                break
        else:
            hash_matches = (signatures[candidates] == signatures[row]).reshape(
                len(candidates), settings.bands, -1
            )
            candidate_mask[row, candidates] = hash_matches.all(axis=2).any(axis=1)
    return candidate_mask


def find_spanning_edges(
    sets: list[np.ndarray],
    candidate_lists: list[np.ndarray],
    labels: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the candidate pairs that pass the exact Jaccard similarity check.

    Sets with equal ``labels`` are already in the same connected component, and pairs within a
    component are not verified again.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    all_shingles = np.sort(np.concatenate(sets))
    shared_shingles = np.unique(all_shingles[1:][all_shingles[1:] == all_shingles[:-1]])
    if not len(shared_shingles):
        return
    bitmaps = np.zeros((len(sets), -(-len(shared_shingles) // 64)), np.uint64)
    for bitmap, shingle_set in zip(bitmaps, sets):
        indices = np.searchsorted(shared_shingles, shingle_set) % len(shared_shingles)
        is_present = np.zeros(64 * len(bitmap), bool)
        is_present[indices[shared_shingles[indices] == shingle_set]] = True
        bitmap[:] = np.packbits(is_present).view(np.uint64)

    labels = labels.copy()
    for row, candidates in enumerate(candidate_lists):
        candidates = candidates[labels[candidates] != labels[row]]
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        neighbors = candidates[
            100 * overlap >= min_percent * (sizes[row] + sizes[candidates] - overlap)
        ]
        merged_labels, first_indices = np.unique(labels[neighbors], return_index=True)
        labels[np.isin(labels, merged_labels)] = labels[row]
        yield from ((row, int(neighbor)) for neighbor in neighbors[first_indices])
