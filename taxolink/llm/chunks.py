"""Split a task's texts into size-bounded chunks and process them as flat arrays."""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_balanced_ranges(
    sizes: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges of similar total size, each exceeding ``max_size`` by at most one item."""
    end_offsets = np.cumsum(sizes + 1, dtype=np.int64)
    if len(end_offsets):
        num_ranges = -(-int(end_offsets[-1]) // max_size)
        split_points = (
            np.searchsorted(
                end_offsets, np.arange(1, num_ranges) * (end_offsets[-1] / num_ranges)
            )
            + 1
        )
        yield from itertools.pairwise(
            np.unique([0, *split_points, len(end_offsets)]).tolist()
        )


def release_memory() -> None:
    """Release unused memory; otherwise the Arrow and system allocators each retain their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` bytes from ``texts``, which must not contain nulls."""
    for start, stop in split_balanced_ranges(
        pc.binary_length(texts).to_numpy(), max_bytes
    ):
        yield texts[start:stop]


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` bytes in the non-null ``text`` column."""
    for batch in batches:
        for start, stop in split_balanced_ranges(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indexes of the first row and each row where any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group indexes by non-negative label, returning ``(label, ascending indexes)`` pairs."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    group_starts = find_run_starts(labels[order])
    return zip(labels[order[group_starts]].tolist(), np.split(order, group_starts[1:]))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them.

    Small values are bit-packed with their positions and sorted directly, which is several times
    faster than argsort. Other inputs are expected to contain ascending runs, which the stable sort
    merges.
    """
    index_bits = len(values).bit_length()
    if (
        values.min(initial=0) >= 0
        and int(values.max(initial=0)).bit_length() + index_bits < 64
    ):
        packed = np.sort(values.astype(np.int64) << index_bits | np.arange(len(values)))
        order = packed & ((1 << index_bits) - 1)
        sorted_values = packed >> index_bits
    else:
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
    is_new = np.ones(len(values), bool)
    indexes = np.empty(len(values), np.int32)
    is_new[1:] = sorted_values[1:] != sorted_values[:-1]
    indexes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_values[is_new].astype(values.dtype, copy=False), indexes


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def concat_text_bytes(texts: pa.Array) -> pa.Buffer:
    """Concatenate the bytes of all texts into one buffer."""
    text_list = to_list_array(texts.cast(pa.binary()), np.array([len(texts)]))
    return pc.binary_join(text_list, b"")[0].as_buffer()


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the values found in a small ``value_set``, using a hash lookup."""
    return pc.is_in(values, value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + _MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= _MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return splitmix64(combined)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a vocabulary, flattened word ids and the word count per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence."""
        return self.vocabulary_hashes()[self.ids]


def split_flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    words, counts = split_flat_words(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def join_words_with_offsets(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Join words with single spaces and return the bytes and each word's start offset.

    A final extra offset marks where the next word would start.
    """
    word_list = to_list_array(words.cast(pa.binary()), np.array([len(words)]))
    lengths = pc.binary_length(words).to_numpy()
    return pc.binary_join(word_list, b" ")[0].as_py(), start_offsets(
        np.append(lengths, 0) + 1
    )
