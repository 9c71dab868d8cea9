"""Unit TF-IDF vectors of a batch of titles, as a task makes them with NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from taxolink.functions.blocks import split_rows_by_cost

_POINT_BITS = 21
# Ends every text. It is no code point, so no n-gram reaches across it.
_END = (1 << _POINT_BITS) - 1
# About how many bytes of titles are cut at a time, so that their n-grams fit a processor's cache.
_PART_BYTES = 20_000


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, each text with its end mark, and their lengths."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<i4")
    return np.insert(points, np.cumsum(lengths), _END), lengths


class Vectorizer:
    """Looks the n-grams of titles up in a vocabulary that is small enough for every task.

    An n-gram is known by the number of its beginning and its last code point, so none is spelled.
    """

    def __init__(self, vocabulary: pa.Table, shortest: int, longest: int):
        known = vocabulary.sort_by("gram_id")
        self._ids = known["gram_id"].to_numpy()
        self._idfs = known["idf"].to_numpy()
        points, lengths = _to_code_points(known["gram"])
        starts = np.cumsum(lengths + 1) - lengths - 1
        numbers = np.zeros(len(known), np.int64)
        self._steps = []
        for n in range(1, longest + 1):
            longer = np.flatnonzero(lengths >= n)
            keys = numbers[longer] << _POINT_BITS | points[starts[longer] + n - 1]
            keys, numbers[longer] = np.unique(keys, return_inverse=True)
            whole = np.flatnonzero((lengths == n) & (n >= shortest))
            terms = np.full(len(keys) + 1, -1, np.int32)
            terms[numbers[whole]] = whole
            self._steps.append((pd.Index(keys), terms))

    def __call__(self, titles: pa.Array) -> pa.Array:
        """The sparse vector of each title, of length 1 or empty."""
        titles = _combine_chunks(titles).fill_null("")
        parts = split_rows_by_cost(pc.binary_length(titles).to_numpy() + 1, _PART_BYTES)
        return pa.concat_arrays([self._vectors(titles.take(rows)) for rows in parts])

    def unpack(self, packed: pa.Array) -> pa.Array:
        """The vectors that packed ones stand for, with any further fields that those have."""
        fields = dict(zip(packed.type.names, _combine_chunks(packed).flatten()))
        del fields["entries"]
        fields["grams"], fields["weights"] = self(fields.pop("title")).flatten()
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _vectors(self, titles: pa.Array) -> pa.Array:
        points, lengths = _to_code_points(titles)
        owners = np.repeat(np.arange(len(titles)) << 32, lengths + 1)
        numbers = np.zeros(len(points), np.int64)
        found = []
        for shift, (keys, terms) in enumerate(self._steps):
            numbers = keys.get_indexer(numbers << _POINT_BITS | np.roll(points, -shift))
            cells = owners | terms[numbers]
            found.append(cells[cells >= 0])
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        rows, terms = cells >> 32, cells & 0xFFFFFFFF
        weights = counts * self._idfs[terms]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        offsets = np.searchsorted(rows, np.arange(len(titles) + 1)).astype(np.int32)
        fields = [
            pa.ListArray.from_arrays(offsets, own)
            for own in (self._ids[terms], weights)
        ]
        return pa.StructArray.from_arrays(fields, ["grams", "weights"])
