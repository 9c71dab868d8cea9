"""The matrix product of one block of vectors with another, as a task computes it with NumPy."""

from collections.abc import Generator, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taxolink.functions.scores import SCORE_SCALE

# About how many scores and single products a task holds at a time.
_STRIP_CELLS = 6_000_000
# A gram that more than this fraction of a block's pairs share is multiplied as a dense column.
_DENSE_SHARE = 0.008
# A gram that more than this fraction share is only bounded when pairs are screened.
_COMMON_SHARE = 0.0002
# The bound is a sum over this many buckets of common grams.
_BUCKETS = 128
# Fewer, wider ones are tried first, and do for a probe if they leave this fraction of its pairs.
_WIDE_BUCKETS, _WIDE_SURVIVORS = 32, 0.03
# The common grams' weights are also kept in a byte each, in a table of at most this size.
_BYTE_STEPS, _TABLE_BYTES = 127, 48_000_000
# Screening pays from this many candidates, for probes that leave at most this fraction of them.
_SCREEN_FROM, _SCREEN_SURVIVORS = 1500, 0.04
# Pairs are screened in patches of this shape, which fit a processor's cache.
_PATCH_ROWS, _PATCH_COLUMNS = 256, 512
# So do about this many entries of sparse vectors, with all that is derived from them.
_PART_ENTRIES = 40_000
# Bounds are made for this many probes at a time, by products over this many candidates each.
_BOUND_ROWS, _BOUND_COLUMNS = 48, 512
# About how many candidates decide which grams share a bucket.
_BUCKET_SAMPLE = 4096
# A dense probe without a floor gets one from one in this many candidates.
_FLOOR_STRIDE = 8
# The most pairs of a dense probe that are scored one by one.
_DENSE_SURVIVORS = 1024
# A candidate this many times longer than the median has too much of everything to be bounded.
_OVERLONG = 6
# Making a dense column costs about as much as multiplying this many rows of it by postings.
_DENSE_SETUP = 0.5

# The floor of a probe for which any cosine still counts.
NO_FLOOR = -2.0
# A pair is looked up in its left vector unless the right one is this many times longer.
_LONGER = 4
_POSTING = np.dtype([("column", np.int32), ("weight", np.float32)])


class Cells(NamedTuple):
    """Some scores of the probes-by-candidates matrix, ordered by row."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def take(self, which: np.ndarray) -> "Cells":
        return Cells(self.rows[which], self.columns[which], self.scores[which])

    def within(self, rows: np.ndarray) -> "Cells":
        """Renumber cells of a strip that consists of these rows."""
        return self._replace(rows=rows[self.rows])


class ScoreChunk(NamedTuple):
    """All scores of a few rows of the probes-by-candidates matrix."""

    rows: np.ndarray
    scores: np.ndarray


class SparseBlock(NamedTuple):
    """Sparse rows as flat entries; those of row ``i`` lie at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    indexes: np.ndarray
    weights: np.ndarray

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.height), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> "SparseBlock":
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        offsets = _sizes_to_offsets(sizes)
        entries = np.repeat(starts - offsets[:-1], sizes)
        entries += np.arange(len(entries))
        return SparseBlock(
            offsets, self.indexes.take(entries), self.weights.take(entries)
        )

    def between(self, first: int, last: int) -> "SparseBlock":
        """A view of the rows from ``first`` to ``last``."""
        offsets = self.offsets[first : last + 2]
        entries = slice(offsets[0], offsets[-1])
        return SparseBlock(
            offsets - offsets[0], self.indexes[entries], self.weights[entries]
        )

    def where(self, kept: np.ndarray) -> "SparseBlock":
        """The entries marked in ``kept``."""
        entries = np.flatnonzero(kept)
        offsets = np.searchsorted(entries, self.offsets)
        return SparseBlock(
            offsets, self.indexes.take(entries), self.weights.take(entries)
        )

    def only(self, kept: np.ndarray) -> "SparseBlock":
        """The columns marked in ``kept``, numbered anew from 0."""
        block = self.where(kept.take(self.indexes))
        return block._replace(indexes=_sizes_to_offsets(kept)[block.indexes])

    def transposed(self, width: int) -> "SparseBlock":
        order = self.indexes.astype(np.min_scalar_type(width)).argsort(kind="stable")
        offsets = _sizes_to_offsets(np.bincount(self.indexes, minlength=width))
        return SparseBlock(offsets, self.entry_rows()[order], self.weights[order])

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.height, width))
        matrix[self.entry_rows(), self.indexes] = self.weights
        return matrix

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(np.append(values, 0.0), self.offsets[:-1])
        return np.where(np.diff(self.offsets) > 0, sums, 0.0)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


def _positions_in_runs(rows: np.ndarray) -> np.ndarray:
    """Number the elements of each run of equal values in a sorted array from 0."""
    return np.arange(len(rows)) - _sizes_to_offsets(np.bincount(rows))[rows]


def _flatten_field(vectors: pa.Array, field: str) -> np.ndarray:
    return pc.list_flatten(pc.struct_field(vectors, field)).to_numpy()


def to_sparse_block(vectors: pa.Array) -> SparseBlock:
    """View an Arrow column of sparse vectors as NumPy arrays."""
    sizes = pc.list_value_length(pc.struct_field(vectors, "grams")).to_numpy()
    return SparseBlock(
        _sizes_to_offsets(sizes),
        _flatten_field(vectors, "grams"),
        _flatten_field(vectors, "weights"),
    )


def to_dense_block(vectors: pa.Array) -> np.ndarray:
    """View a non-empty Arrow column of dense vectors as a matrix with one row each."""
    return _flatten_field(vectors, "weights").reshape(len(vectors), -1)


def top_cells(
    probes: pa.Array, candidates: pa.Array, k: int, known: np.ndarray | None = None
) -> Iterator[Cells]:
    """Each probe's ``k`` best scores, best first and the earlier candidate first on a tie.

    Scores below a probe's ``known`` floor may be left out.
    """
    known = np.full(len(probes), NO_FLOOR) if known is None else known
    if "grams" not in probes.type.names:
        yield from dense_top_cells(
            to_dense_block(probes), to_dense_block(candidates), k, known
        )
        return
    k = min(k, len(candidates))
    for found in _search_candidates(probes, candidates, known, k):
        if isinstance(found, Cells):
            yield top_k_per_row(found, k)
        else:
            yield select_top_k_cells(found.scores, k).within(found.rows)


def dense_top_cells(
    left: np.ndarray, right: np.ndarray, k: int, known: np.ndarray
) -> Iterator[Cells]:
    """:func:`top_cells` for matrices of unit rows.

    Rows with a floor are screened in single precision; what may reach it is scored in double.
    Among many candidates, the others take as their floor their ``k``-th score in a part of them.
    """
    affordable = min(_SCREEN_SURVIVORS * len(right) + k, _DENSE_SURVIVORS)
    known, unknown = known.copy(), np.flatnonzero(known <= NO_FLOOR)
    if len(unknown) and 2 * k * _FLOOR_STRIDE <= affordable:
        for cells in dense_top_cells(
            left[unknown], right[::_FLOOR_STRIDE], k, known[unknown]
        ):
            known[unknown[cells.rows[::k]]] = cells.scores[k - 1 :: k] - 2 / SCORE_SCALE

    screened = np.flatnonzero(known > NO_FLOOR)
    undecided = [np.flatnonzero(known <= NO_FLOOR)]
    floors = known - 2 * (left.shape[1] + 4) * np.finfo(np.float32).eps
    # One more dimension makes each product the margin of a score over its floor.
    rough_left = np.hstack((left, -floors[:, None]), dtype=np.float32)
    rough_right = np.hstack((right, np.ones((len(right), 1))), dtype=np.float32)
    for first in range(0, len(screened), _PATCH_ROWS):
        rows = screened[first : first + _PATCH_ROWS]
        places, columns, crowded = _find_nonnegative_products(
            rough_left[rows], rough_right, affordable
        )
        undecided.append(rows[crowded])
        exact = np.einsum("ij,ij->i", left[rows[places]], right[columns])
        yield top_k_per_row(Cells(rows[places], columns, exact), k)
    if len(remaining := np.concatenate(undecided)):
        for rows, scores in dense_strips(left[remaining], right):
            yield select_top_k_cells(scores, k).within(remaining[rows])


def _find_nonnegative_products(
    left: np.ndarray, right: np.ndarray, most: float
) -> tuple[np.ndarray, ...]:
    """The rows and columns, in order, of the products of two matrices' rows that reach 0.

    A row that has more than ``most`` of them may be left out, and is marked in a third array.
    """
    own = left.T.copy()
    counts = np.zeros(len(left), int)
    parts = []
    for at in range(0, len(right), _PATCH_COLUMNS):
        cells = np.flatnonzero(right[at : at + _PATCH_COLUMNS] @ own >= 0)
        parts.append(cells + at * len(left))
        if len(cells) > len(left):
            counts += np.bincount(cells % len(left), minlength=len(left))
            own[-1, counts > most] = NO_FLOOR
    columns, rows = np.divmod(np.concatenate(parts), len(left))
    order = np.argsort(rows.astype(np.min_scalar_type(len(left))), kind="stable")
    order = order[counts[rows[order]] <= most]
    return rows[order], columns[order], counts > most


def count_candidates_reaching(
    probes: pa.Array, candidates: pa.Array, floors: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """For each probe and each floor in its row, the ``copies`` of the candidates that reach it."""
    counts = np.zeros(floors.shape, np.int64)
    lowest = floors.min(axis=1)
    for found in _search_candidates(probes, candidates, lowest):
        for tally, column in zip(counts.T, floors.T):
            floor = column[found.rows]
            if isinstance(found, Cells):
                reached = found.take(found.scores >= floor)
                np.add.at(tally, reached.rows, copies[reached.columns])
            else:
                used = np.isfinite(floor)
                tally[found.rows[used]] = (
                    found.scores[used] >= floor[used, None]
                ) @ copies
    return counts


def _paired_products(
    lefts: pa.Array, rights: pa.Array
) -> tuple[SparseBlock, np.ndarray]:
    """Each left entry times its gram's weight in the vector beside it, and whether there is one."""
    left = to_sparse_block(lefts)
    right = to_sparse_block(rights)
    left_keys, right_keys = (
        block.entry_rows() << 32 | block.indexes for block in (left, right)
    )
    partner = np.searchsorted(right_keys, left_keys)
    shared = np.append(right_keys, -1)[partner] == left_keys
    products = shared * left.weights * np.append(right.weights, 0.0)[partner]
    return left._replace(weights=products), shared


def paired_dot_products(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    """The dot product, at most 1, of each sparse unit vector with the one beside it."""
    products, _ = _paired_products(lefts, rights)
    return pa.array(np.minimum(products.row_sums(products.weights), 1.0))


def top_products(lefts: pa.Array, rights: pa.Array, count: int) -> pa.Array:
    """As sparse vectors, the ``count`` greatest terms of :func:`paired_dots` and all that tie."""
    products, shared = _paired_products(lefts, rights)
    products = products.where(shared)
    levels = np.rint(products.weights * SCORE_SCALE).astype(np.int64)
    rows = products.entry_rows()
    keys = (rows << 32) - levels
    top = products.where(
        np.searchsorted(np.sort(keys), keys) - products.offsets[rows] < count
    )
    fields = [
        pa.ListArray.from_arrays(top.offsets, own) for own in (top.indexes, top.weights)
    ]
    return pa.StructArray.from_arrays(fields, ["grams", "weights"])


def _compute_dot_products(
    own: SparseBlock, rows: np.ndarray, other: SparseBlock, partners: np.ndarray
):
    """The dot products of pairs of rows, at a cost of the length of their ``other`` rows."""
    dense = np.zeros(1 + max(own.indexes.max(initial=0), other.indexes.max(initial=0)))
    dots = np.empty(len(rows))
    order = np.argsort(rows)
    distinct, firsts = np.unique(rows[order], return_index=True)
    for row, pairs in zip(distinct, np.split(order, firsts[1:])):
        entries = slice(*own.offsets[row : row + 2])
        theirs = other.take(partners[pairs])
        dense[own.indexes[entries]] = own.weights[entries]
        dots[pairs] = theirs.row_sums(dense[theirs.indexes] * theirs.weights)
        dense[own.indexes[entries]] = 0
    return dots


def indexed_dot_products(
    left: SparseBlock, rows: np.ndarray, right: SparseBlock, columns: np.ndarray
) -> np.ndarray:
    """The dot products, at most 1, of listed pairs; each costs about its shorter row's length."""
    scores = np.empty(len(rows))
    turned = np.diff(right.offsets)[columns] > _LONGER * np.diff(left.offsets)[rows]
    scores[~turned] = _compute_dot_products(
        left, rows[~turned], right, columns[~turned]
    )
    scores[turned] = _compute_dot_products(right, columns[turned], left, rows[turned])
    return np.minimum(scores, 1.0)


def indexed_dense_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """The dot products of listed pairs of two matrices' rows, each summed from left to right."""
    parts = split_rows_by_cost(np.full(len(rows), left.shape[1]), _PART_ENTRIES)
    scores = np.empty(len(rows))
    for part in parts:
        scores[part] = np.cumsum(left[rows[part]] * right[columns[part]], axis=1)[:, -1]
    return scores


def dense_strips(left: np.ndarray, right: np.ndarray) -> Iterator[ScoreChunk]:
    """The product of two matrices of row vectors, a few rows at a time."""
    for rows in split_rows_by_cost(np.full(len(left), len(right))):
        yield ScoreChunk(rows, left[rows] @ right.T)


def _search_candidates(
    probes: pa.Array, candidates: pa.Array, floors: np.ndarray, k: int | None = None
) -> Iterator[Cells | ScoreChunk]:
    """Cover each probe once: by the few cells that may reach its floor, or by all its scores.

    With ``k``, cells that cannot be among a probe's ``k`` best may be left out as well.
    """
    if "grams" not in probes.type.names:
        yield from dense_strips(to_dense_block(probes), to_dense_block(candidates))
        return
    left = to_sparse_block(probes)
    right = to_sparse_block(candidates)
    remaining = np.arange(left.height)
    if right.height >= _SCREEN_FROM:
        remaining = yield from _UpperBoundFilter(left, right).reaching(floors, k)
    if len(remaining):
        for rows, scores in _iter_sparse_score_chunks(left.take(remaining), right):
            yield ScoreChunk(remaining[rows], scores)


def split_rows_by_cost(costs: np.ndarray, most: float = np.inf) -> list[np.ndarray]:
    """Cut the row numbers into runs whose costs fit into a task's working memory, and ``most``."""
    loads = (np.cumsum(costs) - costs) // min(_STRIP_CELLS, most)
    return np.split(np.arange(len(costs)), np.flatnonzero(np.diff(loads)) + 1)


def _gram_frequencies(left: SparseBlock, right: SparseBlock) -> list[np.ndarray]:
    """How many rows of either block have each gram."""
    n_grams = 1 + max(left.indexes.max(initial=0), right.indexes.max(initial=0))
    counts = [np.zeros(n_grams, int), np.zeros(n_grams, int)]
    for own, block in zip(counts, (left, right)):
        np.add.at(own, block.indexes, 1)
    return counts


def _accumulate_products(
    scores: np.ndarray, own: SparseBlock, postings: SparseBlock
) -> np.ndarray:
    """Add to each row of ``scores`` what its entries in ``own`` make with their posting lists."""
    starts = postings.offsets.take(own.indexes)
    sizes = postings.offsets[1:].take(own.indexes) - starts
    entries = np.repeat(np.arange(len(sizes)), sizes)
    hits = (starts + sizes - np.cumsum(sizes)).take(entries)
    hits += np.arange(len(hits))
    cells = (own.entry_rows() * scores.shape[1]).take(entries)
    cells += postings.indexes.take(hits)
    np.add.at(
        scores.ravel(), cells, own.weights.take(entries) * postings.weights.take(hits)
    )
    return scores


def _iter_sparse_score_chunks(
    left: SparseBlock, right: SparseBlock
) -> Iterator[ScoreChunk]:
    """All scores: the commonest grams multiplied as dense matrices, the others by posting lists."""
    in_left, in_right = _gram_frequencies(left, right)
    common = (
        in_left * in_right > (_DENSE_SHARE * left.height + _DENSE_SETUP) * right.height
    )
    rare = ~common & (in_left > 0) & (in_right > 0)
    n_common = common.sum()
    common_left = left.only(common)
    dense_right = right.only(common).dense(n_common).T
    rare_left = left.only(rare)
    postings = right.only(rare).transposed(rare.sum())
    hits = rare_left.row_sums(in_right[rare][rare_left.indexes])
    for rows in split_rows_by_cost(right.height + hits + n_common):
        scores = common_left.take(rows).dense(n_common) @ dense_right
        for part in split_rows_by_cost(hits[rows] + 1, _PART_ENTRIES):
            own = rare_left.between(*rows[part[[0, -1]]])
            _accumulate_products(scores[part[0] : part[-1] + 1], own, postings)
        yield ScoreChunk(rows, scores)


class _InvertedIndex:
    """The rows of a block that have each gram, with their weights in single precision.

    Each list is a string of bytes, because joining those is several times faster than gathering
    the same entries by their indexes.
    """

    def __init__(self, block: SparseBlock, n_grams: int):
        offsets, rows, weights = block.transposed(n_grams)
        flat = np.rec.fromarrays([rows, weights], _POSTING).tobytes()
        spans = pairwise((offsets * _POSTING.itemsize).tolist())
        self.lists = np.fromiter(
            (flat[start:end] for start, end in spans), object, n_grams
        )
        self.sizes = np.diff(offsets)

    def products(self, own: SparseBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each probe, the columns that its grams' lists name and the products made there."""
        lists = self.lists.take(own.indexes).tolist()
        sizes = self.sizes.take(own.indexes)
        weights = own.weights.astype(np.float32)
        for start, end in pairwise(own.offsets.tolist()):
            hits = np.frombuffer(b"".join(lists[start:end]), _POSTING)
            products = weights[start:end].repeat(sizes[start:end])
            products *= hits["weight"]
            yield hits["column"].astype(np.intp), products


class _UpperBoundFilter:
    """The scores of two sparse blocks, computed only where a cheap upper bound reaches a floor.

    A gram is *common* if many pairs have it. The others are *rare*, and are multiplied by way of
    posting lists. Common grams are dealt into buckets, and by the Cauchy-Schwarz inequality a
    bucket adds to a score at most the product of the two vectors' lengths within it.

    Pairs that pass are estimated from a table of the common grams' rounded weights, and only those
    that come within the rounding error of the floor are scored in full.
    """

    def __init__(self, left: SparseBlock, right: SparseBlock):
        self.left = left
        self.right = right
        self.sizes = np.diff(right.offsets)
        pairs = np.multiply(*_gram_frequencies(left, right))
        commonest = np.argsort(-pairs)[: _TABLE_BYTES // right.height]
        commonest = commonest[
            pairs[commonest] > _COMMON_SHARE * left.height * right.height
        ]
        # Rare grams share a last column of the table and a last bucket, which count for nothing.
        self.n_grams = len(pairs)
        self.places = np.full(len(pairs), len(commonest))
        self.places[commonest] = np.arange(len(commonest))
        self.common = self.places < len(commonest)

        overlong = self.sizes > _OVERLONG * max(
            np.median(self.sizes), self.sizes.mean()
        )
        listed = (~self.common & (pairs > 0)).take(right.indexes) | overlong.repeat(
            self.sizes
        )
        self.postings = _InvertedIndex(right.where(listed), self.n_grams)
        sample = right.take(
            np.flatnonzero(~overlong)[:: 1 + right.height // _BUCKET_SAMPLE]
        )
        self.buckets = np.full(self.n_grams, _BUCKETS)
        self.buckets[self.common] = self._buckets(sample)

        self.table = np.zeros((right.height, len(commonest) + 1), np.int8)
        self.squares = np.zeros(
            (right.height + -right.height % _BOUND_COLUMNS, _BUCKETS), "f4"
        )
        for rows in _split_for_cache(self.sizes):
            part = right.between(rows[0], rows[-1])
            self.squares[rows] = self._squares(part)
            cells = (rows * self.table.shape[1]).repeat(self.sizes[rows])
            cells += self.places.take(part.indexes)
            self.table.ravel()[cells] = np.rint(part.weights * _BYTE_STEPS).astype(
                np.int8
            )
        self.table[overlong] = self.squares[np.flatnonzero(overlong)] = 0

    def _buckets(self, sample: SparseBlock) -> np.ndarray:
        """The bucket of each common gram.

        The bound is closest when a bucket's grams occur together, as those of one word do, so grams
        are bucketed in the order of their first appearance.
        """
        (_, grams, weights), n_common = sample.only(self.common), self.common.sum()
        debut = np.full(n_common, len(grams))
        np.minimum.at(debut, grams, np.arange(len(grams)))
        order = np.argsort(debut)
        mass = _sizes_to_offsets(
            np.bincount(grams, weights**2, n_common)[order] + 1 / SCORE_SCALE
        )
        return (mass[:-1] / mass[-1] * _BUCKETS).astype(int)[np.argsort(order)]

    def _squares(self, block: SparseBlock) -> np.ndarray:
        """The squared length of every row within each bucket."""
        cells = block.entry_rows() * (_BUCKETS + 1) + self.buckets.take(block.indexes)
        squares = np.bincount(cells, block.weights**2, block.height * (_BUCKETS + 1))
        return squares.reshape(block.height, -1)[:, :_BUCKETS].astype(np.float32)

    def _common_bounds(
        self, own: np.ndarray, patches: np.ndarray
    ) -> Iterator[np.ndarray]:
        """The products of each probe's lengths with the candidates'; later ones overwrite them."""
        buffer = np.empty((_BOUND_ROWS, len(patches), _BOUND_COLUMNS), np.float32)
        for first in range(0, len(own), _BOUND_ROWS):
            strip = buffer[: len(own) - first]
            np.matmul(
                own[first : first + _BOUND_ROWS], patches, out=strip.swapaxes(0, 1)
            )
            yield from strip.reshape(len(strip), -1)[:, : self.right.height]

    def reaching(
        self, floors: np.ndarray, k: int | None
    ) -> Generator[Cells, None, np.ndarray]:
        """The scores that reach their floor and, with ``k``, may be among a probe's ``k`` best.

        Returns the rows for which the bound rules out too few pairs; nothing is yielded for them.
        """
        floors, easy = floors - 2 / SCORE_SCALE, floors > 0
        rows = np.flatnonzero(easy)
        most = _WIDE_SURVIVORS * self.right.height
        crowded = yield from self._sift(rows, floors, k, _WIDE_BUCKETS, most)
        rows = np.union1d(crowded, np.flatnonzero(~easy))
        return (yield from self._sift(rows, floors, k, _BUCKETS, self.right.height / 4))

    def _sift(
        self,
        rows: np.ndarray,
        floors: np.ndarray,
        k: int | None,
        n_buckets: int,
        most: float,
    ) -> Generator[Cells, None, np.ndarray]:
        """The same for some rows, by a bound over ``n_buckets`` that may leave ``most`` pairs."""
        if not len(rows):
            return rows
        patches = _merged_bucket_norms(self.squares, n_buckets).reshape(
            -1, _BOUND_COLUMNS, n_buckets
        )
        patches = patches.swapaxes(1, 2).copy()
        costs = self.sizes + 1
        undecided = []
        affordable = _SCREEN_SURVIVORS * costs.sum()
        for part in _split_for_cache(np.diff(self.left.offsets)[rows]):
            some, chosen = rows[part], []
            own = self.left.take(some)
            for row, columns in zip(
                some, self._contenders(own, patches, floors[some], k, most)
            ):
                if (
                    columns is None
                    or len(columns)
                    and costs.take(columns).sum() > affordable
                ):
                    undecided.append(row)
                    columns = np.empty(0, np.intp)
                chosen.append(columns)
            cells = self._rescore(own, chosen).within(some)
            yield cells.take(cells.scores >= floors[cells.rows])
        return np.array(undecided, np.intp)

    def _contenders(
        self,
        own: SparseBlock,
        patches: np.ndarray,
        floors: np.ndarray,
        k: int | None,
        most: float,
    ) -> Iterator[np.ndarray | None]:
        """For each probe the columns to score in full, or None if the bound leaves too many."""
        common = own.where(self.common.take(own.indexes))
        places = self.places.take(common.indexes)
        steps = np.float32(common.weights / _BYTE_STEPS)
        noise = (np.diff(own.offsets) + _BUCKETS) * np.finfo(np.float32).eps
        probes = zip(
            self._common_bounds(
                _merged_bucket_norms(self._squares(common), patches.shape[1]), patches
            ),
            self.postings.products(own),
            starmap(slice, pairwise(common.offsets.tolist())),
            (floors - noise).tolist(),
            (common.row_sums(abs(steps)) / 2 + 2 * noise).tolist(),
        )

        def estimates(columns: np.ndarray) -> np.ndarray:
            rounded = self.table.take(columns, axis=0).take(places[entries], axis=1)
            rare = bounds.take(columns) - bounded.take(columns)
            return rare + rounded.astype(np.float32) @ steps[entries]

        for bounded, (hits, products), entries, limit, error in probes:
            bounds = bounded.copy()
            np.add.at(bounds, hits, products)
            if k and limit <= 0:
                limit = max(
                    limit,
                    _kth_largest(estimates(_approx_top_indices(bounds, 4 * k + 8)), k)
                    - error,
                )
            (columns,) = (bounds >= limit).nonzero()
            if len(columns) > most:
                columns = None
            elif len(columns):
                near = estimates(columns)
                if k and len(near) > k:
                    limit = max(limit, _kth_largest(near, k) - error)
                columns = columns[near >= limit - error]
            yield columns

    def _rescore(self, probes: SparseBlock, chosen: list[np.ndarray]) -> Cells:
        """The exact scores of the columns that were chosen for each probe."""
        owners = np.arange(probes.height).repeat([len(columns) for columns in chosen])
        scores = np.empty(len(owners))
        partners = np.concatenate(chosen)
        # Grams that none of the probes at hand has share column 0, which stays empty.
        column = np.zeros(self.n_grams, np.int32)
        setup = np.diff(owners, prepend=-1) * (_PART_ENTRIES // 24)
        for part in filter(
            len, split_rows_by_cost(self.sizes[partners] + setup, _PART_ENTRIES)
        ):
            rows = owners[part]
            theirs = self.right.take(partners[part])
            own = probes.between(rows[0], rows[-1])
            column[own.indexes] = np.arange(1, len(own.indexes) + 1)
            dense = own._replace(indexes=column[own.indexes]).dense(
                len(own.indexes) + 1
            )
            places = np.repeat(
                (rows - rows[0]) * dense.shape[1], np.diff(theirs.offsets)
            )
            places += column.take(theirs.indexes)
            scores[part] = theirs.row_sums(dense.take(places) * theirs.weights)
            column[own.indexes] = 0
        return Cells(owners, partners, scores)


def _split_for_cache(sizes: np.ndarray) -> list[np.ndarray]:
    """Cut the numbers of rows with so many entries into runs that fit a processor's cache."""
    return split_rows_by_cost(np.maximum(sizes, _BUCKETS), _PART_ENTRIES)


def _merged_bucket_norms(squares: np.ndarray, n_buckets: int) -> np.ndarray:
    """The lengths of rows once neighbouring buckets are merged into so many."""
    step = _BUCKETS // n_buckets
    return np.sqrt(sum(squares[:, first::step] for first in range(step)))


def _kth_largest(values: np.ndarray, k: int) -> float:
    """The ``k``-th highest value."""
    return float(np.sort(values)[-k])


def _approx_top_indices(values: np.ndarray, count: int) -> np.ndarray:
    """The places of at least ``count`` of the highest values, or of all if there are fewer."""
    sets = min(len(values), 4 * count + 128)
    maxima = values[: len(values) - len(values) % sets].reshape(-1, sets).max(axis=0)
    return np.flatnonzero(values >= _kth_largest(maxima, min(count, sets)))[:sets]


def _filter_cells_by_threshold(scores: np.ndarray, floors: np.ndarray) -> Cells:
    cells = np.flatnonzero(scores >= floors.astype(scores.dtype)[:, None])
    return Cells(*np.divmod(cells, scores.shape[1]), scores.take(cells).astype(float))


def top_k_per_row(cells: Cells, k: int) -> Cells:
    """The ``k`` highest levels of each row; among equal ones the order stays."""
    order = np.lexsort((-np.rint(cells.scores * SCORE_SCALE), cells.rows))
    return cells.take(order[_positions_in_runs(cells.rows) < k])


def select_top_k_cells(scores: np.ndarray, k: int) -> Cells:
    """The ``k`` highest score levels in each row of a matrix, best first, leftmost on a tie."""
    height, width = scores.shape
    k = min(k, width)
    # The k-th highest among the maxima of disjoint column sets cannot exceed the k-th highest
    # score, so only the few cells that reach it have to be sorted.
    sets = min(width, 16 * k + 128)
    maxima = scores[:, : width - width % sets].reshape(height, -1, sets).max(axis=1)
    floor = np.rint(np.partition(maxima, -k, axis=1)[:, -k].astype(float) * SCORE_SCALE)
    cells = _filter_cells_by_threshold(scores, (floor - 1) / SCORE_SCALE)

    # A title that resembles nothing ties with every candidate; the first k of a tie are enough.
    margin = np.rint(cells.scores * SCORE_SCALE) - floor[cells.rows]
    contends = margin > 0
    tied = np.flatnonzero(margin == 0)
    contends[tied[_positions_in_runs(cells.rows[tied]) < k]] = True
    return top_k_per_row(cells.take(contends), k)
