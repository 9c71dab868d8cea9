"""Check that score thresholds from earlier blocks prune work without dropping qualifying scores."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from taxolink.functions import blocks
from tests.test_blocks import VECTOR_TYPE, group_cells_by_row, random_vectors


def dense_vectors(random, count):
    """Generate unit vectors with many duplicates and near-duplicates that tie in float32."""
    matrix = random.normal(size=(count, 8))
    matrix[: count // 3] = 1 + random.normal(size=(count // 3, 8)) * 1e-4
    matrix[: count // 6] = 1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix, pa.array([{"weights": row} for row in matrix])


@pytest.mark.parametrize("vectors", [random_vectors, dense_vectors])
def test_score_thresholds_preserve_top_k(vectors):
    rng = np.random.default_rng(5)
    (left, queries), (right, candidates) = (vectors(rng, n) for n in (150, 2500))
    scores = left @ right.T
    thresholds = np.sort(scores)[:, -3] - 2e-9
    thresholds[:20] = blocks.NO_FLOOR
    with mock.patch.object(blocks, "_STRIP_CELLS", 50_000):
        top_k = group_cells_by_row(
            blocks.top_cells(queries, candidates, 3, thresholds), len(left)
        )
    expected = np.argsort(-np.rint(scores * 1e9), kind="stable")[:, :3]
    assert [[column for column, _ in row] for row in top_k] == expected.tolist()
    assert all(
        abs(scores[n, c] - score) < 1e-12
        for n, row in enumerate(top_k)
        for c, score in row
    )


def test_pruning_wide_block_with_long_vectors_uses_bounded_memory():
    rng = np.random.default_rng(7)
    (left, queries), (right, _) = (random_vectors(rng, n) for n in (900, 9000))
    right[::1000] = rng.random((9, 200))
    right[::1000] /= np.linalg.norm(right[::1000], axis=1, keepdims=True)
    left = np.vstack([left[left.any(axis=1)], right[::1000]])
    queries, candidates = (
        pa.array([(np.flatnonzero(row), row[row > 0]) for row in matrix], VECTOR_TYPE)
        for matrix in (left, right)
    )
    scores = left @ right.T
    thresholds = np.sort(scores)[:, -3] - 2e-9
    tracemalloc.start()
    batches = list(blocks.top_cells(queries, candidates, 3, thresholds))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = np.argsort(-np.rint(scores * 1e9), kind="stable")[:, :3]
    assert [
        [c for c, _ in row] for row in group_cells_by_row(batches, len(left))
    ] == expected.tolist()
    assert peak_bytes < 24_000_000


@pytest.mark.parametrize("table_bytes", [48_000_000, 100_000])
def test_few_pairs_are_rescored_when_all_ngrams_are_common(table_bytes):
    rng = np.random.default_rng(11)
    matrix = (rng.random((3100, 300)).argsort() < 6) * rng.uniform(0.5, 1, (3100, 300))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = pa.array(
        [(np.flatnonzero(row), row[row > 0]) for row in matrix], VECTOR_TYPE
    )
    rescored_batches = []
    original_rescore = blocks._UpperBoundFilter._rescore

    def rescore_spy(*args):
        rescored_batches.append(original_rescore(*args))
        return rescored_batches[-1]

    with mock.patch.object(blocks._UpperBoundFilter, "_rescore", rescore_spy):
        with mock.patch.object(blocks, "_TABLE_BYTES", table_bytes, create=True):
            top_k = group_cells_by_row(
                blocks.top_cells(vectors[:100], vectors[100:], 5), 100
            )
    expected = np.argsort(-np.rint(matrix[:100] @ matrix[100:].T * 1e9), kind="stable")[
        :, :5
    ]
    assert [[column for column, _ in row] for row in top_k] == expected.tolist()
    assert 100 * 5 <= sum(len(cells.rows) for cells in rescored_batches) < 100 * 15


def test_dense_search_without_thresholds_skips_most_float64_scoring():
    rng = np.random.default_rng(13)
    matrix = rng.normal(size=(20_300, 32))
    matrix[:3] = matrix[5000:9000] = 1
    matrix[3:300, 0], matrix[300:, 0] = -20, abs(matrix[300:, 0]) + 9
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    left = matrix[:300]
    right = matrix[300:]
    thresholds = np.full(300, blocks.NO_FLOOR)
    with mock.patch.object(
        blocks, "dense_strips", wraps=blocks.dense_strips
    ) as dense_strips_spy:
        top_k = group_cells_by_row(
            blocks.dense_top_cells(left, right, 10, thresholds), len(left)
        )
    expected = np.argsort(-np.rint(left @ right.T * 1e9), kind="stable")[:, :10]
    assert [[column for column, _ in row] for row in top_k] == expected.tolist()
    num_scored = sum(
        len(call.args[0]) * len(call.args[1])
        for call in dense_strips_spy.call_args_list
    )
    assert num_scored < len(left) * len(right) / 2
