"""Check block matrix products against a dense product, with and without upper-bound pruning."""

from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from taxolink.functions import blocks

VECTOR_TYPE = pa.struct(
    {"grams": pa.list_(pa.int32()), "weights": pa.list_(pa.float64())}
)


def random_vectors(random, count):
    """Generate unit vectors over a skewed n-gram distribution, with empty and duplicate rows."""
    probabilities = random.uniform(0.1, 2) / np.arange(1, 201)
    matrix = (random.random((count, 200)) < probabilities) * np.log(np.arange(2, 202))
    matrix[random.random(count) < 0.1] = 0
    matrix = matrix[np.maximum(np.arange(count), random.integers(-count, count, count))]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    return matrix, pa.array(
        [(np.flatnonzero(row), row[row > 0]) for row in matrix], VECTOR_TYPE
    )


def group_cells_by_row(batches, num_rows):
    cells_by_row = [[] for _ in range(num_rows)]
    for cells in batches:
        for row, column, score in zip(*cells):
            cells_by_row[row].append((column, score))
    return cells_by_row


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0),
    st.integers(1, 30),
    st.integers(1, 600),
    st.integers(1, 12),
    st.booleans(),
)
def test_block_searches_match_dense_product(seed, num_rows, num_cols, k, use_pruning):
    rng = np.random.default_rng(seed)
    (left, queries), (right, candidates) = (
        random_vectors(rng, n) for n in (num_rows, num_cols)
    )
    scores = left @ right.T
    base_thresholds = rng.uniform(0, 1, num_rows)
    multiplicities = rng.integers(1, 5, num_cols)
    thresholds = np.column_stack(
        [
            base_thresholds,
            np.where(base_thresholds < 0.5, np.inf, 1.2 - base_thresholds),
        ]
    )

    overrides = {"_SCREEN_FROM": 1 if use_pruning else 10**6, "_STRIP_CELLS": 2000}
    with mock.patch.multiple(blocks, **overrides):
        top_k = group_cells_by_row(blocks.top_cells(queries, candidates, k), num_rows)
        counts = blocks.count_candidates_reaching(
            queries, candidates, thresholds, multiplicities
        )

    for row in range(num_rows):
        expected = np.argsort(-np.rint(scores[row] * 1e9), kind="stable")[:k]
        assert [column for column, _ in top_k[row]] == expected.tolist()
        assert all(abs(scores[row, c] - score) < 1e-12 for c, score in top_k[row])
        assert counts[row].tolist() == [
            multiplicities[scores[row] >= t].sum() for t in thresholds[row]
        ]


def test_paired_dot_products_match_dense_product_diagonal():
    rng = np.random.default_rng(1)
    (left, left_vectors), (right, right_vectors) = (
        random_vectors(rng, 300) for _ in range(2)
    )
    assert np.allclose(
        blocks.paired_dot_products(left_vectors, right_vectors),
        (left * right).sum(axis=1),
    )
    empty_vector = pa.array([([], [])], VECTOR_TYPE)
    assert blocks.paired_dot_products(left_vectors[:1], empty_vector).to_pylist() == [
        0.0
    ]
    assert blocks.paired_dot_products(empty_vector, empty_vector).to_pylist() == [0.0]


def test_top_k_handles_negative_scores_and_ties_within_tolerance():
    scores = np.array([[-0.5, -0.2, -0.2 + 1e-12, -0.1]])
    assert blocks.select_top_k_cells(scores, 3).columns.tolist() == [3, 1, 2]
