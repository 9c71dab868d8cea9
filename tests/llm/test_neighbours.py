"""Tests for the one-bit index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from taxolink.llm.neighbours import OneBitCodec, OneBitIndex
from tests.llm.corpora import make_df
from tests.support import collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    """Return vectors with widely varying norms; a third form a tight cluster and some are duplicates."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(3_000, 48)) * rng.lognormal(0, 0.3, (3_000, 1))
    embeddings[::3] = embeddings[0] + 1e-3 * rng.normal(size=(1_000, 48))
    embeddings[1::50] = embeddings[1]
    return embeddings.astype(np.float32).astype(float)


def test_recall_scores_and_tie_breaking_across_blocks(spark, vectors):
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = OneBitIndex.build(vectors_df, block_values=20_000)
    results = collect_tuples(
        index.search(vectors_df.where("vec_id % 20 = 1"), block_values=2_000)
    )
    assert index.blocks.count == 8

    hits = 0
    for query_id in range(1, 3_000, 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert sorted(zip(scores, ids)) == list(zip(scores, ids))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits >= 0.99 * len(results)


def test_lower_bounds_meet_confidence_level_and_prune_most_vectors():
    offsets, queries = np.split(
        np.random.default_rng(2).normal(size=(20_050, 64)), [20_000]
    )
    codec = OneBitCodec()
    codes, scalars = codec.encode(offsets)
    left, right, scale = codec.lower_bounds(codes, scalars, queries)
    lower_bounds = left @ right * scale
    squared_distances = np.array(
        [np.square(offsets - query).sum(axis=1) for query in queries]
    )
    assert codes.shape == (20_000, 32)
    # A one-sided bound of 1.9 standard errors holds in 97% of cases.
    assert (lower_bounds <= squared_distances).mean() > 0.97
    assert (lower_bounds <= np.sort(squared_distances)[:, 9:10]).mean() < 0.02


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [3.0, 0.0]),
    ]
    rows += [
        (4, [1.0]),
        (5, [3e38]),
        (6, [1.0] * 3),
        (None, [3.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    large_distance = float(np.float32(3e38))
    assert collect_tuples(OneBitIndex.build(vectors_df).search(vectors_df)) == [
        *[(1, 1, 3, 0.0), (1, 2, 2, 5.0), (2, 1, 1, 5.0), (2, 2, 3, 5.0)],
        *[
            (3, 1, 1, 0.0),
            (3, 2, 2, 5.0),
            (4, 1, 5, large_distance),
            (5, 1, 4, large_distance),
        ],
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert OneBitIndex.build(empty_df).search(empty_df).collect() == []
