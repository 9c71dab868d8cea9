"""Tests for hard negative mining against a brute-force, all-pairs integer implementation."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from taxolink.llm.hard_negatives import (
    MiningSettings,
    to_bit_planes,
    inner_products,
    mine_hard_negatives,
)
from tests.llm.corpora import make_df
from tests.support import collect_tuples

SCHEMA = "vec_id long, label int, embedding array<double>"


@settings(deadline=None, database=None)
@given(st.integers(0, 20), st.integers(0, 28), st.integers(0, 28), st.integers(0, 99))
def test_lookup_table_inner_products_are_exact(dim, anchor_bits, candidate_bits, seed):
    rng = np.random.default_rng(seed)
    anchors = rng.integers(
        -(1 << anchor_bits), 1 << anchor_bits, (3, dim), endpoint=True
    )
    candidates = rng.integers(
        -(1 << candidate_bits), 1 << candidate_bits, (5, dim), endpoint=True
    )
    assert (
        inner_products(anchors, to_bit_planes(candidates)).tolist()
        == (anchors @ candidates.T).tolist()
    )


def compute_expected_triplets(rows):
    quantized = {
        vec_id: (label, [math.floor(256 * value) for value in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(value is not None and abs(value) < 1e6 for value in vector)
    }
    for anchor_id, (label, vector) in sorted(
        item for item in quantized.items() if item[0] % 5 == 0
    ):
        scored = [
            (
                sum(a * b for a, b in zip(vector, other_vector)),
                other_id,
                other_label == label,
            )
            for other_id, (other_label, other_vector) in quantized.items()
            if other_id != anchor_id and len(other_vector) == len(vector)
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [row for row in scored if row[2]][:5]:
            negatives = [
                row
                for row in scored
                if not row[2]
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives[:10], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@pytest.mark.parametrize("block_values", [1 << 19, 300])
def test_triplets_match_brute_force(spark, block_values):
    rng = random.Random(2)

    def make_vector(dim=11, scale=0.3):
        return [rng.gauss(0.05, scale) for _ in range(dim)]

    common_vector = make_vector()
    vectors = [common_vector if n % 3 == 0 else make_vector() for n in range(360)]
    vectors += [make_vector(3) for _ in range(30)] + [
        make_vector(scale=4_000) for _ in range(10)
    ]
    vectors += [[0.0] * 11] * 10 + [[]] * 10
    ids = rng.sample(range(-200, 800), len(vectors))
    rows = [
        (vec_id, rng.choice([0, 0, 1, 2]), vector)
        for vec_id, vector in zip(ids, vectors)
    ]
    invalid_values = [None, float("nan"), float("inf"), 1e30]
    rows += [
        (900 + 5 * n, 0, [invalid, *common_vector[1:]])
        for n, invalid in enumerate(invalid_values)
    ]
    rows += [
        (None, 0, common_vector),
        (950, None, common_vector),
        (955, 0, None),
        (960, 9, common_vector),
        *rows[:20],
    ]
    rows += [
        (965, 8, common_vector),
        (2**63 - 1, 8, [-value for value in common_vector]),
    ]

    triplets_df = mine_hard_negatives(
        make_df(spark, rows, SCHEMA),
        col("vec_id") % 5 == 0,
        MiningSettings(block_values=block_values),
    )
    expected = sorted(compute_expected_triplets(rows))
    assert len(expected) > 2_000
    assert collect_tuples(triplets_df) == expected


def test_negative_score_bounds_are_inclusive(spark):
    rows = [(0, 0, [1.0]), (1, 0, [100.0])] + [
        (n, 1, [float(n)]) for n in (29, 30, 90, 91)
    ]
    triplets_df = mine_hard_negatives(
        make_df(spark, rows, SCHEMA), col("vec_id") == 0, MiningSettings(scale=1)
    )
    assert collect_tuples(triplets_df) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_empty_input_or_no_anchors_produce_no_triplets(spark):
    assert mine_hard_negatives(make_df(spark, [], SCHEMA), lit(True)).collect() == []
    assert (
        mine_hard_negatives(
            make_df(spark, [(1, 1, [1.0])], SCHEMA), lit(False)
        ).collect()
        == []
    )
