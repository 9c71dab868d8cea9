"""Tests that temperature mixing respects entropy targets, epoch limits and source quotas."""

import itertools
import math
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from taxolink.llm.mixing import MixSettings, mix_sources, solve_exponent
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    make_df,
    make_edge_case_rows,
    words,
)
from tests.support import records, sort_rows, collect_tuples

SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
TOKENS = np.array([1e3, 1e4, 1e6])
SOURCES = np.array([1.0, 3.0, 1.0])


def compute_mixture_weights(settings):
    powers = np.repeat(TOKENS, SOURCES.astype(int)) ** solve_exponent(
        TOKENS, SOURCES, settings
    )
    return powers / powers.sum()


def test_exponent_meets_target_entropy():
    weights = compute_mixture_weights(MixSettings(target_entropy=0.8, max_epochs=1e6))
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(5))


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = compute_mixture_weights(
        MixSettings(target_entropy=1.0, max_epochs=3, budget=0.5)
    )
    assert weights[0] * 0.5 * (SOURCES @ TOKENS) / TOKENS[0] == pytest.approx(3)


def test_exponent_is_one_when_target_entropy_is_already_met():
    assert solve_exponent(TOKENS, SOURCES, MixSettings(target_entropy=0.05)) == 1


def test_source_quota_is_filled_by_full_epochs_then_a_partial_epoch(spark):
    rng = random.Random(1)
    doc_counts = {"hot": 3_000, "": 300, None: 200, "tiny": 150}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    docs = make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    settings = MixSettings(target_entropy=0.85, budget=0.9)
    mixed_df = mix_sources(docs, settings)
    budget = 0.9 * sum(len(words(text)) + 1 for _, text, _ in rows)

    by_source = defaultdict(list)
    for row in records(mixed_df.orderBy("position")):
        by_source[row["source"]].append(row)
    weights = np.array([source_rows[0]["weight"] for source_rows in by_source.values()])
    assert weights.sum() == pytest.approx(1)
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.85 * np.log(4))
    for source, source_rows in by_source.items():
        assert (
            abs(
                sum(row["n_tokens"] for row in source_rows)
                - source_rows[0]["weight"] * budget
            )
            <= 20
        )
        assert [row["epoch"] for row in source_rows] == [
            n // doc_counts[source] for n in range(len(source_rows))
        ]
        assert (
            max(Counter((row["doc_id"], row["epoch"]) for row in source_rows).values())
            == 1
        )
    epochs = [
        [row["doc_id"] for row in by_source["tiny"] if row["epoch"] == n]
        for n in (0, 1)
    ]
    assert epochs[0] != epochs[1] and sorted(epochs[0]) == sorted(epochs[1])

    sampled = collect_tuples(mixed_df, "doc_id", "position")
    assert (
        collect_tuples(mix_sources(docs.repartition(5), settings), "doc_id", "position")
        == sampled
    )


def spark_xxhash64(formats, *values):
    """Compute Spark's ``xxhash64`` of ints (i), longs (q) and strings (s)."""
    state = 42
    for type_code, value in zip(formats, values):
        data = (
            value.encode() if type_code == "s" else struct.pack(f"<{type_code}", value)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def test_mixture_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randrange(30), rng.choice("aaaaaaabbc")) for n in range(400)]
    sizes_by_source = defaultdict(dict)
    for doc_id, text, source in rows:
        sizes_by_source[source][doc_id] = len(words(text)) + 1
    totals = np.array(
        [sum(doc_sizes.values()) for doc_sizes in sizes_by_source.values()]
    )
    powers = totals ** np.linspace(0, 1, 1_000_001)[:, None]
    weights = powers / powers.sum(axis=1, keepdims=True)
    meets_target = -(weights * np.log(weights)).sum(axis=1) >= 0.98 * np.log(3)

    expected = []
    for (source, sizes), weight in zip(
        sizes_by_source.items(), weights[meets_target][-1]
    ):
        doc_hashes, used_tokens = {n: spark_xxhash64("iqq", 0, n, 0) for n in sizes}, 0
        blocks = {
            n: doc_hash % math.ceil(math.sqrt(len(sizes)))
            for n, doc_hash in doc_hashes.items()
        }
        sort_keys = (
            (
                epoch,
                spark_xxhash64("iisq", 0, epoch, f"={source}", blocks[n]),
                doc_hashes[n],
                n,
            )
            for epoch, n in itertools.product(range(4), sizes)
        )
        for epoch, *_, n in sorted(sort_keys):
            if (position := (used_tokens + sizes[n] / 2) / (weight * totals.sum())) < 1:
                expected.append((n, epoch, pytest.approx(position, rel=1e-5)))
            used_tokens += sizes[n]
    mixed_df = mix_sources(make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA))
    assert collect_tuples(mixed_df, "doc_id", "epoch", "position") == sorted(expected)


def test_text_column_is_pruned_when_not_selected(spark, tmp_path, capsys):
    make_df(spark, [(1, "a", "s")], SOURCED_DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "docs")
    )
    mix_sources(spark.read.parquet(str(tmp_path / "docs"))).drop("text").explain(
        "formatted"
    )
    assert "text#" not in capsys.readouterr().out


def test_single_epoch_returns_each_edge_case_row_once(spark):
    rows = [
        (*row, [None, "a", "b"][n % 3]) for n, row in enumerate(make_edge_case_rows())
    ]
    mixed_df = mix_sources(
        make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA), MixSettings(max_epochs=1)
    )
    assert collect_tuples(mixed_df, "doc_id", "text", "source") == sort_rows(rows)
    assert_extra_columns_preserved(mixed_df)


def test_accepts_custom_token_count_column(spark):
    docs = make_df(
        spark,
        [(5, "a", "s"), (None, "b", "s"), (-3, "c", "s")],
        SOURCED_DOCUMENT_SCHEMA,
    )
    assert collect_tuples(mix_sources(docs, tokens=col("doc_id")), "n_tokens") == [
        (1,),
        (1,),
        (5,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, [], SOURCED_DOCUMENT_SCHEMA)).collect() == []


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixSettings(max_epochs=2, budget=3)
