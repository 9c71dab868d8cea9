"""Tests for the Pitman-Yor model: exact counts, a proper distribution and posterior sampling."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from taxolink.llm import waves
from taxolink.llm.bigrams import BigramPartitioner, words_and_pairs
from taxolink.llm.pitman_yor import PitmanYorSettings, score_texts
from taxolink.llm.seating import TableSampler
from tests.llm.corpora import (
    ascii_lower,
    assert_extra_columns_preserved,
    make_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import configured, records, sort_rows, collect_tuples

END = " "


def tokens(text):
    return [*words(ascii_lower(text)), END]


def test_counts_and_base_scores_match_brute_force(spark):
    rows = make_edge_case_rows()
    counts = Counter(
        t for i, text in rows if i is not None and i % 3 for t in tokens(text)
    )
    total = counts.total()
    scored_df = score_texts(make_df(spark, rows), col("doc_id") % 3 != 0)
    assert_extra_columns_preserved(scored_df, replaced=("Score",))
    actual = records(scored_df)
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == sort_rows(rows)
    for row in actual:
        doc_tokens = tokens(row["text"])
        base_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in doc_tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            total,
            pytest.approx(base_score, rel=1e-9),
        )
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / len(doc_tokens))
        )
        assert row["score"] < 0


def test_scores_are_independent_of_partitioning(spark):
    rng = random.Random(6)
    docs = make_df(spark, [(n, generate_text(rng, 80)) for n in range(200)])
    expected = collect_tuples(score_texts(docs, col("doc_id") > 20), "doc_id", "score")
    with (
        configured(spark, {"spark.sql.shuffle.partitions": "3"}),
        mock.patch.object(type(spark.sparkContext), "defaultParallelism", 3),
        mock.patch.object(waves, "_LEAST_WAVE_BYTES", 1),
    ):
        actual = collect_tuples(
            score_texts(docs.repartition(7), col("doc_id") > 20), "doc_id", "score"
        )
    assert expected == actual


def test_model_learns_word_order(spark):
    rng, successors = random.Random(7), {}

    def generate_sentence():
        word_ids = [rng.randrange(200)]
        while len(word_ids) < 50:
            word_ids.append(
                rng.choice(
                    successors.setdefault(word_ids[-1], rng.sample(range(200), 4))
                )
            )
        return [f"w{word_id}" for word_id in word_ids]

    sentence = generate_sentence()
    rows = [(n, " ".join(generate_sentence())) for n in range(2, 1500)]
    rows += [
        (0, " ".join(sentence)),
        (1, " ".join(rng.sample(sentence, len(sentence)))),
    ]
    scored_df = score_texts(make_df(spark, rows), col("doc_id") > 1).where("doc_id < 2")
    (_, ordered_perplexity), (_, shuffled_perplexity) = collect_tuples(
        scored_df, "doc_id", "perplexity"
    )
    assert 4 < ordered_perplexity < 6.5
    assert shuffled_perplexity > 300


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_texts(
        make_df(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean")
    )
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    assert collect_tuples(scored_df, *columns) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert score_texts(make_df(spark, []), lit(True)).collect() == []


def enumerate_seatings(customers):
    """Yield the table sizes of every seating arrangement of distinguishable customers."""
    if not customers:
        yield []
    for sizes in enumerate_seatings(customers - 1) if customers else ():
        yield [*sizes, 1]
        for table in range(len(sizes)):
            yield [size + (index == table) for index, size in enumerate(sizes)]


def compute_table_weights(customers, discount):
    weights = Counter()
    for sizes in enumerate_seatings(customers):
        weights[len(sizes)] += math.prod(
            n - discount for size in sizes for n in range(1, size)
        )
    return weights


def test_sampled_table_counts_match_seating_weights():
    discount, weight = 0.6, 1.7
    unnormalised_probs = [
        w * weight**tables
        for tables, w in sorted(compute_table_weights(6, discount).items())
    ]
    samples = TableSampler(discount, 1).draw(
        np.full(40_000, 6), np.full((1, 40_000), weight), np.random.default_rng(0)
    )
    frequencies = np.bincount(samples[0])[1:] / 40_000
    assert frequencies == pytest.approx(
        np.array(unnormalised_probs) / sum(unnormalised_probs), abs=0.01
    )


def test_scores_approximate_exact_posterior(spark):
    context_sampler = TableSampler(0.6, 1.5)
    parent_sampler = TableSampler(0.4, 2.0)
    train_texts = ["a a a b", "a b", "b a a"]
    test_texts = ["a b", "b b ? a", ""]
    counts = Counter(
        pair for t in train_texts for pair in zip([END, *tokens(t)], tokens(t))
    )
    train_vocab = ["a", "b", END]
    full_vocab = ["a", "b", END, "?"]
    uniform_prob = 1 / 4

    def seating_probability(sampler, customers, tables):
        """Return the probability of a restaurant's table counts, excluding the base distribution term."""
        numerator = math.prod(
            sampler.strength + sampler.discount * n for n in range(sum(tables))
        )
        denominator = math.prod(sampler.strength + n for n in range(sum(customers)))
        stirling_numbers = (
            compute_table_weights(c, sampler.discount)[t]
            for c, t in zip(customers, tables)
        )
        return numerator / denominator * math.prod(stirling_numbers)

    total_mass, predicted = 0.0, Counter()
    for assignment in np.ndindex(*counts.values()):
        tables = Counter(dict(zip(counts, np.add(assignment, 1))))
        restaurants = {
            u: [[counter[u, w] for w in full_vocab] for counter in (counts, tables)]
            for u in train_vocab
        }
        parent_customers = [sum(tables[u, w] for u in train_vocab) for w in train_vocab]
        context_prob = math.prod(
            seating_probability(context_sampler, *restaurant)
            for restaurant in restaurants.values()
        )
        for parent_tables in (
            np.add(index, 1) for index in np.ndindex(*parent_customers)
        ):
            weight = (
                context_prob
                * seating_probability(parent_sampler, parent_customers, parent_tables)
                * uniform_prob ** parent_tables.sum()
            )
            parent_counts = np.array([[*parent_customers, 0], [*parent_tables, 0]])
            base_probs = parent_sampler.predictive(
                *parent_counts, *parent_counts.sum(axis=1), uniform_prob
            )
            total_mass += weight
            for u, restaurant in (restaurants | {"?": [[0] * 4] * 2}).items():
                probs = context_sampler.predictive(
                    *np.array(restaurant), *np.sum(restaurant, axis=1), base_probs
                )
                predicted.update(
                    {(u, w): weight * p for w, p in zip(full_vocab, probs)}
                )

    rows = [*enumerate(train_texts), *((None, text) for text in test_texts)]
    settings = PitmanYorSettings(context_sampler, parent_sampler, chains=300, sweeps=4)
    scored_df = score_texts(make_df(spark, rows), col("doc_id").isNotNull(), settings)
    for text, score in collect_tuples(scored_df, "text", "score"):
        bigrams = list(zip([END, *tokens(text)], tokens(text)))
        exact_score = sum(math.log10(predicted[pair] / total_mass) for pair in bigrams)
        assert score == pytest.approx(exact_score, abs=0.01 * len(bigrams))


def compute_log_stirling_row(customers, discount):
    """Compute log S(customers, t) for t = 1..customers using the Stirling recurrence."""
    row = np.zeros(1)
    for n in range(1, customers):
        existing_table_term = row + np.log(n - discount * np.arange(1, n + 1))
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )
    return row


@pytest.mark.parametrize("discount", [0.05, 0.3, 0.85, 0.98])
@pytest.mark.parametrize("customers", [513, 6_000])
def test_integrated_stirling_numbers_match_recurrence(customers, discount):
    tables = np.arange(1, customers + 1)
    log_stirling = TableSampler(discount, 1).log_stirling(
        np.full(customers, customers), tables
    )
    assert (
        np.abs(
            log_stirling
            + math.lgamma(customers)
            - compute_log_stirling_row(customers, discount)
        ).max()
        < 1e-7
    )


def test_stirling_numbers_satisfy_recurrence_for_a_billion_customers():
    sampler = TableSampler(0.85, 1)
    customers = 10**9
    tables = 2 * 10 ** np.arange(9)
    log_current, log_previous = (
        sampler.log_stirling(np.full(9, customers), t) for t in (tables, tables - 1)
    )
    expected = np.logaddexp(
        log_previous, log_current + np.log(customers - 0.85 * tables)
    ) - np.log(customers)
    assert (
        np.abs(sampler.log_stirling(np.full(9, customers + 1), tables) - expected).max()
        < 1e-5
    )


@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize("weight", [1e-9, 0.05, 3.0, 40.0, 2_000.0, 1e6])
def test_samples_match_exact_distribution_for_large_customer_counts(discount, weight):
    customers, n_samples = 3_000, 4_000
    log_weights = compute_log_stirling_row(customers, discount) + np.arange(
        customers
    ) * np.log(weight)
    exact_cdf = np.cumsum(np.exp(log_weights - np.logaddexp.reduce(log_weights)))
    args = (
        np.full(n_samples, customers),
        np.full((1, n_samples), weight),
        np.random.default_rng(1),
    )
    (samples,) = TableSampler(discount, 1).draw(*args)
    empirical_cdf = np.cumsum(np.bincount(samples - 1, minlength=customers)) / n_samples
    # Kolmogorov-Smirnov critical value at a significance level of 0.001.
    assert np.abs(empirical_cdf - exact_cdf).max() < 1.95 / math.sqrt(n_samples)


def test_skewed_bigram_is_spread_across_shards_and_counted_once():
    rng = random.Random(8)
    texts = pa.array(
        ["ha " * 60 if n % 3 == 0 else generate_text(rng, 60) for n in range(3_000)]
    )
    keys, counts = np.unique(words_and_pairs(texts), return_counts=True)
    hot_keys = keys[np.argsort(-counts)[:300]]
    columns = {"row_id": range(3_000), "row_tag": [0] * 3_000, "copies": [1] * 3_000}
    partitioner = BigramPartitioner(waves.Wave(20), hot_keys)
    (partitioned,) = partitioner.send([pa.record_batch(columns | {"text": texts})])
    assert sum(partitioned["customers"].flatten().to_pylist()) == 3_000 * 61
    shards = [
        partitioner.count(pa.table(partitioned[n : n + 1])).to_pylist()[0]
        for n in range(20)
    ]
    assert max(len(shard["occurrences"]) for shard in shards) < 1.3 * 3_000 * 61 / 20
    assert sum(sum(shard["customers"]) for shard in shards) == 3_000 * 61
    assert max(max(shard["customers"]) for shard in shards) == 1_000 * 59
