"""Check that approximate and learned plans meet their error bounds or beat their baselines."""

import bisect
import hashlib
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from taxolink.operators import blocking, diagnostics, tfidf
from taxolink.operators.matching import match_corpus
from taxolink.plans import (
    evaluation,
    jobs_sql,
    matching,
    predictions,
)
from taxolink.runtime import run_concurrently
from taxolink.sources.tables import Tables
from tests.support import assert_same_rows, records, run_sql, read_stored_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def fitted(spark, large_dir):
    return tfidf.fit_corpus(Tables(spark, large_dir).corpus)


@pytest.fixture(scope="module")
def exact_matches(fitted):
    return records(match_corpus(fitted))


def grouped(rows, key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.get("rank", 0)):
        groups[row[key]].append(row)
    return groups


def code_pair(row):
    return row["source_code"], row["target_code"]


def is_held_out(code):
    return hashlib.sha256((code or "").encode()).hexdigest()[0] in "0123"


def get_latest_run_pairs(directory):
    rows = read_stored_rows(directory, "saved_predictions")
    latest_run_id = max(row["run_id"] for row in rows)
    return {
        code_pair(row)
        for row in rows
        if row["run_id"] == latest_run_id and all(code_pair(row))
    }


def assert_ranked(ranked_lists, score_col="score", max_length=10):
    for rows in ranked_lists.values():
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= max_length
        assert all(a[score_col] >= b[score_col] - 1e-9 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("options", [{}, {"bands": 6, "band_width": 1}])
def test_approx_match_finds_strong_matches(fitted, exact_matches, options):
    assert_strong_match_recall(
        records(blocking.approx_match(fitted, **options)), exact_matches
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_plans_meet_recall_bounds_on_small_tables(spark, data_root, scale):
    plans = matching.approx_match_concepts, matching.match_concepts
    plans += matching.approx_embedding_match, matching.embedding_match
    data_dir = str(data_root / scale)
    results = run_concurrently(
        spark, *(lambda plan=plan: records(plan(spark, data_dir)) for plan in plans)
    )
    assert_strong_match_recall(*results[:2])
    assert_neighbour_recall(*results[2:])


def assert_strong_match_recall(approx_rows, exact_rows):
    exact_scores = {
        (row["source_row"], row["target_row"]): row["score"] for row in exact_rows
    }
    approx_scores = {
        (row["source_row"], row["target_row"]): row["score"] for row in approx_rows
    }
    assert len(approx_scores) == len(approx_rows)
    assert all(
        abs(exact_scores.get(pair, s) - s) < 1e-9 for pair, s in approx_scores.items()
    )

    approx_by_source = grouped(approx_rows, "source_row")
    assert_ranked(approx_by_source)
    strong_by_source = grouped(
        [row for row in exact_rows if row["score"] >= 0.5], "source_row"
    )
    num_hits = sum(
        min(
            len(expected),
            sum(
                row["score"] >= expected[-1]["score"] - 1e-9
                for row in approx_by_source[source]
            ),
        )
        for source, expected in strong_by_source.items()
    )
    assert num_hits >= 0.95 * sum(map(len, strong_by_source.values()))


def assert_neighbour_recall(approx_rows, exact_rows):
    exact_by_source = grouped(exact_rows, "source_code")
    approx_by_source = grouped(approx_rows, "source_code")
    assert_ranked(approx_by_source)
    assert len(set(map(code_pair, approx_rows))) == len(approx_rows)
    top_k_hits = sum(
        row["score"] >= exact_by_source[row["source_code"]][-1]["score"] - 1e-9
        for row in approx_rows
    )
    score_gaps = (
        exact_by_source[code][0]["score"] - rows[0]["score"]
        for code, rows in approx_by_source.items()
    )
    top_1_hits = sum(abs(gap) < 1e-9 for gap in score_gaps)
    assert top_k_hits >= 0.92 * sum(map(len, exact_by_source.values()))
    assert top_1_hits >= 0.92 * len(exact_by_source)


def test_approx_run_profile_is_within_error_bounds(spark, tables_dir):
    runs = grouped(read_stored_rows(tables_dir, "saved_predictions"), "run_id")
    profiles = records(predictions.approx_run_profile(spark, str(tables_dir)))
    assert sorted(profile["run_id"] for profile in profiles) == sorted(runs)
    for profile in profiles:
        rows = runs[profile["run_id"]]
        assert profile["n_rows"] == len(rows)
        for side in ("source", "target"):
            distinct_count = len({row[f"{side}_code"] or "" for row in rows})
            assert abs(profile[f"n_{side}s"] - distinct_count) <= 0.02 * distinct_count
        scores = sorted(row["score"] for row in rows)
        for percentile in (10, 50, 90):
            estimate = profile[f"score_p{percentile}"]
            assert estimate in scores
            assert bisect.bisect_left(scores, estimate) <= (percentile + 1) / 100 * len(
                scores
            )
            assert bisect.bisect_right(scores, estimate) >= (
                percentile - 1
            ) / 100 * len(scores)


def binomial_quantile(n, p, q):
    if p in (0, 1):
        return p
    cdf = 0.0
    for hits in range(n + 1):
        log_comb = (
            math.lgamma(n + 1) - math.lgamma(hits + 1) - math.lgamma(n - hits + 1)
        )
        cdf += math.exp(log_comb + hits * math.log(p) + (n - hits) * math.log(1 - p))
        if cdf >= q:
            return hits / n


def test_confidence_intervals_match_binomial_quantiles_within_one_source(spark):
    cases = [(n, hits) for n in (*range(1, 40), 500) for hits in range(n + 1)]
    metrics_df = spark.createDataFrame(
        [
            ("run", n, *[hits / n] * 3)
            for n, hits in [*cases, (100_000, 1), (100_000, 40)]
        ],
        ["run_id", "total_source", *diagnostics.INTERVAL_METRICS],
    )
    for row in records(
        diagnostics.confidence_intervals(metrics_df).where("metric = 'coverage'")
    ):
        n, p = row["total_source"], row["estimate"]
        assert 0 <= row["ci_low"] <= p <= row["ci_high"] <= 1
        assert abs(row["ci_low"] - binomial_quantile(n, p, 0.025)) <= 1.001 / n
        assert abs(row["ci_high"] - binomial_quantile(n, p, 0.975)) <= 1.001 / n


def test_confidence_interval_estimates_match_exact_metrics(spark, tables_dir):
    expected = [
        {
            "run_id": run["run_id"],
            "metric": metric,
            "total_source": run["total_source"],
            "estimate": run[metric],
        }
        for run in run_sql(tables_dir, jobs_sql.EVALUATE_RUN_HISTORY)
        for metric in diagnostics.INTERVAL_METRICS
    ]
    intervals_df = evaluation.metric_confidence_intervals(spark, str(tables_dir))
    assert_same_rows(records(intervals_df.drop("ci_low", "ci_high")), expected)


def compute_roc_auc(rows, score_col, true_pairs):
    negatives = np.sort(
        [row[score_col] for row in rows if code_pair(row) not in true_pairs]
    )
    positives = [row[score_col] for row in rows if code_pair(row) in true_pairs]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)
