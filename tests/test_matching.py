from unittest import mock

import numpy as np
import pytest

from taxolink import MatchSettings
from taxolink.operators import blocking, matching, similarity, tfidf
from taxolink.operators.concepts import build_joint_corpus, source_concepts
from taxolink.operators.similarity import BLOCK_ENTRIES_SETTING
from taxolink.plans import matching as plans
from taxolink.schemas import PREDICTION_COLUMNS
from taxolink.sources.tables import Tables
from tests import brute_force as slow
from tests.support import assert_same_rows, configured, records, collect_tuples


def make_category_concepts(spark, *code_title_pairs):
    rows = [
        (n, code, title, "category") for n, (code, title) in enumerate(code_title_pairs)
    ]
    schema = "row_no bigint, code string, title string, kind string"
    return source_concepts(spark.createDataFrame(rows, schema))


def test_worked_example(spark):
    sources_df = make_category_concepts(spark, ("S1", "abc"), ("S2", "zz"), ("S3", "q"))
    targets_df = make_category_concepts(
        spark, ("T3", "xy"), ("T2", "abd"), ("T1", "ABC")
    )
    fitted = tfidf.fit_corpus(build_joint_corpus(sources_df, targets_df))
    idf = dict(collect_tuples(fitted.vocabulary, "gram", "idf"))
    assert [idf["ab"], idf["abc"], idf["zz"]] == pytest.approx(
        [1.559616, 1.847298, 2.252763]
    )

    predictions_df = matching.match_corpus(fitted)
    rows = collect_tuples(predictions_df, *PREDICTION_COLUMNS)
    assert rows[0] == pytest.approx(("S1", "T1", 1, 1.0, 0.816075, False), abs=1e-6)
    assert rows[1] == pytest.approx(
        ("S1", "T2", 2, 0.225377, 0.183925, False), abs=1e-6
    )
    zero_score_rows = [
        (code, f"T{n}", n, 0, 0, True) for code in ("S2", "S3") for n in (1, 2, 3)
    ]
    assert rows[2:] == [("S1", "T3", 3, 0, 0, True), *zero_score_rows]
    assert collect_tuples(matching.compute_match_stats(fitted, predictions_df)) == [
        (3, 3, 9, 7)
    ]


def test_approx_match_ranks_near_duplicate_targets_by_exact_score(spark):
    base_titles = [
        "chronic obstructive disease of the lower airways with acute infection",
        "displaced fracture of the shaft of the left femur with delayed healing",
    ]
    variants = [f"{title} type {n}" for title in base_titles for n in range(300)]
    sources_df = make_category_concepts(
        spark, *((f"S{n}", title) for n, title in enumerate(base_titles))
    )
    targets_df = make_category_concepts(
        spark, *((f"T{n}", title) for n, title in enumerate(variants))
    )
    fitted = tfidf.fit_corpus(build_joint_corpus(sources_df, targets_df))
    approx_df = blocking.approx_match(fitted)
    exact_rows = records(matching.match_corpus(fitted).select(approx_df.columns))
    assert len(exact_rows) == 20 and all(row["score"] >= 0.5 for row in exact_rows)
    assert_same_rows(records(approx_df), exact_rows)


@pytest.mark.parametrize(("n_sources", "n_targets"), [(0, 1), (1, 0), (0, 0)])
def test_empty_sources_or_targets_produce_no_predictions(spark, n_sources, n_targets):
    concept_dfs = (
        make_category_concepts(spark, *[("A", "fever")] * n)
        for n in (n_sources, n_targets)
    )
    fitted = tfidf.fit_corpus(build_joint_corpus(*concept_dfs))
    stats_df = matching.compute_match_stats(fitted, matching.match_corpus(fitted))
    assert collect_tuples(stats_df) == [(n_sources, n_targets, 0, 0)]


@pytest.mark.parametrize("wrong", [{"top_k": 0}, {"ngram_min": 5}, {"max_features": 0}])
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        MatchSettings(**wrong)


def test_large_top_k_with_small_vocabulary_matches_brute_force(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    settings = MatchSettings(top_k=5000, max_features=40)
    predictions_df = matching.match_concepts(tables.sources, tables.targets, settings)
    concept_rows = records(tables.sources), records(tables.targets)
    expected = slow.predictions(*concept_rows, top_k=5000, max_features=40)
    assert_same_rows(records(predictions_df.select(*PREDICTION_COLUMNS)), expected)


def test_score_lower_bounds_prune_tile_output_without_changing_results(
    spark, data_root
):
    fitted = tfidf.fit_corpus(Tables(spark, data_root / "sf0.01").corpus)
    results = []
    emitted_counts = []
    for pruning_threshold in (9, 10**9):
        with (
            configured(spark, {BLOCK_ENTRIES_SETTING: "2500"}),
            mock.patch.object(similarity, "_FLOORS_FROM", pruning_threshold),
            mock.patch.object(
                similarity, "top_per_group", wraps=similarity.top_per_group
            ) as top_k_spy,
        ):
            results.append(records(matching.match_corpus(fitted)))
            emitted_counts.append(
                sum(call.args[0].count() for call in top_k_spy.call_args_list)
            )
    assert_same_rows(*results)
    assert emitted_counts[0] < emitted_counts[1] / 2


def test_groups_are_fitted_and_matched_independently(spark):
    groups = {
        "large": [(f"L{n}", f"lesion {n * n} of site {n % 7}") for n in range(90)],
        "small": [("A", "lesion 4 of site 2"), ("B", "marsh fever"), ("C", "fever")],
    }
    group_dfs = [
        make_category_concepts(spark, *rows).selectExpr("*", f"'{name}' AS part")
        for name, rows in groups.items()
    ]
    concepts_df = group_dfs[0].union(group_dfs[1])
    corpus = build_joint_corpus(
        concepts_df.where("row_no < 60"), concepts_df.where("row_no > 0"), ["part"]
    )
    with configured(spark, {BLOCK_ENTRIES_SETTING: "1000"}):
        fitted = tfidf.fit_corpus(corpus, MatchSettings(max_features=70), ["part"])
        rows = records(matching.match_corpus(fitted).select(*PREDICTION_COLUMNS))
    concepts_per_group = [records(df) for df in group_dfs]
    expected_per_group = (
        slow.predictions(concepts[:60], concepts[1:], max_features=70)
        for concepts in concepts_per_group
    )
    expected = [row for group in expected_per_group for row in group]
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_blocking_on_rare_ngrams_finds_all_similar_pairs(spark, data_root, threshold):
    tables = Tables(spark, data_root / "sf0.01")
    sources, targets = (
        slow.filter_matchable(records(df)) for df in (tables.sources, tables.targets)
    )
    scores = slow.compute_cosine_similarities(sources, targets)
    expected = {
        (sources[s]["title_normalized"], targets[t]["title_normalized"]): scores[s, t]
        for s, t in np.argwhere(scores.round(9) >= threshold)
    }
    with mock.patch.object(blocking, "SOURCES_PER_PART", 5):
        actual = collect_tuples(
            blocking.find_similar_title_pairs(
                tfidf.fit_corpus(tables.corpus), threshold
            )
        )
    assert len(actual) == len(expected) > 0
    assert {row[:2]: row[2] for row in actual} == pytest.approx(expected, abs=1e-9)


def test_targets_are_not_duplicated_across_linked_chapters(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with mock.patch.object(matching, "nearest", wraps=matching.nearest) as nearest_spy:
        plans.chapter_constrained_match(spark, data_dir)
    for call in nearest_spy.call_args_list:
        assert (
            call.args[1].count() == call.args[1].select("target_row").distinct().count()
        )
