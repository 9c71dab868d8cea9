import pytest

from taxolink.operators import evaluation, predictions, truth
from taxolink.schemas import METRIC_COLUMNS, SchemaError, require_prediction_types
from tests.support import make_mapping_df, make_run_df, collect_tuples


def measure(spark, rows, *true_pairs):
    evaluated_df = evaluation.evaluate_lists(
        make_run_df(spark, rows), make_mapping_df(spark, *true_pairs), by=()
    )
    return evaluation.metrics(evaluated_df, by=()).first()


def test_metrics_for_perfect_and_partial_runs(spark):
    true_pairs = ("A00", "1A00"), ("A01", "1A02")
    perfect = measure(
        spark, [("A00", "1A00", 1, 0.9), ("A01", "1A02", 1, 0.8)], *true_pairs
    )
    partial = measure(
        spark, [("A00", "1A00", 1, 0.9), ("A01", "1A99", 1, 0.8)], *true_pairs
    )
    assert (perfect.exact_match_top1, perfect.coverage) == (1.0, 1.0)
    assert (partial.exact_match_top1, partial.coverage) == (0.5, 0.5)


def test_abstained_prediction_can_count_as_hit(spark):
    metrics = measure(spark, [("A", "T", 1, 0.005)], ("A", "T"))
    assert (metrics.abstained_count, metrics.abstained_pct, metrics.coverage) == (
        1,
        1.0,
        1.0,
    )


def test_hits_use_list_position_instead_of_stored_rank(spark):
    metrics = measure(spark, [("A", "T", 3, 0.5), ("A", "U", 7, 0.4)], ("A", "T"))
    assert metrics.exact_match_top1 == 1


def test_hit_outside_top_10_counts_only_towards_coverage(spark):
    metrics = measure(
        spark, [("A", f"T{n}", n, 1 / n) for n in range(1, 13)], ("A", "T12")
    )
    assert (metrics.coverage, metrics.exact_match_top10) == (1.0, 0.0)


def test_unmapped_sources_are_misses_and_blank_targets_count_in_recall(spark):
    rows = [("A", "T", 1, 0.5), ("B", "T", 1, 0.5)]
    metrics = measure(spark, rows, ("A", "T"), ("A", ""), ("unpredicted", "T"))
    assert (metrics.total_source, metrics.missing_in_gt) == (2, 1)
    assert (metrics.precision_at1, metrics.recall_at1) == (0.5, 0.25)


def test_empty_predictions_return_zero_metrics(spark):
    assert measure(spark, [], ("A", "T")).asDict() == dict.fromkeys(METRIC_COLUMNS, 0)


def test_ground_truth_index_deduplicates_targets(spark):
    mapping_df = make_mapping_df(spark, ("A", "2"), ("A", "1"), ("A", "2"), ("B", "3"))
    assert collect_tuples(truth.ground_truth_index(mapping_df)) == [
        ("A", ["1", "2"], 2),
        ("B", ["3"], 1),
    ]


def test_top_predictions_keep_ranks_up_to_k(spark):
    run_df = make_run_df(
        spark, [("A", "T1", 1, 0.85), ("A", "T2", 2, 0.75), ("A", "T3", 3, 0.65)]
    )
    assert collect_tuples(predictions.top_predictions(run_df), "rank") == [(1,)]
    assert collect_tuples(predictions.top_predictions(run_df, k=2), "rank") == [
        (1,),
        (2,),
    ]


def test_schema_validation_rejects_missing_columns_and_wrong_types(spark):
    run_df = make_run_df(spark, [])
    with pytest.raises(SchemaError, match="abstain"):
        require_prediction_types(run_df.drop("abstain"))
    with pytest.raises(SchemaError, match="rank is bigint"):
        require_prediction_types(
            run_df.withColumn("rank", run_df["rank"].cast("bigint"))
        )
