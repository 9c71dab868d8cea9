"""Evaluate prediction lists against the official mapping.

A row is *correct* if its code pair is in the mapping, whether or not it is flagged as abstained.
Sources missing from the mapping count as misses in every denominator; mapped sources without
predictions are excluded. ``by`` lists the grouping columns, normally the run ID. Any of them that
also exist in the mapping, such as a delivery, are used as additional join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    when,
)

from taxolink.functions.scores import share
from taxolink.operators import truth
from taxolink.operators.predictions import (
    LIST_KEYS,
    prediction_sort_struct,
    prediction_sort_order,
)
from taxolink.operators.skew import split_join, top_per_group
from taxolink.schemas import CODE_PAIR
from taxolink.settings import DEFAULT_GATES, QualityGates

RUN_KEY = ("run_id",)
# The largest cutoff used by any metric.
TOP_N = 10


def _mapping_join_keys(by: Sequence[str], mapping: DataFrame) -> list[str]:
    return [name for name in by if name in mapping.columns]


def mark_correct(
    df: DataFrame, mapping: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add ``is_correct`` to a DataFrame with source and target code columns."""
    join_keys = _mapping_join_keys(by, mapping)
    pairs = truth.distinct_code_pairs(mapping, join_keys).withColumn(
        "is_correct", lit(True)
    )
    return split_join(df, pairs, [*join_keys, *CODE_PAIR], "left").fillna(
        False, ["is_correct"]
    )


def mark_mapped(
    df: DataFrame, mapping: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Add ``is_mapped`` and ``n_targets``, the source's ground-truth target count (null if none)."""
    join_keys = _mapping_join_keys(by, mapping)
    joined = split_join(
        df,
        truth.mapped_sources(mapping, join_keys),
        [*join_keys, "source_code"],
        "left",
    )
    return joined.withColumn("is_mapped", col("n_targets").isNotNull())


def round_scores(predictions: DataFrame) -> DataFrame:
    """Round newly computed scores so float noise does not affect merging lists that share a code."""
    return predictions.withColumn("score", F.round("score", 9))


def top_n_per_list(
    predictions: DataFrame, by: Sequence[str] = RUN_KEY, length: int = TOP_N
) -> DataFrame:
    """Return each list's first ``length`` rows with their ``position``, regardless of stored rank."""
    return top_per_group(
        predictions, [*by, "source_code"], prediction_sort_order(), length, "position"
    )


def summarize_lists(
    predictions: DataFrame, mapping: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Aggregate predictions into one summary row per list.

    Columns:
        predicted: The first ten target codes.
        first_correct: Rank, target and score of the first correct row at any position, or null.
        is_matched: Whether the list contains a correct row.
        hit_position: Position of the first correct row if it is in the top ten, otherwise null.
        any_abstained: Whether any row is flagged as abstained.

    The predictions are scanned once. Only the top ten rows per list for each combination of
    ``is_correct`` and ``abstain`` are needed, and Spark applies that limit before the shuffle.
    """
    keys = [*by, "source_code"]
    flag_cols = ["is_correct", "abstain"]
    labelled = mark_correct(predictions, mapping, by)
    summaries = (
        top_per_group(
            labelled, [*keys, *flag_cols], prediction_sort_order(), TOP_N, "position"
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(prediction_sort_struct(*flag_cols))).alias(
                "entries"
            )
        )
        .selectExpr(
            *keys,
            f"slice(entries.target_code, 1, {TOP_N}) AS predicted",
            "exists(entries, entry -> entry.abstain) AS any_abstained",
            "get(filter(entries, entry -> entry.is_correct), 0) AS first_correct",
        )
    )
    return summaries.selectExpr(
        "*",
        "first_correct IS NOT NULL AS is_matched",
        "nullif(array_position(predicted, first_correct.target_code), 0) AS hit_position",
    )


def evaluate_lists(
    predictions: DataFrame, mapping: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one evaluation result per list, from which all metrics and report tables are derived.

    The output has the columns of :func:`summarize_lists` and :func:`mark_mapped`.
    """
    return mark_mapped(summarize_lists(predictions, mapping, by), mapping, by)


def rate(condition: Column | str) -> Column:
    """Return an aggregate for the fraction of rows that meet ``condition``, or 0 for no rows."""
    return share(count_if(condition), count("*"))


def hit_rate(k: int) -> Column:
    """Return an aggregate for the fraction of evaluated lists with a correct row in the top ``k``."""
    return rate(col("hit_position") <= k)


def hit_rates(
    predictions: DataFrame,
    mapping: DataFrame,
    by: Sequence[str] = RUN_KEY,
    cutoffs: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute the list count and the hit rate at each cutoff in a single scan of the predictions."""
    top_predictions = mark_correct(
        top_n_per_list(predictions, by, max(cutoffs)), mapping, by
    )
    first_hit = F.min(when(col("is_correct"), col("position"))).alias("hit_position")
    rates = (hit_rate(k).alias(f"exact_match_top{k}") for k in cutoffs)
    hit_positions = top_predictions.groupBy(*by, "source_code").agg(first_hit)
    return hit_positions.groupBy(*by).agg(count("*").alias("total_source"), *rates)


def metrics(results: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Compute the eleven summary metrics; empty input with an empty ``by`` gives one row of zeros."""
    recall = when(col("hit_position") == 1, 1 / col("n_targets")).otherwise(0.0)
    return results.groupBy(*by).agg(
        count("*").alias("total_source"),
        count_if("is_matched").alias("matched_source"),
        rate("is_matched").alias("coverage"),
        hit_rate(1).alias("exact_match_top1"),
        hit_rate(5).alias("exact_match_top5"),
        hit_rate(10).alias("exact_match_top10"),
        hit_rate(1).alias("precision_at1"),
        share(F.sum(recall), count("*")).alias("recall_at1"),
        count_if("any_abstained").alias("abstained_count"),
        rate("any_abstained").alias("abstained_pct"),
        count_if(~col("is_mapped")).alias("missing_in_gt"),
    )


def with_gate_flag(
    metrics_df: DataFrame, gates: QualityGates = DEFAULT_GATES
) -> DataFrame:
    """Add ``below_gate``, which is true if coverage or the top-10 hit rate fails its quality gate."""
    low_coverage = col("coverage") < gates.min_coverage
    low_top10 = col("exact_match_top10") < gates.min_top10
    return metrics_df.withColumn("below_gate", low_coverage | low_top10)


def with_source_title(results: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add each source's title from the mapping, or an empty string if the source is unmapped."""
    joined = results.join(truth.get_source_titles(mapping), "source_code", "left")
    return joined.fillna("", ["source_title"])


def details(
    results: DataFrame, mapping: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Flatten the evaluation results, with ground-truth and predicted codes delimited by ``|``."""
    join_keys = _mapping_join_keys(by, mapping)
    return (
        results.join(
            truth.summarize_sources(mapping, join_keys),
            [*join_keys, "source_code"],
            "left",
        )
        .fillna("", ["source_title"])
        .selectExpr(
            *by,
            "source_code",
            "source_title",
            "concat_ws('|', target_codes) AS ground_truth",
            "concat_ws('|', predicted) AS predicted",
            "is_matched",
            "first_correct.rank AS rank_of_match",
            "first_correct.score AS score_of_match",
        )
    )


def first_correct_matches(predictions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each list's first correct row at any depth and its ``position``, or nulls if none.

    The position is computed by counting the preceding rows, which avoids sorting each list.
    """
    hits = split_join(predictions, truth.distinct_code_pairs(mapping), CODE_PAIR)
    first_hits = hits.groupBy(*LIST_KEYS).agg(
        F.min(prediction_sort_struct()).alias("hit")
    )
    n_preceding = F.sum((prediction_sort_struct() < col("hit")).cast("int"))
    return (
        split_join(predictions, first_hits, LIST_KEYS, "left")
        .groupBy(*LIST_KEYS, "hit.target_code", "hit.rank", "hit.score")
        .agg((n_preceding + 1).cast("int").alias("position"))
    )


def sources_missing_in_truth(predictions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each run's predicted source codes that do not appear in the mapping."""
    mapped_codes = mapping.select("source_code").distinct()
    predicted_sources = predictions.groupBy(*LIST_KEYS).count()
    return split_join(predicted_sources, mapped_codes, ["source_code"], "anti").select(
        *LIST_KEYS
    )
