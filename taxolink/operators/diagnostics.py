"""Error analysis and reliability diagnostics for saved runs against the official mapping."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    split,
    sqrt,
    try_divide,
    when,
)

from taxolink.functions.scores import band
from taxolink.functions.text import is_non_empty
from taxolink.operators import truth
from taxolink.operators.concepts import CATEGORY, union_taxonomies, filter_matchable
from taxolink.operators.evaluation import (
    TOP_N,
    first_correct_matches,
    top_n_per_list,
    mark_correct,
    mark_mapped,
    rate,
)
from taxolink.operators.predictions import (
    LIST_KEYS,
    get_first_predictions,
    prediction_sort_struct,
    get_latest_run_ids,
)
from taxolink.operators.skew import split_join
from taxolink.schemas import CODE_PAIR

SWEEP_PERCENTS = (1, 5, 10, 20, 30, 40, 50, 60, 70, 80, 90)
INTERVAL_METRICS = ["coverage", "exact_match_top1", "exact_match_top10"]


def ranking_quality_curve(
    predictions: DataFrame, mapping: DataFrame, max_k: int = TOP_N
) -> DataFrame:
    """Compute each run's mean hit rate, precision, recall and reciprocal rank at every cutoff ``k``.

    Duplicate targets within a prediction list count once, at their first position.
    """
    position = col("position")
    first_positions = (
        top_n_per_list(mark_correct(predictions, mapping), length=max_k)
        .groupBy(*LIST_KEYS, "target_code", "is_correct")
        .agg(F.min(position).alias("position"))
        .groupBy(*LIST_KEYS)
        .agg(
            collect_list(position).alias("debuts"),
            collect_list(when(col("is_correct"), position)).alias("hits"),
        )
    )
    return (
        mark_mapped(first_positions, mapping)
        .selectExpr("*", f"explode(sequence(1, {max_k})) AS k")
        .selectExpr(
            "*",
            "size(filter(debuts, p -> p <= k)) AS n_proposed",
            "size(filter(hits, p -> p <= k)) AS n_found",
        )
        .groupBy("run_id", "k")
        .agg(
            rate(col("n_found") > 0).alias("hit_rate"),
            expr("avg(n_found / n_proposed) AS precision_at_k"),
            expr("avg(coalesce(n_found / n_targets, 0)) AS recall_at_k"),
            expr("avg(IF(n_found > 0, 1 / array_min(hits), 0)) AS mrr"),
        )
    )


def abstention_threshold_sweep(
    predictions: DataFrame,
    mapping: DataFrame,
    threshold_pcts: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute the answer rate and top-1 accuracy of answered lists per run and score threshold."""
    is_answered = col("score") >= col("threshold_pct") / 100
    return (
        mark_correct(get_first_predictions(predictions), mapping)
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .groupBy("run_id", "threshold_pct")
        .agg(
            count_if(is_answered).alias("n_answered"),
            count_if(is_answered & col("is_correct")).alias("n_correct"),
            rate(is_answered).alias("answer_rate"),
        )
        .withColumn("accuracy", try_divide("n_correct", "n_answered"))
    )


def probability_reliability(
    predictions: DataFrame, mapping: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compare mean predicted probability with observed accuracy per run and probability bin.

    Unmapped sources are excluded because they have no ground truth.
    """
    mapped = split_join(
        predictions, mapping.select("source_code").distinct(), ["source_code"]
    )
    return (
        mark_correct(mapped, mapping)
        .groupBy("run_id", band("probability", n_bins).alias("band"))
        .agg(
            count("*").alias("n_rows"),
            avg("probability").alias("mean_probability"),
            rate("is_correct").alias("share_correct"),
        )
    )


def run_regressions(predictions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compare each source's first correct position between the two latest runs."""
    run_ids = get_latest_run_ids(predictions, 2)
    is_latest = col("run_id").isin(run_ids[:1])
    position = col("position")
    comparison = (
        first_correct_matches(predictions.where(col("run_id").isin(run_ids)), mapping)
        .groupBy("source_code")
        .agg(
            F.max(when(~is_latest, position)).alias("previous_position"),
            F.max(when(is_latest, position)).alias("latest_position"),
            bool_and(is_latest).alias("is_new"),
            bool_and(~is_latest).alias("is_dropped"),
        )
    )
    return comparison.selectExpr(
        "source_code",
        "previous_position",
        "latest_position",
        """CASE WHEN is_new THEN 'new'
                WHEN is_dropped THEN 'dropped'
                WHEN latest_position <=> previous_position THEN 'same'
                WHEN previous_position IS NULL OR latest_position < previous_position THEN 'better'
                ELSE 'worse' END AS change""",
    )


def error_breakdown(
    predictions: DataFrame, mapping: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count each run's prediction lists by outcome, separating matcher errors from mapping gaps.

    A miss is ``unmapped`` if the source is not in the mapping, ``compound_member`` if part of a
    compound ground-truth code was predicted, ``unreachable`` if no ground-truth target is
    matchable, and ``not_proposed`` otherwise.
    """
    pairs = truth.distinct_code_pairs(mapping)
    member_code = explode(split("target_code", truth.COMPOUND_SEPARATORS)).alias(
        "target_code"
    )
    member_pairs = pairs.select(
        "source_code", member_code, lit(False).alias("is_correct")
    )
    # is_correct is true for official pairs and false for compound members; other pairs have no row.
    labelled_pairs = (
        pairs.withColumn("is_correct", lit(True))
        .unionByName(member_pairs.where(is_non_empty("target_code")))
        .groupBy(*CODE_PAIR)
        .agg(bool_or("is_correct").alias("is_correct"))
    )
    matchable_codes = (
        filter_matchable(targets)
        .where(is_non_empty("code"))
        .selectExpr("code AS target_code")
    )
    matchable_codes = matchable_codes.distinct().withColumn("on_offer", lit(True))
    reachability = (
        split_join(pairs, matchable_codes, ["target_code"], "left")
        .groupBy("source_code")
        .agg((count("on_offer") > 0).alias("is_reachable"))
    )
    list_flags = (
        split_join(predictions, labelled_pairs, CODE_PAIR, "left")
        .groupBy(*LIST_KEYS)
        .agg(
            F.min(prediction_sort_struct("is_correct")).is_correct.alias(
                "first_is_correct"
            ),
            bool_or("is_correct").alias("any_correct"),
            bool_or(~col("is_correct")).alias("any_member"),
        )
    )
    outcome = """CASE WHEN first_is_correct THEN 'top_hit'
                      WHEN any_correct THEN 'ranked_low'
                      WHEN is_reachable IS NULL THEN 'unmapped'
                      WHEN any_member THEN 'compound_member'
                      WHEN NOT is_reachable THEN 'unreachable'
                      ELSE 'not_proposed' END AS outcome"""
    sources_per_run = F.sum("n_sources").over(Window.partitionBy("run_id"))
    return (
        list_flags.join(reachability, "source_code", "left")
        .groupBy("run_id", expr(outcome))
        .agg(count("*").alias("n_sources"))
        .withColumn("share", col("n_sources") / sources_per_run)
    )


def target_hubness(predictions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the predictions, distinct sources and correctly matched sources for each target."""
    pair_counts = predictions.groupBy(*CODE_PAIR).agg(
        count("*").alias("n_rows"), count_if(col("rank") == 1).alias("n_first")
    )
    total_rows = predictions.agg(count("*")).scalar()
    target_counts = (
        mark_correct(pair_counts, mapping)
        .groupBy("target_code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_first").alias("n_first"),
            count("*").alias("n_sources"),
            count_if("is_correct").alias("n_correct_sources"),
        )
    )
    row_share = (col("n_rows") / total_rows).alias("row_share")
    return target_counts.select(
        "target_code", "n_rows", row_share, "n_first", "n_sources", "n_correct_sources"
    )


def find_unmapped_concepts(
    sources: DataFrame, targets: DataFrame, mapping: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the category codes on either side that have no official match.

    Each code includes the count and best score of its non-abstained pairs in ``predictions``.
    """
    categories = union_taxonomies(sources, targets, "code", "kind")
    categories = categories.where(is_non_empty("code") & (col("kind") == CATEGORY))
    mapped_codes = truth.unpivot_code_pairs(
        truth.filter_complete_pairs(mapping), "true AS covered"
    )
    proposals = truth.filter_complete_pairs(predictions).where("NOT abstain")
    proposals = proposals.groupBy(*CODE_PAIR).agg(F.max("score").alias("score"))
    return (
        categories.unionByName(mapped_codes, allowMissingColumns=True)
        .unionByName(
            truth.unpivot_code_pairs(proposals, "score"), allowMissingColumns=True
        )
        .groupBy("side", "code")
        .agg(
            expr("count(kind) > 0 AND count(covered) = 0 AS is_gap"),
            count("score").alias("n_proposals"),
            F.max("score").alias("best_score"),
        )
        .where("is_gap")
        .drop("is_gap")
    )


def confidence_intervals(
    metrics: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Compute bootstrap confidence intervals for each run's coverage and hit rates.

    Sampling a run's sources with replacement makes the hit count binomial, so no resampling is
    needed: the Cornish-Fisher expansion approximates each quantile to within one source.
    """
    n, p = col("total_source"), col("estimate")

    def quantile(q: float) -> Column:
        z = NormalDist().inv_cdf(q)
        hits = n * p + z * sqrt(n * p * (1 - p)) + (1 - 2 * p) * (z * z - 1) / 6
        clamped = least(greatest(F.round(hits) / n, lit(0.0)), lit(1.0))
        return when(p.isin(0.0, 1.0), p).otherwise(clamped)

    tail_prob = (1 - confidence_level) / 2
    estimates = metrics.unpivot(
        ["run_id", "total_source"], INTERVAL_METRICS, "metric", "estimate"
    )
    return estimates.select(
        "run_id",
        "metric",
        "total_source",
        "estimate",
        least(quantile(tail_prob), p).alias("ci_low"),
        greatest(quantile(1 - tail_prob), p).alias("ci_high"),
    )
