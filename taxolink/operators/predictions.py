"""Views of saved predictions that do not require ground truth.

A *list* is all rows for one run and source code, including duplicates, ordered by rank, then score
descending, then target code. All of a run's rows with a blank code share one list, so lists can be
heavily skewed. They are only aggregated or truncated to their top rows, never collected in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    percentile_approx,
    sha2,
    struct,
    when,
    xxhash64,
)

from taxolink.functions.scores import band, quantize_score
from taxolink.operators.concepts import CATEGORY
from taxolink.operators.matching import with_confidence
from taxolink.operators.skew import split_join, top_per_group
from taxolink.operators.truth import filter_complete_pairs
from taxolink.schemas import CODE_PAIR, PREDICTION_COLUMNS
from taxolink.settings import DEFAULT_SETTINGS

LIST_KEYS = ["run_id", "source_code"]


def prediction_sort_order() -> list[Column]:
    """Return the sort order of the rows within a list."""
    return [asc("rank"), desc("score"), asc("target_code")]


def prediction_sort_struct(*extra_cols: Column | str) -> Column:
    """Build a struct that sorts in list order, so that ``min`` returns a list's first row."""
    return struct(
        "rank", (-col("score")).alias("lead"), "target_code", "score", *extra_cols
    )


def collect_run_ids(df: DataFrame) -> list[str]:
    """Collect the distinct run ids. There are few, and filtering on literals prunes the scan."""
    return [row.run_id for row in df.select("run_id").distinct().collect()]


def get_latest_run_ids(predictions: DataFrame, count: int = 1) -> list[str]:
    """Return the latest ``count`` run ids in descending order."""
    runs = predictions.select("run_id").distinct().orderBy(desc("run_id"))
    return [row.run_id for row in runs.take(count)]


def get_first_predictions(predictions: DataFrame) -> DataFrame:
    """Return the top-ranked target and score of each list."""
    first_rows = predictions.groupBy(*LIST_KEYS).agg(
        F.min(prediction_sort_struct()).alias("first")
    )
    return first_rows.select(*LIST_KEYS, "first.target_code", "first.score")


def candidate_pairs(run: DataFrame, score_col: str) -> DataFrame:
    """Return a run's distinct non-blank code pairs with their maximum score as ``score_col``."""
    return (
        filter_complete_pairs(run)
        .groupBy(*CODE_PAIR)
        .agg(F.max("score").alias(score_col))
    )


def top_predictions(predictions: DataFrame, k: int = 1) -> DataFrame:
    """Return the rows whose stored rank is at most ``k``, without renormalizing probabilities."""
    return predictions.where(col("rank") <= k)


def abstained_sources(predictions: DataFrame) -> DataFrame:
    """Return the lists with at least one abstained row, even if their top row is confident."""
    return (
        predictions.groupBy(*LIST_KEYS)
        .agg(count_if("abstain").alias("abstained_rows"), F.count("*").alias("n_rows"))
        .where("abstained_rows > 0")
    )


def find_source_abstentions(
    sources: DataFrame,
    run: DataFrame,
    threshold: float = DEFAULT_SETTINGS.abstain_threshold,
    min_chars: int = 2,
) -> DataFrame:
    """Return the source categories that have no reliable prediction, with the reason."""
    best_scores = run.groupBy(col("source_code").alias("code")).agg(
        F.max("score").alias("best_score")
    )
    title_length = length("title_normalized")
    best_score = col("best_score")
    reason = (
        when(title_length == 0, "empty_text")
        .when(title_length < min_chars, "short_text")
        .when(best_score.isNull() | (best_score <= threshold), "no_candidate")
    )
    return (
        split_join(
            sources.where(col("kind") == CATEGORY), best_scores, ["code"], "left"
        )
        .select("row_no", "code", reason.alias("reason"), "best_score")
        .where("reason IS NOT NULL")
    )


def rerank_predictions(
    predictions: DataFrame, top_k: int, threshold: float
) -> DataFrame:
    """Recompute top-k ranks, probabilities and abstain flags from saved scores, without matching."""
    candidates = predictions.groupBy(*LIST_KEYS, "target_code").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(candidates, LIST_KEYS, [desc("score"), "target_code"], top_k)
    return with_confidence(ranked, LIST_KEYS, threshold).select(
        "run_id", *PREDICTION_COLUMNS
    )


def fuse_runs(predictions: DataFrame, top_k: int = 10, damping: int = 60) -> DataFrame:
    """Build one ranking per source by reciprocal rank fusion (Cormack et al., SIGIR 2009).

    Only ranks are used, because scores from different methods are not comparable.
    """
    fused = (
        filter_complete_pairs(predictions)
        .groupBy(*CODE_PAIR, "run_id")
        .agg(F.min("rank").alias("best_rank"))
        .groupBy(*CODE_PAIR)
        .agg(
            F.sum(1 / (col("best_rank") + float(damping))).alias("fused_score"),
            F.count("*").alias("n_runs"),
        )
    )
    order = [quantize_score("fused_score").desc(), "target_code"]
    ranked = top_per_group(fused, ["source_code"], order, top_k)
    return ranked.select(*CODE_PAIR, "rank", "fused_score", "n_runs")


def build_review_queue(run: DataFrame, margin: float = 0.05) -> DataFrame:
    """Return the sources whose top row abstains or leads the runner-up by less than ``margin``.

    If duplicates of the top row have conflicting ``abstain`` flags, the source is queued.
    """
    sort_key = prediction_sort_struct((~col("abstain")).alias("confident"))
    best_per_pair = run.groupBy(*CODE_PAIR).agg(F.min(sort_key).alias("entry"))
    top_two = (
        top_per_group(best_per_pair, ["source_code"], ["entry"], 2, "place")
        .groupBy("source_code")
        .agg(
            F.min("entry").alias("best"),
            F.max(when(col("place") == 2, col("entry"))).alias("runner_up"),
        )
    )
    is_within_margin = col("best.score") - col("runner_up.score") < margin
    reason = when(~col("best.confident"), "abstained").when(
        is_within_margin, "close_call"
    )
    return (
        top_two.withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .selectExpr(
            "source_code",
            "best.target_code AS best_code",
            "best.score AS best_score",
            "runner_up.target_code AS runner_up_code",
            "runner_up.score AS runner_up_score",
            "reason",
        )
    )


def sample_for_review(
    run: DataFrame, per_band: int = 20, bands: int = 5, seed: int = 42
) -> DataFrame:
    """Sample top-1 predictions for expert review, stratified by score band.

    The sampling order depends only on the seed and the source code, so reviewers see the same
    sources across runs.
    """
    banded = get_first_predictions(run).withColumn("band", band("score", bands))
    sampling_hash = sha2(concat(lit(f"{seed}:"), "source_code"), 256)
    band_sizes = banded.groupBy("band").agg(F.count("*").alias("band_size"))
    sampled = top_per_group(banded, ["band"], [sampling_hash], per_band)
    return sampled.join(band_sizes, "band").select(
        *CODE_PAIR, "score", "band", "band_size"
    )


def profile_runs(predictions: DataFrame) -> DataFrame:
    """Estimate each run's distinct code counts (within about 1%) and score quantiles in one pass."""

    def estimate_distinct_count(code_col: str) -> Column:
        # Hash first, because the HyperLogLog sketch ignores empty strings.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(code_col), 15))

    profile = predictions.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        estimate_distinct_count("source_code").alias("n_sources"),
        estimate_distinct_count("target_code").alias("n_targets"),
        percentile_approx("score", [0.1, 0.5, 0.9], 1000).alias("quantiles"),
    )
    quantile_names = ["score_p10", "score_p50", "score_p90"]
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(quantile_names)
    }
    return profile.withColumns(quantile_cols).drop("quantiles")
