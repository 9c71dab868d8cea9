"""Data quality checks on concept tables, the official mapping and saved runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    floor,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from taxolink.functions import text
from taxolink.operators import truth
from taxolink.operators.concepts import CATEGORY, SOURCE, TARGET, union_taxonomies
from taxolink.operators.manifests import parse_manifests, get_run_signatures
from taxolink.operators.predictions import LIST_KEYS
from taxolink.operators.skew import broadcast_join_if_small, split_join
from taxolink.runtime import materialize
from taxolink.schemas import CODE_PAIR, require_prediction_types

SCORE_TOLERANCE = 1e-9
SUM_TOLERANCE = 1e-6
# Ranks are 32-bit integers, so a list has at most 32,768 buckets of this size.
_RANKS_PER_BUCKET = 65_536


def _is_title_blank() -> Column:
    return text.strip("title") == ""


def _count_concept_violations(
    concepts: DataFrame, needs_code: Column, can_repeat: Column
) -> DataFrame:
    per_code = concepts.groupBy("code").agg(
        count("*").alias("n"),
        count_if(needs_code & (col("code") == "")).alias("uncoded"),
        count_if(_is_title_blank()).alias("untitled"),
    )
    totals = per_code.agg(
        F.sum("uncoded").alias("missing_code"),
        F.sum("untitled").alias("missing_title"),
        F.sum(when((col("n") > 1) & ~can_repeat, col("n"))).alias("duplicate_code"),
    )
    return totals.unpivot([], totals.columns, "check_name", "n_rows").where(
        "n_rows > 0"
    )


def validate_source_concepts(sources: DataFrame) -> DataFrame:
    """Count rows with a missing code, missing title or duplicate code, omitting passed checks."""
    return _count_concept_violations(
        sources, needs_code=lit(True), can_repeat=lit(False)
    )


def validate_target_concepts(targets: DataFrame) -> DataFrame:
    """Like :func:`validate_source_concepts`, but chapters and blocks may have an empty code."""
    return _count_concept_violations(
        targets, needs_code=col("kind") == CATEGORY, can_repeat=col("code") == ""
    )


def concept_warnings(
    sources: DataFrame, targets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """List the concepts that fail each of the three checks by ``side``, ``code`` and ``kind``.

    ``n_rows`` counts the failing rows. ``n_left_out`` counts the categories among them that have
    no title and are therefore excluded from matching.
    """
    keys = [*by, "side", "code"]
    kind_counts = materialize(
        union_taxonomies(sources, targets, *by, "code", "kind", "title")
        .groupBy(*keys, "kind")
        .agg(count("*").alias("rows"), count_if(_is_title_blank()).alias("untitled"))
    )
    code_counts = kind_counts.groupBy(*keys).agg(F.sum("rows").alias("namesakes"))
    is_source = f"side = '{SOURCE}'"
    is_category = f"kind = '{CATEGORY}'"
    checks = f"""stack(3,
        'missing_code', IF(code = '' AND ({is_source} OR {is_category}), rows, 0),
        'missing_title', untitled,
        'duplicate_code', IF(namesakes > 1 AND ({is_source} OR code != ''), rows, 0)
    ) AS (check_name, n_rows)"""
    excluded_count = f"IF({is_category}, untitled, 0) AS n_left_out"
    return (
        split_join(kind_counts, code_counts, keys)
        .selectExpr("*", checks)
        .where("n_rows > 0")
        .selectExpr(*by, "side", "check_name", "code", "kind", "n_rows", excluded_count)
    )


def missing_title_sample(concepts: DataFrame, size: int = 5) -> DataFrame:
    """Return the first concepts with a missing title, as examples to report with the count."""
    untitled = concepts.where(_is_title_blank()).select("row_no", "code", "kind")
    return untitled.orderBy("row_no").limit(size)


def audit_ground_truth(
    mapping: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return official pairs with a blank, unknown or compound code, or a mismatched title."""
    pairs = truth.ground_truth(mapping)
    for side, concepts in ((SOURCE, sources), (TARGET, targets)):
        code_col = f"{side}_code"
        title_col = f"{side}_title"
        codes = concepts.selectExpr(f"code AS {code_col}", "true AS known").distinct()
        titles = concepts.selectExpr(
            f"code AS {code_col}",
            f"title_normalized AS {title_col}",
            "true AS same_title",
        ).distinct()
        pairs = split_join(
            pairs.withColumn(title_col, text.normalize_title(title_col)),
            codes,
            [code_col],
            "left",
        )
        pairs = split_join(pairs, titles, [code_col, title_col], "left")
        status = (
            when(col(code_col) == "", "blank")
            .when(col("same_title"), "ok")
            .when(col("known"), "stale_title")
            .when(col(code_col).rlike(truth.COMPOUND_SEPARATORS), "compound")
            .otherwise("unknown")
        )
        pairs = pairs.withColumn(f"{side}_status", status).drop("known", "same_title")
    invalid_pairs = pairs.where("source_status != 'ok' OR target_status != 'ok'")
    return invalid_pairs.select(*CODE_PAIR, "source_status", "target_status")


def mapping_conflicts(mapping: DataFrame, best_origin: str) -> DataFrame:
    """Return source codes with conflicting entries within or between the two mapping files.

    The ``best_origin`` file should have one target per source (else ``several_best``). If the
    other file contains the source, it should include that target (else ``best_not_listed``).
    """
    is_best = col("origin") == best_origin
    per_source = (
        truth.filter_complete_pairs(mapping)
        .groupBy(*CODE_PAIR)
        .agg(bool_or(is_best).alias("best"), bool_or(~is_best).alias("listed"))
        .groupBy("source_code")
        .agg(
            count_if("best").alias("n_best"),
            count_if("listed").alias("n_listed"),
            expr("count_if(best AND listed) AS n_shared"),
        )
    )
    conflict = """CASE WHEN n_best > 1 THEN 'several_best'
                       WHEN n_listed > 0 AND n_shared < n_best THEN 'best_not_listed' END"""
    return per_source.withColumn("conflict", expr(conflict)).where(
        "conflict IS NOT NULL"
    )


def withdrawn_codes(
    predictions: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return codes used by saved runs but missing from the loaded taxonomies, with usage counts."""
    usage_counts = (
        truth.unpivot_code_pairs(predictions, "run_id")
        .where(text.is_non_empty("code"))
        .groupBy("side", "code", "run_id")
        .count()
    )
    known_codes = union_taxonomies(sources, targets, "code").distinct()
    return (
        usage_counts.join(known_codes, ["side", "code"], "anti")
        .groupBy("side", "code")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_runs"),
            F.max("run_id").alias("last_run_id"),
        )
    )


def _merge_rank_ranges(range_stats: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge the statistics of a list's disjoint rank ranges into statistics for their union."""
    merged = range_stats.groupBy(*keys).agg(
        sort_array(collect_list(struct("low", "first_score", "last_score"))).alias(
            "parts"
        ),
        F.max("high").alias("high"),
        bool_or("rises").alias("rises"),
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_ranks", "scored", "wild", "mass")
        ),
    )
    increases_between_ranges = f"""exists(
        zip_with(parts, slice(parts, 2, size(parts)),
                 (earlier, later) -> later.first_score - earlier.last_score),
        rise -> coalesce(rise > {SCORE_TOLERANCE}, false))"""
    return merged.withColumns(
        {
            "low": expr("parts[0].low"),
            "first_score": expr("parts[0].first_score"),
            "last_score": expr("element_at(parts, -1).last_score"),
            "rises": expr(f"rises OR {increases_between_ranges}"),
        }
    ).drop("parts")


def validate_predictions(predictions: DataFrame) -> DataFrame:
    """Count the rows and prediction lists in each run that violate the output constraints.

    Scores must be between 0 and 1. Within a list, probabilities must sum to 1 unless all scores
    are 0, ranks must run from 1 to the list length, and scores must be non-increasing. Lists are
    aggregated by rank and then by rank bucket, so each step holds only a bounded part of a list.
    """
    require_prediction_types(predictions)
    score = col("score")
    rank_stats = predictions.groupBy(*LIST_KEYS, col("rank").alias("low")).agg(
        F.max("rank").alias("high"),
        F.max(score).alias("first_score"),
        F.min(score).alias("last_score"),
        lit(False).alias("rises"),
        count("*").alias("n_rows"),
        lit(1).alias("n_ranks"),
        count_if(score != 0).alias("scored"),
        count_if(~score.between(-SCORE_TOLERANCE, 1 + SCORE_TOLERANCE)).alias("wild"),
        F.sum("probability").alias("mass"),
    )
    rank_bucket = floor(col("low") / _RANKS_PER_BUCKET).alias("stretch")
    list_stats = _merge_rank_ranges(
        _merge_rank_ranges(rank_stats, *LIST_KEYS, rank_bucket), *LIST_KEYS
    )
    counts = list_stats.groupBy("run_id").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("count(*) AS n_lists"),
        expr("sum(wild) AS bad_score_rows"),
        expr(
            f"count_if(scored > 0 AND abs(mass - 1) > {SUM_TOLERANCE}) AS bad_sum_lists"
        ),
        expr(
            "count_if(low != 1 OR high != n_rows OR n_ranks != n_rows) AS bad_rank_lists"
        ),
        expr("count_if(rises) AS bad_order_lists"),
    )
    return counts.selectExpr(
        "*",
        "bad_score_rows + bad_sum_lists + bad_rank_lists + bad_order_lists = 0 AS passed",
    )


def verify_repeat_runs(predictions: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each run, as a multiset of rows, with the earliest run with the same signature."""
    row_counts = predictions.groupBy("run_id").agg(count("*").alias("n_rows"))
    signature_window = Window.partitionBy("recipe").orderBy("run_id")
    repeat_runs = materialize(
        get_run_signatures(manifests)
        .join(row_counts, "run_id")
        .select(
            "run_id",
            "n_rows",
            first("run_id").over(signature_window).alias("baseline_run_id"),
            first("n_rows").over(signature_window).alias("baseline_rows"),
        )
        .where("run_id != baseline_run_id")
    )
    n_repeats = repeat_runs.count()
    compare_cols = [*CODE_PAIR, "rank", "abstain", "score", "probability"]

    def count_occurrences(runs: DataFrame, count_col: str) -> DataFrame:
        return (
            broadcast_join_if_small(predictions, runs, ["run_id"], n_repeats)
            .withColumns({name: F.round(name, 9) for name in ("score", "probability")})
            .groupBy("run_id", "baseline_run_id", *compare_cols)
            .agg(count("*").alias(count_col))
        )

    baselines = repeat_runs.selectExpr(
        "baseline_run_id AS run_id", "baseline_run_id"
    ).distinct()
    shared_counts = (
        count_occurrences(repeat_runs.select("run_id", "baseline_run_id"), "copies")
        .join(
            count_occurrences(baselines, "baseline_copies").drop("run_id"),
            ["baseline_run_id", *compare_cols],
        )
        .groupBy("run_id")
        .agg(F.sum(least("copies", "baseline_copies")).alias("shared_rows"))
    )
    return (
        repeat_runs.join(shared_counts, "run_id", "left")
        .fillna(0, ["shared_rows"])
        .selectExpr(
            "run_id",
            "baseline_run_id",
            "shared_rows",
            "n_rows - shared_rows AS extra_rows",
            "baseline_rows - shared_rows AS missing_rows",
            "n_rows = shared_rows AND baseline_rows = shared_rows AS identical",
        )
    )


def reconcile_runs(predictions: DataFrame, manifests: DataFrame) -> DataFrame:
    """Join runs to their manifests and count the rows that violate the recorded settings."""
    expected = parse_manifests(manifests).selectExpr(
        "run_id",
        "is_valid",
        "top_k",
        "abstain_threshold",
        "manifest.stats.total_predictions AS claimed_rows",
    )
    observed = (
        broadcast_join_if_small(
            predictions, expected, ["run_id"], manifests.count(), "left"
        )
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(rank > top_k) AS too_deep"),
            expr("count_if(abstain != (score < abstain_threshold)) AS misflagged"),
        )
    )
    return observed.join(expected, "run_id", "full").selectExpr(
        "run_id",
        """CASE WHEN is_valid IS NULL THEN 'no_manifest' WHEN NOT is_valid THEN 'bad_manifest'
                WHEN n_rows IS NULL THEN 'no_predictions' ELSE 'paired' END AS status""",
        "coalesce(n_rows, 0) AS n_rows",
        "claimed_rows",
        "nvl2(top_k, coalesce(too_deep, 0), NULL) AS rows_beyond_top_k",
        "nvl2(abstain_threshold, coalesce(misflagged, 0), NULL) AS wrong_flag_rows",
    )
