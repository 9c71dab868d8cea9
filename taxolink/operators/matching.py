"""Match source concepts to target concepts by the TF-IDF cosine similarity of their titles."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, count_distinct, count_if, lit

from taxolink.functions.scores import SCORE_SCALE, quantize_score, share
from taxolink.functions.text import is_non_empty
from taxolink.operators.concepts import (
    SOURCE,
    TARGET,
    build_joint_corpus,
    filter_by_side,
)
from taxolink.operators.similarity import (
    explode_neighbor_lists,
    nearest,
    find_neighbor_lists,
)
from taxolink.operators.skew import split_join, top_per_group
from taxolink.operators.tfidf import FittedCorpus, fit_corpus
from taxolink.runtime import run_concurrently, materialize, store_compactly
from taxolink.settings import DEFAULT_SETTINGS, MatchSettings

METHOD = "tfidf_char_ngrams"
METHOD_VERSION = "1.0.0"

TITLE_PAIR = ["source_title_id", "target_title_id"]
ROW_PAIR = ["source_row", "source_code", "target_row", "target_code"]
MATCH_COLUMNS = [*ROW_PAIR, "rank", "score", "probability", "abstain"]


def select_side_columns(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select the ``side``-prefixed code and row number, in tie-break order, then ``columns``."""
    return rows.selectExpr(f"code AS {side}_code", f"row_no AS {side}_row", *columns)


def with_confidence(
    ranked: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Add ``probability`` and an ``abstain`` flag for scores below ``threshold`` to top-k lists.

    ``probability`` is the score divided by its list's total. It is not calibrated and is only
    comparable within one list.
    """
    return _with_probability_and_abstain(
        ranked, F.sum("score").over(Window.partitionBy(*keys)), threshold
    )


def proposals(neighbor_lists: DataFrame, threshold: float) -> DataFrame:
    """Explode neighbor lists into ranked rows with the columns :func:`with_confidence` adds.

    The target columns must be named as in :func:`select_side_columns`.
    """
    with_totals = neighbor_lists.withColumn(
        "_total", aggregate("score", lit(0.0), lambda acc, x: acc + x)
    )
    ranked = explode_neighbor_lists(with_totals, ["target_code", "target_row"])
    return _with_probability_and_abstain(ranked, col("_total"), threshold).drop(
        "_total"
    )


def _with_probability_and_abstain(
    ranked: DataFrame, total: Column, threshold: float
) -> DataFrame:
    score = col("score")
    return ranked.withColumns(
        {"probability": share(score, total), "abstain": score < threshold}
    )


def match_concepts(
    sources: DataFrame, targets: DataFrame, settings: MatchSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit TF-IDF on both concept tables and rank the best targets for each matchable source row."""
    return match_corpus(fit_corpus(build_joint_corpus(sources, targets), settings))


def match_corpus(fitted: FittedCorpus) -> DataFrame:
    """Return the ``top_k`` most similar target rows for each source row, including zero scores.

    Ties are broken by ascending target code, then row. Rows that share a code keep separate lists.
    """
    group_cols, settings = fitted.by, fitted.settings
    queries = fitted.titles(SOURCE).select(*group_cols, "title_id", "vector")
    candidates = select_side_columns(
        filter_by_side(fitted.leaders, TARGET), TARGET, *group_cols, "vector"
    )
    neighbor_lists = find_neighbor_lists(
        queries, candidates, settings.top_k, group_cols, unpack=fitted.unpack
    )
    predictions = proposals(
        expand_to_source_rows(fitted, neighbor_lists), settings.abstain_threshold
    )
    return predictions.select(*group_cols, *MATCH_COLUMNS)


def expand_to_source_rows(fitted: FittedCorpus, title_results: DataFrame) -> DataFrame:
    """Join the results for each distinct title back to all source rows with that title."""
    source_rows = select_side_columns(
        filter_by_side(fitted.rows, SOURCE), SOURCE, *fitted.by, "title_id"
    )
    return split_join(source_rows, title_results, ["title_id"])


def compute_match_stats(fitted: FittedCorpus, predictions: DataFrame) -> DataFrame:
    """Count the source rows, target rows, predictions and abstained predictions."""
    combined = fitted.rows.select(*fitted.by, "side").unionByName(
        predictions.select(*fitted.by, "abstain"), allowMissingColumns=True
    )
    return combined.groupBy(*fitted.by).agg(
        count_if(col("side") == SOURCE).alias("source_count"),
        count_if(col("side") == TARGET).alias("target_count"),
        count("abstain").alias("total_predictions"),
        count_if("abstain").alias("abstained_count"),
    )


def exact_title_matches(corpus: DataFrame) -> DataFrame:
    """For each source row, count the target codes with the same title and return the smallest."""
    targets_by_title = (
        filter_by_side(corpus, TARGET)
        .where(is_non_empty("code"))
        .groupBy("title_normalized")
        .agg(
            count_distinct("code").alias("n_targets"),
            F.min("code").alias("target_code"),
        )
    )
    sources = select_side_columns(
        filter_by_side(corpus, SOURCE), SOURCE, "title_normalized"
    )
    return split_join(
        sources, targets_by_title, ["title_normalized"], "left"
    ).selectExpr(
        "source_row",
        "source_code",
        "coalesce(n_targets, 0) AS n_targets",
        "target_code",
        "CASE WHEN n_targets > 1 THEN 'ambiguous' WHEN n_targets = 1 THEN 'unique'"
        " ELSE 'none' END AS status",
    )


def mutual_best_matches(fitted: FittedCorpus) -> DataFrame:
    """Return the row pairs that are mutual nearest neighbors and meet the abstain threshold.

    The search runs on distinct titles, since only the first row with a given title can win a tie.
    """
    sources, targets = (
        select_side_columns(fitted.titles(side), side, "vector")
        for side in (SOURCE, TARGET)
    )
    threshold = round(fitted.settings.abstain_threshold * SCORE_SCALE)
    find_best_match = partial(nearest, k=1, unpack=fitted.unpack)
    forward_matches = store_compactly(
        find_best_match(sources, targets).where(quantize_score() >= threshold), "chosen"
    )
    matched_targets = targets.join(
        forward_matches.select("target_row").distinct(), "target_row", "semi"
    )
    reverse_matches = find_best_match(matched_targets, sources)
    return forward_matches.join(
        reverse_matches, ["source_row", "target_row"], "semi"
    ).select(*ROW_PAIR, "score")


def link_chapters_by_title(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Link the chapters that share a title occurring in exactly one row of each taxonomy."""

    def get_unique_titles(rows: DataFrame, chapter_col: str) -> DataFrame:
        title_counts = rows.groupBy("title_id").agg(
            count("*").alias("n"), F.max(chapter_col).alias(chapter_col)
        )
        return title_counts.where("n = 1").select("title_id", chapter_col).dropna()

    return (
        get_unique_titles(sources, "chapter_code")
        .join(get_unique_titles(targets, "chapter_row"), "title_id")
        .select("chapter_code", "chapter_row")
        .distinct()
    )


def match_within_chapters(
    fitted: FittedCorpus, source_tree: DataFrame, target_tree: DataFrame
) -> DataFrame:
    """Like :func:`match_corpus`, but only search target chapters linked to the source's chapter.

    A source without a chapter, or in an unlinked chapter, is matched against all targets. The
    trees come from :mod:`taxolink.operators.hierarchy`; the official mapping is not used.
    """
    settings = fitted.settings
    spark = fitted.rows.sparkSession
    source_chapters = source_tree.select("code", "chapter_code")
    target_chapters = target_tree.select("row_no", "chapter_row")
    sources = split_join(
        filter_by_side(fitted.rows, SOURCE), source_chapters, ["code"], "left"
    )
    targets = filter_by_side(fitted.rows, TARGET).join(
        target_chapters, "row_no", "left"
    )
    chapter_links = materialize(link_chapters_by_title(sources, targets))

    # A source's candidate pool is keyed by its chapter code. Chapter codes are never empty, so the
    # empty string can identify the pool of all targets.
    pools = chapter_links.selectExpr("chapter_code", "chapter_code AS pool").distinct()
    sources = split_join(sources, pools, ["chapter_code"], "left").fillna("", ["pool"])
    query_keys = sources.select("title_id", "pool").distinct()
    queries = split_join(
        query_keys, fitted.titles(SOURCE).select("title_id", "vector"), ["title_id"]
    )

    title_chapter_keys = ["title_id", "chapter_row"]
    top_targets = top_per_group(
        targets, title_chapter_keys, ["code", "row_no"], settings.top_k
    )
    candidates = split_join(
        top_targets, fitted.titles(TARGET).select("title_id", "vector"), ["title_id"]
    )
    queries, candidates = run_concurrently(
        spark,
        partial(store_compactly, queries, "probes"),
        partial(
            store_compactly,
            select_side_columns(candidates, TARGET, "vector", "chapter_row"),
            "members",
        ),
    )
    # Replicate queries to their linked chapters so each target is stored once, in its own chapter.
    chapter_queries = split_join(
        queries, chapter_links.toDF("pool", "chapter_row"), ["pool"]
    )
    find_top_k = partial(nearest, k=settings.top_k, unpack=fitted.unpack)
    ranked = find_top_k(chapter_queries, candidates, by=["chapter_row"]).unionByName(
        find_top_k(queries.where("pool = ''"), candidates.drop("chapter_row"))
    )
    title_predictions = with_confidence(
        ranked, ["title_id", "pool"], settings.abstain_threshold
    )
    source_rows = select_side_columns(sources, SOURCE, "title_id", "pool")
    return split_join(source_rows, title_predictions, ["title_id", "pool"]).select(
        *MATCH_COLUMNS
    )
