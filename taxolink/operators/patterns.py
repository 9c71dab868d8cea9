"""Mine frequent itemsets of title words to find where a run fails systematically.

Only *closed* patterns are reported: those to which no word can be added without reducing support.
Each is generated directly from exactly one parent (Uno et al., "LCM ver. 2", 2004), so a long title
shared by many sources yields one pattern rather than every subset of its words. Each search level
is a few aggregations over (pattern, case) rows; a word's cases are never collected into an array.

A *seed* is the prefix of words chosen so far. It is extended in ascending order of support, which
keeps the search shallow, and each branch excludes the words used by earlier branches.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from taxolink.functions.text import distinct_words
from taxolink.operators import truth
from taxolink.operators.skew import split_join
from taxolink.runtime import materialize, materialize_as_parquet
from taxolink.settings import DEFAULT_GATES, QualityGates

_COUNT_COLUMNS = ["total", "matched"]


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _compute_closures(seeds: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each seed's pattern with the words common to all its cases.

    A seed whose closure contains an excluded word is pruned, because that word's branch produces
    the same pattern.
    """
    implied_words = (
        split_join(extensions, seeds.select("seed", "total"), ["seed", "total"], "semi")
        .groupBy("seed")
        .agg(collect_list("word").alias("implied"), bool_and("free").alias("free"))
    )
    return (
        seeds.join(implied_words, "seed", "left")
        .where("free IS NOT FALSE")
        .withColumn(
            "pattern", expr("sort_array(concat(pattern, coalesce(implied, array())))")
        )
        .drop("implied", "free")
    )


def _project_cases(items: DataFrame, active_extensions: DataFrame) -> DataFrame:
    """Build each new seed's projected database: its cases with only the words that extend it."""
    active_items = split_join(
        items,
        active_extensions.selectExpr("seed", "word", "total AS support"),
        ["seed", "word"],
    )
    cases = active_items.groupBy("case_no", "seed", *_COUNT_COLUMNS).agg(
        sort_array(collect_list(struct("free", "support", "word"))).word.alias("words"),
        count_if(~col("free")).alias("inherited"),
    )
    projected = cases.select("*", posexplode("words").alias("n_barred", "word"))
    projected = projected.where("n_barred >= inherited").withColumns(
        {
            "seed": concat_ws(" ", "seed", "word"),
            "words": expr("array_remove(words, word)"),
        }
    )
    return _sum_counts(projected, "seed", "words", "n_barred")


def mine_closed_patterns(cases: DataFrame, min_cases: int, one_in: int) -> DataFrame:
    """Return each closed, non-empty ``pattern`` of ``words`` with ``total`` and ``matched`` counts.

    The minimum support is ``min_cases`` or ``1 / one_in`` of all cases, whichever is greater.
    """
    count_exprs = "1L AS total", "bigint(is_matched) AS matched"
    cases = cases.selectExpr(
        "'' AS seed", "sort_array(words) AS words", "0 AS n_barred", *count_exprs
    )
    cases = _sum_counts(cases, "seed", "words", "n_barred")
    case_no = monotonically_increasing_id()
    cases = materialize_as_parquet(cases.withColumn("case_no", case_no), "cases")
    total_cases = cases.selectExpr("coalesce(sum(total), 0)").first()[0]
    is_frequent = col("total") >= max(min_cases, -(-total_cases // one_in))

    empty_pattern_expr = "CAST(array() AS array<string>) AS pattern"
    seeds = (
        _sum_counts(cases, "seed")
        .where(is_frequent)
        .selectExpr("*", empty_pattern_expr)
    )
    patterns_by_level = []
    while True:
        items = cases.select("*", posexplode("words").alias("place", "word"))
        items = items.withColumn("free", col("place") >= col("n_barred"))
        extensions = _sum_counts(items, "seed", "word", "free").where(is_frequent)
        extensions = materialize_as_parquet(extensions, "extensions")
        patterns_by_level.append(
            closed_patterns := materialize_as_parquet(
                _compute_closures(seeds, extensions), "patterns"
            )
        )
        parents = closed_patterns.selectExpr("seed", "pattern", "total AS parent_total")
        active_extensions = materialize(
            split_join(extensions, parents, ["seed"]).where("total < parent_total")
        )
        seeds = active_extensions.where("free").selectExpr(
            "concat_ws(' ', seed, word) AS seed",
            *_COUNT_COLUMNS,
            "array_append(pattern, word) AS pattern",
        )
        if seeds.isEmpty():
            all_patterns = functools.reduce(DataFrame.union, patterns_by_level)
            return all_patterns.where("size(pattern) > 0").select(
                "pattern", *_COUNT_COLUMNS
            )
        cases = materialize_as_parquet(
            _project_cases(items, active_extensions).withColumn("case_no", case_no),
            "cases",
        )


def find_error_patterns(
    verdicts: DataFrame,
    mapping: DataFrame,
    gates: QualityGates = DEFAULT_GATES,
    min_sources: int = 5,
    one_in: int = 1_000,
) -> DataFrame:
    """Compute one run's coverage for each frequent closed word set in mapped source titles."""
    verdicts_with_titles = verdicts.join(
        truth.get_source_titles(mapping), "source_code"
    )
    cases = verdicts_with_titles.select(
        distinct_words("source_title").alias("words"), "is_matched"
    )
    coverage = col("matched") / col("total")
    return mine_closed_patterns(cases, min_sources, one_in).select(
        concat_ws(" ", "pattern").alias("pattern"),
        col("total").alias("total_source"),
        col("matched").alias("matched_source"),
        coverage.alias("coverage"),
        (coverage < gates.min_coverage).alias("below_gate"),
    )
