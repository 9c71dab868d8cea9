"""The official many-to-many mapping, used as ground truth for evaluation and training.

*Mapping rows* are the rows of all mapping files, combined by :func:`union_mappings`. They may
contain duplicate pairs. Codes are compared exactly: case, whitespace and compound codes such as
``A&B`` are preserved.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    lit,
    min_by,
    sort_array,
    struct,
)

from taxolink.functions.text import is_non_empty
from taxolink.operators.concepts import SOURCE, TARGET
from taxolink.operators.skew import first_per_key
from taxolink.schemas import CODE_PAIR, MAPPING_COLUMNS, require_columns

# On conflict, the earlier file takes precedence, then the earlier row within that file.
PRECEDENCE_COLUMNS = ["priority", "row_no"]
# Regex matching the delimiters between the members of a compound code.
COMPOUND_SEPARATORS = "[&/]"


def union_mappings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union mapping tables, keyed by name in precedence order, filling nulls with empty strings.

    Each row is tagged with its table's name as ``origin`` and that table's index as ``priority``.
    """
    if not tables:
        raise FileNotFoundError("no mapping input was found")
    tagged_dfs = []
    for priority, (origin, df) in enumerate(tables.items()):
        require_columns(
            df.columns, ["row_no", *MAPPING_COLUMNS], f"the mapping {origin}"
        )
        tags = lit(origin).alias("origin"), lit(priority).alias("priority")
        tagged_dfs.append(df.select(*MAPPING_COLUMNS, *tags, "row_no"))
    return functools.reduce(DataFrame.unionByName, tagged_dfs).fillna(
        "", MAPPING_COLUMNS
    )


def ground_truth(mapping: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by code pair, keeping the titles and origin of the pair's first mapping row."""
    return first_per_key(mapping, [*by, *CODE_PAIR], PRECEDENCE_COLUMNS).drop(
        *PRECEDENCE_COLUMNS
    )


def distinct_code_pairs(mapping: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct code pairs, including those with an empty code."""
    return mapping.select(*by, *CODE_PAIR).distinct()


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Keep rows where both the source and target codes are non-empty."""
    return pairs.where(is_non_empty("source_code") & is_non_empty("target_code"))


def unpivot_code_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each code pair into two rows of ``side`` and ``code``, followed by ``columns``."""
    stack_expr = (
        f"stack(2, '{SOURCE}', source_code, '{TARGET}', target_code) AS (side, code)"
    )
    return pairs.selectExpr(stack_expr, *columns)


def ground_truth_index(mapping: DataFrame) -> DataFrame:
    """Return each source code's distinct targets as a sorted array, with their count."""
    return (
        distinct_code_pairs(mapping)
        .groupBy("source_code")
        .agg(
            sort_array(collect_list("target_code")).alias("target_codes"),
            count("*").alias("n_targets"),
        )
    )


def mapped_sources(mapping: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each source code in the mapping with its count of distinct targets."""
    return (
        distinct_code_pairs(mapping, by)
        .groupBy(*by, "source_code")
        .agg(count("*").alias("n_targets"))
    )


def get_source_titles(mapping: DataFrame) -> DataFrame:
    """Return each source code's title from its first mapping row."""
    titles = mapping.select("source_code", "source_title", *PRECEDENCE_COLUMNS)
    return first_per_key(titles, ["source_code"], PRECEDENCE_COLUMNS).drop(
        *PRECEDENCE_COLUMNS
    )


def summarize_sources(mapping: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each source's first ``source_title`` and sorted ``target_codes`` in one pass."""
    return mapping.groupBy(*by, "source_code").agg(
        min_by("source_title", struct(*PRECEDENCE_COLUMNS)).alias("source_title"),
        sort_array(collect_set("target_code")).alias("target_codes"),
    )
