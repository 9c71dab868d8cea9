"""Build the concept tables for both taxonomies and their joint title corpus.

A concept table has the columns ``row_no``, ``code``, ``title``, ``kind`` and ``title_normalized``.
Codes may be empty or duplicated, so ``row_no`` is the primary key. Source concepts reference their
parent by ``parent_code``; target concepts use ``parent_uri``, the parent's ``foundation_uri``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from taxolink.functions import text
from taxolink.operators.skew import last_per_key, split_join
from taxolink.schemas import require_columns

SOURCE, TARGET = "source", "target"
CHAPTER = "chapter"
BLOCK = "block"
CATEGORY = "category"

TABULATION_COLUMNS = [
    "code",
    "title",
    "class_kind",
    "parent_uri",
    "foundation_uri",
    "linearization_uri",
    "is_residual",
]


def source_concepts(df: DataFrame) -> DataFrame:
    """Build a concept table from rows with ``code``, ``title`` and ``kind``."""
    require_columns(df.columns, ["code", "title", "kind"], "the source taxonomy")
    filled = df.fillna("", ["code", "title", "kind"])
    return filled.withColumn("title_normalized", text.normalize_title("title"))


def target_concepts(tabulation: DataFrame) -> DataFrame:
    """Build a concept table from a tabulation's string columns.

    Indentation is stripped from titles. ``is_residual`` is parsed as a boolean: ``True`` is true,
    ``False`` or blank is false, and any other value becomes null.
    """
    require_columns(tabulation.columns, TABULATION_COLUMNS, "the target tabulation")
    flag = col("is_residual")
    return (
        tabulation.fillna("", TABULATION_COLUMNS)
        .withColumnRenamed("class_kind", "kind")
        .withColumns(
            {
                "title": text.strip_indent("title"),
                "is_residual": when(flag == "True", True).when(
                    flag.isin("False", ""), False
                ),
            }
        )
        .withColumn("title_normalized", text.normalize_title("title"))
    )


def get_latest_rows(concepts: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return ``key`` and ``columns`` from the last row (by ``row_no``) for each non-blank key."""
    keyed = concepts.where(text.is_non_empty(key)).selectExpr(
        key, *columns, "row_no AS _order"
    )
    return last_per_key(keyed, [key], ["_order"]).drop("_order")


def with_source_parent(sources: DataFrame, column: str, alias: str) -> DataFrame:
    """Add the parent's ``column`` to each source concept, or null if the parent is unknown."""
    parents = get_latest_rows(sources, "code", column).toDF("parent_code", alias)
    return split_join(sources, parents, ["parent_code"], "left")


def with_target_parent(targets: DataFrame, column: str, alias: str) -> DataFrame:
    """Add the parent's ``column`` to each target concept, or null if the parent is unknown."""
    parents = get_latest_rows(targets, "foundation_uri", column).toDF(
        "parent_uri", alias
    )
    return split_join(targets, parents, ["parent_uri"], "left")


def resolve_parent_codes(targets: DataFrame) -> DataFrame:
    """Add ``parent_code``, which is empty if the parent has no code and null if it is unknown."""
    return with_target_parent(targets, "code", "parent_code")


def filter_matchable(concepts: DataFrame) -> DataFrame:
    """Keep the concepts eligible for matching: categories with a non-empty title."""
    return concepts.where((col("kind") == CATEGORY) & (col("title_normalized") != ""))


def union_taxonomies(
    sources: DataFrame, targets: DataFrame, *columns: str
) -> DataFrame:
    """Union the given columns of both taxonomies, tagging each row with its ``side``."""
    return sources.select(lit(SOURCE).alias("side"), *columns).unionByName(
        targets.select(lit(TARGET).alias("side"), *columns)
    )


def filter_by_side(df: DataFrame, side: str) -> DataFrame:
    """Keep one taxonomy's rows from a combined table and drop the ``side`` column."""
    return df.where(col("side") == side).drop("side")


def build_joint_corpus(
    sources: DataFrame, targets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Union the matchable rows of both taxonomies, one document per row, keeping duplicate titles."""
    columns = [*by, "row_no", "code", "title_normalized"]
    return union_taxonomies(
        filter_matchable(sources), filter_matchable(targets), *columns
    )


def corpus_with_parent_titles(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Build the joint corpus with each title prefixed by its parent's title, if any."""
    corpus = build_joint_corpus(
        with_source_parent(sources, "title_normalized", "context"),
        with_target_parent(targets, "title_normalized", "context"),
        ["context"],
    )
    prefixed_title = concat_ws(" ", nullif("context", lit("")), "title_normalized")
    return corpus.withColumn("title_normalized", prefixed_title).drop("context")


def with_normalized_titles(concepts: DataFrame) -> DataFrame:
    """Add ``title_nfkd`` and its punctuation-free variant, ``title_bare``.

    Both are NFKD-normalized, so composed and decomposed Unicode forms of a title compare equal.
    """
    return concepts.withColumns(
        {
            "title_nfkd": text.nfkd("title_normalized"),
            "title_bare": text.nfkd(text.remove_punctuation("title_normalized")),
        }
    )
