"""Deduplicate lines across documents using only built-in Spark functions.

A line is dropped if it also appears in a document with a smaller id. Only line hashes are
shuffled. They are range-partitioned and sorted by document and position, so a line's first
occurrence is read before its duplicates. A run-length encoded bitmap of the lines to keep is then
joined back to each document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    first,
    length,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from taxolink.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    complement_spans,
    let,
    lines,
    take_runs,
    total_length,
)
from taxolink.llm.corpus import ROW_KEY, Corpus
from taxolink.runtime import materialize, task_count

_HASH_COLUMNS = ["hash_high", "hash_low"]
_SLICES_PER_TASK = 4


def _hash_lines(texts_df: DataFrame, min_chars: int) -> DataFrame:
    """Compute a 128-bit hash of every normalized line that is long enough to be deduplicated."""
    split_df = texts_df.select(*ROW_KEY, lines("text").alias("lines"))
    exploded_df = split_df.withColumn("n_lines", size("lines")).select(
        *ROW_KEY, "n_lines", posexplode_outer("lines").alias("position", "line")
    )
    trimmed_df = exploded_df.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    keys_df = trimmed_df.where(length("line") >= min_chars).withColumn(
        "key", ascii_lower(col("line"))
    )
    return keys_df.select(
        xxhash64("key").alias("hash_high"),
        xxhash64(lit(1), "key").alias("hash_low"),
        *ROW_KEY,
        "n_lines",
        "position",
    )


def _flag_duplicates(hashes_df: DataFrame, salt: Column) -> DataFrame:
    """Flag lines that an earlier document also contains, within each (hash, salt) group."""
    group_cols = [*_HASH_COLUMNS, "slice"]
    order_cols = ["row_id", "position"]
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        hashes_df.withColumn("slice", salt)
        .repartitionByRange(*group_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumn(
            "copy", col("copy") | (col("row_id") > first("row_id").over(window))
        )
    )


def build_keep_bitmaps(corpus: Corpus, min_chars: int = 10) -> DataFrame:
    """Build ``keep_runs``, the ``(start, length)`` runs of lines to keep, for rows with duplicates.

    A line may appear in every document, so hashes are salted into slices to avoid skew. Duplicates
    are flagged within each slice first, then only each slice's first document is compared globally.
    """
    num_slices = _SLICES_PER_TASK * task_count(corpus.docs.sparkSession)
    hashes_df = materialize(_hash_lines(corpus.identified_texts(), min_chars))
    slice_flags_df = _flag_duplicates(
        hashes_df.withColumn("copy", lit(False)), pmod(xxhash64("row_id"), num_slices)
    )
    global_flags_df = _flag_duplicates(
        slice_flags_df, when(col("copy"), col("slice")).otherwise(-1)
    )
    drop_starts = sort_array(collect_set("position"))
    drop_ends = transform(drop_starts, lambda position: position + 1)
    return (
        global_flags_df.where("copy")
        .groupBy(*ROW_KEY)
        .agg(
            complement_spans(drop_starts, drop_ends, F.max("n_lines")).alias(
                "keep_runs"
            )
        )
    )


def _apply_bitmap(all_lines: Column) -> Column:
    n_lines = size(all_lines)
    keep_all = array(struct(lit(0).alias("start"), n_lines.alias("length")))
    runs = coalesce("keep_runs", keep_all)
    return struct(
        array_join(take_runs(all_lines, runs), "\n").alias("text"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - total_length(runs)).alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least
    ``min_chars`` characters is kept only in the document with the smallest ``doc_id`` containing
    it, where all of its occurrences are retained. Null text counts as one empty line and becomes an
    empty string. Rows that share an id are not deduplicated against each other, and rows with a
    null id are excluded from deduplication. A task holds all lines of a text in memory at once.
    """
    corpus = Corpus(docs)
    return corpus.with_findings(
        build_keep_bitmaps(corpus, min_chars), let(lines("text"), _apply_bitmap)
    )
