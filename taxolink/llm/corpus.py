"""Row keys, size statistics and sampling for a corpus, and joining results back to its rows."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from taxolink.llm.chunks import iter_row_chunks
from taxolink.llm.columns import quoted_col, null_to_empty, with_struct_fields
from taxolink.operators.skew import broadcast_join_if_small, split_join

ROW_KEY = ["row_id", "row_tag"]

# Limits for frequent-key detection, which only affects partitioning and never changes the counts.
_MAX_FREQUENT_KEYS = 1_000_000
_SAMPLE_BYTES_PER_KEY = 2_000
_MIN_SAMPLE_BYTES = 4 << 20


class Corpus:
    """A DataFrame of documents with a compact join key for each row.

    The key is ``doc_id`` plus a tag that distinguishes different texts with the same id. Rows with
    a null id use a hash of the text instead. Duplicate rows share a key and get the same results.
    """

    def __init__(self, docs_df: DataFrame):
        self.docs = docs_df

    @cached_property
    def has_unique_ids(self) -> bool:
        """Whether every row has a unique, non-null ``doc_id``."""
        return self.docs.select(count_distinct("doc_id") == count("*")).first()[0]

    @property
    def key(self) -> list[Column]:
        """The ``ROW_KEY`` columns. If ids are unique, the tag is a constant zero to save space."""
        row_id = col("doc_id").cast("long")
        tag = lit(0)
        text = null_to_empty("text")
        if not self.has_unique_ids:
            row_id = coalesce(row_id, xxhash64(text))
            tag = xxhash64(lit(1), text)
        return [row_id.alias("row_id"), tag.cast("long").alias("row_tag")]

    @cached_property
    def text_bytes(self) -> int:
        """The total size of all texts in bytes, plus one byte per row."""
        return (
            self.docs.select(F.sum(octet_length(null_to_empty("text")) + 1)).first()[0]
            or 0
        )

    def texts(self, *extra_columns: Column) -> DataFrame:
        """Select the row key, ``text`` (null replaced with an empty string) and any extra columns."""
        return self.docs.select(
            *self.key, null_to_empty("text").alias("text"), *extra_columns
        )

    def identified_texts(self) -> DataFrame:
        """Return deduplicated :meth:`texts` for rows with a ``doc_id``, which is their ``row_id``."""
        texts_df = self.texts(col("doc_id")).where("doc_id IS NOT NULL").drop("doc_id")
        return texts_df if self.has_unique_ids else texts_df.distinct()

    def counted_texts(self, condition: Column) -> DataFrame:
        """Return deduplicated :meth:`texts`, with ``copies`` counting the rows matching ``condition``."""
        texts_df = self.texts(
            when(condition, 1).otherwise(0).cast("long").alias("copies")
        )
        if self.has_unique_ids:
            return texts_df
        return texts_df.groupBy(*ROW_KEY, "text").agg(F.sum("copies").alias("copies"))

    def with_findings(
        self, results_df: DataFrame, struct_col: Column, **extra_keys: Column
    ) -> DataFrame:
        """Left-join ``results_df`` on the row key and add the fields of ``struct_col`` as columns.

        The struct can reference the result columns and ``text``. Only columns used downstream take
        part in the join. Unique ids cannot be skewed and are joined directly, so a table bucketed
        by ``doc_id`` does not shuffle its texts.
        """
        aliases = {
            name: "text" if name.lower() == "text" else f"given{i}"
            for i, name in enumerate(self.docs.columns)
        }
        input_columns = (
            quoted_col(name).alias(alias) for name, alias in aliases.items()
        )
        extra_key_columns = (column.alias(name) for name, column in extra_keys.items())
        keyed_df = self.docs.select(*input_columns, *self.key, *extra_key_columns)
        join_keys = [*ROW_KEY, *extra_keys]
        if self.has_unique_ids:
            joined_df = keyed_df.join(results_df.drop(*join_keys[1:]), "row_id", "left")
        else:
            joined_df = split_join(keyed_df, results_df, join_keys, "left")
        return with_struct_fields(
            joined_df, struct_col, {name: col(alias) for name, alias in aliases.items()}
        )

    def frequent_keys(
        self, extract_keys: Callable[[pa.Array], np.ndarray], max_keys: int
    ) -> np.ndarray:
        """Return up to ``max_keys`` of the most frequent 64-bit keys in a sample of the texts.

        Operators use them only for partitioning, so a missed key affects performance, not results.
        """

        def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_row_chunks(batches):
                keys, counts = np.unique(
                    extract_keys(chunk["text"]), return_counts=True
                )
                yield pa.record_batch({"key": keys.view(np.int64), "times": counts})

        max_keys = min(max_keys, _MAX_FREQUENT_KEYS)
        sample_fraction = max(
            max_keys * _SAMPLE_BYTES_PER_KEY, _MIN_SAMPLE_BYTES
        ) / max(self.text_bytes, 1)
        sample_df = self.texts().where(
            pmod(xxhash64(*ROW_KEY), 1 << 40) < sample_fraction * (1 << 40)
        )
        counts_df = (
            sample_df.mapInArrow(count_keys, "key long, times long")
            .groupBy("key")
            .sum("times")
        )
        repeated_df = counts_df.toDF("key", "times").where("times > 1")
        top_keys_df = (
            repeated_df.orderBy(desc("times"), "key").limit(max_keys).select("key")
        )
        return top_keys_df.toArrow()["key"].to_numpy().view(np.uint64)


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Ids with conflicting or only null labels are
    excluded. If an id has several texts, the lexicographically smallest is used.
    """
    consistent_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .drop("other")
    )
    matched_labels_df = consistent_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return (
        broadcast_join_if_small(
            docs_df.select("doc_id", "text"), sampled_labels_df, ["doc_id"], max_rows
        )
        .groupBy("doc_id", "label")
        .agg(F.min(null_to_empty("text")).alias("text"))
    )
