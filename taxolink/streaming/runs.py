"""Incremental accuracy metrics for runs whose predictions are still arriving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from taxolink.operators.evaluation import mark_correct, rate
from taxolink.operators.predictions import (
    LIST_KEYS,
    prediction_sort_struct,
    collect_run_ids,
)
from taxolink.operators.skew import broadcast_join_if_small
from taxolink.operators.truth import distinct_code_pairs
from taxolink.runtime import materialize
from taxolink.schemas import CODE_PAIR
from taxolink.sources.folders import PathLike
from taxolink.sources.keyed_table import KeyedTable
from taxolink.streaming.base import StreamingJob

_PARTIAL_SUMMARY_SCHEMA = """run_id string, source_code string, batch_id bigint, n_rows bigint,
    any_abstained boolean, any_correct boolean,
    first struct<rank: int, lead: double, target_code: string, score: double, is_correct: boolean>
"""
_METRIC_SCHEMA = """run_id string, n_rows bigint, total_source bigint, abstained_count bigint,
    coverage double, exact_match_top1 double"""


def _merge_partial_summaries(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per prediction list, regardless of input order."""
    return partials_df.groupBy(*LIST_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        bool_or("any_abstained").alias("any_abstained"),
        bool_or("any_correct").alias("any_correct"),
        F.min("first").alias("first"),
    )


class RunMetrics(StreamingJob):
    """Maintains each run's row count, abstention count, coverage and top-1 accuracy.

    The stream is stateless, so Spark can split the join partitions of a skewed code pair. Each
    batch upserts a partial aggregate per prediction list, keyed by batch ID so that replays are
    idempotent. Metrics are recomputed only for the runs present in the batch.
    """

    def __init__(self, spark: SparkSession, folder: PathLike, mapping: DataFrame):
        super().__init__(spark, folder)
        self._pairs = materialize(distinct_code_pairs(mapping))
        self._parts = KeyedTable(
            spark, self.path("parts"), _PARTIAL_SUMMARY_SCHEMA, [*LIST_KEYS, "batch_id"]
        )
        self._metrics = KeyedTable(
            spark, self.path("metrics"), _METRIC_SCHEMA, ["run_id"]
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return stream.fillna("", CODE_PAIR)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # For small batches, a broadcast semi join filters the mapping without shuffling it.
        source_codes_df = batch_df.select("source_code").distinct()
        pairs_df = broadcast_join_if_small(
            self._pairs, source_codes_df, ["source_code"], batch_df.count(), "semi"
        )
        partials_df = mark_correct(batch_df, pairs_df).select(
            *LIST_KEYS,
            lit(1).alias("n_rows"),
            col("abstain").alias("any_abstained"),
            col("is_correct").alias("any_correct"),
            prediction_sort_struct("is_correct").alias("first"),
        )
        updated_run_ids = collect_run_ids(
            self._parts.upsert(
                _merge_partial_summaries(partials_df).withColumn(
                    "batch_id", lit(batch_id)
                )
            )
        )
        self._metrics.upsert(
            _merge_partial_summaries(
                self._parts.read().where(col("run_id").isin(updated_run_ids))
            )
            .groupBy("run_id")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                count("*").alias("total_source"),
                count_if("any_abstained").alias("abstained_count"),
                rate("any_correct").alias("coverage"),
                rate("first.is_correct").alias("exact_match_top1"),
            )
        )

    def read(self) -> DataFrame:
        return self._metrics.read()
