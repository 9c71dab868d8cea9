"""Mix sources by temperature sampling: flatten token shares, then sample blocks up to a budget."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from taxolink.llm.columns import WORD_PATTERN, null_to_empty
from taxolink.llm.corpus import ROW_KEY, Corpus
from taxolink.operators.skew import split_join
from taxolink.runtime import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    ``target_entropy`` is the entropy of the source weights as a fraction of the entropy of uniform
    weights. No source is read more than ``max_epochs`` times, even if that means missing the
    target. ``budget`` is the output token count as a multiple of the input token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive and no more than max_epochs")


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent in [0, 1] satisfying a monotonic predicate; 1 if none."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def solve_exponent(
    tokens: np.ndarray, source_counts: np.ndarray, settings: MixSettings
) -> float:
    """Find the exponent that flattens token shares to the target entropy, within the epoch limit.

    ``source_counts`` holds the number of sources with each token total in ``tokens``.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (source_counts @ tokens**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -source_counts @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy < settings.target_entropy * np.log(source_counts.sum()) - 1e-12

    def is_within_epoch_limit(exponent: float) -> bool:
        epochs = (
            settings.budget
            * (source_counts @ tokens)
            * compute_weights(exponent)
            / tokens
        )
        return epochs.max() <= settings.max_epochs

    return max(
        _bisect_min_exponent(is_below_target_entropy),
        _bisect_min_exponent(is_within_epoch_limit),
    )


def _compute_quotas(sizes_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the weight, token quota and block count of each source."""
    totals_df = sizes_df.groupBy("source_key").agg(
        F.sum("tokens").alias("source_tokens"), ceil(sqrt(count("*"))).alias("blocks")
    )
    # Safe to collect: distinct totals sum to at most N tokens, so there are fewer than sqrt(2 N).
    histogram = (
        totals_df.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    tokens, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = solve_exponent(tokens, source_counts, settings) if len(tokens) else 1.0
    weight = F.pow("source_tokens", exponent) / (
        float(source_counts @ tokens**exponent) or 1.0
    )
    quota = weight * settings.budget * float(source_counts @ tokens)
    return totals_df.withColumns({"weight": weight, "quota": quota})


def _sample_documents(
    sizes_df: DataFrame, quotas_df: DataFrame, seed: int
) -> DataFrame:
    """Sample documents up to each source's quota, permuting its blocks once per epoch.

    A source with n documents is split into about sqrt(n) blocks of sqrt(n) documents. Running
    totals are computed within and across blocks, so a whole source never has to fit in one
    partition.
    """
    block_cols = ["source_key", "block"]
    row_hash = xxhash64(lit(seed), *ROW_KEY)
    bucketed_df = split_join(sizes_df, quotas_df, ["source_key"]).withColumn(
        "block", pmod(row_hash, "blocks")
    )

    def sum_preceding_tokens(window: Window) -> Column:
        running_total = F.sum("tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("tokens")

    last_epoch = ceil(col("quota") / col("source_tokens")).cast("int") - 1
    block_order = ["epoch", xxhash64(lit(seed), "epoch", *block_cols), "block"]
    schedule_df = (
        bucketed_df.groupBy(*block_cols, "quota", "source_tokens")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn(
            "block_start",
            sum_preceding_tokens(
                Window.partitionBy("source_key").orderBy(*block_order)
            ),
        )
        .where("block_start < quota")
        .select(*block_cols, "epoch", "block_start")
    )
    offsets_df = bucketed_df.withColumn(
        "start",
        sum_preceding_tokens(
            Window.partitionBy(*block_cols).orderBy(row_hash, *ROW_KEY)
        ),
    )
    return (
        offsets_df.join(schedule_df, block_cols)
        .withColumn("position", expr("(block_start + start + tokens / 2) / quota"))
        .where("position < 1")
    )


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Upsample or downsample whole documents so each ``source`` gets its share of the token budget.

    Returns one row per sampled occurrence of a document, with ``n_tokens``, the source's
    ``weight``, a zero-based ``epoch`` and a ``position`` from 0 to 1. Ordering by position
    interleaves the sources evenly. Each source meets its quota to the nearest document, and no
    document is repeated until all documents in its source have been used.

    ``tokens`` defaults to the word count plus one end-of-text token; null or values below 1 count
    as 1. A null source is treated like any other. Rows with the same id, text and source are
    sampled together. Long texts are never split, and text is shuffled only if the result keeps it.
    """
    corpus = Corpus(docs)
    if tokens is None:
        tokens = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)) + 1
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    token_counts_df = docs.select(
        *corpus.key,
        source_key.alias("source_key"),
        greatest(tokens, lit(1)).alias("tokens")
    )
    sizes_df = materialize(
        token_counts_df.groupBy(*ROW_KEY, "source_key").agg(
            F.sum("tokens").alias("tokens"),
            F.max("tokens").cast("long").alias("n_tokens"),
        )
    )
    output_cols = ["n_tokens", "weight", "epoch", "position"]
    sampled_df = _sample_documents(
        sizes_df, _compute_quotas(sizes_df, settings), settings.seed
    )
    sampled_df = sampled_df.select(*ROW_KEY, "source_key", *output_cols)
    mixed_df = corpus.with_findings(
        sampled_df, struct(*output_cols), source_key=source_key
    )
    return mixed_df.where("epoch IS NOT NULL")
