"""Evaluate document quality with two fixed checks and a learned decision list, without UDFs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from taxolink.llm.columns import let, with_struct_fields
from taxolink.llm.corpus import sample_labelled_docs
from taxolink.llm.decision_list import Rule, first_matching_rule, learn_rules
from taxolink.llm.quality_statistics import rule_features, text_counts


@dataclass(frozen=True)
class BaseChecks:
    """Thresholds that a document must meet before the learned rules are applied."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, counts: Column) -> Column:
        """Return whether a text with these ``text_counts`` is too short or too repetitive."""
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_checks: BaseChecks = BaseChecks(),
    sample_rows: int = 20_000,
) -> list[Rule]:
    """Learn ordered rules that reject low-quality documents among those passing the base checks.

    ``labels`` has ``doc_id`` and ``label``: 0 for low quality, 1 for high, others are ignored.
    Features are computed in Spark for at most ``sample_rows`` labelled documents, and only the ids,
    labels and features are collected to the driver. Returns no rules unless both classes occur.
    """
    sample = sample_labelled_docs(
        docs, labels.where(col("label").isin(0, 1)), sample_rows
    )
    counts = col("counts")
    features = rule_features(counts)
    rows = sorted(
        sample.select(
            "doc_id", "label", explode(array(text_counts("text"))).alias("counts")
        )
        .where(~base_checks.failed(counts))
        .select("doc_id", "label", *features.values())
        .collect()
    )
    training_data = np.array([row[1:] for row in rows], float).reshape(
        -1, 1 + len(features)
    )
    return learn_rules(
        dict(zip(features, training_data[:, 1:].T)), training_data[:, 0] == 0
    )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], base_checks: BaseChecks = BaseChecks()
) -> DataFrame:
    """Add the ``text_counts`` fields, ``base_failed``, ``rejected_by`` and ``kept`` as columns.

    ``rejected_by`` describes the first matching rule for a document that passed the base checks,
    and is null otherwise. Each row is evaluated on its own text only. Null and empty texts have no
    words, so they fail the base checks. A task holds all words and trigrams of one text in memory.
    """

    def add_result_fields(counts: Column) -> Column:
        base_failed = base_checks.failed(counts)
        matched_rule = when(
            ~base_failed, first_matching_rule(rules, rule_features(counts))
        )
        return (
            counts.withField("base_failed", base_failed)
            .withField("rejected_by", matched_rule)
            .withField("kept", ~base_failed & matched_rule.isNull())
        )

    return with_struct_fields(docs, let(text_counts("text"), add_result_fields))
