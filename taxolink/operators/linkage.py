"""Unsupervised probabilistic record linkage (Fellegi and Sunter, JASA 1969).

Spark reduces each candidate pair to four binary title comparisons and counts the 16 possible
agreement patterns. These counts are sufficient statistics for expectation-maximization (EM).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, element_at, lit, map_from_arrays, when

from taxolink.functions.text import jaccard
from taxolink.operators.concepts import (
    SOURCE,
    TARGET,
    get_latest_rows,
    filter_matchable,
)
from taxolink.operators.skew import split_join
from taxolink.operators.truth import filter_complete_pairs
from taxolink.runtime import materialize
from taxolink.schemas import CODE_PAIR

_PATTERNS = [f"{number:04b}" for number in range(16)]
_AGREEMENT_MATRIX = np.array(
    [[digit == "1" for digit in pattern] for pattern in _PATTERNS]
)
# Fitted probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 0.0001
_LENGTH_TOLERANCE = 5


def agreement_patterns(
    run: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return a run's distinct pairs of matchable codes with their title agreement ``pattern``.

    The four digits indicate the same first word, the same last word, a word Jaccard similarity of
    at least 0.5, and a length difference within the tolerance.
    """
    pairs = filter_complete_pairs(run).select(*CODE_PAIR).distinct()
    for side, concepts in ((SOURCE, sources), (TARGET, targets)):
        titles = get_latest_rows(
            filter_matchable(concepts), "code", "title_normalized"
        ).selectExpr(
            f"code AS {side}_code",
            f"split(title_normalized, ' ') AS {side}_words",
            f"length(title_normalized) AS {side}_length",
        )
        pairs = split_join(pairs, titles, [f"{side}_code"])
    comparisons = [
        element_at("source_words", 1) == element_at("target_words", 1),
        element_at("source_words", -1) == element_at("target_words", -1),
        jaccard("source_words", "target_words") >= 0.5,
        F.abs(col("source_length") - col("target_length")) <= _LENGTH_TOLERANCE,
    ]
    pattern = concat(
        *(when(comparison, "1").otherwise("0") for comparison in comparisons)
    )
    return pairs.select(*CODE_PAIR, pattern.alias("pattern"))


def _estimate_match_posteriors(counts: np.ndarray, iterations: int) -> np.ndarray:
    """Fit each pattern's match posterior by EM; parameter row 0 is matches, row 1 non-matches."""
    priors, agreement_probs = np.array([0.1, 0.9]), np.array([[0.9] * 4, [0.1] * 4])

    def compute_posteriors() -> np.ndarray:
        likelihoods = np.where(
            _AGREEMENT_MATRIX, agreement_probs[:, None], 1 - agreement_probs[:, None]
        ).prod(axis=2)
        joint = priors[:, None] * likelihoods
        return joint / joint.sum(axis=0)

    for _ in range(iterations if counts.any() else 0):
        expected_counts = compute_posteriors() * counts
        class_sizes = expected_counts.sum(axis=1)
        priors = np.clip(
            class_sizes / counts.sum(), _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
        )
        agreement_probs = np.clip(
            expected_counts @ _AGREEMENT_MATRIX / class_sizes[:, None],
            _PROBABILITY_EPSILON,
            1 - _PROBABILITY_EPSILON,
        )
    return compute_posteriors()[0]


def link_records(
    run: DataFrame, sources: DataFrame, targets: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return :func:`agreement_patterns` with each pattern's fitted ``match_probability``."""
    pairs = materialize(agreement_patterns(run, sources, targets))
    counts = dict(pairs.groupBy("pattern").count().collect())
    posteriors = _estimate_match_posteriors(
        np.array([counts.get(p, 0) for p in _PATTERNS]), iterations
    )
    posterior_by_pattern = map_from_arrays(lit(_PATTERNS), lit(posteriors.tolist()))
    return pairs.withColumn("match_probability", posterior_by_pattern[col("pattern")])
