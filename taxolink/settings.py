"""Matcher settings and the quality thresholds that a run must meet."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MatchSettings:
    """Settings for title vectorization and top-k candidate selection.

    Attributes:
        ngram_min: Minimum character n-gram length.
        ngram_max: Maximum character n-gram length.
        max_features: Maximum vocabulary size; the most frequent n-grams are kept.
        top_k: Number of candidate targets returned for each source concept.
        abstain_threshold: Predictions scoring below this value are flagged as abstentions.
    """

    ngram_min: int = 2
    ngram_max: int = 4
    max_features: int = 50_000
    top_k: int = 10
    abstain_threshold: float = 0.01

    def __post_init__(self) -> None:
        if not 1 <= self.ngram_min <= self.ngram_max:
            raise ValueError(
                f"invalid n-gram range {self.ngram_min} to {self.ngram_max}"
            )
        if self.max_features < 1:
            raise ValueError(
                f"max_features must be at least 1, got {self.max_features}"
            )
        if self.top_k < 1:
            raise ValueError(f"top_k must be at least 1, got {self.top_k}")


@dataclass(frozen=True)
class QualityGates:
    """Minimum acceptable coverage and top-10 hit rate for title matching."""

    min_coverage: float = 0.6
    min_top10: float = 0.7


DEFAULT_SETTINGS = MatchSettings()
DEFAULT_GATES = QualityGates()
