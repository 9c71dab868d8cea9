"""Column expressions for scores and ratios."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, greatest, least, lit, rint, when

# Scores are compared at nine decimal places, so floating-point summation order never affects ranks.
SCORE_SCALE = 1e9


def quantize_score(score_col: str = "score") -> Column:
    """Scale the score by 1e9 and round it to a whole number; equal results count as ties."""
    return rint(col(score_col) * SCORE_SCALE)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def band(value_col: str, num_bins: int) -> Column:
    """Return the value's index among equal-width bins over [0, 1], clamping out-of-range values."""
    clamped = least(greatest(col(value_col) * num_bins, lit(0.0)), lit(num_bins - 1.0))
    return floor(clamped).cast("int")
