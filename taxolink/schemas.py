"""Input and output schemas, and helpers to validate against them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

PREDICTION_TYPES = {
    "source_code": "string",
    "target_code": "string",
    "rank": "int",
    "score": "double",
    "probability": "double",
    "abstain": "boolean",
}
PREDICTION_COLUMNS = list(PREDICTION_TYPES)
PREDICTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PREDICTION_TYPES.items()
)

CODE_PAIR = ["source_code", "target_code"]
MAPPING_COLUMNS = [*CODE_PAIR, "source_title", "target_title"]

METRIC_TYPES = {
    "total_source": "bigint",
    "matched_source": "bigint",
    "coverage": "double",
    "exact_match_top1": "double",
    "exact_match_top5": "double",
    "exact_match_top10": "double",
    "precision_at1": "double",
    "recall_at1": "double",
    "abstained_count": "bigint",
    "abstained_pct": "double",
    "missing_in_gt": "bigint",
}
METRIC_COLUMNS = list(METRIC_TYPES)
METRIC_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in METRIC_TYPES.items())


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise :class:`SchemaError` if any required column is missing (case-sensitive)."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise SchemaError(f"{input_name} lacks the columns {', '.join(missing)}")


def require_prediction_types(predictions: DataFrame) -> None:
    """Raise :class:`SchemaError` if any prediction column is missing or has the wrong type."""
    require_columns(predictions.columns, PREDICTION_COLUMNS, "the prediction table")
    actual_types = dict(predictions.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]} instead of {expected_type}"
        for name, expected_type in PREDICTION_TYPES.items()
        if actual_types[name] != expected_type
    ]
    if mismatches:
        raise SchemaError(f"in the prediction table {', '.join(mismatches)}")
