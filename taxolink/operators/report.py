"""Build the tables for a run's evaluation report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    nvl2,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
)

from taxolink.operators import truth
from taxolink.operators.evaluation import RUN_KEY, with_source_title
from taxolink.operators.manifests import parse_manifests
from taxolink.operators.skew import top_per_group
from taxolink.runtime import materialize
from taxolink.schemas import METRIC_COLUMNS

TITLE_WIDTH = 50
MAX_CODES_SHOWN = 3


def build_report_items(
    metrics: DataFrame, manifests: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Unpivot each evaluated run's provenance and metrics to ``section``, ``item`` and value rows.

    Provenance comes only from the run's own manifest text. A missing manifest is treated as empty.
    """
    null_text = lit(None).cast("string")
    null_number = lit(None).cast("double")

    def build_item(section: str, name: Column, text: Column, number: Column) -> Column:
        return struct(
            lit(section).alias("section"),
            name.alias("item"),
            text.alias("text_value"),
            number.cast("double").alias("number_value"),
        )

    def build_text_items(section: str, *names: str) -> list[Column]:
        return [
            build_item(section, lit(name), col(name), null_number) for name in names
        ]

    def build_numeric_items(section: str, *names: str) -> list[Column]:
        return [
            build_item(section, lit(name), nvl2(name, null_text, lit("N/A")), col(name))
            for name in names
        ]

    fixed_items = array(
        *build_text_items("method", "method", "method_version"),
        *build_text_items("input", "source_version", "target_version"),
        *build_numeric_items(
            "config", "ngram_min", "ngram_max", "top_k", "abstain_threshold"
        ),
        *build_numeric_items("metric", *METRIC_COLUMNS),
    )
    file_items = transform(
        "input_files",
        lambda file: build_item("file", file.key, file.value, null_number),
    )
    parsed_runs = parse_manifests(metrics.join(manifests, list(by), "left"))
    return parsed_runs.select(*by, inline(concat(fixed_items, file_items)))


def build_input_file_items(input_files: DataFrame) -> DataFrame:
    """Build report items from a table of each run's ``file_path`` and ``sha256``."""
    value_exprs = "sha256 AS text_value", "double(NULL) AS number_value"
    return input_files.selectExpr(
        "run_id", "'file' AS section", "file_path AS item", *value_exprs
    )


def _format_top_verdicts(
    verdicts: DataFrame, mapping: DataFrame, order: list, size: int
) -> DataFrame:
    """Return the top verdicts with their ``place``, truncated title and first ``true_codes``."""
    top_verdicts = verdicts.orderBy(*order).limit(size)
    ranked = materialize(
        top_verdicts.withColumn("place", row_number().over(Window.orderBy(*order)))
    )
    filtered_mapping = mapping.join(
        broadcast(ranked.select("source_code")), "source_code", "semi"
    )
    true_codes = (
        top_per_group(
            truth.distinct_code_pairs(filtered_mapping),
            ["source_code"],
            ["target_code"],
            MAX_CODES_SHOWN,
        )
        .groupBy("source_code")
        .agg(sort_array(collect_list("target_code")).alias("true_codes"))
    )
    return (
        with_source_title(ranked, filtered_mapping)
        .join(true_codes, "source_code", "left")
        .withColumn("source_title", substring("source_title", 1, TITLE_WIDTH))
    )


def worst_predictions(
    verdicts: DataFrame, mapping: DataFrame, size: int = 20
) -> DataFrame:
    """Return a run's first ``size`` sources with no correct prediction, ordered by code."""
    unmatched = verdicts.where("NOT is_matched").select("source_code", "predicted")
    return _format_top_verdicts(unmatched, mapping, ["source_code"], size).selectExpr(
        "place",
        "source_code",
        "source_title",
        f"concat_ws(', ', slice(predicted, 1, {MAX_CODES_SHOWN})) AS predicted",
        "nvl2(true_codes, concat_ws(', ', true_codes), 'None') AS ground_truth",
    )


def best_predictions(
    verdicts: DataFrame, mapping: DataFrame, size: int = 10
) -> DataFrame:
    """Return a run's highest-scoring correctly matched sources.

    ``first_true_code`` is the source's smallest true target code, which may not be the one matched.
    """
    matched = verdicts.where("is_matched").select("source_code", "first_correct.*")
    return _format_top_verdicts(
        matched, mapping, [desc("score"), "source_code"], size
    ).selectExpr(
        "place",
        "source_code",
        "source_title",
        "true_codes[0] AS first_true_code",
        "target_code AS matched_code",
        "score AS score_of_match",
        "rank AS rank_of_match",
    )
