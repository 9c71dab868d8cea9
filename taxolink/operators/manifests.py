"""Run manifests: the JSON record of a run's method, settings, inputs and counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    sha2,
    sort_array,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    when,
)

from taxolink.operators.matching import METHOD, METHOD_VERSION
from taxolink.settings import MatchSettings

STAT_COLUMNS = ["source_count", "target_count", "total_predictions", "abstained_count"]

MANIFEST_SCHEMA = """
    timestamp string, method string, method_version string,
    config struct<ngram_range: array<int>, top_k: int, abstain_threshold: double,
                  max_features: int>,
    input_files map<string, string>,
    stats struct<source_count: bigint, target_count: bigint, total_predictions: bigint,
                 abstained_count: bigint>,
    source_version string, target_version string
"""

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_manifest_columns(
    run_id: str,
    settings: MatchSettings,
    input_files: Column | None,
    source_version: str | None = None,
    target_version: str | None = None,
) -> list[Column]:
    """Build the manifest columns for a match stats row; ``input_files`` maps names to digests."""
    config = struct(
        lit([settings.ngram_min, settings.ngram_max]).alias("ngram_range"),
        lit(settings.top_k).alias("top_k"),
        lit(settings.abstain_threshold).alias("abstain_threshold"),
        lit(settings.max_features).alias("max_features"),
    )
    return [
        lit(run_id).alias("timestamp"),
        lit(METHOD).alias("method"),
        lit(METHOD_VERSION).alias("method_version"),
        config.alias("config"),
        lit(input_files).cast("map<string, string>").alias("input_files"),
        struct(*STAT_COLUMNS).alias("stats"),
        lit(source_version).cast("string").alias("source_version"),
        lit(target_version).cast("string").alias("target_version"),
    ]


def is_json_object(json_col: str) -> Column:
    """Check whether the named column contains exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore
    wrapped in an array and followed by a sentinel, which must be parsed as the second element.
    """
    sentinel = sha2(json_col, 256)
    wrapped = concat(lit("["), json_col, lit(',"'), sentinel, lit('"]'))
    second_element = get(from_json(wrapped, "array<string>", _STRICT_JSON), 1)
    return coalesce(
        col(json_col).rlike(r"\A\s*\{") & (second_element == sentinel), lit(False)
    )


def _sorted_map_entries(map_col: Column) -> Column:
    return sort_array(
        map_entries(map_filter(map_col, lambda _, value: value.isNotNull()))
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse ``manifest_json`` into typed columns, treating all fields of invalid JSON as missing.

    A missing method or method version defaults to ``unknown``, a missing source or target version
    to ``N/A`` and a missing number to null. The original values are kept in the ``manifest``
    struct, and ``input_files`` is sorted by name.
    """
    valid_json = when(col("is_valid"), col("manifest_json"))
    input_files = coalesce(_sorted_map_entries(col("manifest.input_files")), array())
    return (
        manifests.withColumn("is_valid", is_json_object("manifest_json"))
        .withColumn("manifest", from_json(valid_json, MANIFEST_SCHEMA, _STRICT_JSON))
        .withColumn("input_files", input_files)
        .selectExpr(
            "*",
            "coalesce(manifest.method, 'unknown') AS method",
            "coalesce(manifest.method_version, 'unknown') AS method_version",
            "coalesce(manifest.source_version, 'N/A') AS source_version",
            "coalesce(manifest.target_version, 'N/A') AS target_version",
            "get(manifest.config.ngram_range, 0) AS ngram_min",
            "get(manifest.config.ngram_range, 1) AS ngram_max",
            "manifest.config.top_k",
            "manifest.config.abstain_threshold",
            "manifest.config.max_features",
        )
    )


def build_run_catalogue(manifests: DataFrame) -> DataFrame:
    """Flatten each manifest into one typed row, formatting input files as ``name=digest|...``."""
    return parse_manifests(manifests).selectExpr(
        *manifests.drop("manifest_json").columns,
        "is_valid",
        "method",
        "method_version",
        "source_version",
        "target_version",
        "ngram_min",
        "ngram_max",
        "top_k",
        "abstain_threshold",
        "max_features",
        "manifest.stats.*",
        "concat_ws('|', transform(input_files, f -> f.key || '=' || f.value)) AS input_files",
    )


def get_run_signatures(manifests: DataFrame) -> DataFrame:
    """Return each run's signature (method, settings and input digests) in the ``recipe`` column.

    Runs missing a required field are skipped. Signatures are independent of JSON key order,
    whitespace and number notation, and include settings that this library does not recognize.
    """

    def canonicalize_value(_: Column, value: Column) -> Column:
        number = value.try_cast("double").cast("string")
        return coalesce(number, to_json(try_parse_json(value)), value)

    config = from_json("manifest_json", "config map<string, string>").config
    signature = struct(
        "method",
        "method_version",
        _sorted_map_entries(transform_values(config, canonicalize_value)).alias(
            "config"
        ),
        "input_files",
    )
    required_fields = ("method", "method_version", "config", "input_files")
    return (
        parse_manifests(manifests)
        .where(
            " AND ".join(f"manifest.{field} IS NOT NULL" for field in required_fields)
        )
        .select("run_id", signature.alias("recipe"))
    )
