"""Read prediction CSV files with strict types, either failing on or rejecting invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, expr, format_string, get, lit, when

from taxolink.operators.skew import split_join
from taxolink.runtime import materialize_as_parquet
from taxolink.schemas import PREDICTION_COLUMNS, PREDICTION_TYPES
from taxolink.sources.delimited import (
    COMMA,
    prepare_delimited_files,
    read_records,
    unquoted_header,
)
from taxolink.sources.files import list_data_files
from taxolink.sources.folders import PathLike
from taxolink.sources.ranges import Files
from taxolink.sources.screening import Screened

# Accepted literal formats for each type in a prediction record; Spark's casts are more lenient.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    "boolean": "(?i)true|false",
}
_REJECT_REASON_SQL = f"""CASE WHEN fields IS NULL THEN 'bad_encoding'
    WHEN size(fields) != {len(PREDICTION_COLUMNS)} THEN 'field_count'
    WHEN rank IS NOT NULL AND abstain IS NOT NULL
        AND abs(score) < double('Infinity') AND abs(probability) < double('Infinity') THEN NULL
    ELSE 'bad_value' END"""


def _parse_field(index: int, data_type: str) -> Column:
    field = get("fields", index)
    if data_type == "string":
        return field
    return when(
        field.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), field.try_cast(data_type)
    )


def _parse_records(files: Files, metadata_cols: list[str]) -> DataFrame:
    """Parse records into the six prediction columns, with a reject ``reason`` for invalid ones."""
    typed_cols = {
        name: _parse_field(i, data_type)
        for i, (name, data_type) in enumerate(PREDICTION_TYPES.items())
    }
    records = read_records(files, COMMA, metadata_cols)
    return records.withColumns(typed_cols).withColumn(
        "reason", expr(_REJECT_REASON_SQL)
    )


def prepare_prediction_files(listing: DataFrame) -> Files:
    """Prepare listed files; fails unless every non-empty file has the exact six-column header."""
    has_invalid_header = (col("size") > 0) & (
        unquoted_header() != lit(PREDICTION_COLUMNS)
    )
    header_error = when(
        has_invalid_header, f"lacks the header {','.join(PREDICTION_COLUMNS)}"
    )
    return prepare_delimited_files(listing, COMMA, header_error)


def read_listed_predictions(listing: DataFrame) -> DataFrame:
    """Like :func:`read_predictions`, for a file listing; includes each row's ``file_path``."""
    records = _parse_records(prepare_prediction_files(listing), ["file_path", "origin"])
    error_message = format_string("%s in record %d of %s", "reason", "row_no", "origin")
    validated = records.where(
        assert_true(col("reason").isNull(), error_message).isNull()
    )
    return validated.select("file_path", *PREDICTION_COLUMNS)


def read_predictions(spark: SparkSession, *paths: PathLike) -> DataFrame:
    """Read prediction files or folders with a fixed schema; fails on a bad header or record."""
    listing = list_data_files(
        spark, {str(index): path for index, path in enumerate(paths)}
    )
    return read_listed_predictions(listing).drop("file_path")


def screen_predictions(files: Files, metadata_cols: list[str]) -> Screened:
    """Separate valid prediction records from rejected ones.

    Valid records carry their file's ``metadata_cols``. Rejected records carry the file path, the
    ``reason`` and their row number within the file, even if multiple tasks read that file. A file
    that is not valid UTF-8 is rejected as a single row with null ``fields``.
    """
    records = _parse_records(files, ["file_no"]).selectExpr(
        "file_no",
        *PREDICTION_COLUMNS,
        "reason",
        "IF(reason IS NULL OR fields IS NULL, NULL, row_no) AS row_no",
        "nvl2(reason, fields, NULL) AS fields",
    )
    parsed = materialize_as_parquet(records, "prediction_records")
    unreadable = parsed.where("reason = 'bad_encoding'").distinct()
    file_metadata = files.table.select("file_no", "file_path", *metadata_cols)
    readable = split_join(
        parsed, file_metadata.join(unreadable, "file_no", "anti"), ["file_no"]
    )
    rejected = readable.where("reason IS NOT NULL").unionByName(
        unreadable.join(file_metadata, "file_no")
    )
    return Screened(
        readable.where("reason IS NULL").select(*metadata_cols, *PREDICTION_COLUMNS),
        rejected.select("file_path", "row_no", "fields", "reason"),
    )
