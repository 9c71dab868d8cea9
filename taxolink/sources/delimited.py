"""Read CSV and TSV files in parallel, including those with multiline fields.

A field that starts with a double quote extends to its closing quote, may contain separators and
line breaks, and escapes a quote by doubling it. Other quotes and backslashes are literal. There is
no null marker and no type inference, so codes such as ``NA`` and ``00100`` are preserved.

Spark's CSV source reads a multiline file in a single task, assumes one column order for all files,
and hides encoding errors and per-record field counts. This module instead splits files at record
boundaries, found with a prefix scan of quote states, and parses each split with Arrow.
"""

import codecs
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    posexplode,
    raise_error,
    sort_array,
    transform,
    when,
)

from taxolink.sources.files import open_bytes
from taxolink.sources.folders import Folder, PathLike
from taxolink.sources.ranges import Files, read_range

COMMA, TAB = ",", "\t"
_MAX_HEADER_BYTES = 1 << 20
_RECORDS_PER_ROW = 4_096
# Bytes that never occur in UTF-8. One marks a quoted field; the others are placeholders for the
# separator, line feed and carriage return inside that field until the record has been split.
_QUOTED, _STAND_INS = b"\xfc", b"\xfd\xfe\xff"
_RECORDS_TYPE = pa.list_(pa.string())


def csv_writer(df: DataFrame, separator: str = COMMA) -> DataFrameWriter:
    """Return a writer whose output round-trips through :func:`read_records`, except for nulls."""
    return df.write.format("csv").options(
        sep=separator,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_text_table(df: DataFrame, path: PathLike, headers: Mapping[str, str]) -> None:
    """Write a directory of TSV files; ``headers`` maps each output header to its source column."""
    renamed = df.select(
        *(col(column).alias(header) for header, column in headers.items())
    )
    csv_writer(renamed.fillna(""), TAB).save(Folder(df.sparkSession, path).path)


def _quoted_field_pattern(separator: str) -> bytes:
    """Return a regex matching a quoted field up to its closing quote or the end of the input."""
    return rb'"(?<![^%b\n]")((?:[^"]++|"")*+)"?' % re.escape(separator.encode())


def split_records(data: bytes, separator: str) -> pa.ListArray:
    """Split UTF-8 data that starts at a record boundary into the fields of each non-empty record."""
    special_bytes = separator.encode() + b"\n\r"
    mask_table = bytes.maketrans(special_bytes, _STAND_INS)

    def mask_field(match: re.Match) -> bytes:
        return _QUOTED + match[1].replace(b'""', b'"').translate(mask_table)

    masked, quoted_count = re.subn(_quoted_field_pattern(separator), mask_field, data)
    lines = pc.split_pattern(pa.array([masked.replace(b"\r\n", b"\n")]), "\n").flatten()
    records = pc.split_pattern(lines.filter(pc.not_equal(lines, b"")), separator)
    fields = records.flatten()
    if quoted_count:
        for placeholder, byte in zip(_STAND_INS, special_bytes):
            fields = pc.replace_substring(fields, bytes([placeholder]), bytes([byte]))
        fields = pc.replace_substring(fields, _QUOTED, b"")
    return pa.ListArray.from_arrays(records.offsets, fields.cast(pa.string()))


def _read_range_without_bom(stream: BinaryIO, start: int, stop: int) -> bytes:
    return read_range(stream, start, stop).removeprefix(
        b"" if start else codecs.BOM_UTF8
    )


def summarize_quote_states(
    stream: BinaryIO, start: int, stop: int, separator: str
) -> list[dict]:
    """Summarize a byte range that starts at a line feed, for both possible initial quote states.

    The first result assumes that the range starts outside a quoted field, the second inside one.
    Each has the ``first`` offset at which a record can start, the number of ``records`` that start
    in the range, and whether the range ends ``inside`` a quoted field.
    """
    data = _read_range_without_bom(stream, start, stop)
    quoted_pattern = _quoted_field_pattern(separator)
    open_record_end = (
        re.match(rb'(?:%b|[^"\n]++|")*+' % quoted_pattern, b'"' + data + b"\n").end()
        - 1
    )
    transitions = []
    for offset in (0, open_record_end):
        *lines, unclosed = re.sub(quoted_pattern, _QUOTED, data[offset:] + b"\n").split(
            b"\n"
        )
        record_count = (
            len(lines) - lines.count(b"") - lines.count(b"\r") + bool(unclosed)
        )
        in_quotes = bool(unclosed) or offset > len(data)
        transitions.append(
            {"first": start + offset + 1, "records": record_count, "inside": in_quotes}
        )
    return transitions


def record_borders(
    summaries: Iterable[tuple[int, list[dict]]],
) -> Iterator[tuple[int, int]]:
    """Yield each offset at which a file can be split, with the number of preceding records."""
    yield 0, 0
    in_quotes, records_before = False, 0
    for _, transitions in summaries:
        transition = transitions[in_quotes]
        if records_before and transition["records"]:
            yield transition["first"], records_before
        in_quotes = transition["inside"]
        records_before = records_before + transition["records"]


def prepare_delimited_files(
    listing: DataFrame, separator: str, validation_error: Column | None = None
) -> Files:
    """Prepare the listed files, parsing the first line of each into a ``header`` column."""

    def read_header(stream: BinaryIO) -> list[str]:
        line = stream.readline(_MAX_HEADER_BYTES).decode("utf-8-sig", "replace")
        return line.removesuffix("\n").removesuffix("\r").split(separator)

    return Files.prepare(
        listing, read_header, "header array<string>", flaw=validation_error
    )


def unquoted_header() -> Column:
    """Return the ``header`` column without the quotes that some writers put around names."""
    return transform("header", lambda name: btrim(name, lit('"')))


def header_indices(header: Column, names: Column) -> Column:
    """Return the zero-based index of each name in ``header``, or -1 if it is missing."""
    return transform(names, lambda name: array_position(header, name) - 1)


def _select_fields(records: pa.ListArray, field_indices: list[int]) -> pa.ListArray:
    """Select each record's fields by index, filling missing fields with empty strings."""
    offsets = records.offsets.to_numpy()[:, None]
    field_indices = np.array(field_indices)
    value_indices = offsets[:-1] + field_indices
    is_missing = (field_indices < 0) | (value_indices >= offsets[1:])
    fields = records.values.take(
        pa.array(value_indices.ravel(), mask=is_missing.ravel())
    ).fill_null("")
    return pa.FixedSizeListArray.from_arrays(fields, len(field_indices)).cast(
        _RECORDS_TYPE
    )


def read_records(
    files: Files,
    separator: str,
    metadata_cols: list[str],
    field_indices: Column | None = None,
) -> DataFrame:
    """Read every record after the header, with its ``row_no`` and its file's ``metadata_cols``.

    ``fields`` holds all of a record's fields, or only those at the file's ``field_indices``. A split
    that is not valid UTF-8 produces a single row with null ``fields`` instead.
    """

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            uri, start, stop, records_before, indices = (
                column[0].as_py() for column in split.columns[:5]
            )
            with open_bytes(uri) as stream:
                data = _read_range_without_bom(stream, start, stop)
            try:
                data.decode()
                records = split_records(data, separator)[records_before == 0 :]
                records = _select_fields(records, indices) if indices else records
            except UnicodeDecodeError:
                records = pa.nulls(1, _RECORDS_TYPE)
            for offset in range(0, len(records), _RECORDS_PER_ROW):
                chunk = records.slice(offset, _RECORDS_PER_ROW)
                metadata = split.select(metadata_cols).append_column(
                    "first", [max(records_before, 1) + offset]
                )
                yield metadata.append_column(
                    "records", pa.ListArray.from_arrays([0, len(chunk)], chunk)
                )

    whole_file_split = {"start": lit(0), "stop": col("size"), "context": lit(0)}
    splits = files.table.where(~files.is_large).withColumns(whole_file_split)
    if files.any_large:
        large_file_splits = files.cut(
            b"\n",
            lambda *range_args: summarize_quote_states(*range_args, separator),
            "array<struct<first: long, records: long, inside: boolean>>",
            record_borders,
            "long",
        )
        splits = splits.unionByName(large_file_splits.drop("next_context"))
    field_indices = lit(field_indices).cast("array<int>").alias("places")
    splits = splits.select(
        "uri", "start", "stop", "context", field_indices, *metadata_cols
    )
    metadata_schema = files.table.select(*metadata_cols).schema.toNullable().toDDL()
    return (
        splits.mapInArrow(
            parse_splits, f"{metadata_schema}, first long, records array<array<string>>"
        )
        .select(*metadata_cols, "first", posexplode("records").alias("index", "fields"))
        .selectExpr(*metadata_cols, "first + index AS row_no", "fields")
    )


def decoded_fields() -> Column:
    """Return the ``fields`` column, failing the query if the ``origin`` file is not valid UTF-8."""
    return coalesce("fields", raise_error(concat("origin", lit(" is not valid UTF-8"))))


def read_text_table(
    listing: DataFrame, headers: Column, columns: Iterable[str]
) -> DataFrame:
    """Read the listed TSV files as non-null strings, failing fast on a missing column.

    ``headers`` gives the required header name for each of ``columns``. Column order in the file is
    irrelevant and extra columns are ignored. The listing's metadata columns are passed through.
    ``row_no`` is unique and increases across files in path order; in the first file it is the
    one-based record number.
    """
    missing_columns = concat_ws(
        ", ", sort_array(array_except("wanted", unquoted_header()))
    )
    # Writers can leave empty part files in a directory, but a file passed directly needs a header.
    has_missing_columns = expr("size > 0 OR NOT contains(file_path, '/')") & (
        missing_columns != ""
    )
    validation_error = when(
        has_missing_columns, concat(lit("lacks the columns "), missing_columns)
    )
    files = prepare_delimited_files(
        listing.withColumn("wanted", headers), TAB, validation_error
    )

    # No file has more records than bytes, so offsetting by the preceding bytes keeps row_no unique.
    row_offset = F.sum("size").over(Window.orderBy("file_path", "file_no")) - col(
        "size"
    )
    if files.largest == files.total_bytes:
        files = files.with_table(files.table.withColumn("earlier", lit(0)))
    else:
        files = files.with_table(
            files.dealt(files.table.withColumn("earlier", row_offset), "file_no")
        )
    metadata_cols = listing.drop("uri").columns
    field_indices = header_indices(unquoted_header(), col("wanted"))
    records = read_records(
        files, TAB, [*metadata_cols, "origin", "earlier"], field_indices
    )
    fields = (get(decoded_fields(), i).alias(name) for i, name in enumerate(columns))
    return records.select(*metadata_cols, expr("earlier + row_no AS row_no"), *fields)
