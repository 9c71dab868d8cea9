"""Split large text files for parallel parsing, with all split planning done on the executors.

Record boundaries depend on all preceding content: a line feed may be inside a quoted field, and a
start tag inside a comment. Tasks therefore summarize each byte range as a state transition for
every possible initial state. A prefix scan over these summaries, a few bytes per range, then gives
the actual states and thus the valid split points. Files that fit in one range skip both steps.
"""

import codecs
import itertools
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
)

from taxolink.functions.arrow import flat_map, map_rows
from taxolink.runtime import materialize, scratch_dir, task_count
from taxolink.schemas import SchemaError
from taxolink.sources.files import open_output_stream, open_bytes

RANGE_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Capped because a Python worker holds several representations of a range in memory at once.
_MAX_RANGE_BYTES = 16 << 20
_RANGES_PER_TASK = 8
_BLOCK_BYTES = 1 << 16
# Compressed file extensions mapped to Arrow codec names.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
# Replaces undecodable input when transcoding, so that the copy is invalid UTF-8 at that point too.
_INVALID_BYTE_MARKER = "\udcff"


def range_bytes(spark: SparkSession) -> int:
    """Return the byte range size: Spark's file split size, capped at ``_MAX_RANGE_BYTES``."""
    setting = spark.conf.get(RANGE_BYTES_SETTING).lower()
    number, unit = re.match(r"(\d+)([kmgtp]?)", setting).groups()
    return min(int(number) * 1024 ** " kmgtp".index(unit or " "), _MAX_RANGE_BYTES)


def read_range(stream: BinaryIO, start: int, stop: int) -> bytes:
    """Read the bytes in ``[start, stop)``."""
    stream.seek(start)
    return stream.read(stop - start)


def read_blocks(stream: BinaryIO, start: int, stop: int) -> Iterator[bytes]:
    """Yield the bytes in ``[start, stop)`` in small blocks."""
    for offset in range(start, stop, _BLOCK_BYTES):
        yield read_range(stream, offset, min(offset + _BLOCK_BYTES, stop))


def _find_marker(stream: BinaryIO, marker: bytes, start: int, stop: int) -> int:
    """Return the first offset in ``[start, stop)`` where ``marker`` begins, or else ``stop``."""
    for offset in range(start, stop, _BLOCK_BYTES):
        if (
            index := read_range(
                stream, offset, offset + _BLOCK_BYTES + len(marker)
            ).find(marker)
        ) >= 0:
            return min(offset + index, stop)
    return stop


def _ensure_plain_utf8(
    uri: str, folder: str, encoding_of: Callable[[bytes], str]
) -> str:
    """Return ``uri``, or that of a copy in ``folder`` if it needs decompressing or transcoding."""
    codec = _CODECS.get(uri.rpartition(".")[2])
    with open_bytes(uri, codec) as source:
        encoding, blocks = encoding_of(source.peek()), iter(
            lambda: source.read(_BLOCK_BYTES), b""
        )
        if encoding != "utf-8":
            codecs.register_error(
                "garble", lambda error: (_INVALID_BYTE_MARKER, error.end)
            )
            decoded_blocks = codecs.iterdecode(blocks, encoding, "garble")
            blocks = (text.encode(errors="surrogateescape") for text in decoded_blocks)
        elif not codec:
            return uri
        with open_output_stream(copy_uri := f"{folder}/{uuid.uuid4().hex}") as target:
            target.writelines(blocks)
    return copy_uri


@dataclass(frozen=True)
class Files:
    """A set of seekable files.

    ``table`` has the listing's columns, a unique ``file_no``, the ``size`` of the file at ``uri``,
    and ``origin``, the source URI. ``uri`` may point to a decompressed or transcoded copy.
    """

    table: DataFrame
    total_bytes: int
    largest: int
    range_bytes: int

    @classmethod
    def prepare(
        cls,
        listing: DataFrame,
        read_metadata: Callable[[BinaryIO], object],
        metadata_ddl: str,
        encoding_of: Callable[[bytes], str] = lambda head: "utf-8",
        flaw: Column | None = None,
    ) -> "Files":
        """Open every listed file on the executors and collect its size and metadata.

        ``read_metadata`` returns the value of the column defined by ``metadata_ddl``. ``flaw`` is
        an error message column; ``SchemaError`` is raised if it is non-null for any file.
        """
        spark = listing.sparkSession
        passthrough_df = listing.drop("uri")
        staging_dir = scratch_dir(spark, "plain")

        def inspect_file(origin: str, *passthrough_values) -> Iterator[tuple]:
            with open_bytes(
                uri := _ensure_plain_utf8(origin, staging_dir, encoding_of)
            ) as stream:
                yield uri, origin, read_metadata(stream), stream.seek(
                    0, 2
                ), *passthrough_values

        passthrough_schema = passthrough_df.schema.toNullable().toDDL()
        schema = f"uri string, origin string, {metadata_ddl}, size long, {passthrough_schema}"
        inspected = flat_map(
            listing.select("uri", *passthrough_df.columns), inspect_file, schema
        )
        table = materialize(
            inspected.withColumn("file_no", monotonically_increasing_id())
        )
        first_error = F.min(concat("origin", lit(" "), lit(flaw)))
        total_size, max_size, error_message = table.agg(
            F.sum("size"), F.max("size"), first_error
        ).first()
        if error_message:
            raise SchemaError(error_message)
        return cls(table, total_size or 0, max_size or 0, range_bytes(spark))

    def with_table(self, table: DataFrame) -> "Files":
        """Return a copy with ``table`` replaced by a filtered or enriched version."""
        return replace(self, table=table)

    @property
    def is_large(self) -> Column:
        """Whether a file spans more than one byte range."""
        return col("size") > self.range_bytes

    @property
    def any_large(self) -> bool:
        return self.largest > self.range_bytes

    def dealt(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition file or range rows, scaling the partition count with the total file size."""
        min_partitions = self.total_bytes // (_RANGES_PER_TASK * _MAX_RANGE_BYTES)
        return df.repartition(max(task_count(df.sparkSession), min_partitions), *keys)

    def cut(
        self,
        marker: bytes,
        summarize: Callable[[BinaryIO, int, int], object],
        summary_type: str,
        find_split_points: Callable[
            [Iterator[tuple[int, object]]], Iterable[tuple[int, object]]
        ],
        context_type: str,
        first_offset: Column | int = 0,
    ) -> DataFrame:
        """Return one row per split of each large file, starting at ``first_offset``.

        Range boundaries are aligned to the next ``marker``. ``summarize`` receives a file stream
        and the bounds of a range. ``find_split_points`` iterates over one file's range starts and
        summaries, and yields each split's ``start`` with the ``context`` needed to parse it. A
        split ends at ``stop``, where ``next_context`` applies; that is null at the end of the file.
        """
        range_size = self.range_bytes
        large_files = self.table.where(self.is_large)

        def summarize_range(
            file_no: int, uri: str, size: int, index: int, start: int
        ) -> Iterator[tuple]:
            stop = min(start + range_size, size)
            with open_bytes(uri) as stream:
                if (
                    start := (
                        _find_marker(stream, marker, start, stop) if index else start
                    )
                ) < stop:
                    stop = _find_marker(stream, marker, stop, size)
                    yield file_no, start, summarize(stream, start, stop)

        def plan_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
            for file_no, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
                split_points = itertools.chain(
                    find_split_points(row[1:] for row in file_rows), [(None, None)]
                )
                yield from (
                    (file_no, *point, *next_point)
                    for point, next_point in itertools.pairwise(split_points)
                )

        range_starts = posexplode(
            sequence(lit(first_offset), col("size") - 1, lit(range_size))
        )
        ranges = large_files.select(
            "file_no", "uri", "size", range_starts.alias("index", "start")
        )
        ranges = self.dealt(ranges, "file_no", "start")
        summaries = flat_map(
            ranges, summarize_range, f"file_no long, start long, summary {summary_type}"
        )
        sorted_summaries = summaries.repartition("file_no").sortWithinPartitions(
            "file_no", "start"
        )
        split_schema = f"start long, context {context_type}, stop long, next_context {context_type}"
        splits = map_rows(
            sorted_summaries, plan_splits, f"file_no long, {split_schema}"
        ).join(large_files, "file_no")
        return self.dealt(
            splits.withColumn("stop", coalesce("stop", "size")), "file_no", "start"
        )
