"""Apply Python generators to DataFrame rows using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20


def parse_row_type(schema: str) -> pa.StructType:
    """Convert a Spark DDL schema string to an Arrow struct type."""
    return pa.struct(to_arrow_schema(StructType.fromDDL(schema)))


def to_record_batch(rows: list[tuple], row_type: pa.StructType) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def map_rows(
    frame: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Stream each partition's rows as tuples through ``transform``.

    Output batches are bounded in size, no matter how many rows one input row produces. Lower
    ``batch_rows`` if the tuples contain long lists.
    """
    output_type = parse_row_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        row_iters = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        for row in transform(chain.from_iterable(row_iters)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if len(buffer) >= batch_rows or buffer_size >= _BATCH_BYTES:
                yield to_record_batch(buffer, output_type)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer, output_type)

    return frame.mapInArrow(process_partition, schema)


def flat_map(
    frame: DataFrame,
    expand: Callable[..., Iterable[tuple]],
    schema: str,
    batch_rows: int = _BATCH_ROWS,
) -> DataFrame:
    """Replace each row with the tuples that ``expand`` yields for its column values."""
    return map_rows(
        frame,
        lambda rows: chain.from_iterable(starmap(expand, rows)),
        schema,
        batch_rows,
    )
