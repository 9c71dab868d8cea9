"""Column expressions for unit vectors.

A vector is a struct with a ``weights`` field. A sparse vector also has ``grams``, the
corresponding vocabulary ids in ascending order.

A title's vector is about 30 times larger than the title, so it is stored and shuffled *packed*, as
the ``title`` plus an estimated count of ``entries``. The task that multiplies it unpacks it.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    lit,
    size,
    sqrt,
    zip_with,
)
from pyspark.sql.types import DoubleType

from taxolink.functions.blocks import paired_dot_products, top_products

# Converts an Arrow batch of a ``vector`` column into full vectors, ready for multiplication.
Unpack = Callable[[pa.Array], pa.Array]


def not_packed(vectors: pa.Array) -> pa.Array:
    """Return the vectors unchanged; the no-op :data:`Unpack` for vectors stored in full."""
    return vectors


def count_vector_entries(df: DataFrame) -> Column:
    """Return the number of entries in each ``vector``, or an upper bound if it is packed."""
    is_packed = "entries" in df.schema["vector"].dataType.names
    return col("vector.entries") if is_packed else size("vector.weights")


def l2_normalize(weights: Column) -> Column:
    """Scale an array of doubles to unit L2 norm. At least one value must be non-zero."""
    norm = sqrt(aggregate(weights, lit(0.0), lambda acc, w: acc + w * w))
    return zip_with(weights, array_repeat(norm, size(weights)), lambda w, n: w / n)


def top_shared_grams(
    left_col: str, right_col: str, k: int, unpack: Unpack = not_packed
) -> Column:
    """Return the shared ``grams`` that contribute most to the dot product of two sparse vectors.

    Keeps the top ``k``, including ties. The returned ``weights`` are their contributions.
    """

    def compute_top_products(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return top_products(unpack(left_batch), unpack(right_batch), k)

    return arrow_udf(
        compute_top_products, "struct<grams: array<int>, weights: array<double>>"
    )(left_col, right_col)


def sparse_dot(left_col: str, right_col: str, unpack: Unpack = not_packed) -> Column:
    """Return the dot product of two sparse unit vector columns, capped at 1.

    Uses an Arrow UDF, as Spark's array functions are interpreted per element and are far slower.
    """

    def compute_dot_products(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return paired_dot_products(unpack(left_batch), unpack(right_batch))

    return arrow_udf(compute_dot_products, DoubleType())(left_col, right_col)
