"""Skew-resistant joins, rankings and deduplication for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from taxolink.runtime import materialize

# Maximum row count of a narrow table that the library will explicitly broadcast.
BROADCAST_ROWS = 500_000
# Approximate maximum number of rows per salt bucket of a key in a salted join.
ROWS_PER_SALT = 50_000


def split_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no later
    step relies on the join's partitioning. An aggregation on the same keys before or after the
    join prevents this. Adding a hash of the keys as an extra join key forces dedicated shuffles.
    A side that turns out to be small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (left, right))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_join_if_small(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_right_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow table of at most ``max_right_rows`` rows, broadcasting it if small."""
    if max_right_rows <= BROADCAST_ROWS:
        return left.join(broadcast(right), list(keys), how)
    return split_join(left, right.hint("merge"), keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    apart: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys by a hash of the left column ``apart``.

    AQE detects skew by compressed size, so it can leave a single task to sort millions of narrow
    rows with the same key. This join uses row counts instead, at the cost of one extra scan of
    ``left``.
    """
    left, right = (df.withColumn("_key", xxhash64(*keys)) for df in (left, right))
    n_salts = ceil(count("*") / ROWS_PER_SALT).alias("_parts")
    hot_keys = materialize(left.groupBy("_key").agg(n_salts).where("_parts > 1"))
    n_hot_keys = hot_keys.count()
    n_salts = coalesce("_parts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = broadcast_join_if_small(
            df, hot_keys, ["_key"], n_hot_keys, "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_parts")

    salted_left = with_salt(left, pmod(xxhash64(apart), n_salts))
    replicated_right = with_salt(
        right, explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return split_join(salted_left, replicated_right, [*keys, "_salt"], how).drop(
        "_salt"
    )


def top_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank.

    Below the window group limit threshold, Spark limits each group to ``k`` rows per task before
    the shuffle, so no task receives an entire hot group. Larger ``k`` uses range partitioning.
    """
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k < int(frame.sparkSession.conf.get(threshold_key)):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = frame.withColumn(rank, row_number().over(window))
    else:
        ranked = rank_per_group(frame, keys, order, rank)
    return ranked.where(col(rank) <= k)


def rank_per_group(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    rank: str = "rank",
) -> DataFrame:
    """Add a 32-bit rank column computed by :func:`row_number_per_group`."""
    return row_number_per_group(frame, keys, order, rank).withColumn(
        rank, col(rank).cast("int")
    )


def row_number_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per group without shuffling a whole group to a single task.

    Rows are sorted into equally sized range partitions. A row's number is its position within
    its group in that partition plus the group's row count in earlier partitions. Keys must not
    be null.
    """
    sorted_df = frame.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*keys).orderBy("_range")
    offsets = (
        indexed.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *keys,
            "_range",
            (F.sum("_rows").over(window) - col("_last")).alias("_shift"),
        )
    )
    return (
        indexed.join(offsets, [*keys, "_range"])
        .withColumn(name, col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def running_max(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` within each group as column ``name``.

    Rows are range-partitioned, and each partition carries forward its group's maximum from the
    preceding partitions. Keys must not be null.
    """
    ranges = frame.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(ranges)
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.max(value).alias("_greatest"))
        .select(*keys, "_range", F.max("_greatest").over(preceding).alias("_inherited"))
        .where("_inherited IS NOT NULL")
    )
    running_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    return (
        partitioned.join(preceding_max, [*keys, "_range"], "left")
        .withColumn(name, greatest("_inherited", F.max(value).over(running_window)))
        .drop("_range", "_inherited")
    )


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key using partial aggregation, keeping the first row by ``order`` (asc)."""
    return _deduplicate_by_key(frame, keys, min_by, order)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key using partial aggregation, keeping the last row by ``order`` (asc)."""
    return _deduplicate_by_key(frame, keys, max_by, order)


def _deduplicate_by_key(frame, keys, agg_func, order) -> DataFrame:
    values = struct(*(name for name in frame.columns if name not in keys))
    deduplicated = frame.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*")
