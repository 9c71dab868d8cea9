"""Column expressions shared by the document operators."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    col,
    crc32,
    explode,
    flatten,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Replace nulls and invalid UTF-8 sequences so that Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def words(text: Column | str) -> Column:
    """Split the text on ASCII whitespace; null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lines(text: Column | str) -> Column:
    """Split the text on line feeds; null or empty text yields one empty line."""
    return split(null_to_empty(text), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation in lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def complement_spans(starts: Column, stops: Column, size: Column) -> Column:
    """Return the ``(start, length)`` runs in ``[0, size)`` not covered by the given sorted spans."""
    gaps = zip_with(
        array_prepend(stops, 0),
        array_append(starts, size),
        lambda start, stop: struct(
            start.alias("start"), (stop - start).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)


def take_runs(items: Column, runs: Column) -> Column:
    """Select the array elements covered by the ``(start, length)`` runs."""
    return let(
        items,
        lambda array: flatten(
            transform(runs, lambda run: F.slice(array, run["start"] + 1, run["length"]))
        ),
    )


def total_length(runs: Column) -> Column:
    """Sum the lengths of the ``(start, length)`` runs."""
    return aggregate(runs, lit(0).cast("long"), lambda acc, run: acc + run["length"])


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_struct_fields(
    df: DataFrame, struct_col: Column, base_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select ``base_columns`` (all columns by default) plus the fields of ``struct_col``.

    Struct fields replace columns with the same name. The struct goes through a generator, so it is
    evaluated only once regardless of how its fields are used.
    """
    if base_columns is None:
        base_columns = {name: quoted_col(name) for name in df.columns}
    aliased_columns = (
        column.alias(f"own{i}") for i, column in enumerate(base_columns.values())
    )
    exploded_df = df.select(
        *aliased_columns, explode(F.array(struct_col)).alias("added")
    )
    output_columns = {
        name.lower(): col(f"own{i}").alias(name) for i, name in enumerate(base_columns)
    }
    for name in exploded_df.schema["added"].dataType.names:
        output_columns[name.lower()] = col("added")[name].alias(name)
    return exploded_df.select(*output_columns.values())
