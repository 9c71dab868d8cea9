"""Column expressions that normalize titles and tokenize them into n-grams and words."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

# The Unicode White_Space characters and the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_SPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_non_empty(col_name: str) -> Column:
    """Check that the column is neither null nor empty, in a form that allows predicate pushdown."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace; null becomes empty."""
    return btrim(null_to_empty(text), lit(WHITE_SPACE))


def normalize_title(title: Column | str) -> Column:
    """Normalize a title for comparison: collapse whitespace, trim and lowercase.

    Accents, punctuation and the Unicode normalization form are preserved; null becomes empty.
    """
    return lower(trim(regexp_replace(null_to_empty(title), _WHITE_SPACE_RUN, " ")))


def normalize_code(code: Column | str) -> Column:
    """Remove whitespace and dots from a code and lowercase it; null becomes empty."""
    return lower(regexp_replace(null_to_empty(code), rf"{_WHITE_SPACE_RUN}|\.", ""))


def strip_indent(title: Column | str) -> Column:
    """Remove the leading dashes that indent a tabulation title, then trim whitespace."""
    return strip(regexp_replace(title, r"\A[- ]+", ""))


def remove_punctuation(text: Column | str) -> Column:
    """Remove all characters in Unicode category P."""
    return regexp_replace(text, r"\p{P}", "")


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    normalized = [
        text and unicodedata.normalize("NFKD", text) for text in texts.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def nfkd(text: Column | str) -> Column:
    """Apply Unicode NFKD normalization, for which Spark has no built-in function.

    NFKD leaves ASCII text unchanged, so only non-ASCII values are sent to the Python UDF.
    """
    non_ascii = when(octet_length(text) != length(text), null_to_empty(text))
    return coalesce(arrow_udf(_normalize_nfkd, StringType())(non_ascii), text)


def char_ngrams(text: Column | str, min_n: int, max_n: int) -> Column:
    """Extract all n-grams of ``min_n`` to ``max_n`` code points, including overlaps and duplicates.

    A regex lookahead needs one pass per length, whereas ``substring`` rescans the text per n-gram.
    """
    lengths = range(min_n, max_n + 1)
    return concat(
        *(regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}})).")) for n in lengths)
    )


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words (sequences of Unicode letters, marks and numbers)."""
    words = regexp_extract_all(
        lower(null_to_empty(text)), lit(f"([{_WORD_CHARACTERS}]+)")
    )
    return array_distinct(words)


def split_on_word_boundaries(text: Column | str) -> Column:
    """Split text into word and separator tokens that concatenate back to the original."""
    return regexp_extract_all(
        text, lit(f"([{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+)")
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, array_size(array_union(left, right))), lit(0.0)
    )
