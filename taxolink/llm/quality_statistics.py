"""Interpretable text statistics, computed as a single Spark expression without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from taxolink.llm.columns import WORD_PATTERN, let, lines, null_to_empty, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Sorting the n-grams makes duplicates adjacent, which scales to very long texts.
    """
    num_ngrams = size(all_words) - REPEAT_WINDOW + 1

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(all_words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == prev_text) | (ngram["words"] == next_text)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(sequence(lit(0), num_ngrams - 1), build_ngram)
    return when(num_ngrams > 1, let(sort_array(ngrams), count_covered_words)).otherwise(
        0
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr)))


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts for a text. All counts are zero for null.

    - ``n_words`` and ``n_distinct_words``: tokens delimited by ASCII whitespace
    - ``word_chars``: code points in words
    - ``n_symbols``, ``n_capitals``, ``n_digits``: characters in ``SYMBOLS``, A-Z and 0-9
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence
    """
    text = null_to_empty(text)

    def build_counts(all_words: Column) -> Column:
        fields = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_distinct_words": size(array_distinct(all_words)),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return let(words(text), build_counts)


def rule_features(counts: Column) -> dict[str, Column]:
    """Derive the features available to rules, keyed by name, from a ``text_counts`` struct."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "dup_lines_per_word": ratio("n_dup_lines", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }
