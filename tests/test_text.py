import sys

import pytest
from pyspark.sql.functions import concat_ws

from taxolink.functions import text


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_normalize_title_trims_collapses_whitespace_and_lowercases(evaluate):
    titles = [
        "  hello  ",
        "hello   world",
        "HELLO World",
        "Crème, BRÛLÉE!",
        "İ ΟΔΟΣ",
        None,
    ]
    expected = [
        "hello",
        "hello world",
        "hello world",
        "crème, brûlée!",
        "İ ΟΔΟΣ".lower(),
        "",
    ]
    assert evaluate(text.normalize_title("value"), titles) == expected


def test_whitespace_matches_unicode_definition(evaluate):
    spaces = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    assert list(text.WHITE_SPACE) == spaces
    non_spaces = [
        "\N{ZERO WIDTH SPACE}",
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\x1b",
        "\x00",
    ]
    padded = [f"{c}a{c}{c}b{c}" for c in spaces + non_spaces]
    assert evaluate(text.normalize_title("value"), padded) == [
        " ".join(t.split()) for t in padded
    ]
    assert evaluate(text.strip("value"), padded) == [t.strip() for t in padded]


def test_strip_indent_removes_only_leading_dashes(evaluate):
    titles = ["- - a - b -", "-\t- a", "- -", None]
    assert evaluate(text.strip_indent("value"), titles) == ["a - b -", "- a", "", ""]


def test_char_ngrams_operate_on_code_points(evaluate):
    titles = [
        "",
        "a",
        "aaa",
        "a b",
        "\N{MICROBE}x\N{MICROBE}\N{MICROBE}y",
        "ab" * 50_000,
    ]
    expected = [
        [t[i : i + n] for n in (2, 3) for i in range(len(t) - n + 1)] for t in titles
    ]
    assert evaluate(text.char_ngrams("value", 2, 3), titles) == expected


def test_tokenization_preserves_accents_and_splits_losslessly(evaluate):
    title = "Fie\N{COMBINING GRAVE ACCENT}vre, type 2 (TYPE-b)"
    words = ["fie\N{COMBINING GRAVE ACCENT}vre", "type", "2", "b"]
    assert evaluate(text.distinct_words("value"), [title, None]) == [words, []]
    assert evaluate(concat_ws("", text.split_on_word_boundaries("value")), [title]) == [
        title
    ]
