"""Small edge-case corpora for tests. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "row_tag",
    "added",
    "count",
    "position",
    "Score",
    "a.b",
    "_key_hash",
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghik", line: int = 12
) -> str:
    """Generate synthetic text with skewed word frequencies and ``line`` words per line."""
    ranks = (int(rng.paretovariate(0.35)) % 100_000 for _ in range(num_words))
    tokens = [
        "".join(alphabet[int(digit)] for digit in str(rank * 37)) for rank in ranks
    ]
    return "\n".join(
        " ".join(tokens[start : start + line]) for start in range(0, num_words, line)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build ``(doc_id, text)`` rows that cover edge cases.

    Includes nulls, blank texts, a passage shared by many documents, a very long text, and duplicate
    texts, rows and IDs.
    """
    rng = random.Random(11)
    passage = generate_text(rng, 40, line=40)
    page = generate_text(rng, 150)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "1 2 3 ...",
            "one",
            "ONE",
            "one two\xa0three",
        ),
        *(
            page,
            page,
            page.upper(),
            page.replace("\n", " \r\n\t"),
            edited(rng, page, 1),
        ),
        *("Élan vital, élan vital", "ÉLAN VITAL, élan vital", "élan vital, élan vital"),
        *(
            "😀" * 9,
            "😀" * 9,
            "😀" * 10,
            "😀" * 10,
            "a\x00b \x1c\x85 <|endoftext|> it's",
        ),
        *(" ".join(["to"] * count) for count in (12, 13, 14, 200, 5)),
        f"{passage}\n{passage}\n#$% &*| <>",
        generate_text(rng, 60_000),
        *(
            f"{generate_text(rng, 30)}\n{passage}\n{generate_text(rng, n)}"
            for n in range(30)
        ),
        *(generate_text(rng, rng.randrange(5, 200)) for _ in range(30)),
    ]
    ids = rng.sample(range(-20, 500), len(texts) - 2) + [2**63 - 1, -(2**63)]
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[9],
        rows[30],
        (ids[40], page),
        (None, page),
        (None, None),
        (None, page),
    ]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame of up to three partitions, adding columns to test name collisions."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(rows, schema).coalesce(3).selectExpr("*", *extra_columns)
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    expected_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert [
        name for name in result_df.columns if name in expected_columns
    ] == expected_columns
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
