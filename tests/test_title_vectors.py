"""Tests that titles are vectorized without exploding to one row per n-gram."""

from unittest import mock

from taxolink.operators import tfidf
from tests.support import records


def test_broadcast_vectorization_avoids_explode_and_matches_join(spark, capsys):
    titles = [(0, "abab é"), (1, "q"), (2, "zzz"), (3, "bab"), (4, None)]
    titles_df = spark.createDataFrame(titles, "serial long, title_normalized string")
    titles_df = titles_df.selectExpr("*", "serial AS row_no")
    vocabulary_rows = [("ba", 3, 1.5), ("ab", 1, 1.1), (" é", 2, 2.7)]
    vocabulary_df = spark.createDataFrame(
        vocabulary_rows, "gram string, gram_id int, idf double"
    )
    broadcast_df = tfidf.with_vectors(titles_df, vocabulary_df)
    broadcast_df.explain()
    assert "Generate" not in capsys.readouterr().out
    with mock.patch.object(tfidf, "BROADCAST_ROWS", 0):
        joined_df = tfidf.with_vectors(titles_df, vocabulary_df)
    actual, expected = (
        {r["row_no"]: r["vector"] for r in records(df)}
        for df in (broadcast_df, joined_df)
    )
    assert actual == expected and actual[0]["grams"] == [1, 2, 3]
