"""Tests that text chunking and multi-pass (wave) processing preserve all data."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from taxolink.llm import chunks, waves
from tests.llm.corpora import words
from tests.support import collect_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\v\f\r\x1c\x85\xa0", max_size=12)), st.integers(1, 40))
def test_chunking_preserves_all_words_in_order(texts, max_chunk_size):
    actual = []
    for chunk in chunks.iter_text_chunks(pa.array(texts, pa.string()), max_chunk_size):
        tokenized = chunks.split_words(chunk)
        actual += chunks.to_list_array(
            tokenized.vocabulary.take(tokenized.ids), tokenized.counts
        ).to_pylist()
    assert actual == [words(text) for text in texts]


def test_waves_aggregate_each_group_once_and_preserve_session_config(spark):
    df = spark.range(1_000).selectExpr("id % 10 AS key")
    original_conf = spark.conf.getAll
    planned_waves = waves.plan_waves(groups=10, text_bytes=1 << 40, most=3)
    count_dfs = [
        wave.grouped(df.where(wave.holds(col("key"))), "key").agg(
            F.max("key"), count("*")
        )
        for wave in planned_waves
    ]
    result_df = waves.union_waves(
        [
            waves.checkpoint_to_storage(count_df.toDF("turn", "key", "n"), "test")
            for count_df in count_dfs
        ]
    )
    assert len(planned_waves) == 3
    assert collect_tuples(result_df, "key", "n") == [(key, 100) for key in range(10)]
    assert spark.conf.getAll == original_conf
