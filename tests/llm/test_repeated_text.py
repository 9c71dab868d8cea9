"""Tests that line and substring deduplication match brute-force implementations."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from taxolink.llm import chunks, substring_dedup, waves
from taxolink.llm.corpus import Corpus
from taxolink.llm.line_dedup import dedup_lines, build_keep_bitmaps
from taxolink.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import (
    ascii_lower,
    assert_extra_columns_preserved,
    make_df,
    make_edge_case_rows,
    words,
)
from tests.support import configured, sort_rows, collect_tuples


def find_first_occurrences(rows, extract_keys):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for key in extract_keys(text):
            first_doc_ids.setdefault(key, doc_id)
    return first_doc_ids


def line_keys(text):
    return [ascii_lower(line).strip(" \t\n\v\f\r") for line in (text or "").split("\n")]


def test_line_dedup_matches_brute_force(spark):
    rows, expected = make_edge_case_rows(), []
    first_doc_ids = find_first_occurrences(rows, line_keys)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line, key in zip(lines, line_keys(text))
            if doc_id is None or len(key) < 10 or first_doc_ids[key] == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = dedup_lines(make_df(spark, rows))
        assert collect_tuples(
            result, "doc_id", "text", "n_lines", "n_dropped"
        ) == sort_rows(expected)
    assert_extra_columns_preserved(result)


def test_builds_bitmaps_only_for_documents_with_dropped_lines(spark):
    line = "a line of some length"
    rows = [
        (1, f"{line}\n{line}"),
        (2, f"{line}\nx\ny\n {line.upper()}\t\n{line}\nz"),
        (3, line),
    ]
    bitmaps = build_keep_bitmaps(Corpus(make_df(spark, rows))).collect()
    runs = {row.row_id: [tuple(run) for run in row.keep_runs] for row in bitmaps}
    assert runs == {2: [(1, 2), (5, 1)], 3: []}


def test_line_dedup_plan_has_no_python_udfs(spark, tmp_path, capsys):
    make_df(spark, [(1, "text")]).write.parquet(str(tmp_path / "docs"))
    dedup_lines(spark.read.parquet(str(tmp_path / "docs"))).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(hash_high" in plan
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_input_partitioned_by_doc_id_is_not_reshuffled(spark, capsys):
    docs = make_df(spark, [(n, "the very same line") for n in range(9)]).repartition(
        4, "doc_id"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dedup_lines(docs).explain()
    docs_subplan = (
        capsys.readouterr().out.partition("SortMergeJoin")[2].partition("Scan")[0]
    )
    assert (
        docs_subplan.count("Exchange") == docs_subplan.count("REPARTITION_BY_NUM") == 1
    )


@pytest.mark.parametrize(("window", "wave_count"), [(1, 2), (4, 1), (13, 1), (13, 3)])
def test_substring_dedup_matches_brute_force(spark, window, wave_count):
    def extract_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    rows, expected = make_edge_case_rows(), []
    first_doc_ids = find_first_occurrences(rows, extract_windows)
    for doc_id, text in rows:
        duplicate_starts = (
            i
            for i, key in enumerate(extract_windows(text))
            if doc_id not in (None, first_doc_ids[key])
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        expected.append(
            (doc_id, " ".join(kept_words), len(words(text)), len(removed_positions))
        )
    with mock.patch.object(waves, "_LEAST_WAVE_BYTES", 1):
        result = dedup_substrings(make_df(spark, rows), window, 15_000, wave_count)
    assert collect_tuples(
        result, "doc_id", "text", "n_words", "n_removed"
    ) == sort_rows(expected)
    assert_extra_columns_preserved(result)


def test_windows_are_matched_against_original_input(spark):
    rows = [(1, "a b c"), (2, "a b c d e"), (3, "x b c d y c d e")]
    result = dedup_substrings(make_df(spark, rows), window=3)
    assert collect_tuples(result, "doc_id", "text") == [
        (1, "a b c"),
        (2, "d e"),
        (3, "x y"),
    ]


def test_duplicate_passages_shuffle_text_once_and_spread_across_buckets():
    def measure_shuffle(copies):
        text = " ".join(f"word{n}" for n in range(100))
        batch = {
            "row_id": range(copies),
            "row_tag": [0] * copies,
            "text": [text] * copies,
        }
        partitioner = substring_dedup._SuperKmerPartitioner(
            13, waves.Wave(50), np.zeros(0, np.uint64)
        )
        (partitioned,) = partitioner.send([pa.record_batch(batch)])
        return partitioned["text"].total_values_length, np.bincount(
            partitioned["bucket"]
        )

    text_bytes, bucket_sizes = measure_shuffle(3_000)
    assert text_bytes == measure_shuffle(1)[0]
    assert max(bucket_sizes) < 2 * sum(bucket_sizes) / 50


def test_passage_in_every_chunk_does_not_skew_buckets():
    text = " ".join(f"word{n}" for n in range(30))
    hot_keys = substring_dedup._hash_phrases(chunks.split_words(pa.array([text])), 13)
    batches = (
        pa.record_batch({"row_id": [n], "row_tag": [0], "text": [text]})
        for n in range(600)
    )
    partitioned = substring_dedup._SuperKmerPartitioner(
        13, waves.Wave(50), hot_keys
    ).send(batches)
    bucket_sizes = np.bincount(pa.Table.from_batches(partitioned)["bucket"])
    assert max(bucket_sizes) < 2 * sum(bucket_sizes) / 50


@pytest.mark.parametrize("operator", [dedup_lines, dedup_substrings])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_df(spark, [])).collect() == []
