"""Tests for the predefined corpus queries and the corpus pipeline on the sample tables."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from taxolink.llm import plans, plans_sql
from taxolink.runtime import materialize_as_parquet
from taxolink.sources.tables import Tables
from tests.llm.corpora import make_df, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    read_stored_rows,
    collect_tuples,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_column_by_doc_id(data_dir, table, column):
    return {row["doc_id"]: row[column] for row in read_stored_rows(data_dir, table)}


def assert_held_out_fold(rows, n_folds, fold):
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
        )


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "deduplicated_substrings", "near_duplicates"]
)
def test_exact_queries_match_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    rows = records(getattr(plans, name)(spark, str(data_dir)))
    assert_same_rows(rows, run_sql(data_dir, getattr(plans_sql, name.upper())))


def test_toxicity_predictions_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    rows = records(plans.toxicity_scores(spark, str(data_dir)))
    assert_held_out_fold(rows, 3, 1)
    # Low-quality documents keep their original label despite losing the original words, so exclude them at first.
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(data_dir, "labels")
        if row["quality"]
    }
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + confusion[1, 0] + confusion[0, 1]
    )
    labels = read_column_by_doc_id(data_dir, "labels", "toxic")
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] <= 0.002 * confusion[0, 0]


def test_language_predictions_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = records(plans.language_predictions(spark, str(data_dir)))
    assert_held_out_fold(rows, 4, 2)
    labels = read_column_by_doc_id(data_dir, "documents", "lang")
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.99
    )


def test_quality_rules_agree_with_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = read_column_by_doc_id(data_dir, "labels", "quality")
    rows = records(
        plans.quality_verdicts(spark, str(data_dir)).where("NOT base_failed")
    )
    assert (
        np.mean(
            [r["kept"] == labels[r["doc_id"]] for r in rows if r["doc_id"] in labels]
        )
        > 0.99
    )


def test_language_model_outperforms_baseline_on_held_out_documents(spark, data_root):
    rows = records(plans.language_model_scores(spark, str(data_root / "sf0.01")))
    assert_held_out_fold(rows, 7, 2)
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    data_dir = data_root / "sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(data_dir, "embeddings")
    }
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    exact_pairs = {
        (query_id, neighbour_id)
        for query_id in ids[ids % 100 == 0]
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(matrix - vectors[query_id], axis=1))[1:11]
        ]
    }
    rows = records(plans.nearest_neighbours(spark, str(data_dir)))
    assert len(rows) == len(exact_pairs)
    assert len(
        exact_pairs & {(row["query_id"], row["vec_id"]) for row in rows}
    ) >= 0.99 * len(exact_pairs)


def test_packed_sequences_are_nearly_full(spark, data_root):
    rows = records(plans.packed_sequences(spark, str(data_root / "sf0.01")))
    sequence_ids = {row["sequence_id"] for row in rows}
    assert sum(row["length"] for row in rows) > 0.99 * 4096 * len(sequence_ids)


def test_mixture_balances_sources_and_preserves_corpus_size(spark, data_root):
    data_dir = data_root / "sf0.01"
    tokens_before = Counter()
    tokens_after = Counter()
    for row in read_stored_rows(data_dir, "documents"):
        tokens_before[row["source"]] += len(row["text"].split()) + 1
    for row in records(plans.temperature_mixture(spark, str(data_dir))):
        tokens_after[row["source"]] += row["n_tokens"]
    assert tokens_after.total() == pytest.approx(tokens_before.total(), rel=0.02)
    assert np.std([*tokens_after.values()]) < 0.5 * np.std([*tokens_before.values()])
    assert max(
        tokens_after[source] / tokens_before[source] for source in tokens_before
    ) == pytest.approx(1.25, abs=0.05)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, caplog):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = make_edge_case_rows()
    docs = make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA)
    assert stage(spark, docs.limit(0), "").collect() == []
    result = stage(spark, docs, "")
    if name == "packing":
        assert Counter(collect_tuples(result.where("start = 0"), "doc_id")) == Counter(
            r[:1] for r in rows
        )
        return
    assert result.dtypes == docs.dtypes
    input_counts = Counter(rows)
    output_counts = Counter(collect_tuples(result, "doc_id", "text"))
    (null_text_id, _), (empty_text_id, _), page = rows[0], rows[1], rows[-1][1]
    if name == "language_id":
        assert output_counts == Counter(
            row for row in rows if any(map(str.isalpha, row[1] or ""))
        )
        assert "no text is labelled" in caplog.text
    elif name == "line_dedup":
        assert [
            output_counts[null_text_id, ""],
            output_counts[empty_text_id, ""],
            output_counts[None, page],
        ] == [1, 1, 2]
    elif name == "near_dedup":
        assert output_counts < input_counts
        assert [
            output_counts[null_text_id, None],
            output_counts[rows[30]],
            output_counts[None, page],
        ] == [1, 1, 2]
    else:
        assert Counter() < output_counts <= input_counts
        assert all(output_counts[row] == input_counts[row] for row in output_counts)


def test_line_dedup_drops_near_duplicates_reduced_to_stubs(spark):
    page, other_page = (generate_text(random.Random(seed), 240) for seed in (1, 2))
    texts = [page, f"{page}\none line more", f"{page}\n{other_page}"]
    docs = make_df(
        spark, [(*row, "en", "s", 0) for row in enumerate(texts)], DOCUMENT_SCHEMA
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert collect_tuples(deduped_df, "doc_id", "text") == [(0, page), (2, other_page)]


def test_every_pipeline_stage_takes_effect(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_rows()
    ]
    docs = make_df(spark, edge_case_rows, DOCUMENT_SCHEMA).unionByName(
        Tables(spark, data_dir).read("documents"), allowMissingColumns=True
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_as_parquet(stage(spark, results[-1], data_dir), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    input_rows, lang_filtered, line_deduped, near_deduped, mixed, pieces = map(
        records, results
    )
    assert (
        len(input_rows)
        > len(lang_filtered)
        > len(line_deduped)
        > len(near_deduped)
        > len(mixed)
    )
    assert sum(row["lang"] is not None for row in lang_filtered) == 200
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in line_deduped)
    assert sum(row["n_chars"] for row in line_deduped) < sum(
        len(row["text"]) for row in lang_filtered
    )
    assert {row["position"] for row in mixed} == {None, "mine"}
    packed_counts = Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
    assert packed_counts == Counter(row["doc_id"] for row in mixed)


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
