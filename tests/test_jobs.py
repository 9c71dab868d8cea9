"""Tests for the file-based batch jobs: outputs, failure modes and resuming interrupted runs."""

import hashlib
import json
import shutil
from unittest import mock

import pytest

from taxolink import MatchSettings, cli
from taxolink.jobs import crosswalk, deliveries, evaluation, inference, outside
from taxolink.jobs.markdown import MAX_FILES_SHOWN
from taxolink.operators.concepts import source_concepts
from taxolink.plans import evaluation_sql, jobs_sql
from taxolink.sources.mappings import write_mappings
from taxolink.sources.runs import EVALUATION, RunStore
from taxolink.sources.tables import Tables
from tests import brute_force as slow
from tests.odd_tables import (
    MAPPING_HEADER,
    PREDICTION_HEADER,
    RUNS,
    TABULATION_HEADER,
    class_xml,
    build_xml_document,
)
from tests.support import (
    assert_same_rows,
    configured,
    records,
    make_run_df,
    run_sql,
    stopping_at,
    collect_tuples,
)


@pytest.fixture
def inputs(tmp_path):
    """Create a delivery with two valid classes and one deliberately malformed class."""
    delivery_dir = tmp_path / "inbox" / "first"
    delivery_dir.mkdir(parents=True)
    classes = (
        class_xml("01", "Marsh fever"),
        class_xml("X", "a & b"),
        class_xml("NA", "Broken arm"),
    )
    (delivery_dir / "classes.xml").write_bytes(build_xml_document(*classes))
    targets = "1A\t- Marsh fever\tcategory\n2C\t- Arm, broken\tcategory\n"
    (delivery_dir / "tabulation.txt").write_text(f"{TABULATION_HEADER}\n{targets}")
    (delivery_dir / "map_single.txt").write_text(
        f"{MAPPING_HEADER}\n01\t1A\tMarsh | fever\t\n"
    )
    return delivery_dir


@pytest.fixture
def runs(tmp_path):
    return tmp_path / "runs"


def get_taxonomy_paths(input_dir):
    return input_dir / "classes.xml", input_dir / "tabulation.txt"


def read_concatenated_text(directory, pattern):
    return "".join(
        path.read_bytes().decode() for path in sorted(directory.glob(pattern))
    )


def test_inference_saves_predictions_manifest_and_quarantine(
    spark, inputs, runs, caplog
):
    settings = MatchSettings(top_k=1, abstain_threshold=0.9)
    args = *get_taxonomy_paths(inputs), runs, settings
    run_id = inference.run_inference(spark, *args, source_version="r1")
    rows = collect_tuples(
        RunStore(spark, runs).load_predictions(),
        "source_code",
        "target_code",
        "abstain",
    )
    assert rows == [("01", "1A", False), ("NA", "2C", True)]
    assert json.loads(read_concatenated_text(runs, "*/manifest/*/manifest.json")) == {
        "timestamp": run_id,
        "method": "tfidf_char_ngrams",
        "method_version": "1.0.0",
        "config": dict(
            ngram_range=[2, 4], top_k=1, abstain_threshold=0.9, max_features=50_000
        ),
        "input_files": {
            path.name: hashlib.sha256(path.read_bytes()).hexdigest()
            for path in get_taxonomy_paths(inputs)
        },
        "stats": dict(
            source_count=2, target_count=2, total_predictions=2, abstained_count=1
        ),
        "source_version": "r1",
    }
    assert "a & b" in read_concatenated_text(runs, "*/quarantine/*/part-*")
    assert "2 ill-formed classes or files" in caplog.text


def test_inference_records_per_file_checksums_and_concept_warnings(
    spark, inputs, runs, caplog
):
    parts = {
        "one.xml": class_xml("A", "Fever"),
        "two.xml": class_xml("A") + class_xml("", "Rash"),
    }
    (inputs / "parts").mkdir()
    for name, content in parts.items():
        (inputs / "parts" / name).write_bytes(build_xml_document(content))
    (inputs / "parts/_SUCCESS").write_text("no data")
    inference.run_inference(spark, inputs / "parts", inputs / "tabulation.txt", runs)

    assert json.loads(read_concatenated_text(runs, "*/manifest/*/manifest.json"))[
        "input_files"
    ] == {
        name: hashlib.sha256((inputs / name).read_bytes()).hexdigest()
        for name in ("parts/one.xml", "parts/two.xml", "tabulation.txt")
    }
    warnings = map(
        json.loads, read_concatenated_text(runs, "*/warnings/*/part-*").splitlines()
    )
    assert sorted(tuple(warning.values()) for warning in warnings) == [
        ("source", "duplicate_code", "A", "category", 2, 1),
        ("source", "missing_code", "", "category", 1, 0),
        ("source", "missing_title", "A", "category", 1, 1),
    ]
    assert "missing_title in 1 source concepts, 1 of them left out" in caplog.text


def test_many_input_files_are_recorded_without_collecting_all_to_driver(
    spark, inputs, runs
):
    (inputs / "parts").mkdir()
    for number in range(120):
        (inputs / f'parts/"{number}" é.xml').write_bytes(
            build_xml_document(class_xml(number, "Fever"))
        )
    df_class, collected = type(spark.range(0)), []
    original_collect = df_class.collect

    def collect_spy(self):
        collected.append(original_collect(self))
        return collected[-1]

    tabulation_path = inputs / "tabulation.txt"
    with mock.patch.object(df_class, "collect", collect_spy):
        evaluation.match_and_evaluate(
            spark, inputs / "parts", tabulation_path, inputs, runs
        )
    assert repr(collected).count("parts/") == MAX_FILES_SHOWN + 1

    checksums = {
        str(path.relative_to(inputs)): hashlib.sha256(path.read_bytes()).hexdigest()
        for path in (*inputs.glob("parts/*"), tabulation_path)
    }
    store = RunStore(spark, runs)
    ((manifest,),) = collect_tuples(store.load_manifests(), "manifest_json")
    assert json.loads(manifest)["input_files"] == checksums
    assert (
        dict(collect_tuples(store.load_input_files(), "file_path", "sha256"))
        == checksums
    )
    assert (
        read_concatenated_text(runs, "*/evaluation/*/report/part-*").count(",file,")
        == 121
    )
    assert "lists all files" in read_concatenated_text(runs, "*/evaluation/*/report.md")


@pytest.mark.parametrize("split_bytes", ["90", "128m"])
def test_metrics_match_brute_force_for_valid_edge_case_files(
    spark, inputs, runs, split_bytes
):
    cdata_class = class_xml(
        "A", '<![CDATA[Arm <Class code="FAKE"/> inside <![CDATA[ here]]>'
    )
    nested_class = f'<G xmlns:x="u">{class_xml("01", "Marsh fever<x:i/>")}</G>'
    (inputs / "classes.xml").write_bytes(
        build_xml_document(cdata_class, nested_class, class_xml("C", "Rash"))
    )
    with (inputs / "tabulation.txt").open("a") as file:
        file.write(
            '3D\t"Rash\nFAKE\tRash\tcategory\n"\tcategory\n4E\t5" rash\tcategory\n'
        )
    with (inputs / "map_single.txt").open("a") as file:
        file.write('A\t4E\t"Arm\nC\t3D\t"\t\n')
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        metrics_df = evaluation.match_and_evaluate(
            spark, *get_taxonomy_paths(inputs), inputs, runs
        )

    files = {path.name: path.read_bytes() for path in inputs.iterdir()}
    target_rows = slow.extract_required_fields(
        "tabulation.txt", files["tabulation.txt"]
    )
    targets = [slow.build_target_concept(*row) for row in target_rows]
    expected = slow.predictions(
        slow.parse_document_concepts(files["classes.xml"]), targets
    )
    assert_same_rows(
        records(RunStore(spark, runs).load_predictions().drop("run_id")), expected
    )
    hit_flags = slow.verdicts(expected, slow.parse_delivered_pairs(files)).values()
    expected_metrics = (
        len(hit_flags),
        sum(map(any, hit_flags)),
        sum(flags[0] for flags in hit_flags) / len(hit_flags),
    )
    assert collect_tuples(
        metrics_df, "total_source", "matched_source", "exact_match_top1"
    ) == [expected_metrics]
    assert expected_metrics == (3, 2, 1 / 3)


def test_inference_fails_on_invalid_input_before_writing(spark, inputs, runs):
    with pytest.raises(FileNotFoundError):
        inference.run_inference(
            spark, inputs / "absent.xml", inputs / "tabulation.txt", runs
        )
    with pytest.raises(ValueError, match="lacks the columns"):
        inference.run_inference(
            spark, inputs / "classes.xml", inputs / "map_single.txt", runs
        )
    (inputs / "classes.xml").write_bytes(b"")
    with pytest.raises(FileNotFoundError, match="no input data"):
        inference.run_inference(spark, *get_taxonomy_paths(inputs), runs)
    assert not runs.exists()


def test_interrupted_inference_resumes_with_same_run_id(spark, inputs, runs):
    store = RunStore(spark, runs)
    completed_id = "20250101_000000"
    interrupted_id = "20260101_000000"
    store.save_runs(make_run_df(spark, [("A", "T", 1, 0.5)], completed_id))
    with stopping_at(RunStore, "save_run"):
        inference.run_inference(
            spark, *get_taxonomy_paths(inputs), runs, run_id=interrupted_id
        )
    assert store.runs() == [completed_id]

    assert (
        inference.run_inference(spark, *get_taxonomy_paths(inputs), runs)
        == interrupted_id
    )
    assert collect_tuples(store.load_predictions().groupBy("run_id").count()) == [
        (completed_id, 1),
        (interrupted_id, 4),
    ]
    with pytest.raises(FileExistsError):
        inference.run_inference(
            spark, *get_taxonomy_paths(inputs), runs, run_id=completed_id
        )


def test_match_and_evaluate_resumes_from_saved_predictions(spark, inputs, runs):
    store = RunStore(spark, runs)
    store.save_runs(make_run_df(spark, [("A", "T", 1, 0.5)], "29990101_000000"))
    with stopping_at(evaluation, "render_report"):
        evaluation.match_and_evaluate(spark, *get_taxonomy_paths(inputs), inputs, runs)
    interrupted_id = store.runs()[0]
    assert store.runs(EVALUATION) == []

    with mock.patch.object(inference, "fit_corpus", side_effect=AssertionError):
        metrics_df = evaluation.match_and_evaluate(
            spark, *get_taxonomy_paths(inputs), inputs, runs
        )
    assert collect_tuples(metrics_df, "run_id", "total_source", "coverage") == [
        (interrupted_id, 2, 0.5)
    ]
    report = read_concatenated_text(runs, "*/evaluation/v000002/report.md")
    assert "| coverage | 0.5 |" in report
    assert "| method | tfidf_char_ngrams |" in report
    assert "| 1 | 01 | Marsh \\| fever | 1A | 1A | 1 | 1 |" in report


def test_evaluation_output_matches_reference_sql(spark, odd_dir, runs, tmp_path):
    tables = Tables(spark, odd_dir)
    store = RunStore(spark, runs)
    store.save_runs(tables.predictions)
    store.save_manifests(tables.read("run_manifests"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_mappings(tables.mapping_tables, tmp_path / "mapping")
    evaluation.run_evaluation(spark, runs, tmp_path / "mapping", tmp_path / "out")

    for name, query in {
        "details": evaluation_sql.EVALUATION_DETAILS,
        "report": evaluation_sql.EVALUATION_REPORT,
        "worst": evaluation_sql.WORST_PREDICTIONS,
        "best": evaluation_sql.BEST_PREDICTIONS,
    }.items():
        part_files = (tmp_path / "out").glob(
            f"run_id={max(RUNS)}/evaluation/*/{name}/part-*"
        )
        rows_per_file = (
            slow.split_records(path.read_bytes(), ",")[1:] for path in part_files
        )
        sql_rows = [list(row.values()) for row in run_sql(odd_dir, query)]
        column_types = [
            next(type(v) for v in column if v is not None) for column in zip(*sql_rows)
        ]
        parsers = [
            json.loads if column_type is bool else column_type
            for column_type in column_types
        ]
        actual = [
            {n: parsers[n](field) if field else None for n, field in enumerate(row)}
            for file_rows in rows_per_file
            for row in file_rows
        ]
        expected = [
            {n: None if v == "" else v for n, v in enumerate(row)} for row in sql_rows
        ]
        assert_same_rows(actual, expected)


def test_evaluation_requires_run_and_mapping_but_not_manifest(
    spark, inputs, runs, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no finished run"):
        evaluation.run_evaluation(spark, runs, inputs)
    RunStore(spark, runs).save_run(make_run_df(spark, []), "20260101_000000")
    with pytest.raises(FileNotFoundError, match="no mapping file"):
        evaluation.run_evaluation(spark, runs, tmp_path)
    metrics_df = evaluation.run_evaluation(
        spark, runs, inputs, run_id="20260101_000000"
    )
    assert collect_tuples(metrics_df) == [("20260101_000000", *[0] * 11)]
    assert "| method | unknown |" in read_concatenated_text(
        runs, "*/evaluation/*/report.md"
    )


def test_run_history_evaluates_only_missing_runs_unless_refreshed(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    first_run_id = min(RUNS)
    stale_df = make_run_df(spark, [("only", "T", 1, 0.5)], first_run_id)
    evaluation.update_run_history(stale_df, tables.mapping, tmp_path)
    history_df = evaluation.update_run_history(
        tables.predictions, tables.mapping, tmp_path
    )
    assert collect_tuples(history_df, "run_id", "total_source")[0] == (first_run_id, 1)
    assert history_df.count() == len(RUNS)
    history_df = evaluation.update_run_history(
        tables.predictions, tables.mapping, tmp_path, refresh=True
    )
    assert_same_rows(
        records(history_df), run_sql(odd_dir, jobs_sql.EVALUATE_RUN_HISTORY)
    )


def test_crosswalk_merge_is_order_independent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    for run_id in [*reversed(RUNS), min(RUNS)]:
        run_df = tables.predictions.where(f"run_id = '{run_id}'")
        published_df = crosswalk.publish_crosswalk(run_df, tables.mapping, tmp_path)
    assert_same_rows(
        records(published_df), run_sql(odd_dir, jobs_sql.PUBLISH_CROSSWALK)
    )


def test_crosswalk_merge_writes_only_affected_sources(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    initial_count = crosswalk.publish_crosswalk(
        tables.predictions, tables.mapping, tmp_path
    ).count()
    existing_files = set(tmp_path.rglob("*.parquet"))
    crosswalk.Crosswalk(spark, tmp_path).merge_runs(
        make_run_df(spark, [("new", "T", 1, 0.5)])
    )
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
        ).count()
        == 1
    )
    assert crosswalk.Crosswalk(spark, tmp_path).read().count() == initial_count + 1


def test_external_run_report_uses_supplied_manifest(spark, inputs, runs, tmp_path):
    predictions_path = tmp_path / "p.csv"
    manifest_path = tmp_path / "m.json"
    predictions_path.write_text(
        f"{PREDICTION_HEADER}\n01,1A,1,0.5,1.0,False\n02,1A,first,0,0,False\n"
    )
    manifest_path.write_text(
        '{"method": "by hand", "input_files": {"list.xml": "00ff"}}'
    )
    metrics_df = outside.evaluate_external_run(
        spark, predictions_path, inputs, runs, manifest_path
    )
    assert collect_tuples(metrics_df, "total_source", "coverage") == [(1, 1.0)]
    report = read_concatenated_text(runs, "*/evaluation/*/report.md")
    assert "| method | by hand |" in report
    assert "| list.xml | 00ff |" in report
    assert (
        json.loads(read_concatenated_text(runs, "*/quarantine/*/part-*"))["fields"][2]
        == "first"
    )

    predictions_path.write_text(
        "target_code,source_code,rank,score,probability,abstain\n"
    )
    with pytest.raises(ValueError, match="header"):
        outside.import_external_run(spark, predictions_path, runs)


def test_predictions_and_mappings_are_read_in_splits(spark, inputs, runs):
    RunStore(spark, runs).save_runs(
        make_run_df(spark, [("01", "1A", 1, 0.5)] * 50).coalesce(1)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "30"}):
        with mock.patch.object(evaluation, "_evaluate") as mock_evaluate:
            evaluation.run_evaluation(spark, runs, inputs)
        _, predictions_df, mapping_df, *_ = mock_evaluate.call_args.args
        assert (
            min(
                predictions_df.rdd.getNumPartitions(), mapping_df.rdd.getNumPartitions()
            )
            > 1
        )
        assert (predictions_df.count(), mapping_df.count()) == (50, 1)


def test_repaired_delivery_is_processed_on_next_run(spark, inputs, tmp_path):
    valid_dir = shutil.copytree(inputs, inputs.with_name("second"))
    (valid_dir / "classes.xml").write_bytes(
        build_xml_document(class_xml("01", "Marsh fever"))
    )
    summary_df = deliveries.match_deliveries(spark, inputs.parent, tmp_path / "out")
    assert collect_tuples(summary_df, "delivery") == [("second",)]

    shutil.copy(valid_dir / "classes.xml", inputs)
    for _ in range(2):
        summary_df = deliveries.match_deliveries(spark, inputs.parent, tmp_path / "out")
        assert collect_tuples(summary_df, "delivery", "coverage") == [
            ("first", 1.0),
            ("second", 1.0),
        ]
    manifests = map(
        json.loads,
        read_concatenated_text(tmp_path, "out/*/manifests/part-*").splitlines(),
    )
    counts = [
        (entry["delivery"], entry["stats"]["total_predictions"]) for entry in manifests
    ]
    assert counts == [("second", 2), ("first", 2)]
    assert (
        read_concatenated_text(tmp_path, "out/*/predictions/part-*").count(",01,") == 4
    )


def release(spark, **titles):
    rows = [
        (n, class_xml(code, title)) for n, (code, title) in enumerate(titles.items())
    ]
    return spark.createDataFrame(rows, "class_no bigint, class_xml string")


def test_cli_commands(spark, inputs, runs, odd_dir, tmp_path, capsys):
    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    classes_path, tabulation_path = get_taxonomy_paths(inputs)
    path_args = (
        "--classes",
        classes_path,
        "--tabulation",
        tabulation_path,
        "--runs",
        runs,
    )
    assert run_cli("infer", *path_args, "--top-k", 1)["stats"]["total_predictions"] == 2
    assert (
        run_cli("run", *path_args, "--top-k", 1, "--mapping", inputs)["coverage"] == 0.5
    )

    (tmp_path / "p.csv").write_text(f"{PREDICTION_HEADER}\n01,1A,1,0.5,1.0,False\n")
    run_args = "--runs", runs, "--run-id", "20200101_000000"
    (tmp_path / "m.json").write_text('{"method": "by hand"}')
    external_args = (
        "--predictions",
        tmp_path / "p.csv",
        "--manifest",
        tmp_path / "m.json",
    )
    run_cli("adopt", *external_args, *run_args)
    assert run_cli("evaluate", "--mapping", inputs, *run_args)["coverage"] == 1.0
    assert "| method | by hand |" in read_concatenated_text(
        runs, "*20200101_000000/evaluation/*/report.md"
    )
    assess_args = "--mapping", inputs, "--output", tmp_path / "assessed"
    assert run_cli("assess", *external_args, *assess_args)["coverage"] == 1.0
    query_result = run_cli(
        "query", "missing_title_sample", "--tables", odd_dir, "--output", tmp_path / "q"
    )
    assert query_result == {"rows": 2}
    with pytest.raises(SystemExit):
        run_cli("infer", *path_args, "--top-k", 0)
