"""Evaluate a saved run against the official mapping and write metrics, details and a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taxolink.jobs.inference import run_inference
from taxolink.jobs.markdown import MAX_FILES_SHOWN, render_report
from taxolink.operators import evaluation, report
from taxolink.operators.predictions import collect_run_ids
from taxolink.runtime import run_concurrently, materialize
from taxolink.schemas import METRIC_COLUMNS, METRIC_SCHEMA
from taxolink.settings import (
    DEFAULT_GATES,
    DEFAULT_SETTINGS,
    MatchSettings,
    QualityGates,
)
from taxolink.sources.delimited import csv_writer
from taxolink.sources.folders import PathLike
from taxolink.sources.keyed_table import KeyedTable
from taxolink.sources.mappings import read_mappings
from taxolink.sources.runs import EVALUATION, RunStore


def run_evaluation(
    spark: SparkSession,
    runs_dir: PathLike,
    mapping_dir: PathLike,
    output_dir: PathLike | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Evaluate a saved run (the latest by default) and return its metrics row.

    The outputs are published atomically as the run's ``evaluation`` under ``output_dir``, which
    defaults to ``runs_dir``. Re-evaluating a run replaces them.
    """
    store = RunStore(spark, runs_dir)
    run_id = run_id or store.latest_run()
    predictions, mapping = run_concurrently(
        spark,
        lambda: store.load_predictions(run_id),
        lambda: materialize(read_mappings(spark, mapping_dir)),
    )
    return _evaluate(
        run_id, predictions, mapping, store, RunStore(spark, output_dir or runs_dir)
    )


def match_and_evaluate(
    spark: SparkSession,
    classes_path: PathLike,
    tabulation_path: PathLike,
    mapping_dir: PathLike,
    output_dir: PathLike,
    settings: MatchSettings = DEFAULT_SETTINGS,
    **inference_options,
) -> DataFrame:
    """Run inference, evaluate the resulting run and return its metrics row.

    If a previous call was interrupted between the two stages, resume from its saved predictions.
    """
    mapping, store = read_mappings(spark, mapping_dir), RunStore(spark, output_dir)
    inference_args = classes_path, tabulation_path, output_dir, settings
    run_id = run_inference(
        spark, *inference_args, last_output=EVALUATION, **inference_options
    )
    predictions, mapping = run_concurrently(
        spark, lambda: store.load_predictions(run_id), lambda: materialize(mapping)
    )
    return _evaluate(
        run_id, evaluation.round_scores(predictions), mapping, store, store
    )


def _evaluate(
    run_id: str,
    predictions: DataFrame,
    mapping: DataFrame,
    store: RunStore,
    output: RunStore,
) -> DataFrame:
    spark = output.spark
    eval_results = materialize(evaluation.evaluate_lists(predictions, mapping, by=()))
    metrics = evaluation.metrics(eval_results, by=())
    metrics = materialize(metrics.selectExpr(f"'{run_id}' AS run_id", *METRIC_COLUMNS))
    details = evaluation.details(eval_results, mapping)

    with output.output(run_id, EVALUATION).publishing() as folder:

        def save_small_table(name: str, df: DataFrame) -> list:
            """Write a report table (a few dozen rows) as a single file and return its rows."""
            df = materialize(df.coalesce(1))
            csv_writer(df).save((folder / name).path)
            return df.collect()

        def save_report() -> list:
            """Write all report items; return them for Markdown with the file list truncated."""
            items = report.build_report_items(
                metrics, store.load_manifests(run_id, summaries=True)
            )
            items = materialize(
                items.union(
                    report.build_input_file_items(store.load_input_files(run_id))
                )
            )
            csv_writer(items).save((folder / "report").path)
            file_items = (
                items.where("section = 'file'")
                .orderBy("item")
                .limit(MAX_FILES_SHOWN + 1)
            )
            return items.where("section != 'file'").union(file_items).collect()

        items, worst, best, *_ = run_concurrently(
            spark,
            save_report,
            lambda: save_small_table(
                "worst", report.worst_predictions(eval_results, mapping)
            ),
            lambda: save_small_table(
                "best", report.best_predictions(eval_results, mapping)
            ),
            lambda: csv_writer(details).save((folder / "details").path),
            lambda: metrics.write.json((folder / "metrics").path),
        )
        (folder / "report.md").write_text(render_report(run_id, items, worst, best))
    return spark.read.schema(metrics.schema).json((folder / "metrics").path)


def update_run_history(
    predictions: DataFrame,
    mapping: DataFrame,
    history_dir: PathLike,
    gates: QualityGates = DEFAULT_GATES,
    refresh: bool = False,
) -> DataFrame:
    """Upsert metrics for runs missing from the history table and return the full table.

    Set ``refresh`` to re-evaluate all runs after the mapping, the gates or a saved run changes.
    """
    schema = f"run_id string, {METRIC_SCHEMA}, below_gate boolean"
    history = KeyedTable(predictions.sparkSession, history_dir, schema, ["run_id"])
    if history.exists() and not refresh:
        predictions = predictions.where(
            ~col("run_id").isin(collect_run_ids(history.read()))
        )
    metrics = evaluation.metrics(evaluation.evaluate_lists(predictions, mapping))
    history.upsert(evaluation.with_gate_flag(metrics, gates))
    return history.read()
