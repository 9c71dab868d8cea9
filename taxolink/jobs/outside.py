"""Evaluate externally generated prediction runs, each with its own manifest."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.jobs.evaluation import run_evaluation
from taxolink.operators import evaluation, report
from taxolink.operators.manifests import STAT_COLUMNS, build_run_catalogue
from taxolink.operators.skew import split_join
from taxolink.runtime import run_concurrently, materialize
from taxolink.sources.delimited import COMMA, csv_writer, prepare_delimited_files
from taxolink.sources.deliveries import RUN_KEYS, read_manifest_texts
from taxolink.sources.files import list_data_files
from taxolink.sources.folders import Folder, PathLike, VersionedOutput
from taxolink.sources.prediction_files import (
    screen_predictions,
    prepare_prediction_files,
)
from taxolink.sources.runs import QUARANTINE, RunStore


def import_external_run(
    spark: SparkSession,
    predictions_path: PathLike,
    runs_dir: PathLike,
    manifest_path: PathLike | None = None,
    run_id: str | None = None,
) -> str:
    """Save a prediction file or folder as a run, with an optional manifest, and return the run id.

    An invalid header raises an error, whereas invalid records are quarantined.
    """
    if manifest_path and not Folder(spark, manifest_path).exists():
        raise FileNotFoundError(manifest_path)
    files = prepare_prediction_files(
        list_data_files(spark, {"predictions": predictions_path})
    )
    valid, rejected = screen_predictions(files, [])

    store = RunStore(spark, runs_dir)
    run_id = run_id or store.new_run_id()
    with store.output(run_id, QUARANTINE).publishing() as folder:
        rejected.write.json(folder.path)
    # Always save a manifest, even an empty one, so overwriting a run never leaves a stale manifest.
    store.save_manifest(
        Folder(spark, manifest_path).read_text() if manifest_path else "{}", run_id
    )
    store.save_run(valid, run_id)
    return run_id


def evaluate_external_run(
    spark: SparkSession,
    predictions_path: PathLike,
    mapping_dir: PathLike,
    output_dir: PathLike,
    manifest_path: PathLike | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Import a prediction file into ``output_dir``, evaluate it there and return its metrics."""
    run_id = import_external_run(
        spark, predictions_path, output_dir, manifest_path, run_id
    )
    return run_evaluation(spark, output_dir, mapping_dir, run_id=run_id)


def evaluate_external_runs(
    prediction_files: DataFrame,
    manifest_files: DataFrame,
    mapping: DataFrame,
    unmapped_deliveries: DataFrame,
    output_dir: PathLike,
) -> DataFrame:
    """Evaluate runs in bulk and return each run's row count, provenance and metrics.

    Both file listings give each file's ``delivery`` and ``run_id``. A run is evaluated against its
    delivery's ``mapping`` rows, and has null metrics if the delivery is in ``unmapped_deliveries``.
    Publishes one version under ``output_dir`` with ``quarantine``, plus ``metrics``, ``details``
    and ``report`` tables keyed by delivery and run.
    """
    spark = mapping.sparkSession
    (valid, rejected), manifests, mapping = run_concurrently(
        spark,
        lambda: screen_predictions(
            prepare_delimited_files(prediction_files, COMMA), RUN_KEYS
        ),
        lambda: materialize(read_manifest_texts(manifest_files)),
        lambda: materialize(mapping),
    )
    evaluable = split_join(valid, unmapped_deliveries, ["delivery"], "anti")
    eval_results = materialize(evaluation.evaluate_lists(evaluable, mapping, RUN_KEYS))
    metrics = materialize(evaluation.metrics(eval_results, RUN_KEYS))

    row_counts = valid.groupBy(*RUN_KEYS).count().withColumnRenamed("count", "n_rows")
    catalogue = build_run_catalogue(row_counts.join(manifests, RUN_KEYS, "left"))
    runs = catalogue.drop("is_valid", "max_features", *STAT_COLUMNS).join(
        metrics, RUN_KEYS, "left"
    )
    details = evaluation.details(eval_results, mapping, RUN_KEYS)
    items = report.build_report_items(metrics, manifests, RUN_KEYS)
    with VersionedOutput(Folder(spark, output_dir)).publishing() as folder:
        run_concurrently(
            spark,
            lambda: runs.write.parquet((folder / "metrics").path),
            lambda: csv_writer(details).save((folder / "details").path),
            lambda: csv_writer(items).save((folder / "report").path),
            lambda: rejected.write.json((folder / QUARANTINE).path),
        )
    return spark.read.schema(runs.schema).parquet((folder / "metrics").path)
