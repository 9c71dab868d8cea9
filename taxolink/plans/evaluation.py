"""Evaluate saved runs against the official mapping."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.operators import diagnostics, evaluation, patterns, report
from taxolink.runtime import run_concurrently, materialize, scratch_dir
from taxolink.sources.delimited import csv_writer
from taxolink.sources.tables import Tables


def _evaluate_latest_run(tables: Tables) -> DataFrame:
    return evaluation.evaluate_lists(tables.latest_run, tables.mapping)


def _save_by_run(table: DataFrame, name: str) -> DataFrame:
    table = materialize(table)
    csv_writer(table).partitionBy("run_id").save(scratch_dir(table.sparkSession, name))
    return table


def evaluation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the latest run's true codes, predictions and first hit per source."""
    tables = Tables(spark, data_dir)
    mapping, run = run_concurrently(
        spark,
        lambda: materialize(tables.mapping.drop("target_title", "origin")),
        lambda: tables.latest_run,
    )
    details = evaluation.details(
        evaluation.summarize_lists(run, mapping), mapping, ["run_id"]
    )
    return _save_by_run(details, "details").drop("run_id")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's provenance and metrics as one table and save it as CSV."""
    tables = Tables(spark, data_dir)
    metrics = evaluation.metrics(_evaluate_latest_run(tables))
    return _save_by_run(
        report.build_report_items(metrics, tables.read("run_manifests")), "report"
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's first 20 sources without a correct prediction."""
    tables = Tables(spark, data_dir)
    return report.worst_predictions(_evaluate_latest_run(tables), tables.mapping)


def best_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's 10 highest-scoring correct matches."""
    tables = Tables(spark, data_dir)
    return report.best_predictions(_evaluate_latest_run(tables), tables.mapping)


def first_correct_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first correct prediction and its list position for each run and source."""
    tables = Tables(spark, data_dir)
    return evaluation.first_correct_matches(tables.predictions, tables.mapping)


def sources_missing_in_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's predicted sources that are missing from the official mapping."""
    tables = Tables(spark, data_dir)
    return evaluation.sources_missing_in_truth(tables.predictions, tables.mapping)


def ranking_quality_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's hit rate, precision, recall and mean reciprocal rank at k = 1 to 10."""
    tables = Tables(spark, data_dir)
    return diagnostics.ranking_quality_curve(tables.predictions, tables.mapping)


def abstention_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's trade-off between answer rate and accuracy by abstention threshold."""
    tables = Tables(spark, data_dir)
    return diagnostics.abstention_threshold_sweep(tables.predictions, tables.mapping)


def probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration curve: predicted probability against observed accuracy."""
    tables = Tables(spark, data_dir)
    return diagnostics.probability_reliability(tables.predictions, tables.mapping)


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources improved or regressed between the two latest runs."""
    tables = Tables(spark, data_dir)
    return diagnostics.run_regressions(tables.predictions, tables.mapping)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's hits and misses by cause."""
    tables = Tables(spark, data_dir)
    return diagnostics.error_breakdown(
        tables.predictions, tables.mapping, tables.targets
    )


def mine_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of title words in the latest run, flagging those with low coverage."""
    tables = Tables(spark, data_dir)
    summary = evaluation.summarize_lists(tables.latest_run, tables.mapping)
    return patterns.find_error_patterns(summary, tables.mapping)


def target_hubness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how accurately each target is predicted, to find catch-all targets."""
    tables = Tables(spark, data_dir)
    return diagnostics.target_hubness(tables.predictions, tables.mapping)


def unmapped_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories missing from the official mapping, with the latest run's proposals."""
    tables = Tables(spark, data_dir)
    return diagnostics.find_unmapped_concepts(
        tables.sources, tables.targets, tables.mapping, tables.latest_run
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's coverage and hit rates."""
    tables = Tables(spark, data_dir)
    evaluated = evaluation.evaluate_lists(tables.predictions, tables.mapping)
    return diagnostics.confidence_intervals(evaluation.metrics(evaluated))
