"""Plans that post-process and profile saved predictions."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.operators import predictions
from taxolink.sources.tables import Tables


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank-one predictions of every run."""
    return predictions.top_predictions(Tables(spark, data_dir).predictions)


def abstained_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source codes with at least one abstained candidate, per run."""
    return predictions.abstained_sources(Tables(spark, data_dir).predictions)


def source_abstentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source categories with too little text or no viable candidate in the latest run."""
    tables = Tables(spark, data_dir)
    return predictions.find_source_abstentions(tables.sources, tables.latest_run)


def recut_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank every run, keeping five targets per source and abstaining on scores below 0.2."""
    return predictions.rerank_predictions(
        Tables(spark, data_dir).predictions, top_k=5, threshold=0.2
    )


def fuse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten targets per source by reciprocal rank fusion of the saved runs."""
    return predictions.fuse_runs(Tables(spark, data_dir).predictions)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's low-confidence sources for expert review."""
    return predictions.build_review_queue(Tables(spark, data_dir).latest_run)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of the latest run's top predictions, twenty per score band."""
    return predictions.sample_for_review(Tables(spark, data_dir).latest_run)


def approx_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each run: row count, approximate distinct codes and approximate score quantiles."""
    return predictions.profile_runs(Tables(spark, data_dir).predictions)
