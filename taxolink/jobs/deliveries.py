"""Inference and evaluation for a folder of independent deliveries in a single Spark job."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taxolink.operators import evaluation
from taxolink.operators.concepts import build_joint_corpus
from taxolink.operators.manifests import STAT_COLUMNS, build_manifest_columns
from taxolink.operators.matching import match_corpus, compute_match_stats
from taxolink.operators.quality import concept_warnings
from taxolink.operators.skew import split_join
from taxolink.operators.tfidf import fit_corpus
from taxolink.runtime import run_concurrently, empty_frame, materialize, spread
from taxolink.schemas import PREDICTION_COLUMNS
from taxolink.settings import DEFAULT_SETTINGS, MatchSettings
from taxolink.sources.delimited import csv_writer
from taxolink.sources.deliveries import DeliveredInputs, list_delivered_files
from taxolink.sources.folders import Folder, PathLike, VersionedOutput
from taxolink.sources.runs import RUN_ID_FORMAT

DELIVERY_KEY = ["delivery"]
_SUMMARY_SCHEMA = """delivery string, source_count bigint, target_count bigint,
    total_predictions bigint, abstained_rows bigint, coverage double, exact_match_top1 double"""


def match_deliveries(
    spark: SparkSession,
    input_dir: PathLike,
    output_dir: PathLike,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match and evaluate pending deliveries; return a summary row for each one processed so far.

    A separate vocabulary is fitted per delivery. Each call publishes one version under
    ``output_dir`` with ``predictions``, ``manifests``, ``summary``, concept ``warnings`` and file
    ``validation`` results. These tables are keyed by delivery, because a folder per delivery would
    create millions of small files. Deliveries that fail validation are retried on the next call.
    """
    output = VersionedOutput(Folder(spark, output_dir))
    listing = list_delivered_files(spark, input_dir)
    if output.current():
        pending = split_join(
            listing, _read_summaries(output).select("delivery"), DELIVERY_KEY, "anti"
        )
        listing = materialize(spread(pending, "uri"))
    if not listing.isEmpty():
        with output.publishing() as folder:
            _process_deliveries(DeliveredInputs.read(listing), folder, settings)
    return _read_summaries(output)


def _read_summaries(output: VersionedOutput) -> DataFrame:
    spark = output.folder.spark
    paths = [f"{v.path}/summary" for v in output.committed()]
    if not paths:
        return empty_frame(spark, _SUMMARY_SCHEMA)
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(*paths)


def _process_deliveries(
    inputs: DeliveredInputs, folder: Folder, settings: MatchSettings
) -> None:
    validation = materialize(inputs.validation())
    valid_deliveries = (
        validation.where("can_infer").select("delivery", "can_evaluate").distinct()
    )
    sources = inputs.sources().accepted
    targets = inputs.targets().accepted
    corpus = split_join(
        build_joint_corpus(sources, targets, DELIVERY_KEY),
        valid_deliveries,
        DELIVERY_KEY,
        "semi",
    )
    fitted, mapping = run_concurrently(
        folder.spark,
        lambda: fit_corpus(corpus, settings, DELIVERY_KEY),
        lambda: materialize(inputs.mappings().accepted),
    )
    predictions = materialize(
        match_corpus(fitted).select("delivery", *PREDICTION_COLUMNS)
    )

    stats = valid_deliveries.join(
        compute_match_stats(fitted, predictions), "delivery", "left"
    ).fillna(0, STAT_COLUMNS)
    run_id = datetime.now(UTC).strftime(RUN_ID_FORMAT)
    manifests = stats.join(inputs.digests(), "delivery").select(
        "delivery", *build_manifest_columns(run_id, settings, col("input_files"))
    )
    rounded_predictions = evaluation.round_scores(predictions)
    eval_results = evaluation.evaluate_lists(rounded_predictions, mapping, DELIVERY_KEY)
    metrics = evaluation.metrics(eval_results, DELIVERY_KEY).drop("abstained_count")
    summary = stats.join(metrics, "delivery", "left")
    summary = summary.selectExpr(
        "delivery",
        "source_count",
        "target_count",
        "total_predictions",
        "abstained_count AS abstained_rows",
        "IF(can_evaluate, coalesce(coverage, 0), NULL) AS coverage",
        "IF(can_evaluate, coalesce(exact_match_top1, 0), NULL) AS exact_match_top1",
    )
    warnings = concept_warnings(sources, targets, DELIVERY_KEY)

    run_concurrently(
        folder.spark,
        lambda: csv_writer(predictions).save((folder / "predictions").path),
        lambda: manifests.write.json((folder / "manifests").path),
        lambda: validation.write.parquet((folder / "validation").path),
        lambda: warnings.write.parquet((folder / "warnings").path),
        lambda: summary.write.parquet((folder / "summary").path),
    )
