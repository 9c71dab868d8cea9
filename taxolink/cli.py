"""The batch jobs as commands: ``python -m taxolink --help``."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from taxolink.jobs.archives import ingest_release
from taxolink.jobs.deliveries import match_deliveries
from taxolink.jobs.evaluation import match_and_evaluate, run_evaluation
from taxolink.jobs.inference import run_inference
from taxolink.jobs.outside import import_external_run, evaluate_external_run
from taxolink.plans.catalogue import all_plans
from taxolink.runtime import build_session
from taxolink.settings import DEFAULT_SETTINGS, MatchSettings
from taxolink.sources.deliveries import CLASSES_FILE, TABULATION_FILE
from taxolink.sources.runs import RunStore

Options = argparse.Namespace


def _build_match_settings(options: Options) -> MatchSettings:
    return MatchSettings(
        *options.ngram_range,
        options.max_features,
        options.top_k,
        options.abstain_threshold,
    )


def _build_run_options(options: Options) -> dict:
    names = ("run_id", "source_version", "target_version")
    return {
        "settings": _build_match_settings(options),
        **{name: getattr(options, name) for name in names},
    }


def ingest(spark: SparkSession, options: Options) -> dict:
    """Check a release's ZIP archives against their digests and store its tables."""
    given = (
        options.archives,
        options.digests,
        options.source_version,
        options.target_version,
    )
    names = options.classes_name, options.tabulation_name
    records = ingest_release(spark, *given, options.output, *names).records()
    return dict(sorted(records.groupBy("file_name").count().collect()))


def infer(spark: SparkSession, options: Options) -> dict:
    """Match two taxonomies and save the predictions as a run."""
    paths = options.classes, options.tabulation, options.runs
    run_id = run_inference(spark, *paths, **_build_run_options(options))
    summary = RunStore(spark, options.runs).load_manifests(run_id, summaries=True)
    return json.loads(summary.first().manifest_json)


def evaluate(spark: SparkSession, options: Options) -> dict:
    """Evaluate a saved run against the official mapping."""
    paths = options.runs, options.mapping, options.output
    return run_evaluation(spark, *paths, options.run_id).first().asDict()


def run(spark: SparkSession, options: Options) -> dict:
    """Match two taxonomies and evaluate that run."""
    paths = options.classes, options.tabulation, options.mapping, options.runs
    return (
        match_and_evaluate(spark, *paths, **_build_run_options(options))
        .first()
        .asDict()
    )


def adopt(spark: SparkSession, options: Options) -> dict:
    """Save a prediction CSV that was made elsewhere as a run, so that it can be evaluated."""
    paths = options.predictions, options.runs, options.manifest
    return {"run_id": import_external_run(spark, *paths, options.run_id)}


def assess(spark: SparkSession, options: Options) -> dict:
    """Evaluate a prediction CSV that was made elsewhere, under its own manifest."""
    paths = options.predictions, options.mapping, options.output, options.manifest
    return evaluate_external_run(spark, *paths, options.run_id).first().asDict()


def deliveries(spark: SparkSession, options: Options) -> dict:
    """Match and evaluate every new delivery in a folder."""
    summary = match_deliveries(
        spark, options.inbox, options.output, _build_match_settings(options)
    )
    return {"deliveries_done": summary.count()}


def query(spark: SparkSession, options: Options) -> dict:
    """Run one of the ready-made queries on a table folder and save its rows as Parquet."""
    all_plans()[options.name](spark, options.tables).write.parquet(options.output)
    return {"rows": spark.read.parquet(options.output).count()}


_PATH_HELP = {
    "digests": "list of the archives' SHA-256 digests, as sha256sum writes it",
    "classes": "source taxonomy: a ClaML file or a folder of them",
    "tabulation": "target taxonomy: a tab-separated file or a folder of them",
    "mapping": "folder with one or both official mapping files",
    "runs": "folder in which runs are kept",
    "predictions": "prediction CSV file or folder",
    "inbox": "folder with one subfolder per delivery",
    "tables": "folder with the project's Parquet tables",
    "output": "folder for the results",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="taxolink")
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *paths: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(action.__name__, help=action.__doc__)
        subparser.set_defaults(action=action)
        for name in paths:
            subparser.add_argument(f"--{name}", required=True, help=_PATH_HELP[name])
        return subparser

    ingesting = command(ingest, "digests", "output")
    inferring = command(infer, "classes", "tabulation", "runs")
    evaluating = command(evaluate, "runs", "mapping")
    running = command(run, "classes", "tabulation", "mapping", "runs")
    adopting = command(adopt, "predictions", "runs")
    assessing = command(assess, "predictions", "mapping", "output")
    delivering = command(deliveries, "inbox", "output")
    querying = command(query, "tables", "output")

    ingesting.add_argument("archives", nargs="+", help="the release's ZIP files")
    ingesting.add_argument(
        "--classes-name", default=CLASSES_FILE, help="the XML file in them"
    )
    ingesting.add_argument(
        "--tabulation-name", default=TABULATION_FILE, help="the target's file"
    )
    querying.add_argument(
        "name", choices=all_plans(), metavar="name", help="one of %(choices)s"
    )
    evaluating.add_argument(
        "--output", help="folder for the results (default: beside the run)"
    )
    evaluating.add_argument("--run-id", help="run to evaluate (default: the latest)")
    for subparser in (inferring, running, adopting, assessing):
        subparser.add_argument(
            "--run-id", help="UTC time as yyyyMMdd_HHmmss (default: now)"
        )
    for subparser in (ingesting, inferring, running):
        needed = subparser is ingesting
        subparser.add_argument(
            "--source-version", required=needed, help="the source's release"
        )
        subparser.add_argument(
            "--target-version", required=needed, help="the target's release"
        )
    for subparser in (adopting, assessing):
        subparser.add_argument(
            "--manifest", help="JSON file that describes the predictions"
        )
    for subparser in (inferring, running, delivering):
        usual = DEFAULT_SETTINGS
        lengths = usual.ngram_min, usual.ngram_max
        subparser.add_argument("--ngram-range", type=int, nargs=2, default=lengths)
        subparser.add_argument("--max-features", type=int, default=usual.max_features)
        subparser.add_argument("--top-k", type=int, default=usual.top_k)
        subparser.add_argument(
            "--abstain-threshold", type=float, default=usual.abstain_threshold
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its summary as JSON."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        summary = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (FileExistsError, FileNotFoundError, ValueError) as problem:
        parser.exit(1, f"{type(problem).__name__}: {problem}\n")
    print(json.dumps(summary, indent=2))
