"""Run inference on the two published taxonomy files and save the result as a run.

This job has no access to the official mapping, which prevents label leakage into its evaluation.
"""

import hashlib
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split, struct, to_json

from taxolink.operators.concepts import build_joint_corpus
from taxolink.operators.manifests import build_manifest_columns
from taxolink.operators.matching import (
    METHOD_VERSION,
    match_corpus,
    compute_match_stats,
)
from taxolink.operators.quality import concept_warnings
from taxolink.operators.tfidf import fit_corpus
from taxolink.runtime import run_concurrently, materialize, store_compactly
from taxolink.settings import DEFAULT_SETTINGS, MatchSettings
from taxolink.sources.class_files import read_listed_classes
from taxolink.sources.files import compute_input_digests, list_data_files
from taxolink.sources.folders import Folder, PathLike
from taxolink.sources.runs import PREDICTIONS, QUARANTINE, WARNINGS, RunStore
from taxolink.sources.tabulation import read_listed_tabulation

_log = logging.getLogger(__name__)


def _get_input_paths_by_name(classes: Folder, tabulation: Folder) -> dict[str, str]:
    """Return both paths keyed by base name, prefixed with their role if the names collide."""
    paths = {"classes": classes.path, "tabulation": tabulation.path}
    paths_by_name = {posixpath.basename(path): path for path in paths.values()}
    if len(paths_by_name) == len(paths):
        return paths_by_name
    return {f"{role}:{posixpath.basename(path)}": path for role, path in paths.items()}


def _register_run(
    store: RunStore, request: tuple, run_id: str | None, last_output: str
) -> str:
    """Resolve the run id and write a marker file with the request's hash to the run's folder.

    If no id is given, resume the latest incomplete run of the same request, or start a new run.
    """
    marker = f"_request_{hashlib.sha256(repr(request).encode()).hexdigest()}"
    matching_runs = set(store.runs_holding(marker))
    if run_id is None:
        incomplete_runs = matching_runs - set(store.runs(last_output))
        run_id = max(incomplete_runs) if incomplete_runs else store.new_run_id()
    if run_id not in matching_runs:
        if store.folder(run_id).exists():
            raise FileExistsError(
                f"run {run_id} was made from other inputs or settings"
            )
        (store.folder(run_id) / marker).write_text()
    return run_id


def _quarantine_malformed(malformed: DataFrame, store: RunStore, run_id: str) -> None:
    with store.output(run_id, QUARANTINE).publishing() as folder:
        malformed.write.json(folder.path)
    if count := store.spark.read.text(folder.path).count():
        _log.warning(
            "%d ill-formed classes or files were set aside in %s", count, folder.path
        )


def _report_warnings(warnings: DataFrame, store: RunStore, run_id: str) -> None:
    """Save the concept warnings with the run and log their totals."""
    totals = warnings.groupBy("side", "check_name").sum("n_rows", "n_left_out")
    with store.output(run_id, WARNINGS).publishing() as folder:
        warnings.write.json(folder.path)
    for side, check, num_rows, num_excluded in sorted(totals.collect()):
        message = "%s in %d %s concepts, %d of them left out of matching; see %s"
        _log.warning(message, check, num_rows, side, num_excluded, folder.path)


def run_inference(
    spark: SparkSession,
    classes_path: PathLike,
    tabulation_path: PathLike,
    output_dir: PathLike,
    settings: MatchSettings = DEFAULT_SETTINGS,
    *,
    run_id: str | None = None,
    source_version: str | None = None,
    target_version: str | None = None,
    last_output: str = PREDICTIONS,
) -> str:
    """Match a ClaML release against a tabulation, save the run and return its id.

    Malformed classes are quarantined. Concepts with a missing code, missing title or duplicate code
    are reported in the run's warnings. Predictions are committed last, so a completed run always
    has a manifest. Completed runs are never recomputed.

    Args:
        classes_path: The source taxonomy, an XML file or a folder of them.
        tabulation_path: The target taxonomy, a tab-separated file or a folder of them.
        output_dir: The root of the :class:`~taxolink.sources.runs.RunStore` to write to.
        run_id: The id to save under; defaults to an interrupted attempt's id, or the current time.
        source_version, target_version: The names of the two releases, recorded in the manifest.
        last_output: The output whose absence marks an earlier attempt as incomplete.
    """
    inputs = _get_input_paths_by_name(
        Folder(spark, classes_path), Folder(spark, tabulation_path)
    )
    listing = materialize(list_data_files(spark, inputs))
    input_name = split("file_path", "/")[0]
    class_files, tabulation_files = (
        listing.where(input_name == name) for name in inputs
    )
    targets, digests = run_concurrently(
        spark,
        lambda: read_listed_tabulation(tabulation_files),
        lambda: compute_input_digests(listing, inputs),
    )

    store = RunStore(spark, output_dir)
    request = (METHOD_VERSION, settings, digests.seal, source_version, target_version)
    run_id = _register_run(store, request, run_id, last_output)
    if store.output(run_id, PREDICTIONS).current():
        return run_id

    (sources, malformed), targets = run_concurrently(
        spark, lambda: read_listed_classes(class_files), lambda: materialize(targets)
    )

    def fit_and_match() -> tuple:
        fitted = fit_corpus(build_joint_corpus(sources, targets), settings)
        return fitted, store_compactly(match_corpus(fitted), "matches")

    (fitted, predictions), *_ = run_concurrently(
        spark,
        fit_and_match,
        lambda: _quarantine_malformed(malformed, store, run_id),
        lambda: _report_warnings(concept_warnings(sources, targets), store, run_id),
    )

    manifest_cols = build_manifest_columns(
        run_id, settings, None, source_version, target_version
    )
    (manifest_json,) = (
        compute_match_stats(fitted, predictions)
        .select(to_json(struct(*manifest_cols)))
        .first()
    )
    store.save_manifest(manifest_json, run_id, digests.table)
    store.save_run(predictions, run_id)
    return run_id
