"""Versioned storage for run outputs.

    <root>/run_id=20260629_201431/predictions/v000001/part-*.csv
                                  manifest/v000001/{manifest.json,summary,input_files}
                                  evaluation/v000001/{metrics,details,report,...}

Every output of a run is versioned. A run is *finished* once a version of its
predictions is committed, and only finished runs are visible.
"""

import re
import uuid
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    create_map,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    stack,
    substring_index,
    to_json,
)

from taxolink.runtime import run_concurrently, empty_frame
from taxolink.schemas import PREDICTION_COLUMNS, require_prediction_types
from taxolink.sources.delimited import csv_writer
from taxolink.sources.files import list_data_files
from taxolink.sources.folders import COMMIT_MARKER, Folder, PathLike, VersionedOutput
from taxolink.sources.prediction_files import read_listed_predictions

# A run id is the run's start time in UTC, so ids sort chronologically.
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
RUN_ID_PATTERN = "[0-9]{8}_[0-9]{6}"

PREDICTIONS, MANIFEST = "predictions", "manifest"
QUARANTINE = "quarantine"
WARNINGS = "warnings"
EVALUATION = "evaluation"
_SUMMARY, _INPUT_FILES = "summary", "input_files"
_DIGEST_SCHEMA = "file_path string, sha256 string"


def _manifest_lines(summary_json: str, input_files: DataFrame) -> DataFrame:
    """Add ``input_files`` to the summary JSON and return its lines, ordered in one partition."""
    spark = input_files.sparkSession
    json_prefix = summary_json.removesuffix("}") + ',"input_files":{'
    entry = to_json(create_map("file_path", "sha256"))
    entries = input_files.select(
        lit(1), "file_path", entry.substr(lit(2), length(entry) - 2)
    )
    envelope = spark.range(1).select(
        stack(*map(lit, (2, 0, "", json_prefix, 2, "", "}}")))
    )
    lines = entries.union(envelope).toDF("part", "file_path", "line")
    sorted_lines = lines.repartition(1).sortWithinPartitions("part", "file_path")
    numbered_lines = sorted_lines.withColumn("number", monotonically_increasing_id())
    return numbered_lines.selectExpr("IF(part = 1 AND number > 1, ',', '') || line")


def _run_id_from_path() -> Column:
    return regexp_extract("_metadata.file_path", f".*/run_id=({RUN_ID_PATTERN})/", 1)


class RunStore:
    """Saves and loads the predictions and manifests of runs under one root folder."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.spark = spark
        self.root = Folder(spark, root)

    def folder(self, run_id: str) -> Folder:
        """Validate ``run_id`` and return the run's folder."""
        if not re.fullmatch(RUN_ID_PATTERN, run_id):
            raise ValueError(f"a run id looks like 20260629_201431, got {run_id!r}")
        return self.root / f"run_id={run_id}"

    def output(self, run_id: str, name: str) -> VersionedOutput:
        """Return a run's versioned output by name."""
        return VersionedOutput(self.folder(run_id) / name)

    def runs_holding(self, pattern: str) -> list[str]:
        """Return the ids of runs that contain a path matching a glob, oldest first."""
        folders = {path.split("/")[0] for path in self.root.find(f"run_id=*/{pattern}")}
        return sorted(name.removeprefix("run_id=") for name in folders)

    def runs(self, output_name: str = PREDICTIONS) -> list[str]:
        """Return the ids of runs that have committed an output; by default, the finished runs."""
        return self.runs_holding(f"{output_name}/v*/{COMMIT_MARKER}")

    def latest_run(self) -> str:
        """Return the id of the latest finished run."""
        finished_runs = self.runs()
        if not finished_runs:
            raise FileNotFoundError(f"no finished run in {self.root.path}")
        return finished_runs[-1]

    def new_run_id(self) -> str:
        """Generate a run id from the current time, advancing by one second until it is unused."""
        timestamp = datetime.now(UTC)
        while self.folder(timestamp.strftime(RUN_ID_FORMAT)).exists():
            timestamp += timedelta(seconds=1)
        return timestamp.strftime(RUN_ID_FORMAT)

    def save_run(self, predictions: DataFrame, run_id: str) -> None:
        """Save one run's predictions, superseding any previous version."""
        require_prediction_types(predictions)
        with self.output(run_id, PREDICTIONS).publishing() as folder:
            csv_writer(predictions.select(*PREDICTION_COLUMNS)).save(folder.path)

    def save_runs(self, predictions: DataFrame) -> None:
        """Save or replace the predictions of every ``run_id`` in a DataFrame, in a single pass."""
        require_prediction_types(predictions)
        writer = csv_writer(predictions.select("run_id", *PREDICTION_COLUMNS))
        self._save_by_run(writer, PREDICTIONS)

    def save_manifest(
        self, manifest_json: str, run_id: str, input_files: DataFrame | None = None
    ) -> None:
        """Save one run's manifest, with an optional table of ``file_path`` and ``sha256``.

        A single task streams the digests into the JSON file. The table and a ``summary`` without
        the digests are also saved, so readers never have to load a large manifest into memory.
        """
        with self.output(run_id, MANIFEST).publishing() as folder:
            if input_files is None:
                (folder / "manifest.json").write_text(manifest_json)
                return
            (folder / f"{_SUMMARY}/summary.json").write_text(manifest_json)
            lines = _manifest_lines(manifest_json, input_files)
            run_concurrently(
                self.spark,
                lambda: input_files.write.parquet((folder / _INPUT_FILES).path),
                lambda: lines.write.option("maxRecordsPerFile", 0).text(
                    (folder / "_text").path
                ),
            )
            (part_file,) = folder.find("_text/part-*")
            (folder / part_file).move_to(folder / "manifest.json")

    def save_manifests(self, manifests: DataFrame) -> None:
        """Save each row's ``manifest_json`` as is, without validation."""
        writer = manifests.select("run_id", "manifest_json").write.format("text")
        self._save_by_run(writer, MANIFEST)

    def _save_by_run(self, writer: DataFrameWriter, output_name: str) -> None:
        """Stage all runs in one Spark job, then publish each partition as a new version."""
        staging_dir = self.root / f"_incoming/{uuid.uuid4().hex}"
        writer.partitionBy("run_id").save(staging_dir.path)

        def publish_partition(name: str) -> None:
            with self.output(
                name.removeprefix("run_id="), output_name
            ).publishing() as folder:
                (staging_dir / name).move_to(folder)

        run_concurrently(
            self.spark,
            *(
                partial(publish_partition, name)
                for name in staging_dir.find("run_id=*")
            ),
        )

    def _current(self, output_name: str, run_ids: tuple[str, ...]) -> dict[str, Folder]:
        versions = {
            run: self.output(run, output_name).current()
            for run in run_ids or self.runs(output_name)
        }
        return {
            run: Folder(self.spark, version.path)
            for run, version in versions.items()
            if version
        }

    def load_predictions(self, *run_ids: str) -> DataFrame:
        """Load the predictions of the given runs, or of all finished runs, with ``run_id``."""
        paths = {
            run: folder.path
            for run, folder in self._current(PREDICTIONS, run_ids).items()
        }
        if not paths or paths.keys() < set(run_ids):
            raise FileNotFoundError(
                f"no finished run {' '.join(run_ids)} in {self.root.path}"
            )
        predictions = read_listed_predictions(list_data_files(self.spark, paths))
        run_id = substring_index("file_path", "/", 1).alias("run_id")
        return predictions.select(run_id, *PREDICTION_COLUMNS)

    def load_manifests(self, *run_ids: str, summaries: bool = False) -> DataFrame:
        """Load ``manifest_json`` for the given runs, or all runs, skipping those without one.

        With ``summaries``, the digests returned by :meth:`load_input_files` are omitted.
        """
        paths = [
            (
                folder / _SUMMARY
                if summaries and (folder / _SUMMARY).exists()
                else folder
            ).path
            for folder in self._current(MANIFEST, run_ids).values()
        ]
        if not paths:
            return empty_frame(self.spark, "run_id string, manifest_json string")
        manifests = self.spark.read.text(paths, wholetext=True)
        return manifests.select(_run_id_from_path(), "value").toDF(
            "run_id", "manifest_json"
        )

    def load_input_files(self, *run_ids: str) -> DataFrame:
        """Load ``file_path`` and ``sha256`` for the runs whose digests were saved as a table."""
        tables = (
            folder / _INPUT_FILES
            for folder in self._current(MANIFEST, run_ids).values()
        )
        if not (paths := [table.path for table in tables if table.exists()]):
            return empty_frame(self.spark, f"run_id string, {_DIGEST_SCHEMA}")
        digests = self.spark.read.schema(_DIGEST_SCHEMA).parquet(*paths)
        return digests.select(_run_id_from_path().alias("run_id"), "*")
