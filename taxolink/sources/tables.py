"""Access to a project's data, stored as a folder of Parquet tables named ``<table>.parquet``."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from taxolink.operators import concepts, truth
from taxolink.operators.predictions import get_latest_run_ids
from taxolink.runtime import scratch_dir, spread
from taxolink.schemas import CODE_PAIR, PREDICTION_COLUMNS, require_prediction_types
from taxolink.sources.deliveries import list_delivered_files
from taxolink.sources.files import write_files
from taxolink.sources.folders import Folder, PathLike

MAPPING_TABLES = ("map_single", "map_multiple")


class Tables:
    """Provides the project's raw tables and the derived DataFrames used as operator inputs."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def _location(self, name: str) -> Folder:
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return self.spark.read.parquet(self._location(name).path)

    def unpack_deliveries(self) -> str:
        """Extract the archived ``raw_files`` to one folder per delivery and return the root."""
        deliveries_dir = scratch_dir(self.spark, "deliveries")
        write_files(spread(self.read("raw_files"), "file_path"), deliveries_dir)
        return deliveries_dir

    @cached_property
    def delivered_files(self) -> DataFrame:
        """The file listing of all deliveries, which are unpacked on first access."""
        return list_delivered_files(self.spark, self.unpack_deliveries())

    @cached_property
    def sources(self) -> DataFrame:
        """The concepts of the current source release."""
        return concepts.source_concepts(self.read("source_concepts"))

    @cached_property
    def targets(self) -> DataFrame:
        """The concepts of the target taxonomy."""
        return concepts.target_concepts(self.read("target_tabulation"))

    @cached_property
    def corpus(self) -> DataFrame:
        """The matchable concepts of both taxonomies."""
        return concepts.build_joint_corpus(self.sources, self.targets)

    @cached_property
    def mapping_tables(self) -> dict[str, DataFrame]:
        """The mapping tables that exist, keyed by name in order of precedence."""
        return {
            name: self.read(name)
            for name in MAPPING_TABLES
            if self._location(name).exists()
        }

    @cached_property
    def mapping(self) -> DataFrame:
        """The official mapping, combined from the available mapping tables."""
        return truth.union_mappings(self.mapping_tables)

    @cached_property
    def predictions(self) -> DataFrame:
        """The predictions of all saved runs, with null codes replaced by empty strings."""
        predictions_df = self.read("saved_predictions")
        require_prediction_types(predictions_df)
        return predictions_df.select("run_id", *PREDICTION_COLUMNS).fillna(
            "", CODE_PAIR
        )

    @cached_property
    def is_latest_run(self) -> Column:
        """A predicate that matches the maximum ``run_id`` in the saved predictions.

        The ID is collected eagerly because a literal filter can be pushed down to the scan to skip
        files and row groups.
        """
        return col("run_id").isin(get_latest_run_ids(self.predictions))

    @cached_property
    def latest_run(self) -> DataFrame:
        """The predictions of the run with the maximum ``run_id``."""
        return self.predictions.where(self.is_latest_run)
