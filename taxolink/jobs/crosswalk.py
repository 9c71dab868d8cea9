"""The crosswalk for translating codes: official pairs, with predicted pairs as a fallback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from taxolink.functions.text import is_non_empty
from taxolink.operators import truth
from taxolink.operators.predictions import LIST_KEYS, prediction_sort_struct
from taxolink.operators.skew import last_per_key
from taxolink.runtime import run_concurrently, empty_frame
from taxolink.sources.folders import Folder, PathLike, VersionedOutput
from taxolink.sources.keyed_table import KeyedTable

_PAIR_SCHEMA = "source_code string, target_code string"
_PROPOSAL_SCHEMA = "source_code string, run_id string, target_code string, score double"


def get_latest_proposals(predictions: DataFrame) -> DataFrame:
    """Return each source's top non-abstained prediction from its latest run.

    If there is none, the target and score are null. That row is deliberately kept as a tombstone
    that retracts proposals from older runs.
    """
    eligible = when(
        ~col("abstain") & is_non_empty("target_code"), prediction_sort_struct()
    )
    best_per_list = (
        predictions.where(is_non_empty("source_code"))
        .groupBy(*LIST_KEYS)
        .agg(F.min(eligible).alias("best"))
        .select(*LIST_KEYS, "best.target_code", "best.score")
    )
    return last_per_key(best_per_list, ["source_code"], ["run_id"])


class Crosswalk:
    """The persisted crosswalk.

    Official and predicted pairs are stored separately, so a merge writes only the incoming runs.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark, root = spark, Folder(spark, path)
        self._official = VersionedOutput(root / "official")
        self._proposals = KeyedTable(
            spark,
            (root / "proposals").path,
            _PROPOSAL_SCHEMA,
            ["source_code"],
            ["run_id"],
        )

    def replace_official(self, mapping: DataFrame) -> None:
        """Overwrite the official pairs with the mapping's distinct, non-blank code pairs."""
        with self._official.publishing() as folder:
            truth.distinct_code_pairs(
                truth.filter_complete_pairs(mapping)
            ).write.parquet(folder.path)

    def merge_runs(self, predictions: DataFrame) -> None:
        """Upsert proposals, keeping each source's latest run. Idempotent and order-independent."""
        self._proposals.upsert(get_latest_proposals(predictions))

    def read(self) -> DataFrame:
        """Return all pairs with their ``origin``, plus ``run_id`` and ``score`` if predicted."""
        official = empty_frame(self._spark, _PAIR_SCHEMA)
        if version := self._official.current():
            official = self._spark.read.schema(_PAIR_SCHEMA).parquet(version.path)
        predicted = (
            self._proposals.read()
            .where("target_code IS NOT NULL")
            .join(official.select("source_code").distinct(), "source_code", "anti")
            .withColumn("origin", lit("predicted"))
        )
        official_with_origin = official.withColumn("origin", lit("official"))
        return official_with_origin.unionByName(predicted, allowMissingColumns=True)


def publish_crosswalk(
    predictions: DataFrame, mapping: DataFrame, output_dir: PathLike
) -> DataFrame:
    """Write the mapping and runs to the :class:`Crosswalk` at ``output_dir``; return its pairs."""
    crosswalk = Crosswalk(predictions.sparkSession, output_dir)
    run_concurrently(
        predictions.sparkSession,
        lambda: crosswalk.replace_official(mapping),
        lambda: crosswalk.merge_runs(predictions),
    )
    return crosswalk.read()
