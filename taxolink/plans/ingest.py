"""Plans that ingest taxonomies, mappings, manifests and delivered files."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.operators import concepts, manifests, truth
from taxolink.runtime import run_concurrently, scratch_dir, materialize_as_parquet
from taxolink.sources import deliveries
from taxolink.sources.classes import parse_classes
from taxolink.sources.files import fingerprint_files
from taxolink.sources.mappings import MAPPING_FILES
from taxolink.sources.runs import RunStore
from taxolink.sources.screening import Screened
from taxolink.sources.tables import Tables


def _quarantine_rejected(screened: Screened, name: str) -> DataFrame:
    materialize_as_parquet(screened.rejected, name)
    return screened.accepted


def _read_delivered_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> deliveries.DeliveredInputs:
    return deliveries.DeliveredInputs.read(
        Tables(spark, data_dir).delivered_files, *names
    )


def load_source_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the XML classes into a Parquet concept table and quarantine malformed classes."""
    parsed = parse_classes(Tables(spark, data_dir).read("source_classes"))
    return run_concurrently(
        spark,
        lambda: materialize_as_parquet(parsed.accepted, "source_concepts"),
        lambda: materialize_as_parquet(parsed.rejected, "ill_formed_classes"),
    )[0]


def load_target_tabulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the string-typed tabulation and write it as a Parquet concept table."""
    return materialize_as_parquet(Tables(spark, data_dir).targets, "target_concepts")


def load_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the mapping tables into a Parquet table of deduplicated ground truth pairs."""
    return materialize_as_parquet(
        truth.ground_truth(Tables(spark, data_dir).mapping), "ground_truth"
    )


def ground_truth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted official target codes for each source code."""
    return truth.ground_truth_index(Tables(spark, data_dir).mapping)


def resolve_parent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each target row's parent URI to the parent concept's code."""
    resolved = concepts.resolve_parent_codes(Tables(spark, data_dir).targets)
    return resolved.select("row_no", "code", "parent_uri", "parent_code")


def normalize_titles_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the titles of both taxonomies to Unicode NFKD, with and without punctuation."""
    tables = Tables(spark, data_dir)
    titles = concepts.union_taxonomies(
        tables.sources, tables.targets, "row_no", "title_normalized"
    )
    return concepts.with_normalized_titles(titles)


def read_class_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read source concepts from the delivered XML documents and quarantine rejected files."""
    sources = _read_delivered_inputs(spark, data_dir, deliveries.CLASSES_FILE).sources()
    return _quarantine_rejected(sources, "rejected_files").drop("row_no")


def read_tabulation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read target concepts from the delivered tabulations and quarantine rejected files."""
    targets = _read_delivered_inputs(
        spark, data_dir, deliveries.TABULATION_FILE
    ).targets()
    return _quarantine_rejected(targets, "rejected_files").drop("row_no")


def read_mapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ground truth pairs per delivery; quarantine deliveries with no usable mapping file."""
    mappings = _read_delivered_inputs(spark, data_dir, *MAPPING_FILES).mappings()
    return truth.ground_truth(
        _quarantine_rejected(mappings, "unmapped_deliveries"), ["delivery"]
    )


def read_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered prediction files into typed rows and quarantine bad records."""
    files = Tables(spark, data_dir).delivered_files
    return _quarantine_rejected(
        deliveries.read_delivered_predictions(files), "bad_records"
    )


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and SHA-256 digest of each delivered file as stored on disk."""
    return fingerprint_files(spark, [Tables(spark, data_dir).unpack_deliveries()])


def read_run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the manifests to a run store and load them back as a typed catalogue."""
    store = RunStore(spark, scratch_dir(spark, "runs"))
    store.save_manifests(Tables(spark, data_dir).read("run_manifests"))
    return manifests.build_run_catalogue(store.load_manifests())
