"""Plans that run data quality checks on inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.operators import quality
from taxolink.runtime import materialize_as_parquet
from taxolink.sources.deliveries import CLASSES_FILE, TABULATION_FILE, DeliveredInputs
from taxolink.sources.tables import Tables


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's input file statuses and whether it can be matched and evaluated."""
    return DeliveredInputs.read(Tables(spark, data_dir).delivered_files).validation()


def report_concept_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-delivery warnings for missing codes, missing titles and duplicate codes."""
    files = Tables(spark, data_dir).delivered_files
    inputs = DeliveredInputs.read(files, CLASSES_FILE, TABULATION_FILE)
    taxonomies = inputs.sources().accepted, inputs.targets().accepted
    warnings = quality.concept_warnings(*taxonomies, by=["delivery"])
    return materialize_as_parquet(
        warnings.sortWithinPartitions("delivery"), "concept_warnings"
    )


def validate_source_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source concepts with a missing code, missing title or duplicate code."""
    return quality.validate_source_concepts(Tables(spark, data_dir).sources)


def validate_target_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target concepts with a missing required code, missing title or duplicate code."""
    return quality.validate_target_concepts(Tables(spark, data_dir).targets)


def missing_title_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five source concepts with a missing title."""
    return quality.missing_title_sample(Tables(spark, data_dir).sources)


def audit_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ground truth pairs inconsistent with the loaded taxonomies, with a status per side."""
    tables = Tables(spark, data_dir)
    return quality.audit_ground_truth(tables.mapping, tables.sources, tables.targets)


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sources on which the single-target and multi-target mappings conflict."""
    return quality.mapping_conflicts(
        Tables(spark, data_dir).mapping, best_origin="map_single"
    )


def withdrawn_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in saved predictions that no longer exist in the loaded taxonomies."""
    tables = Tables(spark, data_dir)
    return quality.withdrawn_codes(tables.predictions, tables.sources, tables.targets)


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and candidate lists that violate the output constraints, per saved run."""
    return quality.validate_predictions(Tables(spark, data_dir).predictions)


def verify_repeat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that runs with the same method, config and inputs produced identical predictions."""
    tables = Tables(spark, data_dir)
    return quality.verify_repeat_runs(tables.predictions, tables.read("run_manifests"))


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs missing predictions or a manifest, and count rows that contradict the manifest."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_runs(tables.predictions, tables.read("run_manifests"))
