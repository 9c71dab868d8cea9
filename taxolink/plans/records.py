"""Plans that apply the crosswalk and the source taxonomy to coded records."""

from pyspark.sql import DataFrame, SparkSession

from taxolink.operators import hierarchy, records
from taxolink.plans.jobs import publish_crosswalk
from taxolink.runtime import run_concurrently, materialize, materialize_as_parquet
from taxolink.sources.tables import Tables


def repair_record_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's original and repaired code; write the records and invalid codes."""
    tables = Tables(spark, data_dir)
    coded_records = tables.read("coded_records")
    repairs = materialize_as_parquet(
        records.build_code_repairs(coded_records, tables.read("source_concepts")),
        "repairs",
    )
    repaired, _ = run_concurrently(
        spark,
        lambda: materialize_as_parquet(
            records.apply_repairs(coded_records, repairs), "repaired_records"
        ),
        lambda: materialize_as_parquet(
            repairs.where("status != 'known'"), "faulty_codes"
        ),
    )
    return repaired.selectExpr(
        "record_id",
        "entered_code AS source_code",
        "status",
        "source_code AS repaired_code",
    )


def translate_coded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode records with the published crosswalk and write them, keeping unmatched records."""
    coded_records = Tables(spark, data_dir).read("coded_records")
    translated = records.translate_records(
        coded_records, publish_crosswalk(spark, data_dir)
    )
    return materialize_as_parquet(translated, "translated_records")


def tabulate_recoded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly case statistics to every target tree level and write them sorted by month."""
    tables = Tables(spark, data_dir)
    crosswalk, tree = run_concurrently(
        spark,
        lambda: publish_crosswalk(spark, data_dir),
        lambda: hierarchy.build_target_tree(tables.targets),
    )
    case_stats = records.tabulate_cases(tables.read("coded_records"), crosswalk, tree)
    return materialize_as_parquet(
        case_stats.orderBy("month", "target_row"), "case_statistics"
    )


def audit_coded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's code as of its timestamp and write invalid records separately."""
    tables = Tables(spark, data_dir)
    inputs = map(tables.read, ("coded_records", "source_concepts", "concept_changes"))
    audited = materialize(records.audit_records(*inputs))
    materialize_as_parquet(audited.where("status != 'valid'"), "invalid_records")
    return audited
