"""Read deliveries: independent directories that each hold two code lists and their mapping.

A *listing* is a DataFrame with the ``uri`` and ``file_path`` (``<delivery>/<name>``) of each file.
Files can be any size and are parsed once, across as many tasks as needed. Records are materialized
together with any parse errors, and an error in any task rejects the entire file.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    when,
)

from taxolink.functions.arrow import flat_map
from taxolink.operators.concepts import target_concepts
from taxolink.operators.skew import split_join
from taxolink.runtime import run_concurrently, materialize, materialize_as_parquet
from taxolink.sources.class_files import prepare_class_documents, scan_classes
from taxolink.sources.classes import FIELD_NAMES, as_concepts
from taxolink.sources.delimited import (
    COMMA,
    TAB,
    prepare_delimited_files,
    header_indices,
    read_records,
)
from taxolink.sources.files import fingerprints, list_files, open_bytes
from taxolink.sources.folders import PathLike
from taxolink.sources.mappings import MAPPING_FILES, MAPPING_HEADERS
from taxolink.sources.prediction_files import screen_predictions
from taxolink.sources.runs import RUN_ID_PATTERN
from taxolink.sources.screening import Screened
from taxolink.sources.tabulation import TABULATION_HEADERS

CLASSES_FILE = "classes.xml"
TABULATION_FILE = "tabulation.txt"
INPUT_FILES = (CLASSES_FILE, TABULATION_FILE, *MAPPING_FILES)
RUN_KEYS = ["delivery", "run_id"]


def _delivery_column() -> Column:
    return substring_index("file_path", "/", 1).alias("delivery")


def _file_name_column() -> Column:
    return expr("substring(file_path, instr(file_path, '/') + 1)")


def _filter_run_files(listing: DataFrame, prefix: str, extension: str) -> DataFrame:
    """Filter to files named ``<prefix>_<run id>.<extension>`` and add their ``run_id``."""
    pattern = rf"\A{prefix}_({RUN_ID_PATTERN})\.{extension}\z"
    run_id = regexp_extract(_file_name_column(), pattern, 1)
    return listing.withColumn("run_id", run_id).where("run_id != ''")


def list_delivered_files(spark: SparkSession, root: PathLike) -> DataFrame:
    """List the files in the subdirectories of ``root``, with the ``delivery`` each belongs to."""
    delivery_files = list_files(spark, [root]).where(col("file_path").contains("/"))
    return materialize(delivery_files.select("*", _delivery_column()))


def _scan_documents(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ClaML documents into file sizes and class records, with any errors in ``fault``."""
    files = prepare_class_documents(listing, any_encoding=False)
    parsed = split_join(
        scan_classes(files), files.table.select("file_no", "file_path"), ["file_no"]
    )
    row_no = monotonically_increasing_id()
    fields = array(*FIELD_NAMES)
    records = parsed.select(
        "file_path", row_no.alias("row_no"), fields.alias("fields"), "fault"
    )
    file_metadata = files.table.selectExpr("file_path", "size", "'' AS absent")
    return file_metadata, materialize_as_parquet(records, "delivered_classes")


def _scan_tables(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse TSV files into file metadata and records, listing missing headers in ``absent``."""
    files = prepare_delimited_files(listing, TAB)
    header = col("header")
    required_headers = when(
        _file_name_column() == TABULATION_FILE, lit([*TABULATION_HEADERS])
    ).otherwise(lit([*MAPPING_HEADERS]))
    records = read_records(
        files, TAB, ["file_path"], header_indices(header, required_headers)
    )
    records = records.selectExpr("*", "nvl2(fields, NULL, 'bad_encoding') AS fault")
    missing_columns = concat_ws(
        "|", sort_array(array_except(required_headers, header))
    ).alias("absent")
    return files.table.select(
        "file_path", "size", missing_columns
    ), materialize_as_parquet(records, "delivered_rows")


@dataclass(frozen=True)
class DeliveredInputs:
    """The code lists and mappings of all listed deliveries, parsed once and materialized."""

    listing: DataFrame
    verdicts: DataFrame
    records: DataFrame

    @classmethod
    def read(cls, listing: DataFrame, *file_names: str) -> "DeliveredInputs":
        """Parse the named input files, or all four by default."""
        requested = set(file_names or INPUT_FILES)
        names_by_scanner = {
            _scan_documents: requested & {CLASSES_FILE},
            _scan_tables: requested - {CLASSES_FILE},
        }
        scans = (
            functools.partial(scanner, listing.where(_file_name_column().isin(names)))
            for scanner, names in names_by_scanner.items()
            if names
        )
        results = zip(*run_concurrently(listing.sparkSession, *scans))
        file_metadata, records = (
            functools.reduce(DataFrame.union, dfs) for dfs in results
        )
        errors = (
            records.where("fault IS NOT NULL").select("file_path", "fault").distinct()
        )
        status_expr = """CASE WHEN size = 0 THEN 'empty' WHEN fault IS NOT NULL THEN fault
            WHEN absent != '' THEN 'missing_columns' ELSE 'ok' END AS status"""
        file_statuses = file_metadata.join(errors, "file_path", "left").selectExpr(
            "file_path",
            status_expr,
            "IF(status = 'missing_columns', absent, '') AS absent",
        )
        output_cols = "*", _delivery_column(), _file_name_column().alias("file_name")
        return cls(
            listing, file_statuses.select(*output_cols), records.select(*output_cols)
        )

    def _verdicts(self, *file_names: str) -> DataFrame:
        return self.verdicts.where(col("file_name").isin(*file_names))

    def _screen(self, columns: list[str], *file_names: str) -> Screened:
        """Return the records of the named files that are valid, and why the others were rejected."""
        invalid_files = self._verdicts(*file_names).where("status != 'ok'")
        records = self.records.where(col("file_name").isin(*file_names))
        valid_records = split_join(
            records, invalid_files.select("file_path"), ["file_path"], "anti"
        )
        fields = {name: col("fields")[i] for i, name in enumerate(columns)}
        rejected = invalid_files.selectExpr("file_path", "status AS reason")
        return Screened(valid_records.withColumns(fields), rejected)

    def validation(self) -> DataFrame:
        """Return each delivery's four file statuses, with ``can_infer`` and ``can_evaluate`` flags."""
        status_entry = struct("file_name", struct("status", "absent")).alias("finding")
        delivery_statuses = (
            self._verdicts(*INPUT_FILES)
            .select("delivery", status_entry)
            .unionByName(self.listing.select("delivery"), allowMissingColumns=True)
            .groupBy("delivery")
            .agg(map_from_entries(collect_list("finding")).alias("found"))
        )

        def is_ok(file_name: str) -> Column:
            return col("found")[file_name].status.eqNullSafe("ok")

        return delivery_statuses.withColumn(
            "file_name", explode(lit(list(INPUT_FILES)))
        ).select(
            "delivery",
            "file_name",
            expr("coalesce(found[file_name].status, 'missing') AS status"),
            expr("coalesce(found[file_name].absent, '') AS missing_columns"),
            (is_ok(CLASSES_FILE) & is_ok(TABULATION_FILE)).alias("can_infer"),
            greatest(*map(is_ok, MAPPING_FILES)).alias("can_evaluate"),
        )

    def sources(self) -> Screened:
        """Return the source concepts from all valid class documents, and the rejected files."""
        records, rejected = self._screen(FIELD_NAMES, CLASSES_FILE)
        return Screened(as_concepts(records, "delivery", "row_no"), rejected)

    def targets(self) -> Screened:
        """Return the target concepts from all valid tabulations, and the rejected files."""
        columns = list(TABULATION_HEADERS.values())
        records, rejected = self._screen(columns, TABULATION_FILE)
        return Screened(
            target_concepts(records.select("delivery", "row_no", *columns)), rejected
        )

    def mappings(self) -> Screened:
        """Return each delivery's mapping rows, and the deliveries without a valid mapping file."""
        columns = list(MAPPING_HEADERS.values())
        priority = array_position(lit(list(MAPPING_FILES)), col("file_name"))
        records = self._screen(columns, *MAPPING_FILES).accepted.withColumn(
            "priority", priority
        )
        valid_files = self._verdicts(*MAPPING_FILES).where("status = 'ok'")
        rejected = (
            self.listing.select("delivery")
            .distinct()
            .join(valid_files, "delivery", "anti")
        )
        return Screened(
            records.select("delivery", *columns, "priority", "row_no"), rejected
        )

    def digests(self) -> DataFrame:
        """Return ``input_files`` for each delivery: a map from taxonomy file name to SHA-256."""
        entries = sort_array(collect_list(struct("file_name", "sha256")))
        return (
            fingerprints(
                self.listing.where(
                    _file_name_column().isin(CLASSES_FILE, TABULATION_FILE)
                )
            )
            .groupBy(_delivery_column())
            .agg(map_from_entries(entries).alias("input_files"))
        )


def filter_prediction_files(listing: DataFrame) -> DataFrame:
    """Filter to files named ``predictions_<run id>.csv`` and add their ``run_id``."""
    return _filter_run_files(listing, "predictions", "csv")


def filter_manifest_files(listing: DataFrame) -> DataFrame:
    """Filter to files named ``metadata_<run id>.json`` and add their ``run_id``."""
    return _filter_run_files(listing, "metadata", "json")


def read_delivered_predictions(listing: DataFrame) -> Screened:
    """Read and validate all prediction files.

    ``is_latest`` flags the rows of each delivery's lexicographically greatest run id.
    """
    run_files = filter_prediction_files(listing)
    accepted, rejected = screen_predictions(
        prepare_delimited_files(run_files, COMMA), RUN_KEYS
    )
    latest_runs = run_files.groupBy("delivery").agg(F.max("run_id").alias("latest"))
    flagged = split_join(accepted, latest_runs, ["delivery"]).selectExpr(
        "*", "run_id = latest AS is_latest"
    )
    return Screened(flagged.drop("latest"), rejected)


def read_manifest_texts(listing: DataFrame) -> DataFrame:
    """Read each file into ``manifest_json`` (null if not UTF-8), keeping the listing's metadata."""

    def read_manifest(uri: str, file_path: str) -> Iterator[tuple[str, str | None]]:
        try:
            with open_bytes(uri) as stream:
                yield file_path, stream.read().decode()
        except UnicodeDecodeError:
            yield file_path, None

    schema = "file_path string, manifest_json string"
    manifests = flat_map(listing.select("uri", "file_path"), read_manifest, schema)
    return listing.join(manifests, "file_path").drop("uri", "file_path")
