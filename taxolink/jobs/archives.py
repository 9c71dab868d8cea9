"""Ingest a release in its published format: ZIP archives and a list of their SHA-256 digests.

    <output>/v000001/taxonomies/{source_concepts,target_concepts}    read by inference
                     truth/mapping                                   read only by evaluation

All inputs are validated and parsed before any output is written. Tables are published atomically.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from taxolink.operators.concepts import resolve_parent_codes
from taxolink.operators.skew import row_number_per_group
from taxolink.runtime import run_concurrently, materialize
from taxolink.sources.archives import ArchiveError, verify_archives, unpack
from taxolink.sources.class_files import prepare_class_documents, scan_classes
from taxolink.sources.classes import as_concepts
from taxolink.sources.deliveries import CLASSES_FILE, TABULATION_FILE
from taxolink.sources.folders import Folder, PathLike, VersionedOutput
from taxolink.sources.mappings import MAPPING_LAYOUTS, read_listed_mappings
from taxolink.sources.tabulation import read_listed_tabulation

_SOURCES = "taxonomies/source_concepts"
_TARGETS = "taxonomies/target_concepts"
_MAPPING_PATH = "truth/mapping"


class Release:
    """Reader for the latest release stored in a folder.

    Every row has the lineage columns ``file_name``, ``row_no`` (1-based within the file),
    ``archive`` and ``archive_sha256``. Concepts also have their taxonomy's ``version``.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        if not (version := VersionedOutput(Folder(spark, path)).current()):
            raise FileNotFoundError(f"no release is stored in {path}")
        self._spark = spark
        self._folder = Folder(spark, version.path)

    def _read(self, table: str) -> DataFrame:
        if not (location := self._folder / table).exists():
            raise FileNotFoundError(location.path)
        return self._spark.read.parquet(location.path)

    def sources(self) -> DataFrame:
        """Return the source concepts."""
        return self._read(_SOURCES)

    def targets(self) -> DataFrame:
        """Return the target concepts with their parent codes."""
        return self._read(_TARGETS)

    def mapping(self) -> DataFrame:
        """Return the official mapping, or raise ``FileNotFoundError`` if the release has none."""
        return self._read(_MAPPING_PATH)

    def records(self) -> DataFrame:
        """Return each record's file, position, code, title, and parent or mapped target code."""
        concept_cols = "code", "title", "parent_code"
        tables = [(self.sources(), concept_cols), (self.targets(), concept_cols)]
        if (self._folder / _MAPPING_PATH).exists():
            tables.append(
                (self.mapping(), ("source_code", "source_title", "target_code"))
            )
        projections = (
            table.select("file_name", "row_no", *columns) for table, columns in tables
        )
        combined = functools.reduce(DataFrame.union, projections)
        return combined.toDF("file_name", "position", "code", "title", "linked_code")


def _read_source_concepts(listing: DataFrame) -> DataFrame:
    classes = materialize(scan_classes(prepare_class_documents(listing)))
    if malformed_row := classes.where("fault IS NOT NULL").first():
        raise ArchiveError(
            f"the source taxonomy is not well-formed XML: {malformed_row.fault}"
        )
    numbered = row_number_per_group(classes, ["file_no"], ["start", "index"], "row_no")
    return as_concepts(numbered, "row_no")


def _read_target_concepts(listing: DataFrame) -> DataFrame:
    return resolve_parent_codes(materialize(read_listed_tabulation(listing)))


def _read_mapping_rows(listing: DataFrame) -> DataFrame:
    return materialize(read_listed_mappings(listing))


def ingest_release(
    spark: SparkSession,
    archives: Sequence[PathLike],
    digests_path: PathLike,
    source_version: str,
    target_version: str,
    output_dir: PathLike,
    classes_name: str = CLASSES_FILE,
    tabulation_name: str = TABULATION_FILE,
) -> Release:
    """Verify and extract the archives, then store both taxonomies and any official mapping.

    Files are located by base name across all archives and folders. Nothing is stored if an archive
    is missing, corrupt or does not match the digest list, a taxonomy file is missing, a file is
    duplicated, the XML is malformed, or a table is missing a column.
    """
    readers = dict.fromkeys(MAPPING_LAYOUTS, _read_mapping_rows)
    readers |= {
        classes_name: _read_source_concepts,
        tabulation_name: _read_target_concepts,
    }
    files = materialize(
        unpack(verify_archives(spark, archives, digests_path), list(readers))
    )
    lineage = files.groupBy("file_path").agg(
        count("*"), F.min("archive"), F.min("sha256")
    )
    lineage = {name: metadata for name, *metadata in lineage.collect()}
    for name in {classes_name, tabulation_name} - lineage.keys():
        raise FileNotFoundError(f"no archive holds {name}")

    def read_file(name: str) -> DataFrame:
        num_copies, archive, digest = lineage[name]
        if num_copies > 1:
            raise ArchiveError(f"the archives hold {name} {num_copies} times")
        lineage_cols = {"file_name": name, "archive": archive, "archive_sha256": digest}
        df = readers[name](
            files.where(col("file_path") == name).select("uri", "file_path")
        )
        return df.withColumns(
            {column: lit(value) for column, value in lineage_cols.items()}
        )

    tables = dict(
        zip(
            lineage,
            run_concurrently(
                spark, *(functools.partial(read_file, n) for n in lineage)
            ),
        )
    )
    outputs = {
        _SOURCES: tables.pop(classes_name).withColumn("version", lit(source_version)),
        _TARGETS: tables.pop(tabulation_name).withColumn(
            "version", lit(target_version)
        ),
    }
    if tables:
        outputs[_MAPPING_PATH] = functools.reduce(DataFrame.union, tables.values())
    with VersionedOutput(Folder(spark, output_dir)).publishing() as folder:
        writes = ((table, (folder / name).path) for name, table in outputs.items())
        run_concurrently(
            spark, *(functools.partial(df.write.parquet, path) for df, path in writes)
        )
    return Release(spark, output_dir)
