"""Read and write the official mapping's TSV files: best target per source, and all targets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit, substring_index

from taxolink.schemas import MAPPING_COLUMNS
from taxolink.sources.delimited import read_text_table, write_text_table
from taxolink.sources.files import list_data_files
from taxolink.sources.folders import Folder, PathLike

# File names in order of precedence, and header names in the order of MAPPING_COLUMNS.
MAPPING_FILES = ("map_single.txt", "map_multiple.txt")
MAPPING_HEADERS = dict(
    zip(("sourceCode", "targetCode", "sourceTitle", "targetTitle"), MAPPING_COLUMNS)
)
# File and header names for the published ICD-10 to ICD-11 mapping tables, in the same order.
ICD_MAPPING_FILES = ("10To11MapToOneCategory.txt", "10To11MapToMultipleCategories.txt")
ICD_MAPPING_HEADERS = dict(
    zip(("icd10Code", "icd11Code", "icd10Title", "icd11Title"), MAPPING_COLUMNS)
)
MAPPING_LAYOUTS = {
    **dict.fromkeys(MAPPING_FILES, MAPPING_HEADERS),
    **dict.fromkeys(ICD_MAPPING_FILES, ICD_MAPPING_HEADERS),
}


def read_listed_mappings(listing: DataFrame) -> DataFrame:
    """Like :func:`read_mappings`, for listed files whose paths start with a mapping file name."""
    file_name = substring_index("file_path", "/", 1)
    priority = (array_position(lit([*MAPPING_LAYOUTS]), file_name) - 1).cast("int")
    headers = lit([[*layout] for layout in MAPPING_LAYOUTS.values()])[priority]
    return read_text_table(listing, headers, MAPPING_COLUMNS).select(
        *MAPPING_COLUMNS,
        file_name.alias("origin"),
        priority.alias("priority"),
        "row_no",
    )


def read_mappings(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read all mapping files in a folder; raise ``FileNotFoundError`` if there are none.

    A mapping stored as a folder of part files is ordered by part file name.
    """
    root = Folder(spark, folder)
    existing_paths = {
        name: (root / name).path for name in MAPPING_LAYOUTS if (root / name).exists()
    }
    if not existing_paths:
        raise FileNotFoundError(f"no mapping file in {root.path}")
    return read_listed_mappings(list_data_files(spark, existing_paths))


def write_mappings(tables: Mapping[str, DataFrame], folder: PathLike) -> None:
    """Write each mapping table as ``<name>.txt``, a folder of TSV part files in row order."""
    for name, df in tables.items():
        write_text_table(df.orderBy("row_no"), f"{folder}/{name}.txt", MAPPING_HEADERS)
