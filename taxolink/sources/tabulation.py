"""Read and write the target taxonomy as a tab-separated tabulation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from taxolink.operators.concepts import target_concepts
from taxolink.sources.delimited import read_text_table, write_text_table
from taxolink.sources.files import list_data_files
from taxolink.sources.folders import PathLike

# Maps the headers of a published tabulation to DataFrame column names.
TABULATION_HEADERS = {
    "Code": "code",
    "Title": "title",
    "ClassKind": "class_kind",
    "Parent": "parent_uri",
    "Foundation URI": "foundation_uri",
    "Linearization URI": "linearization_uri",
    "IsResidual": "is_residual",
}


def read_listed_tabulation(files_df: DataFrame) -> DataFrame:
    """Read the files in a file listing into target concepts. See :func:`read_tabulation`."""
    raw_df = read_text_table(
        files_df, lit([*TABULATION_HEADERS]), TABULATION_HEADERS.values()
    )
    return target_concepts(raw_df.drop("file_path"))


def read_tabulation(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read a tabulation file or folder into target concepts, failing fast on a missing column."""
    return read_listed_tabulation(list_data_files(spark, {"tabulation": path}))


def write_tabulation(tabulation_df: DataFrame, path: PathLike) -> None:
    """Write a DataFrame of tabulation string columns in the published format."""
    write_text_table(tabulation_df, path, TABULATION_HEADERS)
