"""Helpers shared by the tests."""

import contextlib
import math
import random
from collections.abc import Iterable, Iterator
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from taxolink.schemas import PREDICTION_SCHEMA


def records(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def collect_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = (
        tuple(row.values()) for row in records(frame.select(*columns or frame.columns))
    )
    return sort_rows(rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as :func:`collect_tuples`, with nulls first."""
    return sorted(rows, key=_sort_key)


def make_run_df(
    spark: SparkSession, rows: list[tuple], run_id: str = "20260101_000000"
) -> DataFrame:
    """Build a run's predictions from (source_code, target_code, rank, score) tuples."""
    prediction_rows = [(run_id, *row, 1.0, row[3] < 0.01) for row in rows]
    return spark.createDataFrame(prediction_rows, f"run_id string, {PREDICTION_SCHEMA}")


def make_mapping_df(spark: SparkSession, *pairs: tuple[str, str]) -> DataFrame:
    return spark.createDataFrame(pairs, "source_code string, target_code string")


@contextlib.contextmanager
def bytes_kept(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the sizes of new files in the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sizes = []
    existing_paths = set(checkpoint_dir.rglob("*"))
    yield sizes
    for path in set(checkpoint_dir.rglob("*")) - existing_paths:
        with contextlib.suppress(FileNotFoundError):
            sizes.append(path.stat().st_size if path.is_file() else 0)


def generate_titles(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate (code, title) pairs, each title 12 random words (about 100 characters) long."""
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(60)]
    rng.seed(seed)
    return [(f"C{n}", " ".join(rng.sample(vocabulary, 12))) for n in range(count)]


def read_stored_rows(directory: Path, table: str) -> list[dict]:
    return pq.read_table(directory / f"{table}.parquet").to_pylist()


def read_official_pairs(directory: Path) -> set[tuple[str, str]]:
    rows = read_stored_rows(directory, "map_single") + read_stored_rows(
        directory, "map_multiple"
    )
    return {(row["source_code"] or "", row["target_code"] or "") for row in rows}


def run_sql(directory: Path, statement: str) -> list[dict]:
    """Run a DuckDB statement with the directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in directory.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def _sort_key(values: Iterable) -> list:
    """Build a key that compares non-float values first, so rounding errors cannot reorder rows."""
    values = list(values)
    exact_keys = [
        (v is not None, v) if not isinstance(v, float) else (True, 0) for v in values
    ]
    return [*exact_keys, *(round(v, 7) for v in values if isinstance(v, float))]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order: same columns, same types and floats within 1e-9."""
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


@contextlib.contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def stopping_at(owner: object, step: str) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to raise InterruptedError and assert that the block raises it."""
    with mock.patch.object(owner, step, side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield
