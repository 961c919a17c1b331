"""Test helpers for collecting and comparing query results."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from math import isclose
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardcast.sources.schemas import SOURCE_TABLES, SUPPORTING_TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES | SUPPORTING_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-6
) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within `tolerance`."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 4) for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{tuple(row)} != {tuple(expected_row)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query on the tables in `data_dir`."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(tuples(df), rows)


def collect_by_stay(rows: DataFrame) -> dict[str, np.ndarray]:
    """Collect each column as a NumPy array sorted by stay ID. Array columns become matrices with NaN for nulls."""
    table = rows.toArrow().sort_by("icustay_id")
    return {
        name: np.array(
            table[name].to_pylist(), float if dtype.startswith("array") else None
        )
        for name, dtype in rows.dtypes
    }


def get_physical_plan(rows: DataFrame, *mode: str) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain(*mode)
    return buffer.getvalue()


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
