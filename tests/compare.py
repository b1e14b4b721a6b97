"""Helpers for comparing Spark and DuckDB results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with each table in the data directory registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = (
            f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
        )
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_duckdb_query(data_dir, sql)
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes] == list(
        zip(expected.columns, map(str, expected.types), strict=True)
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]} {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        diffs = [
            (i, a, b)
            for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert (
            not diffs
        ), f"row {actual_row[:4]} differs (column, actual, expected): {diffs}"


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively, including those in hidden subdirectories."""
    return set(Path(directory).rglob("*.parquet"))


def count_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot change which rows are compared."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
