"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the query, ignoring row order."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def assert_rows(
    actual_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(actual_df.collect(), expected, tolerance)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(expected)


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(kind: pa.DataType) -> Any:
    """Normalize type differences between engines; DuckDB widens integer sums to decimal(38, 0)."""
    if pa.types.is_list(kind):
        return [_normalize_type(kind.value_type)]
    if pa.types.is_struct(kind):
        return {field.name: _normalize_type(field.type) for field in kind}
    if pa.types.is_timestamp(kind):
        return "timestamp"
    return pa.int64() if kind == pa.decimal128(38, 0) else kind


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        value for value in row if not isinstance(value, (float, list, dict, type(None)))
    ]
    float_values = [value for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_values, float_values


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()), tolerance)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b
