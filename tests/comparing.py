"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.building import INPUTS


def require_sample_dir(name: str) -> str:
    """Return the path of a generated dataset, such as 'sf0.001', or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUTS:
            path = Path(input_dir) / f"{table.name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple((name, _normalize_value(field)) for name, field in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value.timestamp().hex() if isinstance(value, datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [round(value, 7) if isinstance(value, float) else None for value in row]
        )

    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=sort_key,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"found {actual_table.num_rows} rows, wanted {expected_table.num_rows}"
