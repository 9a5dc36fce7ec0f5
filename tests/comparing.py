"""Helpers for comparing Spark and DuckDB query results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lauter.sources.inputs import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing doubles with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\nis not\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, str(value)) for value in row if type(value) is not float
        ]
        return non_float_keys, [
            f"{value + 0:.6g}" if type(value) is float else "" for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
