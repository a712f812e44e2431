"""Helpers for comparing results against DuckDB and hand-written expected rows."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rainledger.schemas import INPUT_TABLES


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in `input_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def to_normalized_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, converting timezone-aware timestamps to naive UTC and lists to tuples."""

    def normalize_value(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return tuple(value) if isinstance(value, list) else value

    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *[map(normalize_value, column.to_pylist()) for column in table.columns],
            strict=True,
        )
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats to nine significant digits."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = sorted(to_normalized_rows(actual), key=sort_key)
    expected_rows = sorted(
        to_normalized_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=sort_key,
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or (
            len(left) == len(right) and all(map(values_equal, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` on the tables in `input_dir`."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).removeprefix("large_").partition("[")[0])
            for field in table.schema
        ]

    expected = connect_duckdb(input_dir).sql(sql).to_arrow_table()
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_rows_equal(actual, to_normalized_rows(expected))
