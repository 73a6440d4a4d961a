"""Helpers for comparing DataFrames with SQL results and plain Python rows."""

from collections.abc import Iterable
from importlib import import_module
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from landfall.cli.plan_commands import PLANS

# Reference SQL for each plan that has it, read from the constant named after the plan in its sibling `_sql` module.
REFERENCE_QUERIES = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := vars(import_module(f"{plan.__module__}_sql")).get(name.upper()))
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{pattern}'"
        )
    return connection


def in_order(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, sorting nulls first and comparing float values last."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(tuple, rows), key=lambda row: repr(sort_key(row)))


def assert_rows(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that `df` contains exactly the expected rows, ignoring order and comparing floats approximately."""
    actual_rows = in_order(df.collect())
    expected_rows = in_order(expected)
    if actual_rows == expected_rows:
        return
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB result of `sql`."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_rows(df, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-8, abs=1e-8, nan_ok=True)
        if isinstance(value, float)
        else value
    )
