"""Helpers for comparing Spark results with DuckDB queries over the same data folder."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerspark.sources.datasets import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each dataset in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query's result, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert actual_df.dtypes == list(
            zip(relation.columns, expected_types, strict=True)
        )
        assert_same_rows(actual_df.collect(), relation.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=False,
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} is not {tuple(expected_row)}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, str(value) if isinstance(value, list) else value)
        for value in row
        if not isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
