"""Helpers for comparing Spark and DuckDB results over the same input tables."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hoplake.sources.inputs import INPUT_TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(table.path(data_dir))
        if path.exists():
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_glob)).create_view(table.name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and JSON formatting."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        expected_rows = _sort_rows(expected.fetchall(), actual_df.columns)
    actual_rows = _sort_rows(actual_df.collect(), actual_df.columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sort_rows(rows: list, column_names: list[str]) -> list[tuple]:
    def normalize_value(name, value):
        return _canonicalize_json(value) if name == "record_json" else value

    def sort_key(value):
        return value is None, round(value, 7) if isinstance(value, float) else value

    rows = [tuple(map(normalize_value, column_names, row)) for row in rows]
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _canonicalize_json(text: str) -> str:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
