"""Helpers to collect Spark and DuckDB results and compare them regardless of row order."""

from __future__ import annotations

import math
from operator import itemgetter
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from meterline.sources.catalog import SOURCES

Rows = list[dict[str, Any]]


def collect_rows(result: DataFrame | Rows) -> Rows:
    return (
        [row.asDict(recursive=True) for row in result.collect()]
        if isinstance(result, DataFrame)
        else result
    )


def index_by_key(
    result: DataFrame | Rows, *key_columns: str
) -> dict[Any, dict[str, Any]]:
    """Index rows by the given columns, asserting that the key is unique."""
    rows = collect_rows(result)
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> Rows:
    with duckdb.connect() as connection:
        for source in SOURCES:
            connection.read_parquet(source.path(data_dir)).create_view(source.name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, values)) for values in result.fetchall()]


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that doubles match within a 1e-9 tolerance and everything else exactly, including column order."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: actual_row[name] if _is_close(actual_row[name], value) else value
            for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)


def _is_close(actual: Any, expected: Any) -> bool:
    return (
        isinstance(actual, float)
        and isinstance(expected, float)
        and math.isclose(actual, expected, abs_tol=1e-9)
    )


def _sort_key(row: dict[str, Any]) -> list:
    return [
        (value is not None, _sort_key(value) if isinstance(value, dict) else value)
        for value in row.values()
    ]
