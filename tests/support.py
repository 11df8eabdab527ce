"""Helpers for comparing Spark results with expected rows and the jobs' SQL definitions."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.builders import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, counting duplicates and comparing floats with tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str):
    """Assert that column names, types and rows match the result of ``sql`` over ``data_dir``."""
    columns = fetch_sql_rows(f"DESCRIBE {sql}", data_dir)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in columns
    ]
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual, fetch_sql_rows(sql, data_dir))


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_float_reprs,
            [value for value in row if isinstance(value, float)],
            repr(row),
        )

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=sort_key)


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
