"""Assertions that compare a DataFrame with expected rows or a DuckDB query result."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_RELATIVE_TOLERANCE = 1e-9
_ABSOLUTE_TOLERANCE = 1e-12


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that rows match, including duplicates, with a float tolerance for summation order."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        is_match = all(
            _values_match(*values) for values in zip(row, expected_row, strict=True)
        )
        assert is_match, f"{row} instead of {expected_row}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that columns and rows match the result of ``sql`` on the tables in ``data_dir``."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns, f"{actual.columns} instead of {columns}"
    assert_rows(actual, rows, ordered)


def _normalize_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return [tuple(map(_normalize_value, row)) for row in collected]


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(
            value, expected, rel_tol=_RELATIVE_TOLERANCE, abs_tol=_ABSOLUTE_TOLERANCE
        )
    return type(value) is type(expected) and value == expected
