"""Helpers for reading tables without Spark and comparing rows regardless of order."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from topicmill.sources.tables import SCHEMAS


@cache
def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table and return its rows sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        assert df.columns == columns, f"found columns {df.columns}, expected {columns}"
        assert_rows_equal(df, cursor.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
