"""Helpers for comparing results regardless of row order and running reference SQL in DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from funnelmill.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each raw table in `source`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files), hive_partitioning=False).create_view(table)
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right, strict=False):
        is_equal = len(left_row) == len(right_row) and all(
            map(_values_equal, left_row, right_row)
        )
        assert (
            is_equal
        ), f"found {left_row}, wanted {right_row}; {len(left)} and {len(right)} rows"
    assert len(left) == len(right), f"found {len(left)} rows, wanted {len(right)}"


def assert_matches_sql(result: DataFrame, sql: str, source: str) -> None:
    """Assert that `result` matches the columns, types and rows of `sql` run against `source`."""
    with connect_duckdb(source) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            result.dtypes == expected_dtypes
        ), f"found {result.dtypes}, wanted {expected_dtypes}"
        assert_same_rows(result, expected.fetchall())


def run_checks_concurrently(
    check: Callable[[str], None], names: Iterable[str]
) -> dict[str, Future]:
    """Run `check` concurrently for all names. Each future's `result()` re-raises any failure."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in names}
