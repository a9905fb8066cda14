"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.rows import SOURCE_TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with copies of the source tables, since Parquet filter pushdown could skip NaN."""
    conn = duckdb.connect()
    for table in SOURCE_TABLES:
        conn.register("loaded", pq.read_table(f"{data_dir}/{table.name}.parquet"))
        conn.execute(f"CREATE TABLE {table.name} AS SELECT * FROM loaded")
    return conn


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can't reorder otherwise distinct rows."""
    exact_key = repr([float if isinstance(value, float) else value for value in row])
    return exact_key, [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
