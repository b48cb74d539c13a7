"""Helpers for comparing job output with expected rows, ignoring order and allowing a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchmart.catalog import Job, get_expected_sql, with_feed_ctes
from matchmart.sources.feed import SCHEMAS


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as tuples of Python values, with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries of Python values, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    def format_exact(value: object) -> str:
        return repr(value.timestamp() if hasattr(value, "timestamp") else value)

    return tuple(
        f"{value + 0.0:.9g}" if isinstance(value, float) else format_exact(value)
        for value in row
    )


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, in any order."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(row) == len(expected_row) and all(
            _values_equal(left, right, tolerance)
            for left, right in zip(row, expected_row)
        )
        assert (
            is_equal
        ), f"{len(actual_rows)} rows against {len(expected_rows)} expected, first differing at\n{row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra or missing rows: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the feed's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def terms(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the feed's CTEs to get test inputs without using Spark."""
    return to_tuples(run_sql(with_feed_ctes(sql), data_dir))


def _kind(data_type: pa.DataType) -> str:
    """Normalise a type across Spark and DuckDB. DuckDB's integer sums are 128-bit, which Arrow stores as decimals."""
    if pa.types.is_list(data_type):
        return f"list of {_kind(data_type.value_type)}"
    return str(pa.int64() if data_type == pa.decimal128(38, 0) else data_type)


def assert_matches_sql(df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that `df` matches the schema and rows of the job's reference SQL for the feed in `data_dir`."""
    expected = run_sql(get_expected_sql(job), data_dir)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_kind, actual.schema.types)) == list(
        map(_kind, expected.schema.types)
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
