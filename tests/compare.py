"""Compare query results as multisets of rows, and run SQL over a folder of tables."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelpledge.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = (
        tuple(
            cell.replace(tzinfo=None) if isinstance(cell, datetime) else cell
            for cell in row
        )
        for row in result
    )
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_values, [cell for cell in row if isinstance(cell, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results are the same multiset of rows, with a float tolerance of 1e-9."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ; first: {mismatches[0]}"


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns and rows as the SQL query's output."""
    expected = run_sql(data_dir, sql)
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
