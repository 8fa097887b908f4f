"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def read_in_stored_order(folder: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table, preserving the on-disk row order."""
    paths = sorted(Path(folder).glob("part-*"))
    parts = [pq.read_table(path, columns=[*columns]) for path in paths]
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, comparing exact values before floating-point ones."""

    def sort_key(row):
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [round(v, 6) for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    expected = connect_duckdb(folder).sql(query)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    actual = df.collect()
    assert_same_rows(actual, expected.fetchall())
    return len(actual)
