"""Helpers for comparing Spark results with the reference SQL definitions."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str | Path):
    """Open a DuckDB connection with the directory's raw tables registered as views."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("raw_*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def query(source_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query over the directory's raw tables and return its rows."""
    return connect_duckdb(source_dir).sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str | Path) -> None:
    """Assert that the DataFrame's columns, types and rows match the SQL run on the raw tables."""
    expected = connect_duckdb(source_dir).sql(sql)
    types = (str(data_type).lower() for data_type in expected.types)
    assert df.dtypes == list(
        zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in types))
    )
    assert_same_rows(collect_rows(df), expected.fetchall())


def assert_valid_surrogate_keys(df: DataFrame, column: str) -> None:
    """Assert that the column contains unique positive integers."""
    keys = [row[0] for row in df.select(column).collect()]
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)


def reference_components(edges: list[tuple]) -> dict[object, frozenset]:
    """Map each node to its connected component by merging sets one edge at a time."""
    components: dict[object, frozenset] = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
