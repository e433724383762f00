"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

import inspect
import math
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from types import ModuleType

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from yieldlab.crosscheck import load_duckdb_sql, load_shared_sql
from yieldlab.sources.dataset import TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
    "STRUCT(card VARCHAR, worn BOOLEAN)": "struct<card:string,worn:boolean>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset's tables loaded."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


@cache
def valid_tests(data_dir: str, finite: bool = False) -> pd.DataFrame:
    """Query DuckDB for the valid test events and their event times."""
    with connect(data_dir) as connection:
        tests = connection.sql(
            load_shared_sql("finite_tests" if finite else "valid_tests")
        ).df()
    return tests.astype({"passed": "boolean"})


def sql_query_params(*modules: ModuleType) -> list:
    """Return a pytest parameter for each query in the modules that has equivalent DuckDB SQL."""
    return [
        pytest.param(query, id=name)
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and load_duckdb_sql(query)
    ]


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that the query matches its DuckDB SQL in schema, rows and, if sorted, row order."""
    sql = load_duckdb_sql(query)
    actual = query(spark, data_dir)
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        ordered = re.search("^ORDER BY", sql, re.MULTILINE) is not None
        rows = (row.asDict(recursive=True).values() for row in actual.collect())
        assert_rows_equal(rows, expected.fetchall(), ordered)


def assert_rows_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, allowing for float summation error."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def brute_force_components(edges: Iterable[tuple]) -> list[set]:
    """Find the connected components by brute force, as sets of nodes."""
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes.isdisjoint(edge)]
        components.append(set(edge).union(*overlapping))
    return components


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
