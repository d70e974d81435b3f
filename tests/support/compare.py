"""Helpers for comparing query results with each other and with DuckDB."""

import math
import os

import duckdb

from pledgecast.schemas import TABLE_SCHEMAS
from pledgecast.sources.tables import table_path

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(sql, data_dir):
    """Run a DuckDB query and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.read_parquet(files).create_view(name)
        result = conn.sql(sql)
        duckdb_types = (str(data_type).lower() for data_type in result.types)
        spark_types = (_SPARK_TYPES.get(name, name) for name in duckdb_types)
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-14)
    return left == right
