"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return its dtypes and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(parquet_path)).create_view(path.stem)
        result = conn.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def assert_matches_sql(df, data_dir, query, in_order=False):
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows, in_order)


def assert_same_rows(actual, expected, in_order=False):
    """Assert that rows match within a float tolerance, ignoring order unless ``in_order``."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not in_order:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        if len(got) != len(wanted) or not all(map(_values_match, got, wanted)):
            assert got == wanted
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
