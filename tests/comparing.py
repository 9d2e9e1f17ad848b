"""Helpers for comparing query results against their reference SQL."""

import inspect
import math
from pathlib import Path

import duckdb

from tillroll.sources.tables import TABLE_TYPES

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(query):
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as conn:
        for table in TABLE_TYPES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        result = conn.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-12):
    """Assert that rows match in any order. NaN equals NaN, and floats may differ by a relative tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right)
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == columns
    assert_same_rows(rows(df), expected)


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]
