"""Named queries: functions of ``(spark, data_dir)`` that run one analysis over a directory of tables.

Amounts are computed as exact decimals and returned as doubles. Where a query can be expressed in
plain SQL, the ``<NAME>_SQL`` constant next to it holds the DuckDB equivalent, and the tests compare
the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    baskets,
    cleaning,
    customers,
    estimates,
    files,
    predictions,
    products,
    returns,
    sales,
    stores,
    streams,
)

_MODULES = (
    files,
    stores,
    cleaning,
    sales,
    customers,
    products,
    returns,
    baskets,
    estimates,
    predictions,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query_fn
        for module in _MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
