"""Aggregate expressions shared by most reports, with their standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

# Maps each distinct-count KPI to its source column.
DISTINCT_COUNT_COLUMNS = {
    "n_orders": "invoice_no",
    "n_customers": "customer_id",
    "n_products": "stock_code",
}

# 2**14 registers: a standard error of 0.8% in at most 16 KiB.
SKETCH_PRECISION = 14


def revenue() -> Column:
    return F.sum("line_total").alias("revenue")


def units() -> Column:
    return F.sum("quantity").alias("units")


def n_lines() -> Column:
    return count("*").alias("n_lines")


def count_distinct_with_null(column: str) -> Column:
    """Return the exact distinct count, treating null as one value."""
    has_null = count("*") > count(column)
    return count_distinct(column) + has_null.cast("bigint")


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch. Values are hashed first so that null and '' count too."""
    return hll_sketch_agg(xxhash64(column), SKETCH_PRECISION)


def approx_distinct_counts() -> list[Column]:
    """Return approximate distinct counts of orders, customers and products."""
    return [
        hll_sketch_estimate(distinct_sketch(column)).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
