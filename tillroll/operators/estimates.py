"""Low-cost approximations with stated error bounds: sketches, heavy hitters and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.functions.aggregates import (
    DISTINCT_COUNT_COLUMNS,
    distinct_sketch,
    revenue,
    units,
)
from tillroll.operators.cleaning import drop_missing_stock_codes, drop_undated_lines
from tillroll.schema import MONTH_KEYS

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Number of salt buckets in which each country's sketches are partially merged before the final merge.
SKETCH_MERGE_BUCKETS = 64


def approx_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per country and overall.

    Only sketches are shuffled, and the overall row merges the per-country sketches.
    """
    sketches = [
        distinct_sketch(column).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    salted = sales.select("country", *DISTINCT_COUNT_COLUMNS.values()).withColumn(
        "lane", spark_partition_id() % SKETCH_MERGE_BUCKETS
    )
    partial_sketches = salted.groupBy("country", "lane").agg(*sketches)
    level = when(grouping("country") == 1, "all").otherwise("country").alias("level")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return (
        partial_sketches.rollup("country")
        .agg(level, *estimates)
        .select("level", "country", *DISTINCT_COUNT_COLUMNS)
    )


def monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HLL sketch of distinct ``buyers`` per stock code and month."""
    return (
        drop_missing_stock_codes(drop_undated_lines(sales))
        .groupBy("stock_code", *MONTH_KEYS)
        .agg(distinct_sketch("customer_id").alias("buyers"))
    )


def yearly_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per stock code and year by merging the monthly sketches."""
    return sketches.groupBy("stock_code", "year").agg(
        count("*").cast("int").alias("n_months"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("n_customers"),
    )


def approx_basket_quantiles(
    clean: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each country's exact order count and approximate order value percentiles."""
    quantiles = percentile_approx(
        "revenue", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        clean.groupBy("country", "invoice_no")
        .agg(revenue())
        .groupBy("country")
        .agg(
            count("*").alias("n_orders"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def best_sellers(clean: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the stock codes that account for at least ``min_share`` of all units (at most ``1 / min_share`` rows).

    Partial aggregation already reduces each task's output to one counter per code and spills to disk
    when the catalogue is large. A lossy sketch would save little, so the totals are exact.
    """
    product_units = drop_missing_stock_codes(clean).groupBy("stock_code").agg(units())
    return product_units.filter(
        col("units") / product_units.agg(F.sum("units")).scalar() >= min_share
    )


def sample_orders(lines: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all lines of a deterministic, hash-based sample of orders.

    Selection depends only on the invoice number and the seed, so Spark applies the filter at the
    scan, and a sample with a larger fraction is a superset of every smaller one.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "invoice_no"), 11) / 2.0**53
    return lines.filter(uniform_hash < fraction)
