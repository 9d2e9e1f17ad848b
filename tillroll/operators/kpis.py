"""Headline KPIs. An order is a distinct invoice number; null invoice numbers count as one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tillroll.functions.aggregates import (
    DISTINCT_COUNT_COLUMNS,
    count_distinct_with_null,
    revenue,
    units,
)
from tillroll.functions.money import rounded_ratio
from tillroll.operators.ordering import exact_quantiles

CUBE_KEYS = ("country", "year", "month")
CUBE_LEVELS = {
    "all": (),
    "year": ("year",),
    "month": ("year", "month"),
    "country": ("country",),
    "country_year": ("country", "year"),
    "country_month": ("country", "year", "month"),
}


def total_revenue(clean: DataFrame) -> DataFrame:
    """Return gross revenue as the sum of line totals, each rounded to pence, or null for empty input."""
    return clean.agg(revenue())


def order_totals(clean: DataFrame) -> DataFrame:
    """Aggregate revenue and units per order."""
    return clean.groupBy("invoice_no").agg(revenue(), units())


def distinct_orders(sales: DataFrame) -> DataFrame:
    """Count distinct invoice numbers."""
    return sales.agg(count_distinct_with_null("invoice_no").alias("n_orders"))


def distinct_customers(sales: DataFrame) -> DataFrame:
    """Count distinct customers with at least one purchase."""
    return sales.agg(count_distinct_with_null("customer_id").alias("n_customers"))


def distinct_products(sales: DataFrame) -> DataFrame:
    """Count distinct stock codes sold, regardless of description."""
    return sales.agg(count_distinct_with_null("stock_code").alias("n_products"))


def avg_basket_value(clean: DataFrame) -> DataFrame:
    """Return average revenue per order, rounded to two decimal places."""
    return kpi_summary(clean).select("avg_basket_value")


def avg_basket_units(clean: DataFrame) -> DataFrame:
    """Return average units per order, rounded to one decimal place."""
    return kpi_summary(clean).select("avg_basket_units")


def kpi_summary(clean: DataFrame) -> DataFrame:
    """Return revenue, exact distinct counts of orders, customers and products, and basket averages."""
    distinct_counts = [
        count_distinct_with_null(column).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    return _with_basket_means(clean.agg(revenue(), units(), *distinct_counts))


def kpi_cube(clean: DataFrame) -> DataFrame:
    """Compute the :func:`kpi_summary` metrics for every group at each of the ``CUBE_LEVELS``.

    Distinct counts are not additive, so the distinct values are rolled up instead. Lines are
    pre-aggregated to the orders, customers and products of each country and month before being
    replicated to the coarser levels.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("revenue", "units")]
    member_structs = [
        struct(lit(name).alias("counted"), col(column).cast("string").alias("member"))
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    is_order = col("counted") == "n_orders"
    distinct_members = (
        clean.select(
            *CUBE_KEYS, "line_total", "quantity", inline(array(*member_structs))
        )
        .withColumns(
            {name: when(is_order, col(name)) for name in ("line_total", "quantity")}
        )
        .groupBy(*CUBE_KEYS, "counted", "member")
        .agg(revenue(), units())
    )
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            *(when(lit(key in level_keys), col(key)).alias(key) for key in CUBE_KEYS)
        )
        for level, level_keys in CUBE_LEVELS.items()
    ]
    totals = (
        distinct_members.select(
            inline(array(*grouping_sets)), "counted", "member", "revenue", "units"
        )
        .groupBy("level", *CUBE_KEYS, "counted", "member")
        .agg(*sum_exprs)
        .groupBy("level", *CUBE_KEYS)
        .agg(
            *sum_exprs,
            *(
                count_if(col("counted") == name).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            )
        )
    )
    return _with_basket_means(totals)


def basket_percentiles(clean: DataFrame) -> DataFrame:
    """Compute exact percentiles 1 to 100 of revenue and units per order, without interpolation."""
    quantiles = exact_quantiles(
        order_totals(clean), {"revenue": col("revenue"), "units": col("units")}, 100
    )
    return quantiles.selectExpr(
        "CAST(step AS int) AS percentile",
        "revenue AS basket_value",
        "CAST(units AS bigint) AS basket_units",
    )


def _with_basket_means(totals: DataFrame) -> DataFrame:
    n_orders = col("n_orders")
    means = {
        "avg_basket_value": rounded_ratio(col("revenue"), n_orders, 2),
        "avg_basket_units": rounded_ratio(col("units"), n_orders, 1),
    }
    return totals.withColumns(means).drop("units")
