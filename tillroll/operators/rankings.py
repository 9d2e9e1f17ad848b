"""Sales rankings for products, countries and customers."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, struct

from tillroll.functions.aggregates import revenue, units
from tillroll.functions.calendar import month_index
from tillroll.functions.money import percentage
from tillroll.operators.cleaning import drop_undated_lines
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import top_k, top_k_per_group
from tillroll.schema import MONTH_KEYS, PRODUCT_KEYS


def top_products_by_quantity(clean: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` products by units sold."""
    return top_k(clean.groupBy(*PRODUCT_KEYS).agg(units()), "units", PRODUCT_KEYS, k)


def top_products_by_revenue(clean: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    return top_k(
        clean.groupBy(*PRODUCT_KEYS).agg(revenue()), "revenue", PRODUCT_KEYS, k
    )


def top_customers(clean: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top ``k`` customers by revenue."""
    return top_k(
        clean.groupBy("customer_id").agg(revenue()), "revenue", ["customer_id"], k
    )


def revenue_by_country(
    clean: DataFrame, k: int | None = 10, exclude: Collection[str] = ()
) -> DataFrame:
    """Return the top ``k`` countries by revenue, omitting exact matches in ``exclude``."""
    if exclude:
        clean = clean.filter(isnull("country") | ~col("country").isin(*exclude))
    return top_k(clean.groupBy("country").agg(revenue()), "revenue", ["country"], k)


def country_share(clean: DataFrame) -> DataFrame:
    """Return each country's revenue and its percentage of total revenue."""
    country_revenue = clean.groupBy("country").agg(revenue())
    total = country_revenue.agg(F.sum("revenue")).scalar()
    return country_revenue.withColumn("total", total).select(
        "country",
        "revenue",
        percentage(col("revenue"), col("total")).alias("share_pct"),
    )


def top_products_per_country(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue in each country."""
    sales = clean.groupBy("country", *PRODUCT_KEYS).agg(revenue(), units())
    top_products = top_k_per_group(sales, ["country"], "revenue", PRODUCT_KEYS, k)
    return top_products.select("country", "rank", *PRODUCT_KEYS, "revenue", "units")


def monthly_product_ranks(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` products by units, with their previous calendar month's rank, which may exceed ``k``.

    To avoid ranking entire months, the previous rank is the count of products that sort at or before
    the product in that month. Tasks count these in parallel against at most ``k`` broadcast rows per month.
    """
    sales = (
        drop_undated_lines(clean)
        .groupBy(*MONTH_KEYS, *PRODUCT_KEYS)
        .agg(units())
        .select("*", month_index())
    )
    previous_month_window = (
        Window.partitionBy(*PRODUCT_KEYS).orderBy("month_number").rangeBetween(-1, -1)
    )
    top_products = top_k_per_group(
        sales.withColumn("previous_units", F.max("units").over(previous_month_window)),
        MONTH_KEYS,
        "units",
        PRODUCT_KEYS,
        k,
    )
    previous_sort_keys = top_products.filter("previous_units IS NOT NULL").select(
        (col("month_number") - 1).alias("month_number"),
        "rank",
        _product_sort_key("previous_units").alias("mark"),
    )
    previous_ranks = (
        null_safe_join(sales, broadcast(previous_sort_keys), ["month_number"])
        .filter(_product_sort_key("units") <= col("mark"))
        .groupBy((col("month_number") + 1).alias("month_number"), "rank")
        .agg(count("*").alias("previous_rank"))
    )
    ranked = null_safe_join(
        top_products, previous_ranks, ["month_number", "rank"], "left"
    )
    return ranked.select(*MONTH_KEYS, "rank", *PRODUCT_KEYS, "units", "previous_rank")


def _product_sort_key(measure: str) -> Column:
    """Build a struct that sorts products by ``measure`` descending, with the same tie-breakers as the rankings."""
    tie_breakers = [
        expr
        for key in PRODUCT_KEYS
        for expr in (isnull(key).alias(f"no_{key}"), col(key))
    ]
    return struct((-col(measure)).alias("shortfall"), *tie_breakers)
