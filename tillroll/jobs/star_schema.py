"""Model clean sales as a star schema: a fact table with product, date and customer dimensions.

The customer dimension is SCD Type 2, with a new version each time a customer's country changes.
Surrogate keys are ranks of the natural keys, so they are deterministic for a given input.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    month,
    when,
    year,
    zeroifnull,
)

from tillroll.functions.aggregates import count_distinct_with_null, n_lines, revenue
from tillroll.functions.calendar import sale_date
from tillroll.jobs.publishing import overwrite_table
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import with_global_rank
from tillroll.operators.products import select_primary_labels
from tillroll.schema import PRODUCT_KEYS
from tillroll.sources.store import StoreValidationError
from tillroll.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

CUSTOMER_VERSION_KEYS = ("customer_id", "version")
# Surrogate key of the unknown member, used for null stock codes and null dates.
UNKNOWN = 0


class StarSchema(NamedTuple):
    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    days: DataFrame


def publish_star_schema(clean_df: DataFrame, output_dir: str) -> StarSchema:
    """Overwrite the four tables under ``output_dir``, check referential integrity, and return them reloaded."""
    lines_df, metrics = materialize_with_metrics(
        clean_df.withColumn("sale_date", sale_date()), n_lines=count("*")
    )
    daily_versions_df = materialize(_build_daily_customer_versions(lines_df))
    dim_customer = overwrite_table(
        _build_customer_dimension(daily_versions_df), f"{output_dir}/customers"
    )
    dim_product = overwrite_table(
        _build_product_dimension(lines_df), f"{output_dir}/products"
    )
    dim_date = overwrite_table(
        _build_date_dimension(daily_versions_df), f"{output_dir}/days"
    )

    customer_keys_df = null_safe_join(
        daily_versions_df, dim_customer, CUSTOMER_VERSION_KEYS
    ).select("customer_id", "sale_date", "customer_key")
    joined_df = null_safe_join(
        null_safe_join(lines_df, customer_keys_df, ["customer_id", "sale_date"]),
        dim_product,
        ["stock_code"],
    )
    fact_columns = ["invoice_no", "quantity", "unit_price", "line_total"]
    fact_sales = overwrite_table(
        joined_df.select("customer_key", "product_key", _date_key(), *fact_columns),
        f"{output_dir}/facts",
    )
    release_materialized(lines_df, daily_versions_df)

    schema = StarSchema(fact_sales, dim_customer, dim_product, dim_date)
    check_referential_integrity(schema, metrics["n_lines"])
    return schema


def check_referential_integrity(schema: StarSchema, n_expected: int) -> None:
    """Raise unless, for each dimension, ``n_expected`` fact rows match exactly one dimension row."""
    for key, dimension_df in zip(
        ("customer_key", "product_key", "day_key"), schema[1:]
    ):
        unique_keys_df = dimension_df.groupBy(key).count().filter("count = 1")
        matched_df = (
            schema.facts.groupBy(key)
            .agg(n_lines())
            .join(unique_keys_df, key, "left_semi")
        )
        if (
            n_matched := matched_df.agg(zeroifnull(F.sum("n_lines"))).first()[0]
        ) != n_expected:
            raise StoreValidationError(
                f"{n_matched} facts, and not {n_expected}, match exactly one row by {key}."
            )


def sales_by_customer_version(schema: StarSchema) -> DataFrame:
    """Return the line count, distinct product count and revenue per customer version."""
    totals_df = schema.facts.groupBy("customer_key").agg(
        n_lines(),
        count_distinct_with_null("product_key").alias("n_products"),
        revenue(),
    )
    return schema.customers.join(totals_df, "customer_key").drop("customer_key")


def _build_daily_customer_versions(lines_df: DataFrame) -> DataFrame:
    """Return the most frequent ``country`` and the SCD ``version`` per customer and day.

    The version is 0 for null dates and for days before the first known country.
    """
    country_sort_key = expr(
        "IF(country IS NOT NULL AND sale_date IS NOT NULL, struct(-n_lines, country), NULL)"
    )
    daily_df = (
        lines_df.groupBy("customer_id", "sale_date", "country")
        .agg(n_lines())
        .groupBy("customer_id", "sale_date")
        .agg(F.min(country_sort_key)["country"].alias("country"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    previous_country = lag(
        last("country", ignorenulls=True).over(customer_window)
    ).over(customer_window)
    flagged_df = daily_df.withColumn(
        "moved", isnotnull("country") & ~equal_null("country", previous_country)
    )
    return flagged_df.withColumn(
        "version", count_if("moved").over(customer_window).cast("int")
    ).drop("moved")


def _build_customer_dimension(daily_versions_df: DataFrame) -> DataFrame:
    is_known = col("version") > 0
    versions_df = daily_versions_df.groupBy(*CUSTOMER_VERSION_KEYS).agg(
        F.max("country").alias("country"),
        when(is_known, F.min("sale_date")).alias("valid_from"),
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version")
    )
    versions_df = versions_df.withColumn("valid_to", when(is_known, next_valid_from))
    return with_global_rank(versions_df, CUSTOMER_VERSION_KEYS).select(
        col("rank").alias("customer_key"), *versions_df.columns
    )


def _build_product_dimension(lines_df: DataFrame) -> DataFrame:
    labels_df = select_primary_labels(
        lines_df.filter("stock_code IS NOT NULL").groupBy(*PRODUCT_KEYS).agg(n_lines())
    )
    products_df = with_global_rank(labels_df, ["stock_code"]).selectExpr(
        "rank AS product_key", "stock_code", "main_description"
    )
    return products_df.union(lines_df.sparkSession.sql(f"SELECT {UNKNOWN}, NULL, NULL"))


def _build_date_dimension(df: DataFrame) -> DataFrame:
    dates_df = (
        df.select("sale_date").union(df.sparkSession.sql("SELECT NULL")).distinct()
    )
    return dates_df.select(
        _date_key(),
        "sale_date",
        year("sale_date").alias("year"),
        month("sale_date").alias("month"),
    )


def _date_key() -> Column:
    """Encode ``sale_date`` as a yyyymmdd integer, or ``UNKNOWN`` if it is null."""
    return expr(
        f"nvl(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date), {UNKNOWN}) AS day_key"
    )
