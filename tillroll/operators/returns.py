"""Analysis of returns and refunds, which gross revenue excludes.

These operators take typed lines rather than clean ones, since cleaning drops returns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, zeroifnull

from tillroll.functions.aggregates import sum_where
from tillroll.functions.calendar import sale_date
from tillroll.functions.money import fraction
from tillroll.operators.cleaning import (
    drop_missing_stock_codes,
    get_customer_returns,
    drop_undated_lines,
    drop_duplicate_lines,
    has_customer,
    has_positive_price,
    filter_valid_sales,
    with_calendar,
    with_line_total,
)
from tillroll.operators.joins import null_safe_join
from tillroll.schema import CUSTOMER_PRODUCT_KEYS, LINE_COLUMNS, MONTH_KEYS
from tillroll.workspace import materialize


def gross_to_net_revenue(lines: DataFrame) -> DataFrame:
    """Reconcile reported revenue to net revenue per month, breaking out returns and anonymous transactions."""
    amount = col("line_total")
    is_known_customer = has_customer()
    is_sale = col("quantity") > 0
    return (
        with_calendar(with_line_total(_get_stock_movements(lines)))
        .groupBy(*MONTH_KEYS)
        .agg(
            sum_where(is_known_customer & is_sale, amount).alias("clean_revenue"),
            sum_where(is_known_customer & ~is_sale, amount).alias("customer_returns"),
            sum_where(~is_known_customer & is_sale, amount).alias("anonymous_revenue"),
            sum_where(~is_known_customer & ~is_sale, amount).alias("anonymous_returns"),
            F.sum(amount).alias("net_revenue"),
        )
    )


def product_return_rates(lines: DataFrame) -> DataFrame:
    """Compute unit return rates per stock code for known customers. The rate is null if no units were sold."""
    product_units = (
        _get_stock_movements(lines.filter(has_customer()))
        .groupBy("stock_code")
        .agg(*_unit_flow_aggregates("units_sold"))
    )
    return product_units.withColumn(
        "return_rate", fraction(product_units.units_returned, product_units.units_sold)
    )


def return_matching(lines: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that stock code at or before it, if any.

    Timestamp ties are broken by highest invoice number, then highest quantity.
    To avoid joining each return to all earlier purchases, both are unioned into one timeline and the
    latest purchase is forward-filled.
    """
    returns = materialize(get_customer_returns(lines))
    event_keys = [*CUSTOMER_PRODUCT_KEYS, "invoice_ts"]
    purchases = _get_purchases_for_returns(returns, lines).select(
        *event_keys, struct("invoice_ts", "invoice_no", "quantity").alias("sale")
    )
    timeline = (
        purchases.unionByName(
            drop_missing_stock_codes(drop_undated_lines(returns)).select(*event_keys),
            allowMissingColumns=True,
        )
        .groupBy(*event_keys)
        .agg(F.max("sale").alias("sale"))
    )
    latest_purchases = _with_running_aggregate(timeline, "sale", F.max).select(
        *event_keys, greatest("earlier_days", "same_day").alias("sale")
    )
    return null_safe_join(returns, latest_purchases, event_keys, "left").selectExpr(
        *LINE_COLUMNS,
        "sale.invoice_no AS sale_invoice_no",
        "sale.invoice_ts AS sale_ts",
        "sale.quantity AS sale_quantity",
    )


def return_netting(lines: DataFrame) -> DataFrame:
    """Net returns against the running unit balance per customer and stock code, applying purchases first on ties.

    The balance is floored at zero. Returned units not covered by purchases equal the largest deficit
    in the unclamped running sum, so no row-by-row iteration is needed.
    """
    returns = materialize(
        drop_missing_stock_codes(drop_undated_lines(get_customer_returns(lines)))
    )
    timeline = (
        drop_duplicate_lines(_get_purchases_for_returns(returns, lines))
        .unionByName(returns)
        .groupBy(*CUSTOMER_PRODUCT_KEYS, "invoice_ts")
        .agg(*_unit_flow_aggregates("units_bought"), F.sum("quantity").alias("change"))
    )
    balance = zeroifnull("earlier_days") + col("same_day")
    return (
        _with_running_aggregate(timeline, "change", F.sum)
        .groupBy(*CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.sum("units_bought").alias("units_bought"),
            F.sum("units_returned").alias("units_returned"),
            greatest(-F.min(balance), lit(0)).alias("units_uncovered"),
        )
        .withColumn(
            "units_kept", expr("units_bought - units_returned + units_uncovered")
        )
    )


def _get_stock_movements(lines: DataFrame) -> DataFrame:
    return drop_duplicate_lines(
        lines.filter(has_positive_price() & (col("quantity") != 0))
    )


def _unit_flow_aggregates(units_sold_alias: str) -> list[Column]:
    quantity = col("quantity").cast("bigint")
    return [
        sum_where(quantity > 0, quantity).alias(units_sold_alias),
        sum_where(quantity < 0, -quantity).alias("units_returned"),
    ]


def _get_purchases_for_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Select dated purchases for the small subset of customer-product keys that have a return."""
    return drop_undated_lines(
        null_safe_join(
            drop_missing_stock_codes(filter_valid_sales(lines)),
            returns.select(*CUSTOMER_PRODUCT_KEYS).distinct(),
            CUSTOMER_PRODUCT_KEYS,
            "left_semi",
        )
    )


def _with_running_aggregate(
    timeline: DataFrame, column: str, agg_func: Callable[[Column | str], Column]
) -> DataFrame:
    """Add a running aggregate of ``column`` in two parts: ``earlier_days`` and ``same_day``.

    The timeline has one row per customer-product key and second. Partitioning by day bounds each
    window by the seconds in a day or the number of calendar days, even for heavily skewed keys.
    """
    timeline = materialize(timeline.select("*", sale_date()))
    day_keys = [*CUSTOMER_PRODUCT_KEYS, "sale_date"]
    preceding_days_window = (
        Window.partitionBy(*CUSTOMER_PRODUCT_KEYS)
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_values = timeline.groupBy(*day_keys).agg(
        agg_func(agg_func(column)).over(preceding_days_window).alias("earlier_days")
    )
    intraday_window = Window.partitionBy(*day_keys).orderBy("invoice_ts")
    return timeline.withColumn("same_day", agg_func(column).over(intraday_window)).join(
        opening_values, day_keys
    )
