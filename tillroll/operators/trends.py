"""Revenue trends over time.

Window functions here run on daily or monthly aggregates, so window size is bounded by the date
range regardless of the number of invoice lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hour,
    unix_date,
    weekday,
    year,
)

from tillroll.functions.aggregates import (
    count_distinct_with_null,
    revenue,
    sum_where,
    units,
)
from tillroll.functions.calendar import month_index, sale_date
from tillroll.functions.money import fraction, percentage, rounded_ratio
from tillroll.operators.cleaning import drop_undated_lines
from tillroll.schema import MONTH_KEYS


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Return revenue per month with sales, oldest first. Undated lines form a null month that sorts first."""
    return clean.groupBy(*MONTH_KEYS).agg(revenue()).orderBy(*MONTH_KEYS)


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Compute growth over the previous calendar month and revenue relative to the monthly mean."""
    month_window = Window.orderBy(month_index())
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "previous": F.max("revenue").over(month_window.rangeBetween(-1, -1)),
        "total": F.sum("revenue").over(unbounded_window),
        "n_months": count("*").over(unbounded_window),
    }
    monthly_df = (
        drop_undated_lines(clean)
        .groupBy(*MONTH_KEYS)
        .agg(revenue())
        .withColumns(window_cols)
    )
    return monthly_df.select(
        *MONTH_KEYS,
        "revenue",
        percentage(monthly_df.revenue - monthly_df.previous, monthly_df.previous).alias(
            "growth_pct"
        ),
        rounded_ratio(
            monthly_df.revenue * monthly_df.n_months, monthly_df.total, 4
        ).alias("revenue_index"),
    )


def daily_revenue_rolling(clean: DataFrame) -> DataFrame:
    """Return revenue per day with sales, plus rolling 7- and 28-calendar-day and year-to-date totals."""
    date_window = Window.orderBy(unix_date("sale_date"))
    ytd_window = date_window.partitionBy(year("sale_date"))
    daily_df = drop_undated_lines(clean).groupBy(sale_date()).agg(revenue())
    return daily_df.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(date_window.rangeBetween(-27, 0)),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def weekday_hour_sales(clean: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by weekday (1 is Monday) and hour of the day."""
    time_keys = [
        (weekday(sale_date()) + 1).alias("weekday"),
        hour("invoice_ts").alias("hour"),
    ]
    orders_df = (
        drop_undated_lines(clean)
        .groupBy(*time_keys, "invoice_no", "customer_id")
        .agg(revenue())
    )
    return orders_df.groupBy("weekday", "hour").agg(
        count_distinct_with_null("invoice_no").alias("n_orders"),
        count_distinct("customer_id").alias("n_customers"),
        F.sum("revenue").alias("revenue"),
    )


def country_year_over_year(clean: DataFrame) -> DataFrame:
    """Compare each country's monthly revenue with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("country", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        drop_undated_lines(clean)
        .groupBy("country", *MONTH_KEYS)
        .agg(revenue())
        .withColumn("prior_revenue", F.max("revenue").over(prior_year_window))
        .withColumn("growth_ratio", fraction(col("revenue"), col("prior_revenue")))
    )


def price_volume_bridge(clean: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price and assortment effects.

    For a stock code sold in both periods, ``volume_effect`` is the change in units valued at the
    prior-year mean price and ``price_effect`` is the remainder. Other stock codes count towards
    ``new_products`` or ``dropped_products``. The four components sum exactly to the change.
    Months with no prior-year data are excluded.
    """
    prior_year_window = Window.orderBy("year").rangeBetween(-1, -1)
    prior_year_cols = {
        f"earlier_{metric}": F.max(metric).over(
            prior_year_window.partitionBy("stock_code", "month")
        )
        for metric in ("revenue", "units")
    }
    product_month_df = (
        drop_undated_lines(clean)
        .groupBy("stock_code", *MONTH_KEYS)
        .agg(revenue(), units())
        .withColumns(prior_year_cols)
    )
    has_prior_sales = product_month_df.earlier_units.isNotNull()
    revenue_at_prior_price = rounded_ratio(
        product_month_df.earlier_revenue * product_month_df.units,
        product_month_df.earlier_units,
        2,
    )
    monthly_df = product_month_df.groupBy(*MONTH_KEYS).agg(
        F.max(F.sum("revenue"))
        .over(prior_year_window.partitionBy("month"))
        .alias("prior_revenue"),
        sum_where(
            has_prior_sales, revenue_at_prior_price - product_month_df.earlier_revenue
        ).alias("volume_effect"),
        sum_where(
            has_prior_sales, product_month_df.revenue - revenue_at_prior_price
        ).alias("price_effect"),
        sum_where(~has_prior_sales, product_month_df.revenue).alias("new_products"),
        sum_where(has_prior_sales, product_month_df.earlier_revenue).alias("continued"),
        F.sum("revenue").alias("revenue"),
    )
    dropped_products_col = (monthly_df.continued - monthly_df.prior_revenue).alias(
        "dropped_products"
    )
    effect_cols = [
        "volume_effect",
        "price_effect",
        "new_products",
        dropped_products_col,
    ]
    return monthly_df.filter("prior_revenue IS NOT NULL").select(
        *MONTH_KEYS, "prior_revenue", *effect_cols, "revenue"
    )
