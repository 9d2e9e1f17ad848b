"""Product analytics per stock code: descriptions, pricing, seasonality and ABC classification."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lead,
    log,
    max_by,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from tillroll.functions.aggregates import n_lines, revenue, sum_where, units
from tillroll.functions.calendar import sale_date
from tillroll.functions.money import fraction
from tillroll.operators.cleaning import drop_missing_stock_codes, drop_undated_lines
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import ranking_order, with_global_rank
from tillroll.schema import LINE_COLUMNS, PRODUCT_KEYS

HOLIDAY_SEASON_MONTHS = (9, 10, 11, 12)


def product_labels(clean: DataFrame) -> DataFrame:
    """Return the most frequent description per stock code, taking the lexicographically smallest on ties."""
    return select_primary_labels(
        drop_missing_stock_codes(clean).groupBy(*PRODUCT_KEYS).agg(n_lines())
    )


def select_primary_labels(label_counts: DataFrame) -> DataFrame:
    """Compute :func:`product_labels` from pre-aggregated ``n_lines`` per stock code and description."""
    sort_key = when(
        isnotnull("description"),
        struct((-label_counts.n_lines).alias("shortfall"), "description"),
    )
    products = label_counts.groupBy("stock_code").agg(
        F.min(sort_key).alias("main"),
        count("description").alias("n_labels"),
        F.sum("n_lines").alias("n_lines"),
    )
    return products.selectExpr(
        "stock_code",
        "main.description AS main_description",
        "zeroifnull(-main.shortfall) AS n_main",
        "n_labels",
        "n_lines",
    )


def product_seasonality(
    clean: DataFrame, season_months: Collection[int] = HOLIDAY_SEASON_MONTHS
) -> DataFrame:
    """Return each stock code's peak month and its share of units in ``season_months`` relative to the overall share."""
    monthly_units = (
        drop_missing_stock_codes(drop_undated_lines(clean))
        .groupBy("stock_code", "month")
        .agg(units())
    )
    season_share = fraction(
        sum_where(col("month").isin(*season_months), col("units")), F.sum("units")
    )
    products = monthly_units.groupBy("stock_code").agg(
        F.sum("units").alias("units"),
        max_by("month", struct("units", -col("month"))).alias("peak_month"),
        season_share.alias("season_share"),
    )
    return products.withColumn(
        "season_index",
        fraction(products.season_share, monthly_units.agg(season_share).scalar()),
    )


def product_abc(clean: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Classify stock codes by cumulative revenue share: A until ``a_pct`` is reached, B until ``b_pct``, then C."""
    product_revenue = clean.groupBy("stock_code").agg(revenue())
    ranked = with_global_rank(
        product_revenue, ranking_order("revenue", ["stock_code"]), ["revenue"]
    )
    preceding_revenue = ranked.running_revenue - ranked.revenue
    total = ranked.total_revenue
    abc_class = (
        when(preceding_revenue * 100 < total * a_pct, "A")
        .when(preceding_revenue * 100 < total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        "revenue",
        "rank",
        fraction(ranked.running_revenue, total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def product_price_history(clean: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each stock code.

    The daily price is the most frequent by line count, taking the highest on ties. Days without
    sales do not end a period, and the latest period has a null ``valid_to``.
    """
    daily_prices = (
        drop_missing_stock_codes(drop_undated_lines(clean))
        .groupBy("stock_code", sale_date(), "unit_price")
        .agg(n_lines())
        .groupBy("stock_code", "sale_date")
        .agg(F.max(struct("n_lines", "unit_price"))["unit_price"].alias("unit_price"))
    )
    history_window = Window.partitionBy("stock_code").orderBy("sale_date")
    price_changed = ~daily_prices.unit_price.eqNullSafe(
        lag("unit_price").over(history_window)
    )
    periods = (
        daily_prices.withColumn(
            "repriced_on", when(price_changed, daily_prices.sale_date)
        )
        .withColumn("valid_from", F.max("repriced_on").over(history_window))
        .groupBy("stock_code", "valid_from", "unit_price")
        .agg(count("*").alias("n_days"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("stock_code").orderBy("valid_from")
    )
    return periods.select(
        "stock_code", "valid_from", valid_to.alias("valid_to"), "unit_price", "n_days"
    )


def quantity_outliers(clean: DataFrame, factor: float = 10) -> DataFrame:
    """Return lines whose quantity exceeds ``factor`` times the exact median for their stock code."""
    lines = drop_missing_stock_codes(clean)
    lines_with_median = null_safe_join(lines, _median_quantities(lines), ["stock_code"])
    return lines_with_median.filter(
        col("quantity") > factor * col("median_quantity")
    ).select(*LINE_COLUMNS, "median_quantity")


def price_elasticity(
    clean: DataFrame, min_lines: int = 30, min_prices: int = 3
) -> DataFrame:
    """Fit an OLS regression of log quantity on log price per stock code with enough lines and distinct prices."""
    log_quantity = log("quantity")
    log_price = log("unit_price")
    fits = (
        drop_missing_stock_codes(clean)
        .groupBy("stock_code")
        .agg(
            n_lines(),
            F.round(regr_slope(log_quantity, log_price), 4).alias("elasticity"),
            F.round(regr_intercept(log_quantity, log_price), 4).alias("intercept"),
            count_distinct("unit_price").alias("n_prices"),
        )
    )
    return fits.filter(
        (fits.n_lines >= min_lines) & (fits.n_prices >= min_prices)
    ).drop("n_prices")


def _median_quantities(lines: DataFrame) -> DataFrame:
    """Compute each stock code's median from a histogram, so only distinct quantities need to be sorted."""
    running_window = Window.partitionBy("stock_code").orderBy("quantity")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lines.groupBy("stock_code", "quantity")
        .agg(n_lines())
        .withColumns(
            {
                "through": F.sum("n_lines").over(running_window),
                "total": F.sum("n_lines").over(full_window),
            }
        )
        .filter("total BETWEEN 2 * (through - n_lines) AND 2 * through")
        .groupBy("stock_code")
        .agg(avg("quantity").alias("median_quantity"))
    )
