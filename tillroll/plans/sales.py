"""Named queries for sales rankings, KPIs and revenue trends."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import kpis, rankings, trends
from tillroll.plans.inputs import (
    HISTORY_CTES_SQL,
    KPIS_SQL,
    cast_decimals_to_double,
    read_clean_history,
    rounded_ratio_sql,
    read_valid_history,
)

HOME_MARKET = "Norvalia"


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross revenue of all clean sales."""
    return cast_decimals_to_double(
        kpis.total_revenue(read_clean_history(spark, data_dir))
    )


TOTAL_REVENUE_SQL = (
    f"{HISTORY_CTES_SQL} SELECT sum(line_total)::DOUBLE AS revenue FROM clean"
)


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return rankings.top_products_by_quantity(read_clean_history(spark, data_dir))


TOP_PRODUCTS_BY_QUANTITY_SQL = f"""{HISTORY_CTES_SQL}
SELECT stock_code, description, sum(quantity)::BIGINT AS units FROM clean
GROUP BY ALL ORDER BY units DESC, stock_code, description LIMIT 10"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return cast_decimals_to_double(
        rankings.top_products_by_revenue(read_clean_history(spark, data_dir))
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""{HISTORY_CTES_SQL}
SELECT stock_code, description, sum(line_total)::DOUBLE AS revenue FROM clean
GROUP BY ALL ORDER BY revenue DESC, stock_code, description LIMIT 10"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue."""
    return cast_decimals_to_double(
        rankings.revenue_by_country(read_clean_history(spark, data_dir))
    )


REVENUE_BY_COUNTRY_SQL = f"""{HISTORY_CTES_SQL}
SELECT country, sum(line_total)::DOUBLE AS revenue FROM clean
GROUP BY ALL ORDER BY revenue DESC, country LIMIT 10"""


def revenue_by_country_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by revenue, excluding the home market."""
    return cast_decimals_to_double(
        rankings.revenue_by_country(
            read_clean_history(spark, data_dir), exclude=[HOME_MARKET]
        )
    )


REVENUE_BY_COUNTRY_EXCLUDING_SQL = f"""{HISTORY_CTES_SQL}
SELECT country, sum(line_total)::DOUBLE AS revenue FROM clean
WHERE country IS DISTINCT FROM '{HOME_MARKET}'
GROUP BY ALL ORDER BY revenue DESC, country LIMIT 10"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue."""
    return cast_decimals_to_double(
        rankings.top_customers(read_clean_history(spark, data_dir))
    )


TOP_CUSTOMERS_SQL = f"""{HISTORY_CTES_SQL}
SELECT customer_id, sum(line_total)::DOUBLE AS revenue FROM clean
GROUP BY ALL ORDER BY revenue DESC, customer_id LIMIT 10"""


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's revenue and percentage share of the total."""
    return cast_decimals_to_double(
        rankings.country_share(read_clean_history(spark, data_dir))
    )


COUNTRY_SHARE_SQL = f"""{HISTORY_CTES_SQL}
SELECT country, sum(line_total)::DOUBLE AS revenue,
       {rounded_ratio_sql("100 * sum(line_total)", "SELECT sum(line_total) FROM clean", 2)} AS share_pct
FROM clean GROUP BY country"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each country."""
    return cast_decimals_to_double(
        rankings.top_products_per_country(read_clean_history(spark, data_dir))
    )


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""{HISTORY_CTES_SQL}
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY sum(line_total) DESC, stock_code, description)::INT AS rank,
       stock_code, description, sum(line_total)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM clean GROUP BY country, stock_code, description QUALIFY rank <= 10"""


def monthly_product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 products by units sold, with their rank in the previous month."""
    return rankings.monthly_product_ranks(read_clean_history(spark, data_dir))


MONTHLY_PRODUCT_RANKS_SQL = f"""{HISTORY_CTES_SQL},
ranked AS (
    SELECT year, month, stock_code, description, sum(quantity)::BIGINT AS units,
           row_number() OVER (PARTITION BY year, month ORDER BY sum(quantity) DESC, stock_code, description) AS rank
    FROM dated GROUP BY year, month, stock_code, description)
SELECT this.year, this.month, this.rank::INT AS rank, this.stock_code, this.description, this.units,
       earlier.rank AS previous_rank
FROM ranked AS this LEFT JOIN ranked AS earlier
  ON earlier.year * 12 + earlier.month + 1 = this.year * 12 + this.month
 AND earlier.stock_code IS NOT DISTINCT FROM this.stock_code
 AND earlier.description IS NOT DISTINCT FROM this.description
WHERE this.rank <= 10"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and units for each order."""
    return cast_decimals_to_double(
        kpis.order_totals(read_clean_history(spark, data_dir))
    )


ORDER_TOTALS_SQL = f"""{HISTORY_CTES_SQL}
SELECT invoice_no, sum(line_total)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units FROM clean GROUP BY ALL"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six KPIs in a single row."""
    return cast_decimals_to_double(
        kpis.kpi_summary(read_clean_history(spark, data_dir))
    )


KPI_SUMMARY_SQL = f"{HISTORY_CTES_SQL} SELECT {KPIS_SQL} FROM clean"


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct orders."""
    return kpis.distinct_orders(read_valid_history(spark, data_dir))


DISTINCT_ORDERS_SQL = f"SELECT n_orders FROM ({KPI_SUMMARY_SQL})"


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct customers."""
    return kpis.distinct_customers(read_valid_history(spark, data_dir))


DISTINCT_CUSTOMERS_SQL = f"SELECT n_customers FROM ({KPI_SUMMARY_SQL})"


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct stock codes sold."""
    return kpis.distinct_products(read_valid_history(spark, data_dir))


DISTINCT_PRODUCTS_SQL = f"SELECT n_products FROM ({KPI_SUMMARY_SQL})"


def avg_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value."""
    return cast_decimals_to_double(
        kpis.avg_basket_value(read_clean_history(spark, data_dir))
    )


AVG_BASKET_VALUE_SQL = f"SELECT avg_basket_value FROM ({KPI_SUMMARY_SQL})"


def avg_basket_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of units per order."""
    return cast_decimals_to_double(
        kpis.avg_basket_units(read_clean_history(spark, data_dir))
    )


AVG_BASKET_UNITS_SQL = f"SELECT avg_basket_units FROM ({KPI_SUMMARY_SQL})"


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs overall and rolled up by year, month and country, for dashboards."""
    return cast_decimals_to_double(kpis.kpi_cube(read_clean_history(spark, data_dir)))


KPI_CUBE_SQL = f"""{HISTORY_CTES_SQL}
SELECT CASE grouping(country, year, month) WHEN 7 THEN 'all' WHEN 5 THEN 'year' WHEN 4 THEN 'month'
            WHEN 3 THEN 'country' WHEN 1 THEN 'country_year' ELSE 'country_month' END AS level,
       country, year, month, {KPIS_SQL}
FROM clean GROUP BY ROLLUP (country), ROLLUP (year, month) HAVING count(*) > 0"""


def basket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of order value and units per order as percentiles."""
    return cast_decimals_to_double(
        kpis.basket_percentiles(read_clean_history(spark, data_dir))
    )


BASKET_PERCENTILES_SQL = f"""{HISTORY_CTES_SQL},
orders AS (SELECT sum(line_total) AS revenue, sum(quantity) AS units FROM clean GROUP BY invoice_no),
sorted AS (
    SELECT list(revenue ORDER BY revenue) AS revenues, list(units ORDER BY units) AS sizes, count(*) AS n,
           unnest(range(1, 101)) AS p
    FROM orders HAVING n > 0)
SELECT p::INT AS percentile, revenues[(p * n + 99) // 100]::DOUBLE AS basket_value,
       sizes[(p * n + 99) // 100]::BIGINT AS basket_units
FROM sorted"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month in chronological order."""
    return cast_decimals_to_double(
        trends.monthly_revenue(read_clean_history(spark, data_dir))
    )


MONTHLY_REVENUE_SQL = f"""{HISTORY_CTES_SQL}
SELECT year, month, sum(line_total)::DOUBLE AS revenue FROM clean GROUP BY ALL ORDER BY year NULLS FIRST, month"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month growth and a seasonality index (revenue relative to the monthly average)."""
    return cast_decimals_to_double(
        trends.monthly_trend(read_clean_history(spark, data_dir))
    )


MONTHLY_TREND_SQL = f"""{HISTORY_CTES_SQL},
months AS (
    SELECT year, month, sum(line_total) AS amount, count(*) OVER () AS n, sum(sum(line_total)) OVER () AS total
    FROM dated GROUP BY year, month)
SELECT this.year, this.month, this.amount::DOUBLE AS revenue,
       {rounded_ratio_sql("100 * (this.amount - earlier.amount)", "earlier.amount", 2)} AS growth_pct,
       {rounded_ratio_sql("this.amount * this.n", "this.total", 4)} AS revenue_index
FROM months AS this LEFT JOIN months AS earlier
  ON earlier.year * 12 + earlier.month + 1 = this.year * 12 + this.month"""


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with trailing 7-day, trailing 28-day and year-to-date totals."""
    return cast_decimals_to_double(
        trends.daily_revenue_rolling(read_clean_history(spark, data_dir))
    )


DAILY_REVENUE_ROLLING_SQL = f"""{HISTORY_CTES_SQL},
days AS (SELECT sale_date, sum(line_total) AS amount FROM dated GROUP BY ALL)
SELECT this.sale_date, any_value(this.amount)::DOUBLE AS revenue,
       (sum(past.amount) FILTER (this.sale_date - past.sale_date < 7))::DOUBLE AS revenue_7d,
       (sum(past.amount) FILTER (this.sale_date - past.sale_date < 28))::DOUBLE AS revenue_28d,
       (sum(past.amount) FILTER (year(this.sale_date) = year(past.sale_date)))::DOUBLE AS revenue_ytd
FROM days AS this JOIN days AS past ON past.sale_date <= this.sale_date GROUP BY this.sale_date"""


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, customer count and revenue by weekday and hour."""
    return cast_decimals_to_double(
        trends.weekday_hour_sales(read_clean_history(spark, data_dir))
    )


WEEKDAY_HOUR_SALES_SQL = f"""{HISTORY_CTES_SQL}
SELECT isodow(invoice_ts)::INT AS weekday, hour(invoice_ts)::INT AS hour, count(DISTINCT [invoice_no]) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, sum(line_total)::DOUBLE AS revenue
FROM dated GROUP BY ALL"""


def country_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth by country and month, which controls for seasonality."""
    return cast_decimals_to_double(
        trends.country_year_over_year(read_clean_history(spark, data_dir))
    )


COUNTRY_YEAR_OVER_YEAR_SQL = f"""{HISTORY_CTES_SQL},
months AS (SELECT country, year, month, sum(line_total)::DOUBLE AS revenue FROM dated GROUP BY ALL)
SELECT this.*, earlier.revenue AS prior_revenue, this.revenue / nullif(earlier.revenue, 0) AS growth_ratio
FROM months AS this LEFT JOIN months AS earlier
  ON earlier.year + 1 = this.year AND earlier.month = this.month
 AND earlier.country IS NOT DISTINCT FROM this.country"""


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price and new or dropped products."""
    return cast_decimals_to_double(
        trends.price_volume_bridge(read_clean_history(spark, data_dir))
    )


PRICE_VOLUME_BRIDGE_SQL = f"""{HISTORY_CTES_SQL},
codes AS (
    SELECT [stock_code] AS code, year, month, sum(line_total) AS paid, sum(quantity) AS sold FROM dated GROUP BY ALL),
earlier AS (SELECT code, year + 1 AS year, month, paid AS paid_then, sold AS sold_then FROM codes),
compared AS (
    SELECT *, ({rounded_ratio_sql("paid_then * sold::BIGINT", "sold_then", 2)})::DECIMAL(32, 2) AS at_old_price
    FROM codes FULL JOIN earlier USING (code, year, month))
SELECT year, month, sum(paid_then)::DOUBLE AS prior_revenue,
       coalesce(sum(at_old_price - paid_then), 0)::DOUBLE AS volume_effect,
       coalesce(sum(paid - at_old_price), 0)::DOUBLE AS price_effect,
       coalesce(sum(paid) FILTER (paid_then IS NULL), 0)::DOUBLE AS new_products,
       coalesce(-sum(paid_then) FILTER (paid IS NULL), 0)::DOUBLE AS dropped_products,
       sum(paid)::DOUBLE AS revenue
FROM compared GROUP BY year, month HAVING count(paid) > 0 AND count(paid_then) > 0"""
