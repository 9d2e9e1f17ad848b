"""Named queries for product-level analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import products
from tillroll.plans.inputs import (
    HISTORY_CTES_SQL,
    LINE_AS_DOUBLES_SQL,
    cast_decimals_to_double,
    read_clean_history,
)


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's most frequent description and its distinct description count."""
    return products.product_labels(read_clean_history(spark, data_dir))


PRODUCT_LABELS_SQL = f"""{HISTORY_CTES_SQL},
labels AS (SELECT stock_code, description, count(*) AS n FROM clean WHERE stock_code IS NOT NULL GROUP BY ALL)
SELECT stock_code, first(description ORDER BY description IS NULL, n DESC, description) AS main_description,
       coalesce(max(n) FILTER (description IS NOT NULL), 0) AS n_main,
       count(description) AS n_labels, sum(n)::BIGINT AS n_lines
FROM labels GROUP BY stock_code"""


def product_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's peak month and share of units sold in the September-December season."""
    return products.product_seasonality(read_clean_history(spark, data_dir))


PRODUCT_SEASONALITY_SQL = f"""{HISTORY_CTES_SQL},
months AS (
    SELECT stock_code, month, sum(quantity) AS sold, sum(if(month >= 9, quantity, 0)) AS in_season
    FROM dated WHERE stock_code IS NOT NULL GROUP BY stock_code, month)
SELECT stock_code, sum(sold)::BIGINT AS units, first(month ORDER BY sold DESC, month) AS peak_month,
       sum(in_season) / sum(sold) AS season_share,
       season_share / (SELECT nullif(sum(in_season), 0) / sum(sold) FROM months) AS season_index
FROM months GROUP BY stock_code"""


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on the cumulative revenue share of higher-ranked products."""
    return cast_decimals_to_double(
        products.product_abc(read_clean_history(spark, data_dir))
    )


PRODUCT_ABC_SQL = f"""{HISTORY_CTES_SQL},
ranked AS (
    SELECT stock_code, sum(line_total) AS amount, row_number() OVER best AS rank,
           sum(sum(line_total)) OVER best AS so_far, sum(sum(line_total)) OVER () AS total
    FROM clean GROUP BY stock_code WINDOW best AS (ORDER BY sum(line_total) DESC, stock_code))
SELECT stock_code, amount::DOUBLE AS revenue, rank, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN 100 * (so_far - amount) < 80 * total THEN 'A'
            WHEN 100 * (so_far - amount) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their validity periods, showing increases and promotions."""
    return cast_decimals_to_double(
        products.product_price_history(read_clean_history(spark, data_dir))
    )


PRODUCT_PRICE_HISTORY_SQL = f"""{HISTORY_CTES_SQL},
days AS (
    SELECT stock_code, sale_date, unit_price FROM dated WHERE stock_code IS NOT NULL
    GROUP BY stock_code, sale_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, sale_date ORDER BY count(*) DESC, unit_price DESC) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_date)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sale_date) AS run
    FROM days)
SELECT stock_code, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY stock_code ORDER BY min(sale_date)) AS valid_to,
       unit_price::DOUBLE AS unit_price, count(*) AS n_days
FROM runs GROUP BY stock_code, unit_price, run"""


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean lines with over ten times their product's median quantity, which may be data entry errors."""
    return cast_decimals_to_double(
        products.quantity_outliers(read_clean_history(spark, data_dir))
    )


QUANTITY_OUTLIERS_SQL = f"""{HISTORY_CTES_SQL}
SELECT {LINE_AS_DOUBLES_SQL}, median(quantity::BIGINT) OVER (PARTITION BY stock_code) AS median_quantity
FROM clean WHERE stock_code IS NOT NULL QUALIFY quantity > 10 * median_quantity"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand using log-log regression."""
    return products.price_elasticity(read_clean_history(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""{HISTORY_CTES_SQL}
SELECT stock_code, count(*) AS n_lines,
       round(regr_slope(ln(quantity), ln(unit_price::DOUBLE)), 4) AS elasticity,
       round(regr_intercept(ln(quantity), ln(unit_price::DOUBLE)), 4) AS intercept
FROM clean WHERE stock_code IS NOT NULL
GROUP BY stock_code HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 3"""
