"""Named queries for product returns."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import returns
from tillroll.plans.inputs import (
    AMOUNT,
    HISTORY_CTES_SQL,
    LINE_COLUMNS_SQL,
    LINE_AS_DOUBLES_SQL,
    cast_decimals_to_double,
    read_lines_for_cleaning,
    read_typed_history,
)

_MOVEMENTS = f"""{HISTORY_CTES_SQL},
movements AS (SELECT DISTINCT {LINE_COLUMNS_SQL} FROM typed WHERE unit_price > 0 AND quantity <> 0)"""


def gross_to_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported revenue to net revenue for each month."""
    return cast_decimals_to_double(
        returns.gross_to_net_revenue(read_lines_for_cleaning(spark, data_dir))
    )


GROSS_TO_NET_REVENUE_SQL = f"""{_MOVEMENTS}
SELECT year(invoice_ts)::INT AS year, month(invoice_ts)::INT AS month,
       sum(if(known AND quantity > 0, amount, 0))::DOUBLE AS clean_revenue,
       sum(if(known AND quantity < 0, amount, 0))::DOUBLE AS customer_returns,
       sum(if(NOT known AND quantity > 0, amount, 0))::DOUBLE AS anonymous_revenue,
       sum(if(NOT known AND quantity < 0, amount, 0))::DOUBLE AS anonymous_returns,
       sum(amount)::DOUBLE AS net_revenue
FROM (SELECT *, {AMOUNT} AS amount, customer_id IS NOT NULL AS known FROM movements) GROUP BY ALL"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate as units returned divided by units sold."""
    return returns.product_return_rates(read_lines_for_cleaning(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""{_MOVEMENTS}
SELECT stock_code, sum(greatest(quantity, 0))::BIGINT AS units_sold, -sum(least(quantity, 0))::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM movements WHERE customer_id IS NOT NULL GROUP BY stock_code"""


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return cast_decimals_to_double(
        returns.return_matching(read_typed_history(spark, data_dir))
    )


RETURN_MATCHING_SQL = f"""{_MOVEMENTS},
sales AS (
    SELECT customer_id AS buyer, stock_code AS code, invoice_no AS sale_invoice_no, invoice_ts AS sale_ts,
           quantity AS sale_quantity
    FROM clean)
SELECT {LINE_AS_DOUBLES_SQL}, sale_invoice_no, sale_ts, sale_quantity
FROM movements LEFT JOIN sales ON buyer = customer_id AND code = stock_code AND sale_ts <= invoice_ts
WHERE customer_id IS NOT NULL AND quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY {LINE_COLUMNS_SQL} ORDER BY sale_ts DESC, sale_invoice_no DESC NULLS LAST, sale_quantity DESC) = 1"""


def return_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units kept and units returned without a prior purchase, per customer and returned product."""
    return returns.return_netting(read_typed_history(spark, data_dir))


RETURN_NETTING_SQL = f"""{_MOVEMENTS},
balances AS (
    SELECT *, sum(quantity) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_ts, quantity < 0) AS balance
    FROM movements WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL)
SELECT customer_id, stock_code, sum(greatest(quantity, 0))::BIGINT AS units_bought,
       -sum(least(quantity, 0))::BIGINT AS units_returned, greatest(-min(balance), 0)::BIGINT AS units_uncovered,
       units_bought - units_returned + units_uncovered AS units_kept
FROM balances GROUP BY customer_id, stock_code HAVING min(quantity) < 0"""
