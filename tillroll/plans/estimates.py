"""Named queries that use approximation to reduce compute cost within a stated error."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import publishing
from tillroll.operators import estimates
from tillroll.plans.inputs import (
    HISTORY_CTES_SQL,
    cast_decimals_to_double,
    read_clean_history,
    read_typed_history,
    read_valid_history,
)
from tillroll.workspace import create_scratch_folder


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts, per country and overall."""
    return estimates.approx_distinct_counts(read_valid_history(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct buyers per year from stored monthly sketches."""
    sketches_df = publishing.publish_buyer_sketches(
        read_valid_history(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
    return estimates.yearly_customer_reach(sketches_df)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per country."""
    return cast_decimals_to_double(
        estimates.approx_basket_quantiles(read_clean_history(spark, data_dir))
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.2% of all units sold."""
    return estimates.best_sellers(read_clean_history(spark, data_dir))


APPROX_BEST_SELLERS_SQL = f"""{HISTORY_CTES_SQL}
SELECT stock_code, sum(quantity)::BIGINT AS units FROM clean WHERE stock_code IS NOT NULL
GROUP BY stock_code QUALIFY 500 * sum(quantity) >= sum(sum(quantity)) OVER ()"""


def invoice_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines of a deterministic 10% sample of orders for exploration and return its totals."""
    return cast_decimals_to_double(
        publishing.publish_sample(
            read_typed_history(spark, data_dir), create_scratch_folder(spark, "sample")
        )
    )
