"""Named queries that fit models. Forecasts hold out the end of the history for comparison with actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    anomalies,
    categories,
    customer_outlook,
    forecasts,
    recommendations,
    segments,
)
from tillroll.plans.inputs import (
    cast_decimals_to_double,
    read_clean_history,
    read_valid_history,
)

CUTOFF = date(2024, 9, 1)
CUTOFF_MONDAY = date(2024, 9, 2)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return cast_decimals_to_double(
        segments.customer_segments(read_clean_history(spark, data_dir))
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's purchase probability for the 90 days from the cutoff. Low values indicate churn."""
    return customer_outlook.repeat_purchase_model(
        read_clean_history(spark, data_dir), CUTOFF
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spend for the 90 days from the cutoff."""
    return cast_decimals_to_double(
        customer_outlook.customer_value_forecast(
            read_clean_history(spark, data_dir), CUTOFF
        )
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per customer, excluding those they had purchased by the cutoff."""
    return recommendations.product_recommendations(
        read_valid_history(spark, data_dir), CUTOFF
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's revenue for the 13 weeks leading up to the Christmas season."""
    return cast_decimals_to_double(
        forecasts.revenue_forecast(read_clean_history(spark, data_dir), CUTOFF_MONDAY)
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unit demand per product for the three months from the cutoff."""
    return forecasts.product_demand_forecast(
        read_clean_history(spark, data_dir), CUTOFF
    )


def invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by deviation from the same customer's other orders, most anomalous first."""
    return cast_decimals_to_double(
        anomalies.invoice_anomalies(read_clean_history(spark, data_dir))
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product categories learned from descriptions and baskets."""
    return cast_decimals_to_double(
        categories.revenue_by_category(
            categories.categorise_products(read_clean_history(spark, data_dir))
        )
    )


def product_category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's learned category as a dimension table for joining to other reports."""
    return cast_decimals_to_double(
        categories.categorise_products(read_clean_history(spark, data_dir))
    )
