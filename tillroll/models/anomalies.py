"""Detect orders that are outliers relative to the same customer's other orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from tillroll.functions.aggregates import n_lines, revenue, units
from tillroll.operators.joins import null_safe_join
from tillroll.operators.ordering import ranking_order, with_global_rank
from tillroll.workspace import materialize

# Features used to score an order. All are log-transformed because orders vary multiplicatively.
FEATURE_EXPRESSIONS = {
    "value": "log1p(revenue)",
    "line_count": "ln(n_lines)",
    "quantity": "ln(largest_quantity)",
    "price": "ln(highest_price)",
}
# Pseudo-counts, in orders, that shrink a customer's mean and variance towards the global values.
PRIOR_ORDERS = 2
VARIANCE_PRIOR_ORDERS = 8
# Variance floor: allows about 10% variation even for customers whose orders are all identical.
MIN_VARIANCE = 0.01

_ORDER_KEYS = ("invoice_no", "customer_id")


def invoice_anomalies(clean: DataFrame) -> DataFrame:
    """Rank all orders by descending anomaly score.

    Each feature has a per-customer Gaussian model, fitted leave-one-out and shrunk towards the global
    distribution so new customers can be scored too. ``score`` is the largest absolute z-score and
    ``reason`` gives its feature and direction. ``usual_revenue`` is the order's expected revenue.
    """
    orders = materialize(_build_order_features(clean))
    customer_stats = orders.groupBy("customer_id").agg(
        (count("*") - 1).alias("n_others"),
        _aggregate_features("sum({0}) AS total, sum({0} * {0}) AS squares").alias(
            "own"
        ),
    )
    global_stats = orders.agg(
        _aggregate_features("avg({0}) AS mean, var_pop({0}) AS variance")
    )
    scored = (
        null_safe_join(orders, customer_stats, ["customer_id"])
        .withColumn("everyone", global_stats.scalar())
        .withColumn("usual_revenue", F.round(expm1(_expected_value("value")), 2))
        .withColumn("worst", greatest(*map(_score_feature, FEATURE_EXPRESSIONS)))
        .select(
            *_ORDER_KEYS,
            "order_ts",
            "n_lines",
            "units",
            "revenue",
            "usual_revenue",
            "worst.score",
            "worst.reason",
        )
    )
    return with_global_rank(scored, ranking_order("score", _ORDER_KEYS)).select(
        "rank", *scored.columns
    )


def _build_order_features(clean: DataFrame) -> DataFrame:
    orders = clean.groupBy(*_ORDER_KEYS).agg(
        F.min("invoice_ts").alias("order_ts"),
        n_lines(),
        units(),
        revenue(),
        F.max("quantity").alias("largest_quantity"),
        F.max("unit_price").alias("highest_price"),
    )
    return orders.withColumns(
        {
            feature: expr(expression)
            for feature, expression in FEATURE_EXPRESSIONS.items()
        }
    )


def _aggregate_features(agg_template: str) -> Column:
    """Build a struct of per-feature aggregates, substituting each feature name for ``{0}`` in ``agg_template``."""
    return struct(
        *(
            expr(f"struct({agg_template.format(feature)}) AS {feature}")
            for feature in FEATURE_EXPRESSIONS
        )
    )


def _expected_value(feature: str) -> Column:
    """Estimate a feature's mean from the customer's other orders and the global prior."""
    other_orders_sum = col(f"own.{feature}.total") - col(feature)
    return (other_orders_sum + PRIOR_ORDERS * col(f"everyone.{feature}.mean")) / (
        col("n_others") + PRIOR_ORDERS
    )


def _expected_stddev(feature: str) -> Column:
    """Estimate a feature's standard deviation from the customer's other orders and the global prior."""
    sum_sql = f"own.{feature}.total - {feature}"
    sum_squares_sql = f"own.{feature}.squares - {feature} * {feature}"
    squared_deviations = expr(
        f"{sum_squares_sql} - pow({sum_sql}, 2) / greatest(n_others, 1)"
    )
    pooled_sum_squares = squared_deviations + VARIANCE_PRIOR_ORDERS * col(
        f"everyone.{feature}.variance"
    )
    degrees_of_freedom = expr("greatest(n_others - 1, 0)") + VARIANCE_PRIOR_ORDERS
    return sqrt(greatest(pooled_sum_squares / degrees_of_freedom, lit(MIN_VARIANCE)))


def _score_feature(feature: str) -> Column:
    residual = col(feature) - _expected_value(feature)
    return struct(
        F.round(F.abs(residual) / _expected_stddev(feature), 4).alias("score"),
        when(residual < 0, f"low_{feature}")
        .otherwise(f"high_{feature}")
        .alias("reason"),
    )
