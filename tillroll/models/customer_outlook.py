"""Predict each customer's repeat purchase probability and spend over a forecast horizon.

The models train on point-in-time customer snapshots, labelled with the activity in the following
horizon. Every training label window ends by the cutoff, which prevents data from the cutoff onwards
leaking into predictions. One snapshot is taken a year earlier to capture seasonality.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from tillroll.functions.aggregates import revenue, sum_where
from tillroll.functions.calendar import sale_date
from tillroll.operators.cleaning import drop_undated_lines
from tillroll.workspace import materialize

YEAR_DAYS = 365
RECENT_DAYS = 180
# Added to tenure to avoid overestimating the purchase frequency of new customers.
WARMUP_DAYS = 30
# Pseudo-count, in days, that shrinks a customer's spend per purchase day towards the global mean.
PRIOR_DAYS = 2
# Base L2 penalty. An additional term decays with the number of training examples.
RIDGE_PENALTY = 1e-3
# Round away floating-point noise caused by summation order during fitting.
DECIMAL_PLACES = 6


def repeat_purchase_model(
    clean: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return the purchase probability and actual outcome in the horizon for each customer seen before the cutoff."""
    snapshots = _build_customer_snapshots(clean, cutoff, horizon_days)
    bought_again = col("later_days") > 0
    return _fit_and_predict_rate(snapshots, bought_again.cast("double")).select(
        "customer_id",
        F.round("prediction", DECIMAL_PLACES).alias("probability"),
        bought_again.alias("bought_again"),
    )


def customer_value_forecast(
    clean: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return predicted and actual revenue in the horizon for each customer seen before the cutoff.

    The prediction is the expected number of purchase days times the customer's spend per purchase day.
    """
    snapshots = _build_customer_snapshots(clean, cutoff, horizon_days)
    global_mean_spend = (
        snapshots.filter("days_back = 0")
        .agg(expr("CAST(avg(spent / n_days) AS double)"))
        .scalar()
    )
    spend_per_day = (col("spent") + PRIOR_DAYS * global_mean_spend) / (
        col("n_days") + PRIOR_DAYS
    )
    return _fit_and_predict_rate(snapshots, col("later_days") / horizon_days).select(
        "customer_id",
        F.round(col("prediction") * horizon_days * spend_per_day, 2).alias(
            "predicted_revenue"
        ),
        col("later_spent").alias("actual_revenue"),
    )


def _build_customer_snapshots(
    clean: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build one row per customer and snapshot, ``days_back`` days before the cutoff; 0 is the scoring snapshot."""
    offsets = {
        0,
        horizon_days,
        2 * horizon_days,
        3 * horizon_days,
        max(YEAR_DAYS, horizon_days),
    }
    age = col("age")
    in_history = age > 0
    in_horizon = age.between(1 - horizon_days, 0)
    return materialize(
        drop_undated_lines(clean)
        .groupBy("customer_id", sale_date())
        .agg(revenue())
        .withColumn("days_back", explode(lit(sorted(offsets))))
        .withColumn("age", datediff(lit(cutoff), "sale_date") - col("days_back"))
        .groupBy("customer_id", "days_back")
        .agg(
            count_if(in_history).alias("n_days"),
            count_if(age.between(1, RECENT_DAYS)).alias("recent_days"),
            F.min(when(in_history, age)).alias("recency"),
            (F.max(age) + WARMUP_DAYS).alias("tenure"),
            sum_where(in_history, col("revenue")).alias("spent"),
            count_if(in_horizon).alias("later_days"),
            sum_where(in_horizon, col("revenue")).alias("later_spent"),
        )
        .filter("n_days > 0")
    )


def _fit_and_predict_rate(snapshots: DataFrame, label: Column) -> DataFrame:
    """Fit a binomial GLM to a label in [0, 1] on historical snapshots and add ``prediction`` to the scoring snapshot."""
    features = expr(
        f"""array(ln(recency), ln(tenure), ln(n_days), log1p(recent_days), log1p(recency * n_days / tenure),
                  log1p(spent / n_days), IF(days_back % {YEAR_DAYS} = 0, 1D, 0D))"""
    )
    examples = snapshots.withColumn("features", array_to_vector(features))
    training = examples.filter("days_back > 0").withColumn("label", label)
    scoring = examples.filter("days_back = 0")
    n_examples, label_mean, label_range = training.agg(
        count("*"), avg("label"), F.max("label") - F.min("label")
    ).first()
    if not label_range:
        return scoring.withColumn(
            "prediction", lit(label_mean) if n_examples else expr("n_days / tenure")
        )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY + 1 / n_examples, tol=1e-4
    )
    return regression.fit(training).transform(scoring)
