"""Customer value, acquisition, retention and churn metrics.

Lines are aggregated to one row per customer and day or month before any window function runs.
This limits skew: even the most active customer contributes at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    median,
    months_between,
    size,
    struct,
    unix_date,
    zeroifnull,
)

from tillroll.functions.aggregates import count_distinct_with_null, revenue, sum_where
from tillroll.functions.calendar import month_index, month_start, sale_date
from tillroll.functions.money import fraction, percentage
from tillroll.operators.cleaning import drop_undated_lines
from tillroll.operators.ordering import (
    ranking_order,
    exact_quantiles,
    with_global_rank,
    top_k,
)
from tillroll.schema import MONTH_KEYS
from tillroll.workspace import materialize_with_metrics

RFM_SCORE_LEVELS = 5


def customer_concentration(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return one row with the top ``k`` customers' revenue, total revenue and their percentage share."""
    customers = clean.groupBy("customer_id").agg(revenue())
    top_customers = top_k(customers, "revenue", ["customer_id"], k).withColumnRenamed(
        "revenue", "top_revenue"
    )
    totals = customers.unionByName(top_customers, allowMissingColumns=True).agg(
        F.sum("top_revenue").alias("top_revenue"), F.sum("revenue").alias("revenue")
    )
    return totals.withColumn(
        "share_pct", percentage(col("top_revenue"), col("revenue"))
    )


def customer_revenue_deciles(clean: DataFrame) -> DataFrame:
    """Aggregate revenue by customer decile, with the highest-spending customers in decile 1."""
    customers = clean.groupBy("customer_id").agg(revenue())
    deciles = (
        with_global_rank(customers, ranking_order("revenue", ["customer_id"]))
        .groupBy(expr("CAST(1 + 10 * (rank - 1) div n_rows AS int)").alias("decile"))
        .agg(count("*").alias("n_customers"), F.sum("revenue").alias("revenue"))
    )
    running_window = Window.orderBy("decile")
    total = F.sum("revenue").over(
        running_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return deciles.withColumns(
        {
            "share": fraction(col("revenue"), total),
            "cumulative_share": fraction(F.sum("revenue").over(running_window), total),
        }
    )


def customer_activity(clean: DataFrame) -> DataFrame:
    """Compute each customer's order count, revenue and recency in days as of the dataset's latest sale."""
    customers, metrics = materialize_with_metrics(
        drop_undated_lines(clean)
        .groupBy("customer_id")
        .agg(
            F.max(sale_date()).alias("last_day"),
            count_distinct_with_null("invoice_no").alias("n_orders"),
            revenue(),
        ),
        day=F.max(unix_date("last_day")),
    )
    as_of_date = date_from_unix_date(lit(metrics["day"]))
    return customers.select(
        "customer_id",
        datediff(as_of_date, "last_day").alias("recency_days"),
        "n_orders",
        "revenue",
    )


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for each exact quintile boundary that the customer's value exceeds,
    that is, for each full 20% of customers ranking strictly lower. Ties get equal scores.
    """
    customers = customer_activity(clean)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("n_orders"),
        "m_score": col("revenue"),
    }
    quintiles = (
        exact_quantiles(customers, metrics, RFM_SCORE_LEVELS)
        .agg(collect_list(struct(*metrics)))
        .scalar()
    )
    scores = {
        name: _quantile_score(metric, col("quintiles")[name])
        for name, metric in metrics.items()
    }
    return (
        customers.withColumn("quintiles", quintiles)
        .withColumns(scores)
        .drop("quintiles")
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first purchase."""
    cohorts = (
        drop_undated_lines(clean)
        .groupBy("customer_id", month_start())
        .agg(revenue())
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month_start", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("n_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("n_customers").over(Window.partitionBy("cohort_month"))
        )
    )
    retention = fraction(cohorts.n_customers, cohorts.cohort_size).alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "n_customers",
        "cohort_size",
        retention,
        "revenue",
    )


def customer_revenue_bridge(clean: DataFrame) -> DataFrame:
    """Break down month-over-month revenue change by new, won-back, continuing and lost customers."""
    month_idx, spend = month_index(), col("revenue")
    customer_window = Window.partitionBy("customer_id").orderBy(month_idx)
    month_gap = col("months_away")
    monthly_totals = (
        drop_undated_lines(clean)
        .groupBy("customer_id", *MONTH_KEYS)
        .agg(revenue())
        .withColumns(
            {
                "months_away": month_idx - lag(month_idx).over(customer_window),
                "spent_before": lag(spend).over(customer_window),
            }
        )
        .groupBy(*MONTH_KEYS)
        .agg(
            F.sum(spend).alias("revenue"),
            sum_where(month_gap.isNull(), spend).alias("new_revenue"),
            sum_where(month_gap > 1, spend).alias("won_back_revenue"),
            sum_where(month_gap == 1, spend - col("spent_before")).alias(
                "continuing_change"
            ),
            sum_where(month_gap == 1, col("spent_before")).alias("retained"),
        )
    )
    previous_revenue = zeroifnull(
        F.max("revenue").over(Window.orderBy(month_idx).rangeBetween(-1, -1))
    )
    return monthly_totals.withColumn(
        "lost_revenue", previous_revenue - col("retained")
    ).drop("retained")


def repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Summarise the days between consecutive purchase dates for each customer with at least two."""
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    gaps = _distinct_purchase_dates(sales).withColumn(
        "gap", datediff("sale_date", lag("sale_date").over(customer_window))
    )
    customers = gaps.groupBy("customer_id").agg(
        count("*").alias("n_days"),
        avg("gap").alias("mean_gap"),
        median("gap").alias("median_gap"),
        F.max("gap").alias("max_gap"),
    )
    return customers.filter("n_days > 1")


def rolling_active_customers(
    sales: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with sales, return exact distinct customer counts over trailing windows of ``spans`` days.

    Each purchase opens an activity interval that ends after the span or at the customer's next
    purchase, whichever is first. A customer's intervals never overlap, so a running sum of start
    and end events counts each customer once, without exploding purchases into one row per day.
    """
    purchase_date = col("sale_date")
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")

    def build_event(event_date: Column, ends_span: int | None) -> Column:
        return struct(
            event_date.alias("sale_date"), lit(ends_span).cast("int").alias("ends_span")
        )

    end_events = [
        build_event(least(date_add(purchase_date, span), col("next_day")), span)
        for span in spans
    ]
    daily_counts = (
        _distinct_purchase_dates(sales)
        .withColumn("next_day", lead(purchase_date).over(customer_window))
        .select(inline(array(build_event(purchase_date, None), *end_events)))
        .groupBy("sale_date")
        .agg(
            count_if(isnull("ends_span")).alias("starts"),
            *(
                count_if(col("ends_span") == span).alias(f"ends_{span}")
                for span in spans
            ),
        )
    )
    running_window = Window.orderBy("sale_date")
    active_counts = {
        f"customers_{span}d": F.sum(
            daily_counts.starts - daily_counts[f"ends_{span}"]
        ).over(running_window)
        for span in spans
    }
    return (
        daily_counts.withColumns(active_counts)
        .filter("starts > 0")
        .select("sale_date", *active_counts)
    )


def _distinct_purchase_dates(sales: DataFrame) -> DataFrame:
    return drop_undated_lines(sales).select("customer_id", sale_date()).distinct()


def _quantile_score(metric: Column, boundaries: Column) -> Column:
    return 1 + size(F.filter(boundaries, lambda boundary: metric > boundary))
