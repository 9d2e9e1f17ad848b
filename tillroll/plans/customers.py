"""Named queries for customer analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, similarity
from tillroll.plans.inputs import (
    HISTORY_CTES_SQL,
    cast_decimals_to_double,
    read_clean_history,
    rounded_ratio_sql,
    read_valid_history,
)


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top ten customers."""
    return cast_decimals_to_double(
        customers.customer_concentration(read_clean_history(spark, data_dir))
    )


CUSTOMER_CONCENTRATION_SQL = f"""{HISTORY_CTES_SQL},
ranked AS (
    SELECT sum(line_total) AS spent, row_number() OVER (ORDER BY sum(line_total) DESC) AS place
    FROM clean GROUP BY customer_id),
totals AS (SELECT sum(spent) FILTER (place <= 10) AS best, sum(spent) AS total FROM ranked)
SELECT best::DOUBLE AS top_revenue, total::DOUBLE AS revenue,
       {rounded_ratio_sql("100 * best", "total", 2)} AS share_pct
FROM totals"""


def customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer decile, with the highest spenders in decile 1."""
    return cast_decimals_to_double(
        customers.customer_revenue_deciles(read_clean_history(spark, data_dir))
    )


CUSTOMER_REVENUE_DECILES_SQL = f"""{HISTORY_CTES_SQL},
ranked AS (
    SELECT sum(line_total) AS spent, count(*) OVER () AS n, nullif(sum(sum(line_total)) OVER (), 0) AS total,
           row_number() OVER (ORDER BY sum(line_total) DESC, customer_id) AS place
    FROM clean GROUP BY customer_id)
SELECT (1 + 10 * (place - 1) // n)::INT AS decile, count(*) AS n_customers, sum(spent)::DOUBLE AS revenue,
       sum(spent) / total AS share, sum(sum(spent)) OVER (ORDER BY decile) / total AS cumulative_share
FROM ranked GROUP BY decile, total"""


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer, each scored from 1 to 5."""
    return cast_decimals_to_double(
        customers.customer_rfm(read_clean_history(spark, data_dir))
    )


CUSTOMER_RFM_SQL = f"""{HISTORY_CTES_SQL},
activity AS (
    SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days,
           count(DISTINCT [invoice_no]) AS n_orders, sum(line_total) AS spent, count(*) OVER () AS n
    FROM dated GROUP BY customer_id)
SELECT customer_id, recency_days, n_orders, spent::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS m_score
FROM activity"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return cast_decimals_to_double(
        customers.cohort_retention(read_clean_history(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""{HISTORY_CTES_SQL},
members AS (SELECT customer_id, date_trunc('month', min(sale_date))::DATE AS cohort_month FROM dated GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS months_since,
       count(DISTINCT customer_id) AS n_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(line_total)::DOUBLE AS revenue
FROM dated JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute month-over-month revenue change to new, reactivated, retained and churned customers."""
    return cast_decimals_to_double(
        customers.customer_revenue_bridge(read_clean_history(spark, data_dir))
    )


CUSTOMER_REVENUE_BRIDGE_SQL = f"""{HISTORY_CTES_SQL},
active AS (
    SELECT customer_id, year * 12 + month - 1 AS m, sum(line_total) AS spent,
           m = min(m) OVER (PARTITION BY customer_id) AS is_new
    FROM dated GROUP BY customer_id, m),
moves AS (
    SELECT * FROM active
    FULL JOIN (SELECT customer_id, m + 1 AS m, spent AS earlier FROM active) USING (customer_id, m))
SELECT (m // 12)::INT AS year, (m % 12 + 1)::INT AS month, sum(spent)::DOUBLE AS revenue,
       coalesce(sum(spent) FILTER (is_new), 0)::DOUBLE AS new_revenue,
       coalesce(sum(spent) FILTER (NOT is_new AND earlier IS NULL), 0)::DOUBLE AS won_back_revenue,
       coalesce(sum(spent - earlier), 0)::DOUBLE AS continuing_change,
       coalesce(sum(earlier) FILTER (spent IS NULL), 0)::DOUBLE AS lost_revenue
FROM moves GROUP BY m HAVING count(spent) > 0"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum days between purchases for each repeat customer."""
    return customers.repurchase_intervals(read_valid_history(spark, data_dir))


REPURCHASE_INTERVALS_SQL = f"""{HISTORY_CTES_SQL},
gaps AS (
    SELECT customer_id, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT customer_id, sale_date FROM dated))
SELECT customer_id, count(*) AS n_days, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap)::INT AS max_gap
FROM gaps GROUP BY customer_id HAVING count(*) > 1"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers over rolling 1-, 7- and 28-day windows."""
    return customers.rolling_active_customers(read_valid_history(spark, data_dir))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""{HISTORY_CTES_SQL},
visits AS (SELECT DISTINCT customer_id, sale_date AS seen FROM dated)
SELECT sale_date, count(DISTINCT customer_id) FILTER (seen = sale_date) AS customers_1d,
       count(DISTINCT customer_id) FILTER (seen > sale_date - 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT sale_date FROM dated) JOIN visits ON seen BETWEEN sale_date - 27 AND sale_date
GROUP BY sale_date"""


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookalike customers and possible duplicate accounts, using a 40% product overlap threshold."""
    return similarity.similar_customers(read_valid_history(spark, data_dir))
