"""A materialized report by month and country, updated incrementally for new and late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, when

from tillroll.functions.aggregates import count_distinct_with_null, n_lines, revenue
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.joins import null_safe_join
from tillroll.schema import MONTH_KEYS, REVENUE_TYPE, to_ddl
from tillroll.sources import store

REPORT_KEYS = (*MONTH_KEYS, "country")

_REPORT_COLUMN_TYPES = {
    "year": "int",
    "month": "int",
    "country": "string",
    "n_lines": "bigint",
    "revenue": REVENUE_TYPE,
    "n_orders": "bigint",
    "n_customers": "bigint",
}


def create_report(lines_df: DataFrame, store_path: str, report_path: str) -> None:
    """Run a full refresh of the store and the report from typed invoice lines."""
    stored_df, _ = store.publish(
        clean_sales(lines_df), store_path, partition_by=MONTH_KEYS
    )
    _write_month_partitions(stored_df, report_path, overwrite="static")


def update_report(lines_df: DataFrame, store_path: str, report_path: str) -> None:
    """Merge a batch into the store and overwrite the affected month partitions of the report.

    Exact distinct counts are not additive, so those months are recomputed from the store.
    This also makes the update idempotent, even after a partial failure.
    """
    _write_month_partitions(
        store.merge(clean_sales(lines_df), store_path), report_path, overwrite="dynamic"
    )


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the stored report, which has one row per year, month and country."""
    return (
        spark.read.schema(to_ddl(_REPORT_COLUMN_TYPES))
        .parquet(report_path)
        .select(*_REPORT_COLUMN_TYPES)
    )


def diff_reports(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Mark each report row as inserted, updated or unchanged relative to a previous snapshot."""
    baseline_df = previous_df.selectExpr(
        *REPORT_KEYS, "n_lines AS previous_lines", "revenue AS previous_revenue"
    )
    status = (
        when(isnull("previous_lines"), "inserted")
        .when(col("n_lines") > col("previous_lines"), "updated")
        .otherwise("unchanged")
    )
    return (
        null_safe_join(current_df, baseline_df, REPORT_KEYS, "left")
        .withColumn("status", status)
        .drop("previous_lines")
    )


def _write_month_partitions(
    clean_df: DataFrame, report_path: str, overwrite: str
) -> None:
    orders_df = clean_df.groupBy(*REPORT_KEYS, "invoice_no", "customer_id").agg(
        n_lines(), revenue()
    )
    report_df = orders_df.groupBy(*REPORT_KEYS).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        count_distinct_with_null("invoice_no").alias("n_orders"),
        count_distinct("customer_id").alias("n_customers"),
    )
    report_df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite
    ).partitionBy(*MONTH_KEYS).parquet(report_path)
