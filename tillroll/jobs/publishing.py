"""Jobs that publish sales data and return the stored rows or their totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillroll.functions.aggregates import n_lines, revenue, units
from tillroll.operators import estimates, quality
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.joins import null_safe_join
from tillroll.schema import MONTH_KEYS
from tillroll.sources import store
from tillroll.workspace import materialize


def compute_control_totals(clean_df: DataFrame) -> DataFrame:
    """Compute line count, units and revenue per month, for reconciling a store with its source."""
    return clean_df.groupBy(*MONTH_KEYS).agg(n_lines(), units(), revenue())


def merge_delivery(lines_df: DataFrame, store_path: str) -> DataFrame:
    """Clean an incremental batch, merge it into a month-partitioned store, and report rows added per month."""
    spark = lines_df.sparkSession
    before_df = materialize(
        store.current_lines(spark, store_path)
        .groupBy(*MONTH_KEYS)
        .agg(count("*").alias("n_before"))
    )
    store.merge(clean_sales(lines_df), store_path)
    after_df = compute_control_totals(store.current_lines(spark, store_path))
    return null_safe_join(after_df, before_df, MONTH_KEYS, "left").selectExpr(
        *MONTH_KEYS,
        "zeroifnull(n_before) AS n_before",
        "n_lines - zeroifnull(n_before) AS n_added",
        "revenue"
    )


def quarantine_rejected_rows(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the rows rejected by cleaning, and return its contents."""
    return overwrite_table(quality.rejected_lines(raw_df), path)


def publish_sample(lines_df: DataFrame, path: str, fraction: float = 0.1) -> DataFrame:
    """Publish the clean lines of a deterministic sample of orders, and return each order's totals."""
    stored_df, _ = store.publish(
        clean_sales(estimates.sample_orders(lines_df, fraction)), path
    )
    return stored_df.groupBy("invoice_no").agg(n_lines(), units(), revenue())


def publish_buyer_sketches(sales_df: DataFrame, path: str) -> DataFrame:
    """Write a buyer sketch per stock code and month, and return the stored sketches."""
    return overwrite_table(estimates.monthly_buyer_sketches(sales_df), path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table with ``df`` and return the reloaded table."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
