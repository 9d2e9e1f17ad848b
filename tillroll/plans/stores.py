"""Named queries that write the sales history to a scratch folder and query the persisted data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import erasure, monthly_report, publishing, star_schema
from tillroll.operators import kpis
from tillroll.operators.cleaning import clean_sales
from tillroll.plans.inputs import (
    CLEAN_AS_DOUBLES_SQL,
    HISTORY_CTES_SQL,
    KPIS_SQL,
    TOTALS_SQL,
    cast_decimals_to_double,
    read_clean_history,
    clean_sql,
    read_lines_for_cleaning,
    typed_sql,
)
from tillroll.schema import MONTH_KEYS, RAW_COLUMNS
from tillroll.sources import csv_files, store
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize, create_scratch_folder

PEAK_SEASON = ((2024, 9), (2024, 11))
LAPSED_BEFORE = date(2023, 12, 1)

_HISTORY_AND_FEED = f"""{HISTORY_CTES_SQL},
feed AS ({typed_sql("invoice_feed")}),
merged AS (
    SELECT *, true AS is_old FROM clean
    UNION ALL
    SELECT *, false FROM ({clean_sql("feed")} EXCEPT SELECT * FROM clean))"""


def raw_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw history to a CSV archive and read it back."""
    archive_path = create_scratch_folder(spark, "archive")
    csv_files.write_raw_csv(
        read_table(spark, data_dir, "invoice_lines", spread_by=RAW_COLUMNS),
        archive_path,
    )
    return csv_files.read_raw_csv(spark, archive_path)


RAW_CSV_ARCHIVE_SQL = """
SELECT nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, quantity, nullif(invoice_date, '') AS invoice_date,
       unit_price, customer_id, nullif(country, '') AS country
FROM invoice_lines"""


def clean_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean invoice lines to the Parquet store and read them back."""
    return cast_decimals_to_double(_publish_and_read_store(spark, data_dir))


CLEAN_PARQUET_ROUNDTRIP_SQL = (
    f"{HISTORY_CTES_SQL} SELECT {CLEAN_AS_DOUBLES_SQL} FROM clean"
)


def clean_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate a new store, then return its monthly control totals."""
    return cast_decimals_to_double(
        publishing.compute_control_totals(_publish_and_read_store(spark, data_dir))
    )


CLEAN_STORE_PUBLISH_SQL = (
    f"{HISTORY_CTES_SQL} SELECT year, month, {TOTALS_SQL} FROM clean GROUP BY ALL"
)


def store_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for September to November 2024, reading only those months' partitions."""
    store_path = create_scratch_folder(spark, "store")
    store.write_clean_parquet(
        read_clean_history(spark, data_dir), store_path, partition_by=MONTH_KEYS
    )
    return cast_decimals_to_double(
        kpis.kpi_summary(store.read_period(spark, store_path, *PEAK_SEASON))
    )


STORE_PERIOD_REPORT_SQL = f"{HISTORY_CTES_SQL} SELECT {KPIS_SQL} FROM clean WHERE year = 2024 AND month BETWEEN 9 AND 11"


def clean_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored history and report existing rows, inserted rows and revenue per month."""
    store_path = create_scratch_folder(spark, "store")
    store.write_clean_parquet(
        read_clean_history(spark, data_dir), store_path, partition_by=MONTH_KEYS
    )
    return cast_decimals_to_double(
        publishing.merge_delivery(
            read_lines_for_cleaning(spark, data_dir, "invoice_feed"), store_path
        )
    )


CLEAN_STORE_MERGE_SQL = f"""{_HISTORY_AND_FEED}
SELECT year, month, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_added,
       sum(line_total)::DOUBLE AS revenue
FROM merged GROUP BY ALL"""


def clean_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the store, compact the resulting small files and return monthly control totals."""
    store_path = create_scratch_folder(spark, "store")
    store.write_clean_parquet(
        read_clean_history(spark, data_dir), store_path, partition_by=MONTH_KEYS
    )
    store.merge(
        clean_sales(read_lines_for_cleaning(spark, data_dir, "invoice_feed")),
        store_path,
    )
    store.compact(spark, store_path)
    return cast_decimals_to_double(
        publishing.compute_control_totals(store.read_clean_parquet(spark, store_path))
    )


CLEAN_STORE_COMPACT_SQL = (
    f"{_HISTORY_AND_FEED} SELECT year, month, {TOTALS_SQL} FROM merged GROUP BY ALL"
)


def monthly_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored report by month and country, and return each row with its change status."""
    scratch_dir = create_scratch_folder(spark, "report")
    store_path = f"{scratch_dir}/store"
    report_path = f"{scratch_dir}/report"
    monthly_report.create_report(
        read_lines_for_cleaning(spark, data_dir), store_path, report_path
    )
    previous_report = materialize(monthly_report.read_report(spark, report_path))
    monthly_report.update_report(
        read_lines_for_cleaning(spark, data_dir, "invoice_feed"),
        store_path,
        report_path,
    )
    return cast_decimals_to_double(
        monthly_report.diff_reports(
            monthly_report.read_report(spark, report_path), previous_report
        )
    )


MONTHLY_REPORT_UPSERT_SQL = f"""{_HISTORY_AND_FEED}
SELECT year, month, country, count(*) AS n_lines, sum(line_total)::DOUBLE AS revenue,
       count(DISTINCT [invoice_no]) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       (sum(line_total) FILTER (is_old))::DOUBLE AS previous_revenue,
       CASE WHEN bool_and(is_old) THEN 'unchanged' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS status
FROM merged GROUP BY year, month, country"""


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema and return sales per customer dimension version (SCD Type 2 on country)."""
    schema = star_schema.publish_star_schema(
        read_clean_history(spark, data_dir), create_scratch_folder(spark, "star")
    )
    return cast_decimals_to_double(star_schema.sales_by_customer_version(schema))


SALES_STAR_SCHEMA_SQL = f"""{HISTORY_CTES_SQL},
homes AS (
    SELECT customer_id, sale_date, country FROM dated WHERE country IS NOT NULL GROUP BY customer_id, sale_date, country
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY count(*) DESC, country) = 1),
moves AS (
    SELECT * FROM homes
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY sale_date)),
versions AS (
    SELECT customer_id, row_number() OVER own AS version, country, sale_date AS valid_from,
           lead(sale_date) OVER own AS valid_to
    FROM moves WINDOW own AS (PARTITION BY customer_id ORDER BY sale_date))
SELECT clean.customer_id, coalesce(version, 0)::INT AS version, versions.country, valid_from, valid_to,
       count(*) AS n_lines, count(DISTINCT [stock_code]) AS n_products, sum(line_total)::DOUBLE AS revenue
FROM clean LEFT JOIN versions ON clean.customer_id = versions.customer_id
    AND invoice_ts >= valid_from AND (valid_to IS NULL OR invoice_ts < valid_to)
GROUP BY ALL"""


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers last active before December 2023 from a new archive and store, and report the changes."""
    scratch_dir = create_scratch_folder(spark, "erasure")
    archive_path = f"{scratch_dir}/archive"
    store_path = f"{scratch_dir}/store"
    raw = read_table(spark, data_dir, "invoice_lines", spread_by=RAW_COLUMNS)
    csv_files.write_raw_csv(raw, archive_path, gzip=True)
    store.publish(read_clean_history(spark, data_dir), store_path)
    return cast_decimals_to_double(
        erasure.erase_lapsed_customers(spark, archive_path, store_path, LAPSED_BEFORE)
    )


CUSTOMER_ERASURE_SQL = f"""{HISTORY_CTES_SQL},
lapsed AS (
    SELECT customer_id, true AS has_lapsed FROM typed GROUP BY ALL HAVING max(invoice_ts) < DATE '{LAPSED_BEFORE}'),
both_copies AS (
    SELECT true AS archived, customer_id, invoice_ts, NULL::DECIMAL(22, 2) AS line_total FROM typed
    UNION ALL
    SELECT false, customer_id, invoice_ts, line_total FROM clean)
SELECT year(invoice_ts)::INT AS year, month(invoice_ts)::INT AS month, count(*) FILTER (archived) AS n_archived,
       count(has_lapsed) FILTER (archived) AS n_blanked, count(has_lapsed) FILTER (NOT archived) AS n_deleted,
       count(line_total) FILTER (has_lapsed IS NULL) AS n_kept,
       coalesce(sum(line_total) FILTER (has_lapsed IS NULL), 0)::DOUBLE AS revenue_kept
FROM both_copies LEFT JOIN lapsed USING (customer_id) GROUP BY ALL"""


def _publish_and_read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_sales, _ = store.publish(
        read_clean_history(spark, data_dir), create_scratch_folder(spark, "store")
    )
    return stored_sales
