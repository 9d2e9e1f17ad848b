"""Named queries that profile and clean the sales history, and run each cleaning step in isolation."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import publishing
from tillroll.operators import cleaning, quality
from tillroll.plans.inputs import (
    AMOUNT,
    CLEAN_AS_DOUBLES_SQL,
    HISTORY_CTES_SQL,
    LINE_COLUMNS_SQL,
    LINE_AS_DOUBLES_SQL,
    cast_decimals_to_double,
    read_clean_history,
    read_lines_for_cleaning,
    read_raw_history,
    read_typed_history,
)
from tillroll.schema import RAW_COLUMNS
from tillroll.workspace import create_scratch_folder

_REASON = """CASE WHEN customer_id IS NULL THEN 'missing_customer'
     WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
     WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price' END"""


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and per-column null counts for the raw history, before type casting."""
    return quality.profile(read_raw_history(spark, data_dir))


RAW_PROFILE_SQL = f"""
SELECT count(*) AS n_rows, {len(RAW_COLUMNS)} AS n_columns,
       {", ".join(f"count(*) - count({name}) AS null_{name}" for name in RAW_COLUMNS)}
FROM invoice_lines"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts after cleaning."""
    return quality.table_shape(read_clean_history(spark, data_dir))


TABLE_SHAPE_SQL = (
    f"{HISTORY_CTES_SQL} SELECT count(*) AS n_rows, 11 AS n_columns FROM clean"
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after type casting, including values that failed to cast."""
    return quality.null_counts(read_typed_history(spark, data_dir))


NULL_COUNTS_SQL = f"""{HISTORY_CTES_SQL}
SELECT {", ".join(f"count(*) - count({name}) AS {name}" for name in LINE_COLUMNS_SQL.split(", "))} FROM typed"""


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, valid, deduplicated lines with their line total, month and year."""
    return cast_decimals_to_double(read_clean_history(spark, data_dir))


CLEAN_SALES_SQL = f"{HISTORY_CTES_SQL} SELECT {CLEAN_AS_DOUBLES_SQL} FROM clean"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning rule and the rows that remain."""
    return quality.cleaning_funnel(
        read_typed_history(spark, data_dir, small_splits=True)
    )


CLEANING_FUNNEL_SQL = f"""{HISTORY_CTES_SQL}
SELECT count(*) AS n_raw,
       count(*) FILTER (reason = 'missing_customer') AS missing_customer,
       count(*) FILTER (reason = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (reason = 'bad_price') AS bad_price,
       count(*) FILTER (reason IS NULL) - (SELECT count(*) FROM clean) AS duplicates,
       (SELECT count(*) FROM clean) AS n_clean
FROM (SELECT {_REASON} AS reason FROM typed)"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail a cleaning rule and return them with their rejection reason."""
    return publishing.quarantine_rejected_rows(
        read_raw_history(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )


REJECTED_LINES_SQL = f"{HISTORY_CTES_SQL} SELECT unnest(raw), {_REASON} AS reason FROM typed WHERE reason IS NOT NULL"


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines with their occurrence counts."""
    return cast_decimals_to_double(
        quality.duplicate_lines(read_lines_for_cleaning(spark, data_dir))
    )


DUPLICATE_LINES_SQL = f"""{HISTORY_CTES_SQL}
SELECT {LINE_AS_DOUBLES_SQL}, count(*) AS n_copies FROM typed GROUP BY {LINE_COLUMNS_SQL} HAVING count(*) > 1"""


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers, countries or timestamps."""
    return quality.invoice_conflicts(read_clean_history(spark, data_dir))


INVOICE_CONFLICTS_SQL = f"""{HISTORY_CTES_SQL}
SELECT invoice_no, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT country) AS n_countries, count(DISTINCT invoice_ts) AS n_times,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM clean WHERE invoice_no IS NOT NULL
GROUP BY invoice_no HAVING n_customers > 1 OR n_countries > 1 OR n_times > 1"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of countries and stock codes that group separately in reports."""
    return cast_decimals_to_double(
        quality.spelling_variants(read_clean_history(spark, data_dir))
    )


SPELLING_VARIANTS_SQL = f"""{HISTORY_CTES_SQL},
spelled AS (
    SELECT 'country' AS column_name, country AS spelling, line_total FROM clean
    UNION ALL
    SELECT 'stock_code', stock_code, line_total FROM clean)
SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, upper(trim(spelling)) ORDER BY count(*) DESC, spelling) AS usual,
       count(*) AS n_lines, sum(line_total)::DOUBLE AS revenue
FROM spelled GROUP BY column_name, spelling QUALIFY spelling <> usual"""


def filter_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed lines with a non-null customer ID."""
    return cast_decimals_to_double(
        read_typed_history(spark, data_dir).filter(cleaning.has_customer())
    )


FILTER_KNOWN_CUSTOMER_SQL = f"{HISTORY_CTES_SQL} SELECT {LINE_AS_DOUBLES_SQL} FROM typed WHERE customer_id IS NOT NULL"


def filter_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed lines with a positive quantity, which excludes returns and corrections."""
    return cast_decimals_to_double(
        read_typed_history(spark, data_dir).filter(cleaning.has_positive_quantity())
    )


FILTER_POSITIVE_QUANTITY_SQL = (
    f"{HISTORY_CTES_SQL} SELECT {LINE_AS_DOUBLES_SQL} FROM typed WHERE quantity > 0"
)


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed lines with a positive unit price."""
    return cast_decimals_to_double(
        read_typed_history(spark, data_dir).filter(cleaning.has_positive_price())
    )


FILTER_POSITIVE_PRICE_SQL = (
    f"{HISTORY_CTES_SQL} SELECT {LINE_AS_DOUBLES_SQL} FROM typed WHERE unit_price > 0"
)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all typed lines, including invalid ones."""
    return cast_decimals_to_double(
        cleaning.drop_duplicate_lines(read_lines_for_cleaning(spark, data_dir))
    )


DEDUP_LINES_SQL = f"{HISTORY_CTES_SQL} SELECT DISTINCT {LINE_AS_DOUBLES_SQL} FROM typed"


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a line total to every typed line. The total is negative for returns."""
    return cast_decimals_to_double(
        cleaning.with_line_total(read_typed_history(spark, data_dir))
    )


LINE_TOTAL_SQL = f"{HISTORY_CTES_SQL} SELECT {LINE_AS_DOUBLES_SQL}, {AMOUNT}::DOUBLE AS line_total FROM typed"


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month and year columns to every typed line."""
    return cast_decimals_to_double(
        cleaning.with_calendar(read_typed_history(spark, data_dir))
    )


CALENDAR_COLUMNS_SQL = f"""{HISTORY_CTES_SQL}
SELECT {LINE_AS_DOUBLES_SQL}, month(invoice_ts)::INT AS month, year(invoice_ts)::INT AS year FROM typed"""


def parse_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer ID with its parsed value and row count."""
    return quality.audit_type_conversions(
        read_raw_history(spark, data_dir), "customer_id"
    )


PARSE_CUSTOMER_ID_SQL = f"""{HISTORY_CTES_SQL}
SELECT raw.customer_id AS loaded, customer_id, count(*) AS n_rows FROM typed GROUP BY ALL"""


def parse_invoice_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw invoice date with its parsed timestamp and row count."""
    return quality.audit_type_conversions(
        read_raw_history(spark, data_dir), "invoice_ts"
    )


PARSE_INVOICE_TS_SQL = f"""{HISTORY_CTES_SQL}
SELECT raw.invoice_date AS loaded, invoice_ts, count(*) AS n_rows FROM typed GROUP BY ALL"""
