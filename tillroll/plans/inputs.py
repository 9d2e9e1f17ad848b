"""Shared inputs for the named queries: DataFrame readers and the equivalent SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import (
    clean_sales,
    conform_to_schema,
    filter_valid_sales,
    with_calendar,
)
from tillroll.sources.files import unpack_files
from tillroll.sources.tables import read_table
from tillroll.workspace import create_scratch_folder


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def read_typed_history(
    spark: SparkSession, data_dir: str, small_splits: bool = False
) -> DataFrame:
    return conform_to_schema(
        read_table(spark, data_dir, "invoice_lines", small_splits=small_splits)
    )


def read_lines_for_cleaning(
    spark: SparkSession, data_dir: str, table: str = "invoice_lines"
) -> DataFrame:
    """Read typed lines for a step that groups by all columns. Small tables are repartitioned for that step."""
    passthrough_cols = ("invoice_no", "stock_code", "description", "quantity")
    return conform_to_schema(
        read_table(
            spark, data_dir, table, spread_by=passthrough_cols, small_splits=True
        )
    )


def read_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_lines_for_cleaning(spark, data_dir))


def read_valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid sales without deduplicating, for analyses that are unaffected by duplicates."""
    return with_calendar(filter_valid_sales(read_typed_history(spark, data_dir)))


def stage_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the CSV exports table into files in a scratch directory and return its path."""
    return _unpack_to_scratch(spark, data_dir, "csv_exports", ".csv")


def stage_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Unpack the workbooks table into files in a scratch directory and return its path."""
    return _unpack_to_scratch(spark, data_dir, "workbooks", ".xlsx")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for compatibility with dashboards and notebooks."""
    return df.selectExpr(
        *(
            f"CAST({name} AS double) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )


def _unpack_to_scratch(
    spark: SparkSession, data_dir: str, table: str, suffix: str
) -> str:
    scratch_dir = create_scratch_folder(spark, table)
    unpack_files(read_table(spark, data_dir, table), scratch_dir, suffix)
    return scratch_dir


LINE_COLUMNS_SQL = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"
LINE_AS_DOUBLES_SQL = LINE_COLUMNS_SQL.replace(
    "unit_price", "unit_price::DOUBLE AS unit_price"
)
CLEAN_AS_DOUBLES_SQL = (
    f"{LINE_AS_DOUBLES_SQL}, line_total::DOUBLE AS line_total, month, year"
)
IS_VALID_SQL = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
AMOUNT = "round(quantity::DECIMAL(19, 0) * unit_price, 2)"

INVOICE_TS_SQL = r"""CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
     AND invoice_date NOT LIKE '0000%' THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END"""


def typed_sql(table: str) -> str:
    """Build SQL that casts a raw table to the typed schema, keeping the original row in ``raw``."""
    return f"""
    SELECT * EXCLUDE (invoice_date, unit_price, customer_id), {INVOICE_TS_SQL} AS invoice_ts,
           TRY_CAST(unit_price::VARCHAR AS DECIMAL(14, 4)) AS unit_price,
           TRY_CAST(trunc(customer_id) AS BIGINT) AS customer_id, raw
    FROM {table} AS raw"""


def clean_sql(typed_table: str, condition: str = "true") -> str:
    """Build SQL that selects the valid, deduplicated lines of ``typed_table`` matching ``condition``."""
    return f"""
    SELECT *, {AMOUNT} AS line_total, month(invoice_ts)::INT AS month, year(invoice_ts)::INT AS year
    FROM (SELECT DISTINCT {LINE_COLUMNS_SQL} FROM {typed_table} WHERE {IS_VALID_SQL} AND {condition})"""


def rounded_ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides two amounts using integer arithmetic and rounds once, half away from zero."""
    numerator_sql = f"(({numerator}) * 100)::HUGEINT"
    denominator_sql = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    return f"(sign({numerator_sql}) * ((abs({numerator_sql}) * {2 * 10**scale} + {denominator_sql}) // (2 * {denominator_sql})))::DOUBLE / {10**scale}"


HISTORY_CTES_SQL = f"""
WITH RECURSIVE typed AS ({typed_sql("invoice_lines")}),
clean AS ({clean_sql("typed")}),
dated AS (SELECT *, invoice_ts::DATE AS sale_date FROM clean WHERE invoice_ts IS NOT NULL)"""

KPIS_SQL = f"""
    sum(line_total)::DOUBLE AS revenue,
    count(DISTINCT [invoice_no]) AS n_orders,
    count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT [stock_code]) AS n_products,
    {rounded_ratio_sql("sum(line_total)", "count(DISTINCT [invoice_no])", 2)} AS avg_basket_value,
    {rounded_ratio_sql("sum(quantity)", "count(DISTINCT [invoice_no])", 1)} AS avg_basket_units"""

TOTALS_SQL = "count(*) AS n_lines, sum(quantity)::BIGINT AS units, sum(line_total)::DOUBLE AS revenue"
