"""Named queries that replay a stored table through a streaming job and return its final result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.publishing import compute_control_totals
from tillroll.plans.inputs import (
    LINE_COLUMNS_SQL,
    TOTALS_SQL,
    cast_decimals_to_double,
    clean_sql,
    typed_sql,
)
from tillroll.sources.tables import read_table
from tillroll.streaming import ingest, reports, sources
from tillroll.streaming.replay import deliver_rows, replay, replay_exports
from tillroll.streaming.running import StreamJob

_IS_TIMELY = "abs(epoch_us(received_at) - epoch_us(invoice_ts)) < 86400000000"

_FEED = f"""
WITH feed AS ({typed_sql("invoice_feed")}),
clean AS ({clean_sql("feed")}),
timely AS ({clean_sql("feed", _IS_TIMELY)})"""


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest broker messages into the clean store with one day of allowed lateness and return its rows."""
    return _replay_messages(spark, data_dir, ingest.message_ingest)


def stream_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill lines outside the lateness window whenever the stream stops, and return a monthly recovery report."""
    message_log = _read_message_log(spark, data_dir)
    read_stream = sources.read_message_stream
    make_job = ingest.message_ingest
    stored_sales = replay(
        message_log,
        "received_at",
        deliver_rows,
        read_stream,
        make_job,
        maintain=ingest.backfill,
    )
    return cast_decimals_to_double(ingest.recovery_report(stored_sales, message_log))


def stream_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country, aggregated incrementally from broker messages."""
    return _replay_messages(spark, data_dir, reports.country_revenue)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports into a store as they arrive and return its monthly control totals."""
    stored_sales = replay_exports(
        read_table(spark, data_dir, "csv_exports"), ingest.csv_ingest
    )
    return cast_decimals_to_double(compute_control_totals(stored_sales))


def stream_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's lateness metrics by arrival date."""
    return _replay_feed(spark, data_dir, reports.lateness_report)


STREAM_LATENESS_REPORT_SQL = f"""{_FEED}
SELECT received_at::DATE AS received_date, count(*) AS n_rows, count(*) FILTER (abs(delay) < 86400) AS n_timely,
       count(*) FILTER (delay >= 86400) AS n_late, count(*) FILTER (delay <= -86400) AS n_ahead,
       count(*) FILTER (delay IS NULL) AS n_untimed, max(delay) AS max_delay_seconds
FROM (SELECT received_at, date_diff('second', invoice_ts, date_trunc('second', received_at)) AS delay FROM feed)
GROUP BY ALL"""


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from the feed, updating past months with late-arriving lines."""
    return _replay_feed(spark, data_dir, reports.monthly_revenue)


STREAM_MONTHLY_REVENUE_SQL = f"{_FEED} SELECT year, month, sum(line_total)::DOUBLE AS revenue FROM clean GROUP BY ALL"


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top 10 products by units sold for each week."""
    return _replay_feed(spark, data_dir, reports.top_products)


STREAM_TOP_PRODUCTS_SQL = f"""{_FEED}
SELECT date_trunc('week', invoice_ts)::DATE AS week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY sum(quantity) DESC, stock_code, description)::INT AS rank,
       stock_code, description, sum(quantity)::BIGINT AS units
FROM timely GROUP BY week_start, stock_code, description QUALIFY rank <= 10"""


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's sales totals by hour and country."""
    return _replay_feed(spark, data_dir, reports.hourly_sales)


STREAM_HOURLY_SALES_SQL = f"""{_FEED}
SELECT date_trunc('hour', invoice_ts) AS hour_start, country, {TOTALS_SQL} FROM timely GROUP BY ALL"""


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running totals over the feed."""
    return _replay_feed(spark, data_dir, reports.customer_totals)


STREAM_CUSTOMER_TOTALS_SQL = f"""{_FEED}
SELECT customer_id, count(DISTINCT [invoice_no]) AS n_orders, sum(line_total)::DOUBLE AS revenue,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM clean GROUP BY ALL"""


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals, aggregating invoice lines across micro-batches."""
    return _replay_feed(spark, data_dir, reports.order_totals)


STREAM_ORDER_TOTALS_SQL = f"""{_FEED}
SELECT invoice_no, min(invoice_ts) AS order_ts, {TOTALS_SQL} FROM timely WHERE invoice_no IS NOT NULL GROUP BY ALL"""


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales in the feed that were returned in full within 24 hours."""
    return _replay_feed(spark, data_dir, ingest.quick_cancellations)


STREAM_QUICK_CANCELLATIONS_SQL = f"""{_FEED},
movements AS (SELECT DISTINCT {LINE_COLUMNS_SQL} FROM feed WHERE unit_price > 0 AND {_IS_TIMELY})
SELECT customer_id, stock_code, sale.quantity, sale.invoice_no AS sale_invoice_no, sale.invoice_ts AS sale_ts,
       back.invoice_no AS return_invoice_no, back.invoice_ts AS return_ts
FROM movements AS sale JOIN movements AS back USING (customer_id, stock_code)
WHERE sale.quantity > 0 AND sale.quantity::BIGINT + back.quantity = 0
  AND back.invoice_ts BETWEEN sale.invoice_ts AND sale.invoice_ts + INTERVAL 24 HOUR"""


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming monthly KPIs for the feed, with approximate distinct counts."""
    return _replay_feed(spark, data_dir, reports.monthly_kpis)


EXACT_MONTHLY_KPIS_SQL = f"""{_FEED}
SELECT year, month, sum(line_total)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT [invoice_no]) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT [stock_code]) AS n_products
FROM timely GROUP BY ALL"""


def _replay_feed(
    spark: SparkSession, data_dir: str, make_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    feed = read_table(spark, data_dir, "invoice_feed")
    return cast_decimals_to_double(
        replay(feed, "received_at", deliver_rows, sources.read_feed_stream, make_job)
    )


def _replay_messages(
    spark: SparkSession, data_dir: str, make_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    message_log = _read_message_log(spark, data_dir)
    return cast_decimals_to_double(
        replay(
            message_log,
            "received_at",
            deliver_rows,
            sources.read_message_stream,
            make_job,
        )
    )


def _read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "invoice_messages", spread_by=("msg_partition", "msg_offset")
    )
