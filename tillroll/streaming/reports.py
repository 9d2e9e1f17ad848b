"""Streaming jobs that update reports incrementally.

Each job takes a stream and a dedicated ``folder``, and writes its report as Parquet under ``table``.
Spark's state is limited to data that is evicted by a watermark or bounded by the calendar. Order and
customer totals have high cardinality and are never final, so they are stored as partial aggregates
in a segmented log and merged by the job's ``read``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    month,
    unix_date,
    window,
    year,
    zeroifnull,
)

from tillroll.functions.aggregates import (
    approx_distinct_counts,
    n_lines,
    revenue,
    units,
)
from tillroll.functions.calendar import hour_start, week_start
from tillroll.operators.cleaning import (
    filter_valid_sales,
    with_calendar,
    with_line_total,
)
from tillroll.operators.ordering import top_k_per_group
from tillroll.schema import (
    LINE_COLUMNS,
    LINE_TYPES,
    MONTH_KEYS,
    PRODUCT_KEYS,
    REVENUE_TYPE,
    to_ddl,
)
from tillroll.sources.messages import decode_sales_messages
from tillroll.sources.tables import read_if_present
from tillroll.streaming.lines import ALLOWED_LATENESS, clean_sales_stream, delay_seconds
from tillroll.streaming.running import StreamJob
from tillroll.streaming.tables import (
    MergeFunction,
    Journal,
    KeyedTable,
    accumulate_by_key,
    first_seen,
    overwrite_table,
    replace_by_key,
    aggregate_by_key,
)

# Maximum number of partitions in the order log. Invoice numbers that differ only in their last
# digits share a partition, so a batch of recent invoices reads only a few partitions.
N_PARTITIONS = 1024
INVOICE_SUFFIX_DIGITS = 4


def running_revenue(clean_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the running line count and revenue by ``keys``, which should have low cardinality."""
    return clean_df.groupBy(*keys).agg(n_lines(), revenue())


def country_revenue(
    messages: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Track line count and revenue per country from the on-time lines in broker messages."""
    totals = running_revenue(
        clean_sales_stream(decode_sales_messages(messages), lateness), ["country"]
    )
    schema = f"country string, n_lines bigint, revenue {REVENUE_TYPE}"
    return _create_upsert_job(
        totals,
        folder,
        _create_keyed_table(folder, schema, lit(0), replace_by_key(["country"])),
    )


def hourly_sales(
    feed: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Track count, units and revenue of on-time lines by hour of sale and country, including open windows."""
    totals = (
        clean_sales_stream(feed, lateness)
        .groupBy(window("event_ts", "1 hour"), hour_start(), "country")
        .agg(n_lines(), units(), revenue())
        .drop("window")
    )
    schema = f"hour_start timestamp_ntz, country string, n_lines bigint, units bigint, revenue {REVENUE_TYPE}"
    table = _create_keyed_table(
        folder,
        schema,
        _month_partition_key("hour_start"),
        replace_by_key(["hour_start", "country"]),
    )
    return _create_upsert_job(totals, folder, table)


def top_products(
    feed: DataFrame, folder: str, k: int = 10, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Track each week's top ``k`` products by units sold, using on-time lines.

    Unit totals only increase, so only the previous top ``k`` and the products in the batch need ranking.
    """
    totals = (
        clean_sales_stream(feed, lateness)
        # Windows align to the Unix epoch, a Thursday; a four-day offset starts them on Mondays.
        .groupBy(
            window("event_ts", "7 days", startTime="4 days"),
            week_start(),
            *PRODUCT_KEYS,
        )
        .agg(units())
        .drop("window")
    )

    def merge_top_k(current_top_k: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = replace_by_key(["week_start", *PRODUCT_KEYS])(
            current_top_k.drop("rank"), updates
        )
        return top_k_per_group(candidates, ["week_start"], "units", PRODUCT_KEYS, k)

    schema = (
        "week_start date, rank int, stock_code string, description string, units bigint"
    )
    return _create_upsert_job(
        totals,
        folder,
        _create_keyed_table(folder, schema, year("week_start"), merge_top_k),
    )


def order_totals(
    feed: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Track earliest timestamp, count, units and revenue of on-time lines per non-null invoice number."""
    lines = clean_sales_stream(
        feed.filter("invoice_no IS NOT NULL"), lateness
    ).selectExpr(
        "invoice_no",
        "invoice_ts AS order_ts",
        "1 AS n_lines",
        "quantity AS units",
        "line_total AS revenue",
    )
    schema = f"invoice_no string, order_ts timestamp_ntz, n_lines bigint, units bigint, revenue {REVENUE_TYPE}"
    aggregate_orders = aggregate_by_key(
        ["invoice_no"], order_ts=F.min, n_lines=F.sum, units=F.sum, revenue=F.sum
    )
    return _create_upsert_job(
        lines, folder, Journal(f"{folder}/table", schema, aggregate_orders)
    )


def monthly_revenue(feed: DataFrame, folder: str) -> StreamJob:
    """Track revenue per month with no lateness limit. Late lines update the month of their event time."""
    seen_lines = _create_line_log(folder)
    table = _create_keyed_table(
        folder,
        f"year int, month int, revenue {REVENUE_TYPE}",
        lit(0),
        accumulate_by_key(MONTH_KEYS, revenue=F.sum),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with first_seen(seen_lines, batch_df, batch_id) as new_lines:
            table.apply(
                with_calendar(with_line_total(new_lines))
                .groupBy(*MONTH_KEYS)
                .agg(revenue()),
                batch_id,
            )

    return _create_upsert_job(
        filter_valid_sales(feed).select(*LINE_COLUMNS), folder, table, process_batch
    )


def customer_totals(feed: DataFrame, folder: str) -> StreamJob:
    """Track each customer's exact order count, revenue and first and last purchase, with no lateness limit."""
    seen_lines = _create_line_log(folder)
    seen_orders = Journal(
        f"{folder}/orders",
        "customer_id bigint, invoice_no string",
        part=_invoice_partition_key(),
    )
    table = Journal(
        f"{folder}/table",
        f"customer_id bigint, n_orders bigint, revenue {REVENUE_TYPE}, first_ts timestamp_ntz, last_ts timestamp_ntz",
        aggregate_by_key(
            ["customer_id"],
            n_orders=F.sum,
            revenue=F.sum,
            first_ts=F.min,
            last_ts=F.max,
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            first_seen(seen_lines, batch_df, batch_id) as new_lines,
            first_seen(
                seen_orders, new_lines.select("customer_id", "invoice_no"), batch_id
            ) as new_orders,
        ):
            purchases = with_line_total(new_lines).selectExpr(
                "customer_id",
                "line_total AS revenue",
                "invoice_ts AS first_ts",
                "invoice_ts AS last_ts",
            )
            order_counts = new_orders.selectExpr("customer_id", "1 AS n_orders")
            table.apply(
                purchases.unionByName(order_counts, allowMissingColumns=True), batch_id
            )

    return _create_upsert_job(
        filter_valid_sales(feed).select(*LINE_COLUMNS), folder, table, process_batch
    )


def monthly_kpis(
    feed: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Track exact revenue and units and approximate distinct counts per month, using on-time lines."""
    totals = (
        clean_sales_stream(feed, lateness)
        .groupBy(*MONTH_KEYS)
        .agg(revenue(), units(), *approx_distinct_counts())
    )
    return _create_overwrite_job(totals, folder)


def lateness_report(
    feed: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Count on-time, late, future-dated and undated rows per arrival date, before any cleaning."""
    lateness_seconds = int(lateness.total_seconds())
    delay = col("delay")
    daily_stats = (
        feed.withColumn("delay", floor(delay_seconds()).cast("bigint"))
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("n_rows"),
            count_if(F.abs(delay) < lateness_seconds).alias("n_timely"),
            count_if(delay >= lateness_seconds).alias("n_late"),
            count_if(delay <= -lateness_seconds).alias("n_ahead"),
            count_if(delay.isNull()).alias("n_untimed"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    return _create_overwrite_job(daily_stats, folder)


def _create_keyed_table(
    folder: str, schema: str, partition_key: Column, merge_fn: MergeFunction
) -> KeyedTable:
    return KeyedTable(
        f"{folder}/table", f"{folder}/staging", schema, partition_key, merge_fn
    )


def _create_upsert_job(
    updates: DataFrame, folder: str, table: KeyedTable | Journal, batch_fn=None
) -> StreamJob:
    """Create a job that passes each batch's updated rows to ``batch_fn``, which defaults to ``table.apply``."""
    writer = updates.writeStream.outputMode("update").foreachBatch(
        batch_fn or table.apply
    )
    return StreamJob(updates.sparkSession, writer, f"{folder}/checkpoint", table.read)


def _create_overwrite_job(report: DataFrame, folder: str) -> StreamJob:
    """Create a job that overwrites a small report (one row per day or month) after each batch."""
    path = f"{folder}/table"

    def read_report(spark: SparkSession) -> DataFrame:
        return read_if_present(spark, path, report.schema).select(*report.columns)

    writer = report.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: overwrite_table(df, path)
    )
    return StreamJob(report.sparkSession, writer, f"{folder}/checkpoint", read_report)


def _create_line_log(folder: str) -> Journal:
    """Create the line deduplication log, partitioned by invoice date so a late line scans only one day."""
    epoch_day = zeroifnull(unix_date(col("invoice_ts").cast("date")))
    return Journal(f"{folder}/lines", to_ddl(LINE_TYPES), part=epoch_day)


def _month_partition_key(time_col: str) -> Column:
    return zeroifnull(year(time_col) * 100 + month(time_col))


def _invoice_partition_key() -> Column:
    return expr(
        f"pmod(xxhash64(left(invoice_no, length(invoice_no) - {INVOICE_SUFFIX_DIGITS})), {N_PARTITIONS})"
    )
