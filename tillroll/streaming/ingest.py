"""Append-only streaming jobs for clean invoice lines and quickly cancelled sales.

Each job takes a stream and a dedicated ``folder`` for its ``table`` and ``checkpoint`` directories.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    sign,
    unix_seconds,
    when,
)

from tillroll.functions.aggregates import revenue, units
from tillroll.functions.calendar import sale_date
from tillroll.functions.once import pushdown_barrier
from tillroll.operators.cleaning import (
    clean_sales,
    drop_missing_stock_codes,
    has_customer,
    has_positive_price,
)
from tillroll.operators.joins import null_safe_join
from tillroll.schema import (
    CUSTOMER_PRODUCT_KEYS,
    LINE_COLUMNS,
    MESSAGE_TYPES,
    MONTH_KEYS,
    to_ddl,
)
from tillroll.sources import filesystem, store
from tillroll.sources.messages import decode_sales_messages
from tillroll.sources.tables import read_if_present
from tillroll.streaming.lines import ALLOWED_LATENESS, is_on_time, filter_on_time_lines
from tillroll.streaming.running import StreamJob

# Sales with the same customer, stock code, quantity and day are salted across this many state keys.
SALTS = 8
REASONS = ("malformed", "untimely")


def message_ingest(
    messages: DataFrame, folder: str, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Ingest clean lines from on-time messages into a month-partitioned store, without duplicates.

    Lines are deduplicated against the store itself, so it can be merged into and compacted as usual
    while the job is stopped. Messages that are ``malformed`` or ``untimely`` are quarantined
    unchanged, with that ``reason``; see :func:`read_quarantined_messages`.
    """
    path, counts_by_batch = f"{folder}/table", {}
    reason = when(col("malformed"), "malformed").when(~is_on_time(lateness), "untimely")
    classified = decode_sales_messages(
        messages.withColumn("copy", col("msg_value")), "copy"
    ).withColumn("reason", reason)
    count_exprs = [count_if(col("reason") == name).alias(name) for name in REASONS]
    on_time_days = collect_set(when(isnull("reason"), sale_date())).alias("days")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            *quarantine_counts, days = batch.agg(*count_exprs, on_time_days).first()
            if any(quarantine_counts):
                quarantined = (
                    batch.filter("reason IS NOT NULL")
                    .select(*MESSAGE_TYPES, "reason")
                    .hint("rebalance")
                )
                quarantined.write.parquet(
                    f"{folder}/set_aside/batch={batch_id}", mode="overwrite"
                )
            store.insert_missing_lines(
                clean_sales(batch.filter("reason IS NULL")), path, days
            )
        finally:
            batch.unpersist()
        counts_by_batch[batch_id] = dict(zip(REASONS, quarantine_counts))

    writer = classified.writeStream.foreachBatch(ingest_batch)
    read_output = partial(store.current_lines, path=path)
    return StreamJob(
        messages.sparkSession,
        writer,
        f"{folder}/checkpoint",
        read_output,
        counts_by_batch,
    )


def read_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per message quarantined by :func:`message_ingest`, with its ``reason`` and ``batch``."""
    return read_if_present(
        spark,
        f"{folder}/set_aside",
        f"{to_ddl(MESSAGE_TYPES)}, reason string, batch bigint",
    )


def backfill(spark: SparkSession, folder: str) -> None:
    """Merge the clean lines that :func:`message_ingest` quarantined as untimely into its store, then compact it.

    Run this only while the stream is stopped. It resumes from the last batch it processed and is
    idempotent.
    """
    batch_dirs, markers = (
        filesystem.list_matching_names(spark, f"{folder}/set_aside/{name}=*")
        for name in ("batch", ".merged")
    )
    latest_batch_id, last_merged_id = (
        max((int(name.partition("=")[2]) for name in names), default=0)
        for names in (batch_dirs, markers)
    )
    untimely = (
        read_quarantined_messages(spark, folder)
        .filter(f"batch >= {last_merged_id} AND reason = 'untimely'")
        .select("msg_value")
    )
    store.merge(clean_sales(decode_sales_messages(untimely)), f"{folder}/table")
    filesystem.touch(spark, f"{folder}/set_aside/.merged={latest_batch_id}")
    store.compact(spark, f"{folder}/table")


def recovery_report(
    stored: DataFrame, messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Report monthly counts of stored lines with and without an on-time message, plus units and revenue."""
    on_time_lines = clean_sales(
        decode_sales_messages(messages).filter(is_on_time(lateness))
    )
    flagged_lines = null_safe_join(
        stored,
        on_time_lines.select(*LINE_COLUMNS, lit(True).alias("timely")),
        LINE_COLUMNS,
        "left",
    )
    return flagged_lines.groupBy(*MONTH_KEYS).agg(
        count("timely").alias("n_timely"),
        count_if(isnull("timely")).alias("n_recovered"),
        units(),
        revenue(),
    )


def csv_ingest(lines: DataFrame, folder: str) -> StreamJob:
    """Merge lines from incoming CSV exports into a month-partitioned store.

    Exports can overlap or be redelivered after any delay, so lines are deduplicated against the store itself.
    """
    path = f"{folder}/table"

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        store.merge(clean_sales(batch), path)

    writer = lines.writeStream.foreachBatch(merge_batch)
    return StreamJob(
        lines.sparkSession,
        writer,
        f"{folder}/checkpoint",
        partial(store.current_lines, path=path),
    )


def quick_cancellations(
    feed: DataFrame,
    folder: str,
    return_window: timedelta = timedelta(days=1),
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamJob:
    """Append each sale paired with every return of the same quantity that follows within ``return_window``.

    Either line may arrive first. Event time is bucketed by the window length, so a high-volume
    customer's lines are only compared with those close in time. Each sale is held in state under one
    time bucket and salt. Returns are far fewer, so they are replicated across every salt of their
    own bucket and the previous one.
    """
    window_seconds = int(return_window.total_seconds())
    # Both sides share one watermark, so sales are evicted from state even when no returns arrive.
    # This only holds if Spark cannot push the sign filters below the watermark.
    lines = filter_on_time_lines(
        drop_missing_stock_codes(feed).filter(has_customer() & has_positive_price()),
        lateness,
    )
    lines = lines.withColumn("sign", pushdown_barrier(sign("quantity")))
    time_bucket = floor(unix_seconds("event_ts") / window_seconds)
    abs_quantity = F.abs(col("quantity").cast("bigint"))
    join_keys = [*CUSTOMER_PRODUCT_KEYS, "units", "slot", "salt"]
    sales = (
        lines.filter("sign > 0")
        .dropDuplicates()
        .withColumns(
            {
                "units": abs_quantity,
                "slot": time_bucket,
                "salt": pmod(F.hash(*LINE_COLUMNS), lit(SALTS)),
            }
        )
        .selectExpr(
            *join_keys,
            "quantity",
            "invoice_no AS sale_invoice_no",
            "invoice_ts AS sale_ts",
            "event_ts AS sold",
        )
    )
    returns = (
        lines.filter("sign < 0")
        .dropDuplicates()
        .withColumn("units", abs_quantity)
        .withColumn("slot", explode(array(time_bucket - 1, time_bucket)))
        .withColumn("salt", explode(sequence(lit(0), lit(SALTS - 1))))
        .selectExpr(
            *join_keys,
            "invoice_no AS return_invoice_no",
            "invoice_ts AS return_ts",
            "event_ts AS returned",
        )
    )
    pairs = (
        sales.join(returns, join_keys)
        .filter(
            f"returned >= sold AND returned <= sold + INTERVAL {window_seconds} SECONDS"
        )
        .select(
            *CUSTOMER_PRODUCT_KEYS,
            "quantity",
            "sale_invoice_no",
            "sale_ts",
            "return_invoice_no",
            "return_ts",
        )
    )
    return _create_append_job(pairs, folder)


def _create_append_job(rows: DataFrame, folder: str) -> StreamJob:
    """Create a job that writes to Spark's file sink, whose metadata log hides files from uncommitted batches."""
    path = f"{folder}/table"
    writer = rows.writeStream.format("parquet").options(path=path, compression="snappy")

    def read_output(spark: SparkSession) -> DataFrame:
        return read_if_present(spark, path, rows.schema).select(*rows.columns)

    return StreamJob(rows.sparkSession, writer, f"{folder}/checkpoint", read_output)
