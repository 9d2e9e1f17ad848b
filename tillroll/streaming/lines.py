"""Clean a stream of typed invoice lines with bounded state.

Records must arrive in ``received_at`` order, at least across micro-batches. A record is on time
if its arrival time and event time differ by less than the allowed lateness, in either direction.
Checking this per row, before the watermark is applied, makes the result independent of batch
boundaries and prevents a line dated far in the future from advancing the watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.functions.calendar import as_instant, seconds_between
from tillroll.operators.cleaning import (
    filter_valid_sales,
    with_calendar,
    with_line_total,
)
from tillroll.schema import LINE_COLUMNS

ALLOWED_LATENESS = timedelta(days=1)


def delay_seconds() -> Column:
    """Return the seconds from event time to arrival time, or null if the event time is missing."""
    return seconds_between(col("invoice_ts"), col("received_at"))


def is_on_time(lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether a record arrived within ``lateness`` of its event time; false if either timestamp is null."""
    return coalesce(F.abs(delay_seconds()) < int(lateness.total_seconds()), lit(False))


def filter_on_time_lines(
    lines: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the on-time lines with a watermarked ``event_ts`` column.

    An on-time line can be dated up to ``lateness`` ahead of or behind its arrival time.
    A watermark delay of twice the lateness therefore never drops an on-time line.
    """
    return (
        lines.filter(is_on_time(lateness))
        .select(*LINE_COLUMNS, as_instant(col("invoice_ts")).alias("event_ts"))
        .withWatermark("event_ts", f"{2 * int(lateness.total_seconds())} seconds")
    )


def clean_sales_stream(
    lines: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Clean and deduplicate the on-time lines, keeping ``event_ts`` for downstream stateful operators."""
    return with_calendar(
        with_line_total(
            filter_on_time_lines(filter_valid_sales(lines), lateness).dropDuplicates()
        )
    )
