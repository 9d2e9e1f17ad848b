"""Date arithmetic on TIMESTAMP_NTZ values, independent of time zones and daylight saving."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    timestamp_seconds,
    trunc,
)


def sale_date() -> Column:
    return col("invoice_ts").cast("date").alias("sale_date")


def week_start() -> Column:
    """Truncate the sale date to the Monday of its week."""
    return trunc(sale_date(), "week").alias("week_start")


def month_start() -> Column:
    return trunc(sale_date(), "month").alias("month_start")


def hour_start() -> Column:
    midnight = sale_date().cast("timestamp_ntz")
    return (midnight + make_dt_interval(lit(0), hour("invoice_ts"))).alias("hour_start")


def month_index() -> Column:
    """Combine ``year`` and ``month`` into an index where consecutive months differ by one."""
    return (col("year") * 12 + col("month")).alias("month_number")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two TIMESTAMP_NTZ values in fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def as_instant(timestamp_ntz: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ value as UTC. Watermarks and event-time windows require TIMESTAMP."""
    return timestamp_seconds(
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp_ntz)
    )
