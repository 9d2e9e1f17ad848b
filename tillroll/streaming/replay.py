"""Replay a stored table through a streaming job, for backfills or testing on historical data."""

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    percentile_approx,
    size,
    zeroifnull,
)

from tillroll.session import clone_session
from tillroll.sources import csv_records
from tillroll.sources.files import unpack_files
from tillroll.streaming.running import StreamJob
from tillroll.streaming.sources import read_sales_stream
from tillroll.workspace import (
    SHUFFLE_PARTITIONS_KEY,
    create_scratch_folder,
    get_shuffle_partitions,
)

# Rows per state partition: the minimum that justifies its file overhead, and the maximum per batch.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 250_000
# Up to this threshold, the state partition count scales linearly with the row count.
FEW_PARTITIONS = 16


def replay(
    df: DataFrame,
    time_col: str,
    deliver: Callable[[DataFrame, str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    make_job: Callable[[DataFrame, str], StreamJob],
    min_periods: int = 2,
    maintain: Callable[[SparkSession, str], None] | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Replay ``df`` through a job in ``time_col`` order and return the job's final table.

    The input is split into enough similarly sized periods to keep the job's state small.
    ``deliver`` writes each period to the input folder in full before the job resumes from its
    checkpoint, which preserves ordering on any file system. ``maintain`` is called with the job's
    folder after each period. ``n_partitions`` sets the number of shuffle partitions and by default
    is derived from the row count.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_partitions = n_partitions or _choose_state_partition_count(spark, n_rows)
    n_periods = max(min_periods, math.ceil(n_rows / n_partitions / MAX_PARTITION_ROWS))

    inbox = create_scratch_folder(spark, "inbox")
    job_folder = create_scratch_folder(spark, "stream")
    job = make_job(
        read_stream(_create_stream_session(spark, n_partitions), inbox), job_folder
    )
    for period_df in _split_by_period(df, time_col, n_periods):
        deliver(period_df, inbox)
        job.catch_up()
        if maintain:
            maintain(spark, job_folder)
    return job.read(spark)


def replay_exports(
    exports: DataFrame, make_job: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    """Run :func:`replay` on a table of CSV files, for a job that keeps no state in Spark.

    Each row holds a whole file of arbitrary size, so parallelism is based on bytes rather than row count.
    """
    file_size = octet_length("content")
    n_bytes, max_bytes = exports.agg(
        zeroifnull(F.sum(file_size)), zeroifnull(F.max(file_size))
    ).first()
    deliver = partial(unpack_files, suffix=".csv")
    read_stream = partial(read_sales_stream, max_file_bytes=max_bytes)
    n_partitions = n_bytes // csv_records.STREAM_TASK_BYTES + 1
    return replay(
        exports,
        "modified_at",
        deliver,
        read_stream,
        make_job,
        n_partitions=n_partitions,
    )


def deliver_rows(rows: DataFrame, inbox: str) -> None:
    """Append rows to the input folder as Parquet files."""
    rows.write.parquet(inbox, mode="append")


def _choose_state_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose the number of state partitions for ``n_rows`` input rows.

    Each stateful task reports to the driver on every state partition, so the overhead is quadratic.
    Above ``FEW_PARTITIONS``, the count therefore scales with the square root of the row count. It is
    also capped at the cluster's core count; larger tables are split into more periods instead.
    """
    linear_count = n_rows // MIN_PARTITION_ROWS + 1
    sqrt_limit = math.isqrt(FEW_PARTITIONS * linear_count)
    return min(
        linear_count,
        sqrt_limit,
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )


def _split_by_period(
    df: DataFrame, time_col: str, n_periods: int
) -> Iterator[DataFrame]:
    """Yield up to ``n_periods`` similarly sized DataFrames in time order.

    With more than two periods, writing a partitioned copy once is cheaper than a full scan per period.
    """
    quantiles = [i / n_periods for i in range(1, n_periods + 1)]
    period_ends = sorted(
        set(df.agg(percentile_approx(time_col, quantiles)).first()[0] or ())
    )
    bounds = lit([str(end) for end in period_ends[:-1]]).cast("array<timestamp_ntz>")
    periods_df = df.withColumn(
        "period_number", size(F.filter(bounds, lambda bound: bound < col(time_col)))
    )
    if len(period_ends) > 2:
        partitioned_path = create_scratch_folder(df.sparkSession, "periods")
        periods_df.write.parquet(
            partitioned_path, mode="append", partitionBy="period_number"
        )
        periods_df = df.sparkSession.read.schema(periods_df.schema).parquet(
            partitioned_path
        )
    for period_number in range(len(period_ends)):
        yield periods_df.filter(col("period_number") == period_number).drop(
            "period_number"
        )


def _create_stream_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    settings = {
        # Spark does not coalesce small state partitions automatically.
        SHUFFLE_PARTITIONS_KEY: n_partitions,
        # No-data batches are unnecessary because no job waits for the watermark to emit output.
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
        # Avoid launching a separate listing task for every file in a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    return clone_session(spark, settings)
