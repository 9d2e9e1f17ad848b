"""The clean store: cleaned invoice lines in Snappy Parquet, optionally partitioned by year and month."""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    struct,
    zeroifnull,
)

from tillroll.functions.calendar import month_index, sale_date
from tillroll.operators.joins import find_new_rows
from tillroll.schema import CLEAN_COLUMNS, CLEAN_TYPES, LINE_COLUMNS, MONTH_KEYS, to_ddl
from tillroll.sources import filesystem
from tillroll.sources.tables import read_if_present
from tillroll.workspace import cached_with_parts

YearMonth = tuple[int, int]

# A month partition is compacted if it has multiple files and their mean size is below this threshold.
SMALL_FILE_BYTES = 8 * 1024 * 1024


class StoreValidationError(RuntimeError):
    """Raised when the data read back from the store does not match what was written."""


def write_clean_parquet(
    clean: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> int:
    """Write clean lines and return the row count, computed in the same pass."""
    return _write(clean, path, mode, partition_by, scope="static")


def read_clean_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned or unpartitioned store, inferring the schema from its files."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return current_lines(spark, path)
    # The type of the year partition column cannot be inferred if every line is undated.
    return (
        current_lines(spark, path)
        if ("year", "void") in stored.dtypes
        else stored.select(*CLEAN_COLUMNS)
    )


def current_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a store with the declared schema, returning an empty DataFrame if it does not exist yet."""
    return read_if_present(spark, path, to_ddl(CLEAN_TYPES)).select(*CLEAN_COLUMNS)


def publish(
    clean: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Overwrite the store, read it back and validate the row count. Return the stored lines and that count."""
    n_written = write_clean_parquet(clean, path, partition_by=partition_by)
    stored = read_clean_parquet(clean.sparkSession, path)
    if (n_stored := stored.count()) != n_written:
        raise StoreValidationError(
            f"Wrote {n_written} lines to {path} but read {n_stored} back."
        )
    return stored, n_stored


def read_period(
    spark: SparkSession, path: str, start_month: YearMonth, end_month: YearMonth
) -> DataFrame:
    """Read the lines in an inclusive month range, with partition pruning if the store is partitioned by month."""
    start, end = (year * 12 + month for year, month in (start_month, end_month))
    stored = spark.read.schema(to_ddl(CLEAN_TYPES)).parquet(path)
    return stored.filter(month_index().between(start, end)).select(*CLEAN_COLUMNS)


def merge(clean: DataFrame, path: str) -> DataFrame:
    """Insert missing lines into a month-partitioned store and return all stored lines for the input's months.

    The merge is append-only and idempotent: rerunning it, even after a partial failure,
    inserts only the lines that are still missing.
    """
    with cached_with_parts(clean, struct(sale_date())) as date_rows:
        days = [day for (day,) in date_rows]
        insert_missing_lines(clean, path, days)
    return read_current_months(clean.sparkSession, path, _days_to_month_keys(days))


def insert_missing_lines(
    clean: DataFrame, path: str, days: Sequence[date | None]
) -> None:
    """Like :func:`merge`, for lines known to fall on ``days``, where ``None`` represents undated lines.

    Only those days are read from the store: other months are skipped by partition pruning, and
    other days by Parquet's page-level min/max statistics.
    """
    spark = clean.sparkSession
    _require_month_partitioning(spark, path)
    if not days:
        return
    if filesystem.exists(spark, path):
        clean = find_new_rows(
            clean,
            read_current_months(spark, path, _days_to_month_keys(days)).filter(
                _date_range_predicate(days)
            ),
            LINE_COLUMNS,
        )
    write_clean_parquet(clean, path, mode="append", partition_by=MONTH_KEYS)


def read_current_months(
    spark: SparkSession, path: str, months: Sequence[int]
) -> DataFrame:
    """Read the lines for the given month keys, where 0 selects undated lines."""
    return current_lines(spark, path).filter(_month_key().isin(months))


def compact(spark: SparkSession, path: str) -> int:
    """Compact the small files left by merges or streaming, and return the number of months rewritten.

    The affected partitions are first copied to a hidden staging directory in the store. If a run
    fails while overwriting them, the next run starts by merging the staged data back in. Any stream
    writing to the store must be stopped during compaction and can be resumed afterwards.
    """
    _require_month_partitioning(spark, path)
    staging_path = f"{path}/_compacting"
    if filesystem.matches_any(spark, f"{staging_path}/year=*"):
        merge(current_lines(spark, staging_path), path)
    if not (months := _find_fragmented_months(spark, path)):
        return 0
    write_clean_parquet(
        read_current_months(spark, path, months), staging_path, partition_by=MONTH_KEYS
    )
    _write(
        current_lines(spark, staging_path),
        path,
        "overwrite",
        MONTH_KEYS,
        scope="dynamic",
    )
    # Empty the staging directory to mark the run as complete.
    write_clean_parquet(
        current_lines(spark, path).limit(0), staging_path, partition_by=MONTH_KEYS
    )
    return len(months)


def _require_month_partitioning(spark: SparkSession, path: str) -> None:
    if filesystem.matches_any(spark, f"{path}/*.parquet"):
        raise ValueError(
            f"{path} is a flat store; this needs one in folders by year and month."
        )
    if filesystem.exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} has the log of Spark's file sink, which would not see changes. Publish a copy."
        )


def _days_to_month_keys(days: Sequence[date | None]) -> list[int]:
    return sorted({day.year * 12 + day.month if day else 0 for day in days})


def _date_range_predicate(days: Sequence[date | None]) -> Column:
    """Build a filter for ``days`` as timestamp ranges, which allow Parquet predicate pushdown."""
    ordinals = {day.toordinal() for day in days if day}
    starts, ends = (
        sorted(date.fromordinal(day) for day in ordinals if day + step not in ordinals)
        for step in (-1, 1)
    )
    conditions = ["invoice_ts IS NULL"] * (None in days) + [
        f"invoice_ts >= TIMESTAMP_NTZ '{start}' AND invoice_ts <= TIMESTAMP_NTZ '{end} 23:59:59.999999'"
        for start, end in zip(starts, ends)
    ]
    return expr(" OR ".join(conditions))


def _find_fragmented_months(spark: SparkSession, path: str) -> list[int]:
    if not filesystem.matches_any(spark, f"{path}/year=*"):
        return []
    files = spark.read.format("binaryFile").load(path)
    file_stats = files.groupBy(_month_key().alias("key")).agg(
        count("*").alias("n_files"), avg("length").alias("size")
    )
    return (
        file_stats.filter(f"n_files > 1 AND size < {SMALL_FILE_BYTES}")
        .agg(collect_list("key"))
        .first()[0]
    )


def _write(
    clean: DataFrame, path: str, mode: str, partition_by: Sequence[str], scope: str
) -> int:
    lines = clean.select(*CLEAN_COLUMNS)
    if partition_by:
        # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
        lines = lines.hint("rebalance", *map(col, partition_by)).sortWithinPartitions(
            *partition_by, "invoice_ts"
        )
    observation = Observation()
    writer = (
        lines.observe(observation, count("*").alias("n_lines"))
        .write.mode(mode)
        .partitionBy(*partition_by)
    )
    writer.options(compression="snappy", partitionOverwriteMode=scope).parquet(path)
    return observation.get["n_lines"]


def _month_key() -> Column:
    """Return the month index, or 0 for undated lines."""
    return zeroifnull(month_index())
