"""Erase lapsed customers from both sales datasets: the raw archive and the clean store.

Lapsed customers are identified from the archive alone, so it is rewritten last, which makes an
interrupted run safe to retry. The list of lapsed customers is never written to a table.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    month,
    year,
    zeroifnull,
)

from tillroll.operators.cleaning import build_typed_columns
from tillroll.operators.joins import null_safe_join
from tillroll.schema import MONTH_KEYS, RAW_COLUMNS
from tillroll.sources import csv_files, filesystem, store
from tillroll.workspace import materialize, materialize_with_metrics

# Broadcast up to this many lapsed customer ids to avoid shuffling either dataset.
MAX_BROADCAST_IDS = 2_000_000


def erase_lapsed_customers(
    spark: SparkSession, archive_path: str, store_path: str, cutoff: date
) -> DataFrame:
    """Erase customers whose latest dated row is before ``cutoff``, and return monthly audit totals.

    Their customer ids are set to null in the archive, and their lines are deleted from the store.
    Each rewrite is staged in a sibling ``<name>.erasing`` folder, which is cleared afterwards.
    The store's monthly partitioning and the archive's gzip compression are preserved.
    """
    read_records = partial(csv_files.read_raw_csv, as_text=True)
    archive = _RewritableDataset(
        archive_path, read_records, _write_archive, _stage_records
    )
    clean_store = _RewritableDataset(
        store_path, store.current_lines, _write_store, store.publish
    )
    for dataset in (clean_store, archive):
        dataset.finish_replacing(spark)

    with _cached(_aggregate_activity(archive.rows(spark))) as activity_df, _cached(
        _find_lapsed_customers(activity_df, cutoff)
    ) as ids_df:
        lapsed_df = broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df
        deleted_counts_df = _delete_lines(clean_store, lapsed_df)
        anonymised_counts_df = _anonymise_rows(archive, activity_df, lapsed_df)
    with _cached(_aggregate_activity(archive.rows(spark))) as activity_df:
        _verify_erased(_find_lapsed_customers(activity_df, cutoff), archive)
        archived_counts_df = materialize(
            activity_df.groupBy(*MONTH_KEYS).agg(F.sum("n_rows").alias("n_archived"))
        )

    summary_dfs = [
        archived_counts_df,
        anonymised_counts_df,
        deleted_counts_df,
        clean_store.rows(spark)
        .groupBy(*MONTH_KEYS)
        .agg(count("*").alias("n_kept"), F.sum("line_total").alias("revenue_kept")),
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    return union_df.groupBy(*MONTH_KEYS).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in union_df.columns[2:])
    )


@dataclass(frozen=True)
class _RewritableDataset:
    """A dataset that is rewritten in place via a staging folder, so an interrupted job loses no data."""

    path: str
    read: Callable[[SparkSession, str], DataFrame]
    write: Callable[[DataFrame, str, str], None]
    # Stages the new rows as Parquet, which takes a fraction of the space of CSV.
    stage: Callable[[DataFrame, str], object]

    @property
    def staging(self) -> str:
        return f"{self.path.rstrip('/')}.erasing"

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, self.path)

    def replace(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        layout_globs = {"by-month": "year=*", "gzip": "*.gz"}
        layout = next(
            (
                name
                for name in layout_globs
                if filesystem.matches_any(spark, f"{self.path}/{layout_globs[name]}")
            ),
            "flat",
        )
        self.stage(rows, f"{self.staging}/rows")
        filesystem.touch(spark, f"{self.staging}/state/ready-{layout}")
        self.finish_replacing(spark)

    def finish_replacing(self, spark: SparkSession) -> None:
        if markers := filesystem.list_matching_names(
            spark, f"{self.staging}/state/ready-*"
        ):
            self.write(
                spark.read.parquet(f"{self.staging}/rows"),
                self.path,
                markers[0].removeprefix("ready-"),
            )
            for folder in ("state", "rows"):
                spark.range(0).write.parquet(
                    f"{self.staging}/{folder}", mode="overwrite"
                )


def _write_archive(rows: DataFrame, path: str, layout: str) -> None:
    csv_files.write_raw_csv(rows, path, "overwrite", layout == "gzip")


def _write_store(rows: DataFrame, path: str, layout: str) -> None:
    store.publish(rows, path, MONTH_KEYS if layout == "by-month" else ())


def _stage_records(rows: DataFrame, path: str) -> None:
    rows.select(*RAW_COLUMNS).write.parquet(path, mode="overwrite", compression="zstd")


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _delete_lines(clean_store: _RewritableDataset, lapsed_df: DataFrame) -> DataFrame:
    def join_lapsed(how: str) -> DataFrame:
        return null_safe_join(
            clean_store.rows(lapsed_df.sparkSession),
            lapsed_df.toDF("customer_id"),
            ["customer_id"],
            how,
        )

    monthly_counts_df = (
        join_lapsed("left_semi").groupBy(*MONTH_KEYS).agg(count("*").alias("n_deleted"))
    )
    deleted_counts_df, metrics = materialize_with_metrics(
        monthly_counts_df, n_months=count("*")
    )
    if metrics["n_months"]:
        clean_store.replace(join_lapsed("left_anti"))
        _verify_erased(join_lapsed("left_semi"), clean_store)
    return deleted_counts_df


def _anonymise_rows(
    archive: _RewritableDataset, activity_df: DataFrame, lapsed_df: DataFrame
) -> DataFrame:
    raw_df = archive.rows(lapsed_df.sparkSession)
    flags_df = lapsed_df.withColumn("has_lapsed", lit(True))
    flagged_df = null_safe_join(
        raw_df.select("*", _parse_customer_id(raw_df)), flags_df, ["customer"], "left"
    )
    lapsed_activity_df = null_safe_join(
        activity_df, lapsed_df, ["customer"], "left_semi"
    )
    monthly_counts_df = lapsed_activity_df.groupBy(*MONTH_KEYS).agg(
        F.sum("n_rows").alias("n_blanked")
    )
    anonymised_counts_df, metrics = materialize_with_metrics(
        monthly_counts_df, n_months=count("*")
    )
    if metrics["n_months"]:
        archive.replace(
            flagged_df.withColumn(
                "customer_id", expr("IF(has_lapsed, NULL, customer_id)")
            )
        )
    return anonymised_counts_df


def _aggregate_activity(raw_df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``last_day`` per customer and month, so later steps share one archive scan."""
    dates_df = raw_df.select(
        _parse_customer_id(raw_df),
        build_typed_columns(raw_df)["invoice_ts"].cast("date").alias("day"),
    )
    grouped = dates_df.groupBy(
        "customer", year("day").alias("year"), month("day").alias("month")
    )
    return grouped.agg(count("*").alias("n_rows"), F.max("day").alias("last_day"))


def _find_lapsed_customers(activity_df: DataFrame, cutoff: date) -> DataFrame:
    customers_df = activity_df.groupBy("customer").agg(
        F.max("last_day").alias("last_day")
    )
    return customers_df.filter(
        isnotnull("customer") & (col("last_day") < cutoff)
    ).select("customer")


def _parse_customer_id(raw_df: DataFrame) -> Column:
    return build_typed_columns(raw_df)["customer_id"].alias("customer")


def _verify_erased(remaining_df: DataFrame, dataset: _RewritableDataset) -> None:
    if not remaining_df.isEmpty():
        raise store.StoreValidationError(
            f"{dataset.path} still holds a lapsed customer."
        )
