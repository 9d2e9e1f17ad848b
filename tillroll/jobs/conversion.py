"""Convert a folder of workbooks to CSV exports and load them into the clean store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from tillroll.operators.cleaning import clean_sales
from tillroll.schema import HEADER
from tillroll.sources import csv_files, filesystem, store, workbooks
from tillroll.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConversionResult:
    """Output row and column counts, and the ``file_name`` of each workbook skipped as unreadable."""

    n_rows: int
    n_columns: int
    unreadable: DataFrame


def convert_workbooks_to_csv(
    spark: SparkSession, source: str, target: str
) -> ConversionResult:
    """Overwrite ``target`` with the raw rows of all workbooks in ``source`` as CSV."""
    filesystem.require_no_path_overlap(spark, source, target)
    sheet_rows_df, metrics = materialize_with_metrics(
        workbooks.read_sheet_rows(spark, source),
        n_rows=count_if(col("row_no") > workbooks.HEADER_ROW),
        n_unreadable=count_if(isnull("sheet_name")),
    )
    csv_files.write_raw_csv(workbooks.extract_sheet_records(sheet_rows_df), target)
    result = ConversionResult(
        metrics["n_rows"], len(HEADER), workbooks.unreadable_workbooks(sheet_rows_df)
    )
    log.info(
        "Converted %d rows of %d columns to %s", result.n_rows, result.n_columns, target
    )
    if metrics["n_unreadable"]:
        for skipped in result.unreadable.toLocalIterator():
            log.warning("Could not read workbook %s", skipped.file_name)
    return result


def load_workbooks_to_store(
    spark: SparkSession, source: str, csv_path: str, store_path: str
) -> DataFrame:
    """Convert workbooks to CSV, publish the cleaned rows to the store, and return the reloaded store."""
    for input_path in (source, csv_path):
        filesystem.require_no_path_overlap(spark, input_path, store_path)
    convert_workbooks_to_csv(spark, source, csv_path)
    stored_df, _ = store.publish(
        clean_sales(csv_files.read_sales_csv(spark, csv_path)), store_path
    )
    return stored_df
