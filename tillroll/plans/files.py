"""Named queries over CSV exports, workbooks and broker messages."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import analysis, conversion
from tillroll.operators import quality
from tillroll.plans.inputs import (
    cast_decimals_to_double,
    stage_csv_exports,
    stage_workbooks,
)
from tillroll.sources import csv_files, messages, workbooks
from tillroll.sources.files import restore_original_file_names
from tillroll.sources.tables import read_table
from tillroll.workspace import create_scratch_folder


def sales_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sales analysis and return all metrics. Also archives and stores the CSV exports."""
    return analysis.run_sales_analysis(
        spark,
        stage_csv_exports(spark, data_dir),
        create_scratch_folder(spark, "analysis"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports as typed lines. Invalid values become null and no records are dropped."""
    return cast_decimals_to_double(
        restore_original_file_names(
            csv_files.read_sales_csv(spark, stage_csv_exports(spark, data_dir))
        )
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and types inferred from the CSV exports."""
    return quality.describe_schema(
        csv_files.read_csv_inferred(spark, stage_csv_exports(spark, data_dir))
    )


def csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export and flag duplicate files."""
    validation_df = csv_files.validate_exports(
        spark, stage_csv_exports(spark, data_dir)
    )
    return csv_files.mark_duplicate_files(
        restore_original_file_names(validation_df.drop("uri"))
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every workbook row as a typed line, with its file name and row number."""
    return cast_decimals_to_double(
        restore_original_file_names(
            workbooks.read_sales_workbooks(spark, stage_workbooks(spark, data_dir))
        )
    )


def workbook_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook is readable, along with its dimensions."""
    workbooks_df = read_table(spark, data_dir, "workbooks", spread_by=("file_name",))
    return workbooks.workbook_shapes(workbooks.decode_sheet_rows(workbooks_df))


def workbook_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workbooks to CSV and read the records back as strings."""
    output_dir = create_scratch_folder(spark, "converted")
    conversion.convert_workbooks_to_csv(
        spark, stage_workbooks(spark, data_dir), output_dir
    )
    return csv_files.read_raw_csv(spark, output_dir, as_text=True)


def workbook_to_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into the clean store via CSV and return its contents."""
    output_dir = create_scratch_folder(spark, "converted")
    source_dir = stage_workbooks(spark, data_dir)
    return cast_decimals_to_double(
        conversion.load_workbooks_to_store(
            spark, source_dir, f"{output_dir}/csv", f"{output_dir}/store"
        )
    )


def decode_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broker message into a typed line, or flag it as malformed."""
    position_cols = ("msg_partition", "msg_offset")
    messages_df = read_table(
        spark, data_dir, "invoice_messages", spread_by=position_cols
    )
    return cast_decimals_to_double(
        messages.decode_sales_messages(messages_df.select(*position_cols, "msg_value"))
    )
