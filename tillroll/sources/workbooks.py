"""Read XLSX sales ledgers, with the header in row 1 of the first sheet and invoice lines below it.

Spark distributes the workbooks across tasks. The format limits a sheet to about a million rows, so
reads scale with the number of files. Python only converts cells to the text that a CSV export
would contain; casting, validation and aggregation run in Spark.
"""

import logging
import math
import sys
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, isnotnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.operators.cleaning import conform_to_schema
from tillroll.schema import HEADER, RAW_COLUMNS
from tillroll.sources import xlsx
from tillroll.sources.files import read_files

# Pickle the decoder modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

HEADER_ROW = 1
ROWS_PER_BATCH = 4096

_SHEET_ROW = pa.schema(
    [
        ("file_name", pa.string()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("n_cells", pa.int32()),
    ]
    + [(name, pa.string()) for name in RAW_COLUMNS]
)
# Exports write these columns as floats, so whole numbers end in ".0".
_FLOAT_COLUMNS = ("unit_price", "customer_id")
_SECONDS_PER_DAY = 86_400
# Excel's 1900 date system includes a nonexistent 29 February 1900, which shifts later serial numbers by a day.
_PHANTOM_LEAP_DAY = 60


def read_sales_workbooks(
    spark: SparkSession, path: str, sheet: int = 0, typed: bool = True
) -> DataFrame:
    """Read workbooks as typed invoice lines or raw text records, each with its ``file_name`` and ``row_no``.

    ``sheet`` is the zero-based tab index. An unreadable workbook produces no rows and is reported
    in the log of the task that tried to read it.
    """
    records = extract_sheet_records(read_sheet_rows(spark, path, sheet))
    return conform_to_schema(records) if typed else records


def read_sheet_rows(spark: SparkSession, path: str, sheet: int = 0) -> DataFrame:
    """Decode the workbooks in a directory; see :func:`decode_sheet_rows`."""
    return decode_sheet_rows(read_files(spark, path, "*.[xX][lL][sS][xX]"), sheet)


def decode_sheet_rows(files: DataFrame, sheet: int = 0) -> DataFrame:
    """Decode a DataFrame of workbooks into their header rows and all rows with a value in columns A to H.

    Every workbook produces a header row, whose ``sheet_name`` is null if the workbook is unreadable.
    """
    return files.select("file_name", "content").mapInArrow(
        partial(_decode_workbooks, sheet), from_arrow_schema(_SHEET_ROW)
    )


def extract_sheet_records(rows: DataFrame) -> DataFrame:
    """Return the decoded sheet rows below the header as text records."""
    return rows.where(col("row_no") > HEADER_ROW).select(
        "file_name", "row_no", *RAW_COLUMNS
    )


def unreadable_workbooks(rows: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each workbook whose sheet could not be read."""
    return rows.where("sheet_name IS NULL").select("file_name")


def workbook_shapes(rows: DataFrame) -> DataFrame:
    """Report whether each workbook is readable, its sheet's name and dimensions, and whether its header is valid."""
    is_readable = isnotnull("sheet_name")
    is_header = col("row_no") == HEADER_ROW
    sheet_stats = rows.groupBy("file_name", "sheet_name").agg(
        F.max(when(is_header, col("n_cells"))).alias("n_columns"),
        count_if(~is_header).alias("n_rows"),
        bool_or(is_header & (array(*RAW_COLUMNS) == lit(list(HEADER)))).alias(
            "header_ok"
        ),
    )
    metrics = [
        when(is_readable, col(name)).alias(name)
        for name in ("n_columns", "n_rows", "header_ok")
    ]
    return sheet_stats.select(
        "file_name", is_readable.alias("readable"), "sheet_name", *metrics
    )


def _decode_workbooks(
    sheet: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode workbooks, buffering each whole sheet in compact Arrow batches because parsing can fail partway."""
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            try:
                rows = _iter_workbook_rows(
                    name, xlsx.open_sheet(content.as_py(), sheet)
                )
                decoded = [
                    pa.RecordBatch.from_pylist(chunk, _SHEET_ROW)
                    for chunk in batched(rows, ROWS_PER_BATCH)
                ]
            except xlsx.UNREADABLE as error:
                log.warning("Skipping unreadable workbook %s: %r", name, error)
                decoded = [
                    pa.RecordBatch.from_pylist(
                        [{"file_name": name, "row_no": HEADER_ROW}], _SHEET_ROW
                    )
                ]
            yield from decoded


def _iter_workbook_rows(file_name: str, sheet: xlsx.Sheet) -> Iterator[dict]:
    """Yield the non-empty data rows, followed by a header row even if the sheet has none."""
    metadata = {"file_name": file_name, "sheet_name": sheet.name}
    header = {**metadata, "row_no": HEADER_ROW, "n_cells": 0}
    for row_number, cells in sheet.rows:
        values = {
            name: _format_cell(name, cells[column_index], sheet.dates_from_1904)
            for column_index, name in enumerate(RAW_COLUMNS)
            if column_index in cells
        }
        if row_number == HEADER_ROW:
            header.update(values, n_cells=len(cells))
        elif values:
            yield {**metadata, "row_no": row_number, "n_cells": len(cells), **values}
    yield header


def _format_cell(column: str, value: str | float, dates_from_1904: bool) -> str:
    if isinstance(value, str):
        return value
    if column == "invoice_date" and (
        timestamp := _serial_to_datetime(value, dates_from_1904)
    ):
        return timestamp.isoformat(" ")
    return np.format_float_positional(
        value, trim="0" if column in _FLOAT_COLUMNS else "-"
    )


def _serial_to_datetime(serial: float, dates_from_1904: bool) -> datetime | None:
    """Convert an Excel serial date to a datetime rounded to the nearest second, or ``None`` if it is invalid."""
    if dates_from_1904:
        epoch = datetime(1904, 1, 1)
    else:
        epoch = datetime(1899, 12, 31 if 1 <= serial < _PHANTOM_LEAP_DAY else 30)
    try:
        return epoch + timedelta(seconds=math.floor(serial * _SECONDS_PER_DAY + 0.5))
    except (OverflowError, ValueError):
        return None
