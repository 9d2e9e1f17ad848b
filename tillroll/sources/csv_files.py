"""Read, validate and write CSV exports.

Exports have a header, quotes escaped by doubling, multiline quoted fields, and LF or CRLF line endings.
Records hold the eight raw columns as strings; invoice lines are typed. Empty and missing fields are null,
and fields after the eighth are ignored.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from tillroll.functions.once import expand_struct_once
from tillroll.functions.parsing import INTEGER, NUMERIC_PATTERN
from tillroll.operators.cleaning import conform_to_schema, build_typed_columns
from tillroll.operators.joins import null_safe_join
from tillroll.schema import HEADER, RAW_COLUMNS, HEADER_TO_RAW_COLUMN, RAW_TYPES, to_ddl
from tillroll.sources.csv_records import compute_content_digests, read_records
from tillroll.sources.files import file_name, list_files
from tillroll.workspace import materialize

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, NUL characters next to a quote are dropped.
_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Limit files to about 100 MB, since each one is read back by a single task.
    "maxRecordsPerFile": 1_000_000,
}

_NARROWEST_FIRST = ("int", "bigint", "double", "string")

# Maps each parse-failure metric to its (raw column, typed column) pair.
_CHECKED_FIELDS = {
    "n_bad_quantity": ("quantity", "quantity"),
    "n_bad_date": ("invoice_date", "invoice_ts"),
    "n_bad_price": ("unit_price", "unit_price"),
    "n_bad_customer": ("customer_id", "customer_id"),
}


def read_sales_csv(
    spark: SparkSession, path: str, multiline: bool = True, typed: bool = True
) -> DataFrame:
    """Read exports as typed invoice lines, or as string records if ``typed=False``, with a ``file_name`` column.

    Files larger than one block need an extra pass to find record boundaries.
    Set ``multiline=False`` to skip that pass if no field contains a line break.
    """
    records = parse_text_records(read_records(spark, path, multiline))
    return conform_to_schema(records) if typed else records


def parse_text_records(records: DataFrame) -> DataFrame:
    """Parse non-header records into the eight raw string columns, plus ``file_name``."""
    return records.filter("NOT is_header").select(
        file_name("uri"), expand_struct_once(_fields(RAW_COLUMNS))
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with any schema, taking column names from the header and inferring types from all values.

    Each column gets the first of int, bigint, double and string that fits every value. Dates and
    all-null columns stay strings. Schema inference needs one extra pass over the files.
    """
    records = read_records(spark, path)
    if not (header := records.filter("is_header").first()):
        return spark.range(0).select()
    column_names = _deduplicate_column_names(next(csv.reader([header.record])))
    temp_names = [f"field_{index}" for index in range(len(column_names))]
    fields = records.filter("NOT is_header").select(
        expand_struct_once(_fields(temp_names))
    )
    type_indices = fields.agg(
        *(F.max(_narrowest_type_index(col(name))) for name in temp_names)
    ).first()
    data_types = [
        "string" if type_index is None else _NARROWEST_FIRST[type_index]
        for type_index in type_indices
    ]
    return fields.select(
        *(
            col(name).try_cast(data_type)
            for name, data_type in zip(temp_names, data_types)
        )
    ).toDF(*column_names)


def validate_exports(spark: SparkSession, path: str) -> DataFrame:
    """Validate each export before loading: check its header and count ragged records and unparseable fields.

    Files are identified by ``uri``. Files with the same ``digest`` have the same content;
    see :func:`mark_duplicate_files`.
    """
    parsed = _fields([*RAW_COLUMNS, "ragged"], columnNameOfCorruptRecord="ragged")
    records = read_records(spark, path).select(
        "uri", "is_header", expand_struct_once(parsed)
    )
    typed_columns = build_typed_columns(records)
    is_data = ~col("is_header")
    is_ragged = isnotnull("ragged")
    file_metrics = records.groupBy("uri").agg(
        bool_or(
            ~is_data & ~is_ragged & (array(*RAW_COLUMNS) == lit(list(HEADER)))
        ).alias("header_ok"),
        count_if(is_data).alias("n_records"),
        count_if(is_data & is_ragged).alias("n_ragged"),
        *(
            count_if(
                is_data & isnotnull(raw_name) & isnull(typed_columns[typed_name])
            ).alias(metric_name)
            for metric_name, (raw_name, typed_name) in _CHECKED_FIELDS.items()
        ),
    )
    files = list_files(spark.read.text(path)).select(file_name("uri"), "uri")
    report = files.join(file_metrics, "uri", "left").join(
        compute_content_digests(spark, path), "uri", "left"
    )
    return report.fillna(0).fillna(False)


def mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``copy_of``, the name of the original file with the same content.

    The file whose name sorts first is treated as the original and has a null ``copy_of``.
    """
    files = materialize(files)
    originals = files.groupBy("digest").agg(F.min("file_name").alias("copy_of"))
    return (
        null_safe_join(files, originals, ["digest"])
        .withColumn("copy_of", nullif("copy_of", "file_name"))
        .drop("digest")
    )


def write_raw_csv(
    raw: DataFrame, path: str, mode: str = "overwrite", gzip: bool = False
) -> None:
    """Archive raw rows or string records unchanged in the export CSV dialect, optionally gzip-compressed."""
    writer = (
        raw.select(*RAW_COLUMNS)
        .toDF(*HEADER)
        .write.mode(mode)
        .options(**_WRITE_OPTIONS)
    )
    writer.csv(path, compression="gzip" if gzip else None)


def read_raw_csv(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read an archive as raw rows, or as string records if ``as_text=True``. Empty strings are read as null.

    Archive files have a bounded size and LF-only line endings, so Spark's built-in CSV reader is sufficient.
    """
    reader = spark.read.schema(_string_schema(HEADER)).options(
        **_DIALECT, header=True, multiLine=True
    )
    records = reader.csv(path).withColumnsRenamed(HEADER_TO_RAW_COLUMN)
    if as_text:
        return records
    return records.select(
        *(
            col(name).try_cast(data_type).alias(name)
            for name, data_type in RAW_TYPES.items()
        )
    )


def _fields(column_names: Sequence[str], **options: str) -> Column:
    return from_csv("record", _string_schema(column_names), _DIALECT | options)


def _string_schema(column_names: Sequence[str]) -> str:
    return to_ddl(dict.fromkeys(column_names, "string"))


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return the header names, appending the column index to empty or duplicate ones, as with Spark's CSV reader."""
    column_names = []
    for index, name in enumerate(header):
        is_usable = name and name.lower() not in map(str.lower, column_names)
        column_names.append(name if is_usable else f"{name or '_c'}{index}")
    return column_names


def _narrowest_type_index(text: Column) -> Column:
    """Return the index in ``_NARROWEST_FIRST`` of the narrowest type that can represent ``text``."""
    is_integer = text.rlike(INTEGER)
    return (
        when(is_integer & text.try_cast("int").isNotNull(), 0)
        .when(is_integer & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(NUMERIC_PATTERN) | (text == "NaN"), 2)
        .when(text.isNotNull(), 3)
    )
