"""Data quality checks that profile the input and audit the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    trim,
    upper,
    when,
)

from tillroll.functions.aggregates import n_lines, revenue, sum_where
from tillroll.operators.cleaning import (
    VALIDATION_RULES,
    rejection_reason,
    build_typed_columns,
)
from tillroll.operators.joins import null_safe_join
from tillroll.schema import LINE_COLUMNS, RAW_COLUMNS


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return profile(df).select("n_rows", "n_columns")


def null_counts(df: DataFrame) -> DataFrame:
    """Return a single row of null counts, using the input column names."""
    return profile(df).drop("n_rows", "n_columns").toDF(*df.columns)


def profile(df: DataFrame) -> DataFrame:
    """Compute the table shape and per-column null counts in one pass. NaN and empty strings are not nulls."""
    null_count_exprs = [
        count_if(isnull(f"`{name}`")).alias(f"null_{name}") for name in df.columns
    ]
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        *null_count_exprs,
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, name, data type and nullability."""
    fields = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.sparkSession.createDataFrame(
        fields, "position int, column_name string, data_type string, nullable boolean"
    )


def audit_type_conversions(raw: DataFrame, column: str) -> DataFrame:
    """Return each distinct raw value of ``column`` as ``loaded``, with its converted value and row count."""
    raw_col = raw[RAW_COLUMNS[LINE_COLUMNS.index(column)]]
    typed_col = build_typed_columns(raw)[column]
    return raw.groupBy(raw_col.alias("loaded"), typed_col.alias(column)).agg(
        count("*").alias("n_rows")
    )


def cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count typed lines by cleaning outcome: rejected (by first failed rule), duplicate or clean."""
    reason = col("reason")
    row_count = col("count")
    is_valid = reason.isNull()
    # Only valid lines need deduplication. Rejected lines collapse to a count per reason before the shuffle.
    dedup_keys = [when(is_valid, col(name)).alias(name) for name in LINE_COLUMNS]
    line_counts = (
        lines.withColumn("reason", rejection_reason(lines))
        .groupBy("reason", *dedup_keys)
        .count()
    )
    return line_counts.agg(
        sum_where(lit(True), row_count).alias("n_raw"),
        *(
            sum_where(reason == name, row_count).alias(name)
            for name, _, _ in VALIDATION_RULES
        ),
        sum_where(is_valid, row_count - 1).alias("duplicates"),
        count_if(is_valid).alias("n_clean"),
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the first failed rule as ``reason``."""
    return raw.withColumn("reason", rejection_reason(build_typed_columns(raw))).filter(
        "reason IS NOT NULL"
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return duplicated typed lines, valid or not, with their occurrence counts."""
    return (
        lines.groupBy(*LINE_COLUMNS)
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )


def invoice_conflicts(clean: DataFrame) -> DataFrame:
    """Return invoices with more than one distinct customer, country or timestamp, ignoring nulls."""
    variants = (
        clean.filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no", "customer_id", "country", "invoice_ts")
        .agg(n_lines())
    )
    invoices = variants.groupBy("invoice_no").agg(
        F.sum("n_lines").alias("n_lines"),
        count_distinct("customer_id").alias("n_customers"),
        count_distinct("country").alias("n_countries"),
        count_distinct("invoice_ts").alias("n_times"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    return invoices.filter("greatest(n_customers, n_countries, n_times) > 1")


def spelling_variants(
    clean: DataFrame, columns: Sequence[str] = ("country", "stock_code")
) -> DataFrame:
    """Return case and padding variants of the most frequent (``usual``) spelling, with line counts and revenue.

    Reports compare strings exactly, so they attribute this revenue to a separate grouping key.
    """
    normalized_keys = ["column_name", "folded"]
    spellings = (
        clean.unpivot("line_total", list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(n_lines(), revenue())
        .withColumn("folded", upper(trim("spelling")))
    )
    canonical_spellings = spellings.groupBy(*normalized_keys).agg(
        expr("min_by(spelling, struct(-n_lines, spelling)) AS usual")
    )
    variants = null_safe_join(spellings, canonical_spellings, normalized_keys).filter(
        "spelling != usual"
    )
    return variants.select("column_name", "spelling", "usual", "n_lines", "revenue")
