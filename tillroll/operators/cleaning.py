"""Type conversion, validation and deduplication of raw rows into the clean lines used by every report.

A clean line has a customer, a positive quantity and a positive price, and is unique. Revenue
is therefore gross: returns are dropped rather than netted, and anonymous sales are excluded.
Strings are compared exactly and never normalised.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, month, struct, when, year

from tillroll.functions import parsing
from tillroll.functions.money import line_total
from tillroll.functions.once import expand_struct_once, pushdown_barrier
from tillroll.schema import LINE_COLUMNS, LINE_TYPES, RAW_COLUMNS

# Conversions that need more than a cast, by target column and source type.
_CONVERSIONS = {
    ("quantity", "string"): parsing.parse_quantity,
    ("invoice_ts", "string"): parsing.parse_invoice_ts,
    ("unit_price", "string"): parsing.parse_unit_price,
    ("customer_id", "string"): parsing.parse_customer_id,
    ("customer_id", "double"): parsing.whole_customer_id,
}


def build_typed_columns(raw_df: DataFrame) -> dict[str, Column]:
    """Build expressions that convert the eight raw string or numeric columns to their target types."""
    source_types = dict(raw_df.dtypes)
    typed_columns = {}
    for source, target in zip(RAW_COLUMNS, LINE_COLUMNS):
        convert = _CONVERSIONS.get((target, source_types[source]))
        typed_columns[target] = (
            convert(raw_df[source])
            if convert
            else raw_df[source].try_cast(LINE_TYPES[target])
        )
    return typed_columns


def conform_to_schema(
    raw_df: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert the eight raw columns to the line schema. Invalid values become null and no rows are dropped.

    ``column_map`` maps source column names to the expected raw names where they differ. Extra
    columns, such as a file name, are preserved and come first.
    """
    if column_map:
        raw_df = raw_df.withColumnsRenamed(dict(column_map))
    extra_columns = [name for name in raw_df.columns if name not in RAW_COLUMNS]
    typed_columns = [
        column.alias(name) for name, column in build_typed_columns(raw_df).items()
    ]
    # Filters on numeric input are cheap and should be pushed down; on strings, pushdown would repeat the parsing.
    if ("unit_price", "string") in raw_df.dtypes:
        typed_columns = [expand_struct_once(struct(*typed_columns))]
    return raw_df.select(*extra_columns, *typed_columns)


def has_customer(customer_id: Column | None = None) -> Column:
    """Check that the customer ID is not null. As in the other rules, the argument defaults to the same-named column."""
    return isnotnull("customer_id" if customer_id is None else customer_id)


def has_positive_quantity(quantity: Column | None = None) -> Column:
    """Check that the quantity is positive: false for returns and stock corrections, null if missing."""
    return (col("quantity") if quantity is None else quantity) > 0


def has_positive_price(unit_price: Column | None = None) -> Column:
    """Check that the price is positive: false for zero or negative prices, null if missing."""
    return (col("unit_price") if unit_price is None else unit_price) > 0


# Validation rules in order of precedence, as (rejection reason, column, predicate).
VALIDATION_RULES = (
    ("missing_customer", "customer_id", has_customer),
    ("bad_quantity", "quantity", has_positive_quantity),
    ("bad_price", "unit_price", has_positive_price),
)


def rejection_reason(columns: Mapping[str, Column] | DataFrame) -> Column:
    """Return the reason for the first rule that the typed ``columns`` fail, or null if all rules pass."""
    failures = [
        when(~predicate(columns[name]).eqNullSafe(True), reason)
        for reason, name, predicate in VALIDATION_RULES
    ]
    return coalesce(*failures)


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Return the typed lines that pass every validation rule, without deduplicating.

    Analyses unaffected by duplicates, such as distinct counts, can use this directly to benefit
    from column pruning and avoid shuffling full rows.
    """
    return lines.filter(
        reduce(operator.and_, (predicate() for _, _, predicate in VALIDATION_RULES))
    )


def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on all eight line columns, treating nulls as equal."""
    return lines.select(*LINE_COLUMNS).distinct()


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add the amount of each line, rounded to pence."""
    return lines.withColumn("line_total", line_total())


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add ``month`` and ``year``, which are null for an undated line."""
    return lines.withColumns({"month": month("invoice_ts"), "year": year("invoice_ts")})


def clean_sales(lines: DataFrame) -> DataFrame:
    """Filter typed ``lines`` to valid sales, deduplicate them, and add the line total, month and year."""
    return with_calendar(
        with_line_total(drop_duplicate_lines(filter_valid_sales(lines)))
    )


def get_customer_returns(lines: DataFrame) -> DataFrame:
    """Select deduplicated returns: lines with a known customer, a negative quantity and a positive price."""
    return drop_duplicate_lines(
        lines.filter(has_customer() & (col("quantity") < 0) & has_positive_price())
    )


def drop_undated_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a valid timestamp. They are too rare for filter pushdown to be worthwhile."""
    return lines.withColumn("invoice_ts", pushdown_barrier("invoice_ts")).filter(
        "invoice_ts IS NOT NULL"
    )


def drop_missing_stock_codes(lines: DataFrame) -> DataFrame:
    """Drop lines with a null stock code."""
    return lines.filter("stock_code IS NOT NULL")
