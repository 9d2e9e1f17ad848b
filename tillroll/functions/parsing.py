"""Parse loosely typed values into the column types of an invoice line.

Invalid values become null. These parsers never raise and do not depend on the session's
time zone or ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, upper, when

from tillroll.schema import PRICE_TYPE

INTEGER = r"\A *[+-]?\d+ *\z"
NUMERIC_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
# yyyy-MM-dd HH:mm:ss; the calendar has no year 0.
TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_LONG_LIMIT = 2.0**63
_ZERO_THRESHOLD = 1e-9


def parse_quantity(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(INTEGER), text.try_cast("int"))


def parse_invoice_ts(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as TIMESTAMP_NTZ."""
    return when(text.rlike(TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_unit_price(text: Column) -> Column:
    """Parse a numeric string as a price, rounded half-up to four decimal places."""
    return when(text.rlike(NUMERIC_PATTERN), _to_decimal(text, PRICE_TYPE))


def parse_customer_id(text: Column) -> Column:
    """Parse a numeric string such as ``17850.0`` as a 64-bit id, truncating any fractional part."""
    has_exponent = upper(text).contains("E")
    truncates_to_zero = F.abs(text.try_cast("double")) < 1
    return when(
        text.rlike(NUMERIC_PATTERN),
        when(truncates_to_zero, 0)
        .when(has_exponent, text.try_cast("decimal(38,19)").try_cast("bigint"))
        .otherwise(substring_index(text, ".", 1).try_cast("bigint")),
    )


def whole_customer_id(number: Column) -> Column:
    """Truncate a floating-point id to a bigint; NaN and overflow give null."""
    return when(number < _LONG_LIMIT, number.try_cast("bigint"))


def _to_decimal(text: Column, decimal_type: str) -> Column:
    # Rescaling a value such as 1e-99999999 digit by digit would stall the task.
    is_near_zero = F.abs(text.try_cast("double")) < _ZERO_THRESHOLD
    return when(is_near_zero, "0").otherwise(text).try_cast(decimal_type)
