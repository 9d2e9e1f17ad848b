"""Exact decimal arithmetic, so that results do not depend on aggregation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, try_divide, when

from tillroll.schema import AMOUNT_TYPE, REVENUE_TYPE


def line_total() -> Column:
    """Return quantity times unit price, rounded to two decimal places, half away from zero."""
    return F.round(col("quantity") * col("unit_price"), 2).cast(AMOUNT_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide by a positive denominator and round once, half away from zero; a zero denominator gives null.

    Spark's decimal division already rounds to six places, and double rounding can make the
    last digit wrong. Subtracting the remainder first makes the division exact.
    """
    divisor = nullif(denominator.cast(REVENUE_TYPE) * 2, lit(0))
    dividend = F.abs(numerator.cast(REVENUE_TYPE)) * (
        2 * 10**scale
    ) + denominator.cast(REVENUE_TYPE)
    quotient = ((dividend - dividend % divisor) / divisor).cast("decimal(32,0)")
    return when(numerator < 0, -quotient).otherwise(quotient) * lit(
        Decimal(10) ** -scale
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is zero."""
    return rounded_ratio(part * 100, total, 2)


def fraction(part: Column, total: Column) -> Column:
    """Return the unrounded ratio as a double, or null if ``total`` is zero."""
    return try_divide(part.cast("double"), total.cast("double"))
