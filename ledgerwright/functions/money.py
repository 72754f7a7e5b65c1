"""Exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log10,
    try_divide,
    try_mod,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(12,6)"
PERCENT_TYPE = "decimal(28,1)"

HOME_CURRENCY = "EUR"
# Exchange rates outside these bounds are treated as data entry errors.
MIN_RATE = 0.000001
MAX_RATE = 100000.0


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_amount(
    amount: Column | str = "amount_local", where: Column | None = None
) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 instead of null."""
    if where is not None:
        amount = when(where, as_column(amount))
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def difference(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` without the extra digit of precision that Spark adds."""
    return (as_column(left) - as_column(right)).cast(TOTAL_TYPE)


def cents(amount: Column | str) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Divide and truncate towards zero without converting to double."""
    return call_function("div", as_column(dividend), lit(divisor))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Rounds to one decimal place, half away from zero. Dividing two totals keeps only six decimal
    places, so double rounding can give the wrong result near a tie. Subtracting the remainder
    first makes the division exact.
    """
    scaled = part * 1000
    remainder = try_mod(scaled, total)
    sign = when((part < 0) == (total < 0), 1).otherwise(-1)
    rounding_adjustment = when(F.abs(remainder) * 2 >= F.abs(total), sign).otherwise(0)
    per_mille = try_divide(scaled - remainder, total) + rounding_adjustment
    return (per_mille / 10).cast(PERCENT_TYPE)


def is_valid_rate(rate: Column | str) -> Column:
    """Check that a rate is within bounds. NaN fails because Spark sorts it above every number."""
    return coalesce(as_column(rate).between(MIN_RATE, MAX_RATE), lit(False))


def to_decimal_rate(rate: Column | str) -> Column:
    """Cast a floating-point rate to a decimal with scale 6, or return null if it is invalid."""
    return when(is_valid_rate(rate), as_column(rate)).cast(RATE_TYPE)


def magnitude(value: Column | str) -> Column:
    """Return a number's log-scale bucket (two per power of ten), or null for null and 0."""
    return floor(2 * log10(F.abs(value)))
