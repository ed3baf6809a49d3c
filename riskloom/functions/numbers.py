"""Exact arithmetic, strict number parsing and French number formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    floor,
    format_number,
    lit,
    translate,
    try_multiply,
    when,
)

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?\d{1,3})?"


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the decimal quotient rounded half away from zero, or null for a zero denominator.

    The numerator may have up to four decimal places, and the denominator is a count. Decimal
    division followed by ``round`` would round twice, misrounding values just below a half.
    """
    scaled_numerator = numerator.cast("decimal(30,4)") * (2 * 10**scale)
    divisor = when(denominator != 0, denominator).cast("decimal(20,0)")
    adjusted_numerator = scaled_numerator + when(
        scaled_numerator < 0, -divisor
    ).otherwise(divisor)
    quotient = call_function("div", adjusted_numerator, divisor * 2)
    return quotient * lit(Decimal(1).scaleb(-scale))


def exact_mean(value: Column | str, scale: int) -> Column:
    """Aggregate an integer or decimal column to its mean, rounding only once."""
    return rounded_ratio(F.sum(value), count(value), scale)


def percentage(part: Column, total: Column, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded once, or null if the total is zero."""
    return rounded_ratio(part * 100, total, scale).cast("double")


def lower_bin_limit(value: Column, bin_width: int) -> Column:
    """Round the value down to a multiple of ``bin_width``."""
    return try_multiply(floor(value / bin_width), lit(bin_width))


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches ``pattern``, returning null on mismatch or overflow."""
    return when(text.rlike(rf"^{pattern}\z"), text).try_cast(data_type)


def format_french(number: Column, scale: int) -> Column:
    """Format a number with spaces between thousands and a decimal comma, e.g. ``-1 440,00``."""
    return translate(format_number(number, scale), ",.", " ,")
