"""Parsing, rounding and exact summation of numeric measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    isnan,
    lit,
    regexp_replace,
    rint,
    shiftright,
    try_divide,
    when,
)

# Spark's cast also accepts "72F", "1d", "0x1p3" and "NaN". This pattern allows only the characters
# of decimal and scientific notation, or infinity, and leaves syntax validation to the cast.
_NUMBER_TEXT = r"\A\s*(?:[0-9.eE+-]++|[+-]?(?i:inf(?:inity)?))\s*\z"


def parse_number(text: Column) -> Column:
    """Parse ASCII decimal or scientific notation, or infinity, as a double; otherwise null."""
    return when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling in double precision, like NumPy. Never returns negative zero.

    Spark's `round` and `bround` convert via decimal strings and differ from NumPy near ties.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal measurement to whole hundredths, or null if it is not finite.

    Integer-valued doubles sum exactly (below 2**53), so their sums do not depend on row
    order or partitioning. They are also far cheaper than decimals and cannot overflow.
    """
    return finite_or_null(rint(value * 100))


def from_hundredths(
    total: Column, decimals: int = 2, count: Column | int = 1
) -> Column:
    """Convert `total / count` from hundredths to the original units, rounding half to even once.

    Returns null if `count` is zero or null.
    """
    scaled = try_divide(total, lit(10.0 ** (2 - decimals)) * count)
    return rint(scaled) / 10.0**decimals + 0.0


def exact_sum(value: Column) -> Column:
    """Aggregate finite values into an exact two-decimal sum, or 0 if there are none."""
    return from_hundredths(coalesce(F.sum(to_hundredths(value)), lit(0.0)))


def amount_text(value: Column) -> Column:
    """Format a two-decimal amount like 0.0, 1.5 or 12.25, without scientific notation."""
    return regexp_replace(format_string("%.2f", value), "0$", "")


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two values, avoiding overflow and underflow."""
    return when(low == high, low).otherwise(low / 2 + high / 2)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array of non-null values, or null if it is empty."""
    size = F.size(values)
    return midpoint(
        get(values, shiftright(size - 1, 1)), get(values, shiftright(size, 1))
    )
