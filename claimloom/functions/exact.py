"""Division that rounds the exact quotient, half away from zero.

Floating-point quotients round incorrectly at ties such as 1.005, and dividing high-precision
decimals causes double rounding. Integer division avoids both problems: truncating the quotient
one digit past the target scale preserves enough information to round it correctly.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_mod, when


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient truncated towards zero, or null for a zero divisor."""
    return call_function("div", numerator, when(denominator != 0, denominator))


def _divide_and_round(
    numerator: Column, denominator: Column, places: int, factor: int
) -> Column:
    multiplier = 10 ** (places + 1)
    scaled_quotient = integer_divide(
        numerator * lit(Decimal(multiplier * factor)), denominator
    )
    return F.round(scaled_quotient, -1) / multiplier


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the rounded quotient of integers or decimals as a double; null for a zero divisor."""
    return _divide_and_round(numerator, denominator, places, factor=1)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """Return ``100 * part / whole`` as a rounded double, or null if ``whole`` is zero."""
    return _divide_and_round(part, whole, places, factor=100)


def sortable_ratio(numerator: Column, count: Column) -> Column:
    """Return a sort key for the exact quotient of an integer and a count; null for a zero count.

    Two such quotients can be indistinguishable in double precision. Using 25 decimal places keeps
    them distinct for counts of up to a trillion.
    """
    integer_part = integer_divide(numerator, count).cast("decimal(12,0)")
    fraction = try_mod(numerator, count).cast("decimal(13,0)") / count.cast(
        "decimal(24,0)"
    )
    return integer_part + fraction.cast("decimal(25,25)")
