"""Numeric column expressions: strict parsing, integer conversion, monetary rounding and exact means.

These functions never raise on invalid input, regardless of ANSI mode. Unparseable values become null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import extract_full_match, last_byte

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"

_NUMBER_PATTERN = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"
_NEGATIVE_PATTERN = r"^[^eE]*-[0.]*[1-9]"


def to_number(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional sign, decimal point and exponent.

    The regex rejects values that a plain cast would accept, such as ``inf``, ``1d`` or ``0x1p3``.
    None of those both starts with 1-9 and ends in a digit, so strings that do can skip the slow regex.
    """
    is_safe_to_cast = (text >= "1") & (text < ":") & last_byte(text).between(b"0", b"9")
    return (
        F.when(is_safe_to_cast, text)
        .otherwise(extract_full_match(text, _NUMBER_PATTERN))
        .try_cast("double")
    )


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer from any representation of a whole number, such as ``007`` or ``225.0``."""
    number = to_number(text)
    # Casting to double can lose a tiny fractional part, so check the digits of the original string.
    is_exact = (F.octet_length(text) < len("1e-400")) | (
        _count_significant_digits(text) <= F.when(number == 0, 0).otherwise(10)
    )
    return F.when((number % 1 == 0) & is_exact, number.try_cast("int"))


def is_at_least(text: Column, minimum: float) -> Column:
    """Check whether the string is a number >= ``minimum``. ``-1e-400`` counts as negative, but ``-0`` does not."""
    meets_minimum = to_number(text) >= minimum
    return (
        meets_minimum & ~(text.contains("-") & text.rlike(_NEGATIVE_PATTERN))
        if minimum == 0
        else meets_minimum
    )


def _count_significant_digits(text: Column) -> Column:
    return F.length(F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0")))


def from_hundredths(hundredths: Column) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2, or null on overflow."""
    return (hundredths.try_cast("decimal(10,0)") * F.lit(Decimal("0.01"))).try_cast(
        MONEY_TYPE
    )


def round_money(amount: Column) -> Column:
    """Round a double to cents: scale it by 100 as a double, then round half to even."""
    return from_hundredths(F.rint(amount * 100).try_cast("bigint"))


def to_money(text: Column) -> Column:
    """Parse an amount rounded to cents, using a decimal type so that sums do not depend on partitioning."""
    return round_money(to_number(text))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts in a group, or zero if there are no non-null amounts."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows in a group that match a condition, returning zero if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def exact_mean(total: Column, count: Column, result_type: str = MONEY_TYPE) -> Column:
    """Return ``total / count`` rounded once to two decimal places (half away from zero), or null for a zero count.

    ``avg`` on a decimal column would round twice: first to six places, then to two.
    """
    return F.round(F.try_divide(total.cast(MONEY_TOTAL_TYPE), count), 2).cast(
        result_type
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
