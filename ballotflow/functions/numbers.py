"""Column expressions that read vote counts written as text or doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647

# An optional sign, digits with an optional fractional part (or a bare
# fractional part), and an optional exponent. A comma is never a decimal mark.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c: Column | str) -> Column:
    """Parse decimal text to a double; null for anything that is not a number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_whole(d: Column | str) -> Column:
    """True for a finite double without a fractional part (null stays null)."""
    d = _col(d)
    return ((d % F.lit(1.0)) == F.lit(0.0)) & ~F.isnan(d)


def whole_long(d: Column | str) -> Column:
    """The double as a bigint when it is a whole number in bigint range, else null."""
    d = _col(d)
    return F.when(is_whole(d) & (F.abs(d) < F.lit(9.0e18)), d.cast("long"))


def count_problem(d: Column | str, reject_negative: bool = True) -> Column:
    """Why a count cannot be stored as an integer vote count, or null if it can.

    ``fraction`` for a fractional part, ``negative`` below zero, ``overflow``
    above the 32-bit range. A null count conforms.
    """
    d = _col(d)
    reason = F.when(d.isNull(), F.lit(None).cast("string")).when(~is_whole(d), F.lit("fraction"))
    if reject_negative:
        reason = reason.when(d < 0, F.lit("negative"))
    return reason.when(d > F.lit(INT_MAX), F.lit("overflow")).when(
        d < F.lit(-INT_MAX - 1), F.lit("overflow"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when an operand is null or the divisor is 0."""
    num, den = _col(num), _col(den)
    return F.when(den.isNotNull() & (den != 0) & num.isNotNull(), num / den)
