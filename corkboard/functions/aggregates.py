"""Overflow-safe sums and means of 64-bit counts, independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_SUM_TYPE = "decimal(38,0)"

_PART_BITS = 21


def exact_sum(column: str) -> Column:
    """Return the exact sum of a 64-bit integer column as a decimal.

    Decimal addition is slow, so each value is split into three 21-bit parts that are summed as
    integers. The partial sums support four trillion rows without overflow.
    """
    value, base = F.col(column), 2**_PART_BITS
    high, middle, low = (
        F.sum(part).cast(EXACT_SUM_TYPE)
        for part in (
            F.shiftright(value, 2 * _PART_BITS),
            F.shiftright(value, _PART_BITS).bitwiseAND(base - 1),
            value.bitwiseAND(base - 1),
        )
    )
    return (high * base + middle) * base + low


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(column: str) -> Column:
    """Return the mean of an integer column's non-null values, or null if there are none."""
    return safe_divide(exact_sum(column), F.count(column))
