"""Deterministic monetary arithmetic, independent of row order and partitioning.

Amounts are stored as doubles but summed exactly, so a purchase and its refund net to zero and
half cents are rounded consistently.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

# Amounts and sums have 19 integer and 9 fractional digits. Spark widens the precision to 38 when
# they are summed again.
AMOUNT_TYPE = "decimal(28,9)"


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast a double amount to the decimal `AMOUNT_TYPE`."""
    return as_column(amount).cast(AMOUNT_TYPE)


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum the finite amounts as a decimal with nine places; return null if there are none.

    Per-row casting and addition of high-precision decimals is slow. Instead, whole cents and the
    remainder in billionths are summed as integers, and only the two totals are cast to decimal.
    """
    amount = as_column(amount)
    cents = F.when(F.abs(amount) < math.inf, F.rint(amount * 100))
    billionths = F.rint((amount - cents / 100) * 1e9)

    def sum_units(units: Column, unit_value: str) -> Column:
        return F.sum(units.cast("bigint")).cast("decimal(19,0)") * F.expr(unit_value)

    return (sum_units(cents, "0.01") + sum_units(billionths, "0.000000001")).cast(
        AMOUNT_TYPE
    )


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def null_to_false(flag: ColumnOrName) -> Column:
    """Replace null with false."""
    return F.coalesce(flag, F.lit(False))


def as_double(name: str) -> Column:
    """Cast a column to double, preserving its name."""
    return F.col(name).cast("double").alias(name)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero or null."""
    return ratio(numerator, denominator) * 100


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int, factor: int = 1
) -> Column:
    """Return `factor * numerator / denominator`, rounded exactly, half away from zero.

    Expects integers or decimals. Decimal division already rounds, and double rounding can turn
    0.0049999 into 0.01. Integer division avoids this by truncating after one guard digit.
    """
    scale = 10 ** (places + 1)
    denominator = as_column(denominator)
    truncated = F.call_function(
        "div", as_column(numerator).cast(AMOUNT_TYPE) * (factor * scale), denominator
    )
    return F.when(denominator != 0, F.round(truncated, -1) / scale)


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the ratio as an exactly rounded percentage, for penetration and share metrics."""
    return rounded_ratio(numerator, denominator, places, factor=100)
