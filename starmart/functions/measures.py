"""Aggregation, ratios, rounding and formatting of measures.

Money and minutes are summed in hundredths. Whole hundredths are integers, which doubles add
exactly up to 2**53, so a total does not depend on partitioning or task retries, and partial
aggregates can be stored, merged and subtracted safely. Unlike decimals, doubles stay on Spark's
fast aggregation path and raise no overflow error: larger totals lose precision, and become
infinite from 1e300.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    rint,
    try_divide,
    when,
)

from starmart.functions.columns import ColumnOrName, to_column

# Hundredths are kept to six decimal places; anything finer is treated as floating-point error.
_PRECISION_SCALE = 1e6


def to_hundredths(value: ColumnOrName) -> Column:
    """Multiply by 100 and remove floating-point error: 0.29 gives 29, and 1.005 gives 100.5."""
    return rint(to_column(value) * (100 * _PRECISION_SCALE)) / _PRECISION_SCALE


def sum_hundredths(value: ColumnOrName) -> Column:
    """Sum the non-null values in hundredths, returning 0 if there are none."""
    return coalesce(F.sum(to_hundredths(value)), lit(0.0))


def round_hundredths(hundredths: ColumnOrName) -> Column:
    """Round an amount in hundredths to a whole number, with ties away from zero."""
    return F.round(rint(to_column(hundredths) * _PRECISION_SCALE) / _PRECISION_SCALE)


def from_hundredths(hundredths: ColumnOrName) -> Column:
    """Convert an amount in hundredths to a value with two decimal places."""
    return round_hundredths(hundredths) / 100


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values and round to two decimal places, returning 0 if there are none."""
    return from_hundredths(sum_hundredths(value))


def round_half_up(value: ColumnOrName) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return from_hundredths(to_column(value) * 100)


def round_half_even(value: ColumnOrName) -> Column:
    """Round to two decimal places, with ties to even."""
    return bround(value, 2)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(to_column(denominator) > 0, try_divide(numerator, denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null on null input or division by zero."""
    return try_divide(to_column(numerator) * 100.0, denominator)


def share_pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or 0 on null input or division by zero."""
    return coalesce(try_divide(numerator, denominator) * 100.0, lit(0.0))


def format_money(amount: ColumnOrName) -> Column:
    """Text such as ``$1,234,567.50``."""
    return concat(lit("$"), format_number(amount, 2))


def format_quantity(amount: ColumnOrName, unit: str) -> Column:
    """Text such as ``12,346 minutes``, rounded half to even."""
    return concat(format_number(amount, 0), lit(f" {unit}"))


def format_percent(value: ColumnOrName) -> Column:
    """Format a percentage with one or two decimals, such as ``4.15%``, ``4.1%`` or ``4.0%``."""
    return concat(
        call_function("format_number", to_column(value), lit("0.0#")), lit("%")
    )
