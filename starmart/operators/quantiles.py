"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These operators
aggregate to value counts first and then use a distributed sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from starmart.functions.columns import ColumnOrName, to_column
from starmart.operators.ordered import (
    SlicedFunction,
    group_sum,
    running_sum,
    sliced_window,
)


def sorted_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    **window_funcs: SlicedFunction
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct non-null value.

    ``copies`` is the value's frequency, ``through`` its inclusive cumulative frequency in ascending
    order, and ``value_count`` the group total. ``window_funcs`` adds further window columns.
    """
    value_counts = (
        df.select(*keys, to_column(value_col).alias("value"))
        .filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"))
    )
    return sliced_window(
        value_counts,
        keys,
        ["value"],
        through=running_sum("copies"),
        value_count=group_sum("copies"),
        **window_funcs,
    )


def value_at(index: Column) -> Column:
    """Aggregate `sorted_values` output to the value at a zero-based index in sort order."""
    return F.min(when(col("through") > index, col("value")))


def quantile(fraction: float) -> Column:
    """Aggregate `sorted_values` output by linear interpolation at index ``(n - 1) * fraction``."""
    index = (col("value_count") - 1) * float(fraction)
    lower = value_at(floor(index))
    upper = value_at(ceil(index))
    return lower + (upper - lower) * F.max(index - floor(index))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: ColumnOrName, **fractions: float
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles for each group with a non-null value."""
    return (
        sorted_values(df, keys, value_col)
        .groupBy(*keys, "value_count")
        .agg(*(quantile(fraction).alias(name) for name, fraction in fractions.items()))
    )
