"""Window functions that scale to groups of any size, including the whole table.

A standard window processes each group in a single task. Here, rows are first range-partitioned
into slices of similar size, so a large group spans many slices. Each function is evaluated within
each slice and then combined with a carry-over value from the group's other slices.

Prefer standard windows when a group has at most one row per calendar day.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starmart.functions.columns import ColumnOrName
from starmart.runtime import pin_and_observe

SLICE = "_slice"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedFunction:
    """A window function evaluated in three phases.

    Attributes:
        summarize: Computes a partial aggregate for one group in one slice, given the sort columns.
        carry: Computes a carry-over from the partial aggregates, given a window over the slices.
        finish: Combines the carry-over with a window over the group's rows in the slice. The
            carry-over is null for a group contained in a single slice.
    """

    summarize: Callable[[Sequence[ColumnOrName]], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(column: ColumnOrName) -> SlicedFunction:
    """Compute a non-null column's cumulative sum within the group, including the current row."""
    return SlicedFunction(
        lambda sort_cols: F.sum(column),
        lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, rows: F.sum(column).over(rows.rowsBetween(*_CUMULATIVE_FRAME))
        + zeroifnull(carry),
    )


def row_number() -> SlicedFunction:
    """Compute the 1-based row number within the group as a 64-bit integer."""
    return running_sum(lit(1))


def group_sum(column: ColumnOrName) -> SlicedFunction:
    """Sum a column over the whole group."""
    return SlicedFunction(
        lambda sort_cols: F.sum(column),
        lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carry, rows: coalesce(
            carry, F.sum(column).over(rows.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def lag(column: ColumnOrName) -> SlicedFunction:
    """Return a non-null column's value in the group's previous row. Requires ascending order."""
    return SlicedFunction(
        lambda sort_cols: max_by(column, struct(*sort_cols)),
        lambda summary, slice_window: F.lag(summary).over(slice_window),
        lambda carry, rows: coalesce(F.lag(column).over(rows), carry),
    )


def lead(column: ColumnOrName) -> SlicedFunction:
    """Return a non-null column's value in the group's next row. Requires ascending order."""
    return SlicedFunction(
        lambda sort_cols: min_by(column, struct(*sort_cols)),
        lambda summary, slice_window: F.lead(summary).over(slice_window),
        lambda carry, rows: coalesce(F.lead(column).over(rows), carry),
    )


def partition_into_slices(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Range-partition the rows, and return them with a `SLICE` id column plus the slice count.

    Range boundaries are sampled, so the result is materialized to ensure that later reads and
    retries after executor loss see the same slices.
    """
    partitioned_df = rows.repartitionByRange(*order_by).withColumn(
        SLICE, spark_partition_id()
    )
    sliced_df, metrics = pin_and_observe(partitioned_df, last=F.max(SLICE))
    return sliced_df, (metrics["last"] or 0) + 1


def sliced_window(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one column per window function. ``order_by`` must be unique within each group."""
    sliced_df, slice_count = partition_into_slices(rows, [*partition_by, *order_by])
    carry_exprs = {name: lit(None) for name in functions}
    if slice_count > 1:
        group_key = struct(SLICE, *partition_by)
        # At most two rows per slice are broadcast: only its first and last groups can span slices.
        carry_df = broadcast(
            _compute_slice_carries(sliced_df, partition_by, order_by, functions)
        )
        sliced_df = sliced_df.join(carry_df, group_key == col("_group"), "left")
        carry_exprs = {name: col("_carry")[name] for name in functions}
    row_window = Window.partitionBy(SLICE, *partition_by).orderBy(*order_by)
    return sliced_df.select(
        *rows.columns,
        *(
            func.finish(carry_exprs[name], row_window).alias(name)
            for name, func in functions.items()
        ),
    )


def _compute_slice_carries(
    sliced_df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    functions: dict[str, SlicedFunction],
) -> DataFrame:
    """Compute one row of carry-over values per slice for each group that spans multiple slices."""
    if partition_by:
        group_key = struct(SLICE, *partition_by)
        slice_bounds = sliced_df.groupBy(SLICE).agg(
            explode(array(F.min(group_key), F.max(group_key)))
        )
        boundary_groups = broadcast(slice_bounds.toDF(SLICE, "_edge").drop(SLICE))
        sliced_df = sliced_df.join(
            boundary_groups, group_key == col("_edge"), "left_semi"
        )
    slice_window = Window.partitionBy(*partition_by).orderBy(SLICE)
    summaries = sliced_df.groupBy(SLICE, *partition_by).agg(
        *(func.summarize(order_by).alias(name) for name, func in functions.items())
    )
    carry_exprs = [
        func.carry(col(name), slice_window).alias(name)
        for name, func in functions.items()
    ]
    return summaries.select(
        struct(SLICE, *partition_by).alias("_group"),
        struct(*carry_exprs).alias("_carry"),
        count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME)).alias("_slices"),
    ).filter(col("_slices") > 1)
