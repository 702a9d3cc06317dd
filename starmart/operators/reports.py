"""Shared reporting operators: aggregate by label, rank, and select the top rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
)

from starmart.operators.cleaning import drop_null_rows
from starmart.operators.joins import lookup_join


def totals_by_attribute(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    group_by: Sequence[str],
    how: str = "inner",
    **totals: Column,
) -> DataFrame:
    """Aggregate additive measures of a fact table, grouped by fact and dimension columns.

    The fact table is pre-aggregated by the join key and its own grouping columns, which keeps the
    join small and avoids skew from hot keys. Duplicate dimension keys count once per dimension
    row, as they would in a regular join. With ``how="left"``, unmatched fact rows are kept with
    null dimension attributes.
    """
    dim_cols = [name for name in group_by if name not in fact.columns]
    fact_cols = [name for name in group_by if name in fact.columns and name != key]
    fact_totals = fact.groupBy(key, *fact_cols).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    dim_counts = dimension.groupBy(key, *dim_cols).agg(count("*").alias("_copies"))
    weight = coalesce("_copies", lit(1))
    # Either side may be skewed on the join key, and adaptive query execution can split both.
    joined = lookup_join(
        dim_counts, fact_totals, key, {"inner": "inner", "left": "right"}[how]
    )
    return joined.groupBy(*group_by).agg(
        *(F.sum(col(name) * weight).alias(name) for name in totals)
    )


def ranking_order(measure: str, label: str) -> list[Column]:
    """Return the sort order for rankings: measure descending, then label, both with nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(label)]


def with_rank(
    df: DataFrame, measure: str, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based ``rank_no`` by `ranking_order`, given one row per low-cardinality label.

    Each group is ranked in a single task. To rank customers or sales, use `sliced_window`.
    """
    window = Window.partitionBy(*partition_by).orderBy(*ranking_order(measure, label))
    return df.withColumn("rank_no", row_number().over(window).cast("bigint"))


def top_n(
    df: DataFrame, measure: str, label: str, n: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by `ranking_order`, overall or per group, prepending ``rank_no``.

    Each input partition emits only its local top rows, which avoids a full sort.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    sort_order = ranking_order(measure, label)
    candidates = df if partition_by else df.orderBy(*sort_order).limit(n)
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*sort_order))
    return (
        candidates.withColumn("rank_no", rank)
        .filter(col("rank_no") <= n)
        .select(col("rank_no").cast("bigint"), *df.columns)
    )


def top_row(df: DataFrame, measure: str, label: str) -> DataFrame:
    """Return the row with the highest non-null measure, if there is one."""
    return drop_null_rows(df, measure).orderBy(*ranking_order(measure, label)).limit(1)


def mean_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return bar chart data: the count and mean of ``y`` for each ``x``."""
    return (
        df.dropna(subset=[x, y])
        .groupBy(x)
        .agg(count("*").alias("value_count"), avg(y).alias(f"mean_{y}"))
    )


def ordered_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return line chart data: `mean_series` with a ``point_no`` ordered by date column ``x``."""
    point_no = row_number().over(Window.orderBy(x)).cast("bigint").alias("point_no")
    return mean_series(df, x, y).select(x, point_no, "value_count", f"mean_{y}")
