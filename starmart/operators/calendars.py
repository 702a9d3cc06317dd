"""Fill gaps in daily and quarterly time series, and build date dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    extract,
    lead,
    least,
    lit,
    month,
    sequence,
    weekday,
    weekofyear,
    when,
    year,
)

from starmart.functions.dates import quarter_label

_DAYS_PER_BLOCK = 4096


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    step: str = "1 day",
    until: Column | None = None,
) -> DataFrame:
    """Return a row at every ``step`` from each group's first date to its last, or to ``until``.

    ``df`` must have one row per group and date, so the date range bounds the size of each window
    partition. All other columns are treated as measures and set to 0 in the added rows.
    """
    measures = [name for name in df.columns if name not in (*keys, date_col)]
    day_before_next = date_sub(
        lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1
    )
    end_date = coalesce(day_before_next, col(date_col) if until is None else until)
    filled_df = df.withColumn("_end", end_date).withColumn(
        "_day", explode(sequence(date_col, "_end", expr(f"interval {step}")))
    )
    is_original = col("_day") == col(date_col)
    return filled_df.select(
        *keys,
        col("_day").alias(date_col),
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in measures),
    )


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Build a date dimension covering the range of ``date_col``, with calendar and ISO fields."""
    date_range = df.agg(
        F.min(date_col).alias("first"),
        datediff(F.max(date_col), F.min(date_col)).alias("last"),
    )
    # A mistyped year can stretch the range to millions of days, so distribute it in blocks.
    blocks = date_range.withColumn(
        "start", explode(sequence(lit(0), "last", lit(_DAYS_PER_BLOCK)))
    ).repartition("start")
    offsets = sequence("start", least("last", col("start") + (_DAYS_PER_BLOCK - 1)))
    date = date_add("first", col("offset"))
    return blocks.withColumn("offset", explode(offsets)).select(
        date.alias("calendar_date"),
        year(date).alias("calendar_year"),
        quarter_label(date).alias("calendar_quarter"),
        month(date).alias("calendar_month"),
        extract(lit("YEAROFWEEK"), date).alias("iso_year"),
        weekofyear(date).alias("iso_week"),
        (weekday(date) + 1).alias("iso_weekday"),
    )
