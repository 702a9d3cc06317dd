"""Daily revenue forecasts per category.

Each forecast multiplies the category's recent daily sale count, its mean sale amount over the past
year, and weekday and seasonal factors. The factors are estimated from sale counts pooled across
all categories, which makes them robust to outlier amounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    greatest,
    lit,
    posexplode,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from starmart.functions.measures import from_hundredths, sum_hundredths
from starmart.operators.cleaning import drop_null_rows
from starmart.operators.reports import totals_by_attribute
from starmart.runtime import pin_and_observe

_RECENT_DAYS = 56
# Exactly 52 weeks, so weekdays align year over year.
_YEAR_DAYS = 364
# Pseudocount added to a factor's numerator and denominator to shrink it towards 1 on sparse data.
_PRIOR_SALES = 20


def backtest_revenue(
    sales: DataFrame, products: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Hold out the last ``horizon_days`` and return their forecast and actual revenue."""
    daily_sales, last_date = _aggregate_daily_sales(sales, products)
    return (
        _forecast(daily_sales, date_sub(last_date, horizon_days - 1), horizon_days)
        .join(daily_sales, ["category", "sale_date"], "left")
        .select(
            "category",
            "sale_date",
            from_hundredths(zeroifnull("cents")).alias("actual_revenue"),
            "forecast_revenue",
        )
    )


def forecast_revenue(
    sales: DataFrame, products: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` after the latest sale."""
    daily_sales, last_date = _aggregate_daily_sales(sales, products)
    return _forecast(daily_sales, date_add(last_date, 1), horizon_days)


def _aggregate_daily_sales(
    sales: DataFrame, products: DataFrame
) -> tuple[DataFrame, Column]:
    """Return daily sales totals per category and the latest sale date."""
    totals = totals_by_attribute(
        drop_null_rows(sales, "sale_date"),
        drop_null_rows(products, "category"),
        "product_id",
        ["category", "sale_date"],
        sale_count=F.count("*"),
        cents=sum_hundredths("sale_amount"),
    )
    daily_sales, metrics = pin_and_observe(totals, last=F.max(unix_date("sale_date")))
    return daily_sales, date_from_unix_date(lit(metrics["last"]))


def _sum_in_age_range(column: str, min_age: int, max_age: int) -> Column:
    return zeroifnull(F.sum(when(col("age").between(min_age, max_age), col(column))))


def _forecast(
    daily_sales: DataFrame, start_date: Column, horizon_days: int
) -> DataFrame:
    history = daily_sales.withColumn("age", datediff(start_date, "sale_date")).filter(
        col("age") > 0
    )
    history_days, day_factors = _calendar_factors(history, horizon_days)
    sales_per_day = _sum_in_age_range("sale_count", 1, _RECENT_DAYS) / min(
        history_days, _RECENT_DAYS
    )
    mean_cents = try_divide(
        _sum_in_age_range("cents", 1, _YEAR_DAYS),
        _sum_in_age_range("sale_count", 1, _YEAR_DAYS),
    )
    return (
        history.groupBy("category")
        .agg(greatest(sales_per_day * mean_cents / 100, lit(0.0)).alias("level"))
        .select("*", posexplode(lit(day_factors)).alias("days_ahead", "factor"))
        .select(
            "category",
            date_add(start_date, col("days_ahead")).alias("sale_date"),
            (col("level") * col("factor")).alias("forecast_revenue"),
        )
    )


def _calendar_factors(history: DataFrame, horizon_days: int) -> tuple[int, list[float]]:
    """Return the days of history and each forecast day's combined weekday and seasonal factor."""
    in_last_year = col("age") <= _YEAR_DAYS
    history_days, last_year_horizon, last_year_baseline, *weekday_counts = history.agg(
        coalesce(F.max("age"), lit(1)),
        _sum_in_age_range("sale_count", _YEAR_DAYS - horizon_days + 1, _YEAR_DAYS),
        _sum_in_age_range("sale_count", _YEAR_DAYS + 1, _YEAR_DAYS + _RECENT_DAYS),
        *(
            F.sum(when(in_last_year & ((col("age") + day) % 7 == 0), col("sale_count")))
            for day in range(7)
        ),
    ).first()
    seasonality = 1.0
    if (
        history_days >= _YEAR_DAYS + _RECENT_DAYS
        and last_year_horizon
        and last_year_baseline
    ):
        seasonality = (last_year_horizon + _PRIOR_SALES) / (
            last_year_baseline * horizon_days / _RECENT_DAYS + _PRIOR_SALES
        )
    weights = [(count or 0) + _PRIOR_SALES for count in weekday_counts]
    return history_days, [
        seasonality * 7 * weights[day % 7] / sum(weights) for day in range(horizon_days)
    ]
