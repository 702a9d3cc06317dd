"""Date expressions. None of them depends on the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_date,
    datediff,
    lit,
    quarter,
    substring,
    trunc,
    year,
)

from starmart.functions.columns import ColumnOrName, to_column

DAYS_PER_YEAR = 365.25
UNDATED = "undated"


def tenure_years(start: ColumnOrName, as_of: datetime.date | None = None) -> Column:
    """Return years from ``start`` to ``as_of`` (default today), negative if ``start`` is later."""
    return datediff(lit(as_of) if as_of else current_date(), start) / DAYS_PER_YEAR


def quarter_label(date_col: ColumnOrName) -> Column:
    """Format the quarter as ``Q1`` to ``Q4``, or return null for a null date."""
    return concat(lit("Q"), quarter(date_col).cast("string"))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def quarter_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return trunc(date_col, "quarter")


def quarters_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar quarters from ``start`` to ``end``."""
    return (year(end) - year(start)) * 4 + quarter(end) - quarter(start)


def month_label(date_col: ColumnOrName) -> Column:
    """Format the month as ``2025-09``, or ``undated`` if null. Sorts by date, ``undated`` last."""
    return coalesce(substring(to_column(date_col).cast("string"), 1, 7), lit(UNDATED))


def is_late(
    received_at: ColumnOrName, event_date: ColumnOrName, grace_days: int
) -> Column:
    """Check whether a row arrived more than ``grace_days`` calendar days after its event date."""
    return datediff(to_column(received_at).cast("date"), event_date) > grace_days
