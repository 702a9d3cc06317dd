"""Business rules shared by load jobs and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from starmart.functions.columns import ColumnOrName, to_column
from starmart.functions.measures import percent

# Minimum list prices for the Medium and High tiers.
MEDIUM_PRICE = 335.0
HIGH_PRICE = 667.0

SHIFT_MINUTES = 480


def price_tier(
    price: ColumnOrName,
    medium_threshold: float = MEDIUM_PRICE,
    high_threshold: float = HIGH_PRICE,
) -> Column:
    """Classify a price as ``Low``, ``Medium`` or ``High``, or ``Unknown`` if null or NaN."""
    # Spark orders NaN above every number, which would put it in the top tier.
    cleaned_price = nanvl(to_column(price), lit(None))
    return (
        when(cleaned_price >= high_threshold, "High")
        .when(cleaned_price >= medium_threshold, "Medium")
        .when(cleaned_price.isNotNull(), "Low")
        .otherwise("Unknown")
    )


def defect_rate_pct() -> Column:
    """Return a run's defect percentage, or null if a count is null or no units were produced."""
    return percent("defect_units", "units_produced")


def downtime() -> Column:
    """Return a run's downtime in minutes, treating null as no downtime."""
    return coalesce("downtime_minutes", lit(0.0))


def has_plausible_counts() -> Column:
    """Check that ``units_produced > 0`` and ``0 <= defect_units <= units_produced``."""
    units = col("units_produced")
    return (units > 0) & col("defect_units").between(0, units)
