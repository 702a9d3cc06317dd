"""End-to-end runs of the streaming jobs over the landing zone tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.replay import replay
from starmart.plans.staging import loaded_warehouse, new_warehouse
from starmart.sources.landed import LandingZone
from starmart.stars import (
    CUSTOMERS,
    ENRICHED_RETAIL_SCHEMA,
    ENRICHED_CUSTOMERS,
    ENRICHED_PRODUCTS_DIM,
    ENRICHED_SALES_FACT,
    FOOD_PRODUCTS_DIM,
    LINES_DIM,
    PRODUCTION_SCHEMA,
    RETAIL_SCHEMA,
)
from starmart.streaming import corrections, customers, production, sales
from starmart.streaming.feeds import StreamOptions


def stream_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw sales and return the enriched fact table, deduplicated by transaction."""
    landing = LandingZone(spark, data_dir)
    warehouse = loaded_warehouse(
        landing, ENRICHED_RETAIL_SCHEMA, ENRICHED_CUSTOMERS, ENRICHED_PRODUCTS_DIM
    )

    def start_query(
        input_dir: str, checkpoint_dir: str, options: StreamOptions
    ) -> StreamingQuery:
        return sales.start_sales_load(
            spark, input_dir, warehouse.location, checkpoint_dir, options
        )

    replay(landing, {"raw_sales": "row_no"}, start_query)
    return warehouse.read(ENRICHED_SALES_FACT.name)


def stream_daily_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return daily revenue per region, reporting late arrivals separately."""
    landing = LandingZone(spark, data_dir)
    warehouse = loaded_warehouse(landing, RETAIL_SCHEMA, CUSTOMERS)
    replay(
        landing,
        {"raw_sales": "received_at"},
        partial(sales.start_daily_region_revenue, warehouse),
    )
    return warehouse.read(sales.DAILY_REGION_REVENUE.name).drop("cents", "late_cents")


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales and refunds and return the last published top five customers per year."""
    landing = LandingZone(spark, data_dir)
    warehouse = new_warehouse(spark, RETAIL_SCHEMA)
    replay(
        landing,
        {"raw_sales": "received_at"},
        partial(sales.start_top_customers, warehouse),
    )
    return warehouse.read(sales.TOP_CUSTOMERS.name)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer updates in change ID order (not event time) and return the dimension."""
    landing = LandingZone(spark, data_dir)
    warehouse = loaded_warehouse(landing, RETAIL_SCHEMA, CUSTOMERS)
    start_query = partial(customers.start_customer_upsert, warehouse)
    replay(landing, {"customer_updates": "change_id"}, start_query)
    return warehouse.read(CUSTOMERS.name)


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed corrections to sales within the time window, keeping unmatched corrections."""
    landing = LandingZone(spark, data_dir)
    warehouse = new_warehouse(spark, RETAIL_SCHEMA)
    input_dirs = replay(
        landing,
        {"raw_sales": "received_at", "sale_corrections": "changed_at"},
        partial(corrections.start_correction_audit, warehouse),
    )
    return corrections.finalize_correction_audit(warehouse, *input_dirs)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream production runs and return data quality issues per seven-day arrival window."""
    landing = LandingZone(spark, data_dir)
    warehouse = loaded_warehouse(
        landing, PRODUCTION_SCHEMA, LINES_DIM, FOOD_PRODUCTS_DIM
    )
    replay(
        landing,
        {"raw_runs": "received_at"},
        partial(production.start_feed_quality, warehouse),
    )
    return warehouse.read(production.FEED_QUALITY.name)


def stream_maintenance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream production runs and return one alert per full shift of downtime on a line."""
    landing = LandingZone(spark, data_dir)
    warehouse = new_warehouse(spark, PRODUCTION_SCHEMA)
    replay(
        landing,
        {"raw_runs": "row_no"},
        partial(production.start_maintenance_alerts, warehouse),
    )
    return warehouse.read(production.MAINTENANCE_ALERTS.name)
