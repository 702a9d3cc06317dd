"""Food production reports and analyses."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import production
from starmart.jobs.prepare import apply_defaults_and_computed_columns
from starmart.operators.reports import ordered_series
from starmart.plans.staging import clean_tables
from starmart.sources.landed import LandingZone
from starmart.stars import (
    FOOD_PRODUCTS_DIM,
    LINES_DIM,
    PRODUCTION_SCHEMA,
    PRODUCTION_RUNS_FACT,
)


def units_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank production line names by units produced."""
    tables = clean_tables(LandingZone(spark, data_dir), PRODUCTION_SCHEMA)
    return production.units_by_line_name(
        tables[PRODUCTION_RUNS_FACT.name], tables[LINES_DIM.name]
    )


def defect_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank food categories by the mean defect rate of their runs."""
    tables = clean_tables(LandingZone(spark, data_dir), PRODUCTION_SCHEMA)
    return production.mean_defect_rate_by_category(
        tables[PRODUCTION_RUNS_FACT.name], tables[FOOD_PRODUCTS_DIM.name]
    )


def downtime_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shifts by total downtime minutes."""
    tables = clean_tables(LandingZone(spark, data_dir), PRODUCTION_SCHEMA)
    return production.total_downtime_by_shift(tables[PRODUCTION_RUNS_FACT.name])


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data for the mean defect rate per production day."""
    runs = apply_defaults_and_computed_columns(
        LandingZone(spark, data_dir).prepared(PRODUCTION_RUNS_FACT),
        PRODUCTION_RUNS_FACT,
    )
    return ordered_series(runs, "run_date", "defect_rate_pct")


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up output, defects and downtime from line and month to plant and company level."""
    landing = LandingZone(spark, data_dir)
    return production.rollup(
        landing.prepared(PRODUCTION_RUNS_FACT), landing.prepared(LINES_DIM)
    )


def line_maintenance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's lines by downtime to set maintenance priorities."""
    landing = LandingZone(spark, data_dir)
    runs = landing.prepared_once(
        PRODUCTION_RUNS_FACT, "line_id", "run_date", "downtime_minutes"
    )
    return production.rank_lines_by_downtime(runs, landing.prepared(LINES_DIM))


def line_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly OEE per line: availability, speed against hourly capacity, and quality."""
    landing = LandingZone(spark, data_dir)
    return production.compute_oee(
        landing.prepared(PRODUCTION_RUNS_FACT), landing.prepared(LINES_DIM)
    )


def shift_downtime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shift's share of its plant's downtime with its share of the plant's runs."""
    landing = LandingZone(spark, data_dir)
    return production.downtime_shares_by_shift(
        landing.prepared(PRODUCTION_RUNS_FACT), landing.prepared(LINES_DIM)
    )


def defect_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose defects exceed the upper control limit for their line and product."""
    columns = (
        "run_id",
        "run_date",
        "line_id",
        "product_id",
        "units_produced",
        "defect_units",
    )
    return production.find_out_of_control_runs(
        LandingZone(spark, data_dir).prepared_once(PRODUCTION_RUNS_FACT, *columns)
    )


def downtime_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days on which a line was down at least an hour."""
    return production.find_downtime_streaks(
        LandingZone(spark, data_dir).prepared(PRODUCTION_RUNS_FACT)
    )


def changeover_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime and defects after a product changeover, by pair of food categories."""
    landing = LandingZone(spark, data_dir)
    return production.compute_changeover_effects(
        landing.prepared(PRODUCTION_RUNS_FACT), landing.prepared(FOOD_PRODUCTS_DIM)
    )


def unexpired_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-defective units within shelf life by plant, category and day."""
    landing = LandingZone(spark, data_dir)
    return production.compute_unexpired_stock(
        *map(landing.prepared, (PRODUCTION_RUNS_FACT, LINES_DIM, FOOD_PRODUCTS_DIM))
    )
