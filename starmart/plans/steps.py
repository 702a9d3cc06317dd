"""Individual preparation and load steps, for inspecting the output of each in isolation."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics.sales import revenue_by_label
from starmart.functions.cells import to_number
from starmart.jobs.load import load_table
from starmart.jobs.prepare import apply_defaults_and_computed_columns
from starmart.jobs.rebuild import list_columns
from starmart.operators import cleaning
from starmart.operators.reports import ranking_order
from starmart.plans import staging
from starmart.runtime import scratch_folder
from starmart.schema import StarSchema, Table
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.landed import LandingZone
from starmart.stars import (
    CUSTOMERS,
    ENRICHED_RETAIL_SCHEMA,
    ENRICHED_CUSTOMERS,
    ENRICHED_PRODUCTS_DIM,
    LINES_DIM,
    PRODUCTION_SCHEMA,
    PRODUCTION_RUNS_FACT,
    SALES,
)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the region of every raw customer row, leaving names unchanged."""
    return cleaning.normalize_text(
        LandingZone(spark, data_dir).raw(CUSTOMERS), CUSTOMERS.labels
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw production runs by primary key, keeping the first row unchanged."""
    return cleaning.first_per_key(
        LandingZone(spark, data_dir).raw(PRODUCTION_RUNS_FACT),
        [PRODUCTION_RUNS_FACT.key],
    )


def derive_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing downtime and add the defect rate for every run, including orphan records."""
    return apply_defaults_and_computed_columns(
        LandingZone(spark, data_dir).prepared(PRODUCTION_RUNS_FACT),
        PRODUCTION_RUNS_FACT,
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, star: StarSchema, table: Table
) -> DataFrame:
    warehouse = staging.new_warehouse(spark, star)
    deduped_df = cleaning.first_per_key(
        LandingZone(spark, data_dir).raw(table), [table.key]
    )
    load_table(warehouse, table, deduped_df, staging.AS_OF)
    return warehouse.read(table.name)


def load_customers_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the customer dimension, enriched with tenure, and read it back."""
    return _load_dimension(spark, data_dir, ENRICHED_RETAIL_SCHEMA, ENRICHED_CUSTOMERS)


def load_products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the retail product dimension, enriched with price tiers, and read it back."""
    return _load_dimension(
        spark, data_dir, ENRICHED_RETAIL_SCHEMA, ENRICHED_PRODUCTS_DIM
    )


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the production line dimension and read it back."""
    return _load_dimension(spark, data_dir, PRODUCTION_SCHEMA, LINES_DIM)


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables of a loaded production warehouse with their columns, keys and row counts."""
    return list_columns(
        staging.loaded_warehouse(LandingZone(spark, data_dir), PRODUCTION_SCHEMA)
    )


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored production runs through the catalog, as a SQL user would."""
    database = staging.loaded_warehouse(
        LandingZone(spark, data_dir), PRODUCTION_SCHEMA
    ).attach()
    return spark.table(f"{database}.{PRODUCTION_RUNS_FACT.name}").select(
        *PRODUCTION_RUNS_FACT.columns
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export revenue by customer name to CSV in descending order and read it back."""
    landing = LandingZone(spark, data_dir)
    path = scratch_folder(spark, "export")
    customers_df = landing.prepared(CUSTOMERS)
    report_df = revenue_by_label(
        landing.typed(SALES), customers_df, "customer_id", "customer_name"
    )
    write_csv(report_df.orderBy(*ranking_order("revenue", "customer_name")), path)
    return read_csv(spark, path).withColumn("revenue", to_number("revenue"))
