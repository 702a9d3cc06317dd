"""Warehouse lifecycle queries: rebuild, prepare, load, verify and report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import load, reports
from starmart.jobs.prepare import prepare_files
from starmart.jobs.rebuild import rebuild_star, row_counts
from starmart.jobs.whole_files import load_files_atomically
from starmart.operators.keys import parent_keys, drop_orphans
from starmart.plans import staging
from starmart.runtime import (
    literal_rows,
    run_concurrently,
    scratch_folder,
    spool,
    union_all,
)
from starmart.schema import StarSchema, Table
from starmart.sources.csv_files import read_prepared
from starmart.sources.landed import LandingZone
from starmart.sources.warehouse import Warehouse
from starmart.stars import (
    CUSTOMERS,
    ENRICHED_RETAIL_SCHEMA,
    ENRICHED_SALES_FACT,
    PRODUCTION_SCHEMA,
    PRODUCTS,
    RETAIL_SCHEMA,
    PRODUCTION_RUNS_FACT,
    SALES,
)

ORDERS_DECLARATION = {
    "name": "wholesale",
    "tables": [
        {
            "name": "orders",
            "columns": {
                "o_orderkey": "bigint",
                "o_custkey": "bigint",
                "o_orderstatus": "string",
                "o_totalprice": "double",
                "o_orderdate": "timestamp_ntz",
                "o_orderpriority": "string",
            },
            "key": "o_orderkey",
            "foreign_keys": {"o_custkey": "customer"},
        },
        {
            "name": "customer",
            "columns": {
                "c_custkey": "bigint",
                "c_name": "string",
                "c_nationkey": "int",
                "c_acctbal": "double",
                "c_mktsegment": "string",
            },
            "key": "c_custkey",
            "foreign_keys": {"c_nationkey": "nation"},
        },
        {
            "name": "nation",
            "columns": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"},
            "key": "n_nationkey",
        },
    ],
}


def _rebuild_outdated(
    spark: SparkSession, data_dir: str, star: StarSchema
) -> DataFrame:
    """Seed a warehouse with unmodified copies of the raw tables, then rebuild it."""
    raw_tables = staging.raw_tables(LandingZone(spark, data_dir), star)
    seed_tables = [
        (Table(name, dict(df.dtypes)), df) for name, df in raw_tables.items()
    ]
    return rebuild_star(
        spark, star, staging.warehouse_from_tables(spark, star, seed_tables).location
    )


def rebuild_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an outdated retail warehouse with empty tables, and list their columns and keys."""
    return _rebuild_outdated(spark, data_dir, RETAIL_SCHEMA)


def rebuild_enriched_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the enriched retail warehouse, which adds tenure, price tier, year and quarter."""
    return _rebuild_outdated(spark, data_dir, ENRICHED_RETAIL_SCHEMA)


def rebuild_production_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the food production warehouse with empty tables, and list their columns and keys."""
    return _rebuild_outdated(spark, data_dir, PRODUCTION_SCHEMA)


def prepare_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw retail files and return the row count reconciliation."""
    raw_folder = staging.stage_raw_files(LandingZone(spark, data_dir), RETAIL_SCHEMA)
    reconciliation = prepare_files(
        spark, RETAIL_SCHEMA, raw_folder, scratch_folder(spark, "prepared")
    )
    # These files were exported from tables, so they have no malformed rows.
    return reconciliation.drop("broken_rows")


def prepare_production_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw production files, and read the prepared runs back."""
    raw_folder = staging.stage_raw_files(
        LandingZone(spark, data_dir), PRODUCTION_SCHEMA
    )
    prepared_folder = scratch_folder(spark, "prepared")
    prepare_files(spark, PRODUCTION_SCHEMA, raw_folder, prepared_folder)
    return read_prepared(spark, prepared_folder, PRODUCTION_RUNS_FACT)


def _load_and_read_back(
    spark: SparkSession, data_dir: str, star: StarSchema, fact: Table
) -> DataFrame:
    prepared_folder = staging.stage_prepared_files(LandingZone(spark, data_dir), star)
    warehouse = staging.new_warehouse(spark, star)
    load.load_star(spark, star, prepared_folder, warehouse.location, staging.AS_OF)
    return load.read_denormalized(warehouse, fact.name)


def etl_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the retail warehouse; return each stored sale with its customer and product."""
    return _load_and_read_back(spark, data_dir, RETAIL_SCHEMA, SALES)


def etl_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched warehouse; return each stored sale with all derived columns."""
    sales = _load_and_read_back(
        spark, data_dir, ENRICHED_RETAIL_SCHEMA, ENRICHED_SALES_FACT
    )
    return sales.select(
        *ENRICHED_SALES_FACT.columns, "customer_tenure_years", "price_tier"
    )


def etl_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the production warehouse; return each stored run with its line and product."""
    return _load_and_read_back(spark, data_dir, PRODUCTION_SCHEMA, PRODUCTION_RUNS_FACT)


def load_declared_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders, customers and nations from a schema declaration; return the stored orders."""
    landing = LandingZone(spark, data_dir)
    location = scratch_folder(spark, "warehouse")
    sources = {
        table["name"]: landing.read(table["name"])
        for table in ORDERS_DECLARATION["tables"]
    }
    load.load_declaration(spark, ORDERS_DECLARATION, sources, location)
    orders = load.read_denormalized(
        Warehouse(spark, location, ORDERS_DECLARATION["name"]), "orders"
    )
    return orders.select(
        "o_orderkey", "o_custkey", "o_totalprice", "c_name", "c_mktsegment", "n_name"
    )


def guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key validation results and stored row counts for four consecutive loads.

    The batches are raw rows, deduplicated rows, and (twice) deduplicated rows without orphans.
    """
    landing = LandingZone(spark, data_dir)
    warehouse = staging.new_warehouse(spark, RETAIL_SCHEMA)
    raw_tables = {table.name: landing.typed(table) for table in RETAIL_SCHEMA.tables}
    materialized = run_concurrently(
        spark, [partial(spool, landing.prepared(t)) for t in RETAIL_SCHEMA.tables]
    )
    deduped_tables = dict(zip(RETAIL_SCHEMA.table_names, materialized))
    parents = parent_keys(RETAIL_SCHEMA, SALES, deduped_tables)
    valid_sales = drop_orphans(deduped_tables[SALES.name], parents, in_place=True)
    valid_tables = deduped_tables | {SALES.name: valid_sales}

    results = []
    for attempt, batches in enumerate(
        [raw_tables, deduped_tables, valid_tables, valid_tables], start=1
    ):
        try:
            checks, accepted = (
                load.append_checked(warehouse, RETAIL_SCHEMA, batches),
                True,
            )
        except load.KeyViolationError as exc:
            checks, accepted = exc.checks, False
        stored_counts = row_counts(warehouse, RETAIL_SCHEMA.table_names)
        results += [
            (attempt, *check, accepted, stored_counts[check.table_name])
            for check in checks
        ]
    return literal_rows(
        spark,
        results,
        "attempt int, table_name string, offered_rows bigint, null_key_rows bigint, "
        "repeated_rows bigint, stored_key_rows bigint, orphan_rows bigint, accepted boolean, "
        "rows_after bigint",
    )


def refuse_broken_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each point-of-sale file atomically and return its load status."""
    landing = LandingZone(spark, data_dir)
    warehouse = staging.loaded_warehouse(landing, RETAIL_SCHEMA, CUSTOMERS, PRODUCTS)
    return load_files_atomically(warehouse, landing.read("sales_files"))


def verify_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both warehouses against source row counts. Fact tables with dropped orphans fail."""
    landing = LandingZone(spark, data_dir)

    def audit_warehouse(star: StarSchema) -> DataFrame:
        warehouse = staging.loaded_warehouse(landing, star)
        return load.audit_row_counts(warehouse, star, staging.raw_tables(landing, star))

    return union_all(
        run_concurrently(
            spark,
            [
                partial(audit_warehouse, RETAIL_SCHEMA),
                partial(audit_warehouse, PRODUCTION_SCHEMA),
            ],
        )
    )


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by region and category, and each input's shape, from the raw retail files."""
    return reports.sales_report(
        spark, staging.stage_raw_files(LandingZone(spark, data_dir), RETAIL_SCHEMA)
    )


def concentration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top five customers from the raw retail files and return their revenue share."""
    raw_folder = staging.stage_raw_files(LandingZone(spark, data_dir), RETAIL_SCHEMA)
    return reports.concentration_report(
        spark, raw_folder, scratch_folder(spark, "reports")
    )


def production_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the busiest line, worst category and worst shift from the production warehouse."""
    warehouse = staging.loaded_warehouse(
        LandingZone(spark, data_dir), PRODUCTION_SCHEMA
    )
    return reports.production_report(
        spark, warehouse.location, scratch_folder(spark, "reports")
    )
