"""Stage landing zone tables as job inputs, either as CSV files or as a loaded warehouse."""

import datetime
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.prepare import build_loadable_tables
from starmart.operators.cleaning import ROW_NO
from starmart.runtime import run_concurrently, scratch_folder
from starmart.schema import StarSchema, Table
from starmart.sources.csv_files import prepared_name, write_csv
from starmart.sources.landed import LandingZone
from starmart.sources.warehouse import Warehouse
from starmart.stars import add_derived_columns

# Fixed reference date for tenure calculations, so results do not depend on the run date.
AS_OF = datetime.date(2026, 1, 1)


def raw_tables(landing: LandingZone, star: StarSchema) -> dict[str, DataFrame]:
    """Return the star schema's raw exports, keyed by table name."""
    return {table.name: landing.raw(table) for table in star.tables}


def clean_tables(landing: LandingZone, star: StarSchema) -> dict[str, DataFrame]:
    """Return the star schema's cleaned, load-ready DataFrames, keyed by table name."""
    return build_loadable_tables(star, raw_tables(landing, star))


def stage_raw_files(landing: LandingZone, star: StarSchema) -> str:
    """Write the star schema's raw exports as CSV to a new directory and return its path."""
    # Multiline CSV files are not splittable, so rebalance to get evenly sized files.
    dfs_by_name = {
        table.source_name: landing.raw(table)
        .hint("rebalance", ROW_NO)
        .drop("received_at")
        for table in star.tables
    }
    return _write_csv_folder(landing.spark, "raw", dfs_by_name)


def stage_prepared_files(landing: LandingZone, star: StarSchema) -> str:
    """Write the star schema's prepared tables as CSV to a new directory and return its path."""
    clean_dfs = clean_tables(landing, star)
    dfs_by_name = {prepared_name(table): clean_dfs[table.name] for table in star.tables}
    return _write_csv_folder(landing.spark, "prepared", dfs_by_name)


def _write_csv_folder(
    spark: SparkSession, prefix: str, dfs_by_name: dict[str, DataFrame]
) -> str:
    output_dir = scratch_folder(spark, prefix)
    run_concurrently(
        spark,
        [
            partial(write_csv, df, f"{output_dir}/{name}")
            for name, df in dfs_by_name.items()
        ],
    )
    return output_dir


def new_warehouse(spark: SparkSession, star: StarSchema) -> Warehouse:
    """Create an empty warehouse for the star schema in a new scratch directory."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"), star.name)


def warehouse_from_tables(
    spark: SparkSession, star: StarSchema, table_dfs: Iterable[tuple[Table, DataFrame]]
) -> Warehouse:
    """Create a warehouse for the star schema and write the given tables to it."""
    warehouse = new_warehouse(spark, star)
    run_concurrently(
        spark, [partial(warehouse.replace, table, df) for table, df in table_dfs]
    )
    return warehouse


def loaded_warehouse(
    landing: LandingZone, star: StarSchema, *tables: Table
) -> Warehouse:
    """Create a warehouse loaded with cleaned data for the given tables (all tables by default)."""
    clean_dfs = clean_tables(landing, star)
    table_dfs = [
        (t, add_derived_columns(clean_dfs[t.name], t.enriched, AS_OF))
        for t in tables or star.tables
    ]
    return warehouse_from_tables(landing.spark, star, table_dfs)
