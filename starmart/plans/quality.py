"""Data profiling and integrity checks to run on the raw inputs before a load."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.jobs.scan import scan_till_files
from starmart.operators import cleaning, keys, profiling
from starmart.plans.staging import new_warehouse, raw_tables
from starmart.runtime import union_all
from starmart.schema import Table
from starmart.sources.landed import LandingZone
from starmart.sources.till_files import infer_schemas
from starmart.stars import PRODUCTION_SCHEMA, RETAIL_SCHEMA, PRODUCTION_RUNS_FACT, SALES

_SOURCE_TABLES = (*RETAIL_SCHEMA.tables, *PRODUCTION_SCHEMA.tables)


def _read_business_columns(
    reader: Callable[[Table], DataFrame], *extra_columns: str
) -> dict[str, DataFrame]:
    return {
        table.source: reader(table).select(*extra_columns, *table.source_columns)
        for table in _SOURCE_TABLES
    }


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(lit(table.source).alias("table_name"), "*")


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and business columns in each raw table."""
    return profiling.shapes(_read_business_columns(LandingZone(spark, data_dir).raw))


def inspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each raw table's shape, column names and first five rows, one cell per output row."""
    return profiling.preview(
        _read_business_columns(LandingZone(spark, data_dir).raw, cleaning.ROW_NO)
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and per raw table."""
    return profiling.missing_values(
        _read_business_columns(LandingZone(spark, data_dir).raw)
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per raw table, the rows that duplicate an earlier row on all business columns."""
    return profiling.duplicate_rows(
        _read_business_columns(LandingZone(spark, data_dir).raw)
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric raw column."""
    return profiling.numeric_summary(
        _read_business_columns(LandingZone(spark, data_dir).typed)
    )


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and p99 of each fact measure, using sketches to avoid a sort."""
    landing = LandingZone(spark, data_dir)
    measure_dfs = [
        landing.typed(SALES).select("sale_amount"),
        landing.typed(PRODUCTION_RUNS_FACT).select(
            "units_produced", "defect_units", "downtime_minutes"
        ),
    ]
    return union_all(map(profiling.approx_percentiles, measure_dfs))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product, store and campaign keys in at least 1% of sales rows."""
    columns = ["customer_id", "product_id", "store_id", "campaign_id"]
    return profiling.find_heavy_hitters(
        LandingZone(spark, data_dir).raw(SALES), columns
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate primary keys in the raw tables, and whether duplicates conflict."""
    landing = LandingZone(spark, data_dir)
    return union_all(
        _with_table_name(
            table,
            keys.primary_key_violations(
                landing.raw(table), table.key, table.source_columns
            ),
        )
        for table in _SOURCE_TABLES
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and line IDs in the fact tables with no matching dimension row."""
    landing = LandingZone(spark, data_dir)
    violation_dfs = []
    for star, fact in (
        (RETAIL_SCHEMA, SALES),
        (PRODUCTION_SCHEMA, PRODUCTION_RUNS_FACT),
    ):
        raw_dfs = raw_tables(landing, star)
        for fk_column, parent_keys_df in keys.parent_keys(star, fact, raw_dfs).items():
            unmatched_df = keys.foreign_key_violations(
                raw_dfs[fact.name], fk_column, parent_keys_df
            )
            violation_dfs.append(
                _with_table_name(
                    fact, unmatched_df.select(lit(fk_column).alias("column_name"), "*")
                )
            )
    return union_all(violation_dfs)


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per date or numeric column, the values that a load would silently coerce to null."""
    landing = LandingZone(spark, data_dir)
    failure_dfs = []
    for table in _SOURCE_TABLES:
        raw_df = landing.raw(table)
        target_types = {
            name: table.columns[name]
            for name, source_type in raw_df.dtypes
            if source_type == "string" != table.columns[name]
        }
        if target_types:
            failure_dfs.append(
                _with_table_name(
                    table, profiling.coercion_failures(raw_df, target_types)
                )
            )
    return union_all(failure_dfs)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw label with its normalized form, to show which variants will be merged."""
    landing = LandingZone(spark, data_dir)
    return union_all(
        _with_table_name(
            table, profiling.label_variants(landing.raw(table), table.labels)
        )
        for table in _SOURCE_TABLES
        if table.labels
    )


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw sales. Conflicting rows with the same ID are all kept."""
    return cleaning.dedupe_rows(
        LandingZone(spark, data_dir).raw(SALES), SALES.source_columns
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the point-of-sale CSV files into one typed table, quarantining malformed lines."""
    return scan_till_files(
        new_warehouse(spark, RETAIL_SCHEMA),
        LandingZone(spark, data_dir).read("sales_files"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each point-of-sale file's inferred schema and size, to detect drift before loading."""
    return infer_schemas(LandingZone(spark, data_dir).read("sales_files"))
