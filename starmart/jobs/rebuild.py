"""Create, drop and list the tables of a star schema."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.profiling import shapes
from starmart.runtime import literal_rows
from starmart.schema import StarSchema, sort_by_dependency
from starmart.sources.warehouse import STORED_MONTH, STORED_PART, Warehouse

log = logging.getLogger(__name__)

_COLUMN_LISTING = (
    "table_name string, column_name string, column_no int, data_type string, "
    "is_primary_key boolean, refers_to string"
)


def create_star(warehouse: Warehouse, star: StarSchema) -> None:
    """Create any missing tables of the star schema, dimensions before facts."""
    for table in star.tables:
        warehouse.create(table)


def drop_tables(warehouse: Warehouse) -> None:
    """Drop every table in the database, facts before their dimensions.

    Log and quarantine tables are dropped too, since the rows they describe no longer exist.
    """
    tables = [warehouse.declaration(name) for name in warehouse.table_names()]
    for table in reversed(sort_by_dependency(tables)):
        warehouse.drop(table.name)


def row_counts(warehouse: Warehouse, table_names: Collection[str]) -> dict[str, int]:
    """Return the row count of each named table, or 0 if it does not exist."""
    dfs = {name: warehouse.read(name) for name in table_names if warehouse.has(name)}
    counts = shapes(dfs).select("table_name", "row_count").collect() if dfs else []
    return dict.fromkeys(table_names, 0) | dict(counts)


def _catalog_columns(spark: SparkSession, database: str) -> list[tuple]:
    """Return catalog metadata for every column in a database, including key constraints."""
    columns = []
    for entry in (
        spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").collect()
    ):
        qualified_name = f"{database}.{entry.tableName}"
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
        df = spark.table(qualified_name).drop(STORED_MONTH, STORED_PART)
        for position, (name, data_type) in enumerate(df.dtypes, start=1):
            is_primary_key = properties.get("primary_key") == name
            parent = properties.get(f"foreign_key.{name}")
            columns.append(
                (entry.tableName, name, position, data_type, is_primary_key, parent)
            )
    return columns


def list_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored column, with its type, key constraints and table row count."""
    counts = row_counts(warehouse, warehouse.table_names())
    columns = _catalog_columns(warehouse.spark, warehouse.attach())
    rows = [(*column, counts[column[0]]) for column in columns]
    return literal_rows(warehouse.spark, rows, f"{_COLUMN_LISTING}, row_count bigint")


def rebuild_star(spark: SparkSession, star: StarSchema, location: str) -> DataFrame:
    """Drop all tables in the database at ``location`` and recreate the star schema empty.

    Returns the resulting columns, each with its table's row count before and after the rebuild.
    """
    warehouse = Warehouse(spark, location, star.name)
    counts_before = row_counts(warehouse, star.table_names)
    drop_tables(warehouse)
    create_star(warehouse, star)
    columns = _catalog_columns(spark, warehouse.attach())
    counts_after = row_counts(warehouse, warehouse.table_names())
    log.info(
        "Rebuilt %s with the tables %s", star.name, ", ".join(sorted(counts_after))
    )
    rows = [
        (*column, counts_before[column[0]], counts_after[column[0]])
        for column in columns
    ]
    return literal_rows(
        spark, rows, f"{_COLUMN_LISTING}, rows_before bigint, rows_after bigint"
    )
