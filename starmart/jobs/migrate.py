"""Migrate a loaded warehouse to the enriched schema in place, without rereading source files."""

import datetime
from functools import partial

from starmart.runtime import run_concurrently
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse
from starmart.stars import ENRICHED_RETAIL_SCHEMA, add_derived_columns

BASE_VERSION, ENRICHED_VERSION = 1, 2


def schema_version(warehouse: Warehouse, table_name: str) -> int:
    """Return a table's schema version, or the base version if it has never been migrated."""
    return warehouse.properties(table_name).get("schema_version", BASE_VERSION)


def migrate_to_enriched(
    warehouse: Warehouse, as_of: datetime.date | None = None
) -> None:
    """Add tenure at ``as_of``, price tier, year and quarter to a loaded retail warehouse.

    Each table is replaced atomically with its version, and only if its row count is unchanged.
    Rerunning after an interruption therefore migrates only the remaining tables.
    """

    def migrate_table(target: Table) -> None:
        if schema_version(warehouse, target.name) >= ENRICHED_VERSION:
            return
        table = warehouse.declaration(target.name)
        df = warehouse.read(target.name)
        new_columns = {
            name: target.columns[name]
            for name in target.enriched
            if name not in df.columns
        }
        warehouse.replace(
            table.enriched_with(**new_columns),
            add_derived_columns(df, new_columns, as_of),
            expected_rows=df.count(),
            schema_version=ENRICHED_VERSION,
        )

    run_concurrently(
        warehouse.spark,
        [partial(migrate_table, table) for table in ENRICHED_RETAIL_SCHEMA.tables],
    )
