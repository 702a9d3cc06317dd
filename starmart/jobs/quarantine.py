"""Quarantine tables that store rejected rows so they can be fixed and reprocessed."""

from pyspark.sql import DataFrame

from starmart.schema import Table
from starmart.sources.warehouse import Warehouse


def quarantine_table_name(source: str) -> str:
    """Return the name of a source's quarantine table."""
    return f"quarantine_{source}"


def quarantine(warehouse: Warehouse, source: str, batch: str, rows: DataFrame) -> None:
    """Append rejected rows to the batch's quarantine partition, skipping those already in it."""
    table = Table(quarantine_table_name(source), dict(rows.dtypes))
    if warehouse.has(table.name) and batch in warehouse.parts(table.name):
        rows = rows.exceptAll(warehouse.read(table.name, [batch]).select(*rows.columns))
    warehouse.write_part(table, batch, rows, mode="append")


def read_previously_quarantined(
    warehouse: Warehouse, source: str, batch: str
) -> DataFrame | None:
    """Return the rows quarantined by other batches, or None if there is no quarantine table."""
    table_name = quarantine_table_name(source)
    return (
        warehouse.read_without(table_name, batch) if warehouse.has(table_name) else None
    )
