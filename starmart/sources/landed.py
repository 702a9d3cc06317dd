"""The landing zone: raw exports and change logs, one Parquet table each in a common folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import cleaning
from starmart.runtime import spool
from starmart.schema import Table
from starmart.sources.storage import Storage

_CUSTOMER_SCHEMA = (
    "customer_id bigint, customer_name string, region string, join_date string"
)
_SALE_SCHEMA = (
    "transaction_id bigint, sale_date string, customer_id bigint, product_id bigint, "
    "store_id bigint, campaign_id bigint, sale_amount string"
)
_CHANGE_SCHEMA = "change_id bigint, changed_at timestamp_ntz"

SCHEMAS = {
    "raw_customers": f"row_no bigint, {_CUSTOMER_SCHEMA}",
    "raw_products": (
        "row_no bigint, product_id bigint, product_name string, category string, unit_price string"
    ),
    "raw_sales": f"row_no bigint, {_SALE_SCHEMA}, received_at timestamp_ntz",
    "raw_lines": (
        "row_no bigint, line_id bigint, line_name string, plant string, capacity_units_per_hour int"
    ),
    "raw_food_products": (
        "row_no bigint, product_id bigint, product_name string, category string, "
        "batch_size_kg string, shelf_life_days int"
    ),
    "raw_runs": (
        "row_no bigint, run_id bigint, run_date string, line_id bigint, product_id bigint, "
        "shift_name string, units_produced string, defect_units string, downtime_minutes string, "
        "received_at timestamp_ntz"
    ),
    "customer_updates": f"{_CHANGE_SCHEMA}, {_CUSTOMER_SCHEMA}",
    "customer_id_changes": f"{_CHANGE_SCHEMA}, old_customer_id bigint, new_customer_id bigint",
    "sale_corrections": f"{_CHANGE_SCHEMA}, is_void boolean, {_SALE_SCHEMA}",
    "sales_files": "file_name string, received_at timestamp_ntz, csv_text string",
}


@dataclass(frozen=True)
class LandingZone:
    """Reader for the tables at ``<folder>/<name>.parquet``, at successive stages of cleaning."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table as stored. A declared schema avoids a schema inference job."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def size(self, name: str) -> int:
        """Return a table's storage size in bytes."""
        return Storage(self.spark, self.folder).size(f"{name}.parquet")

    def raw(self, table: Table) -> DataFrame:
        """Read the raw source export for a warehouse table."""
        return self.read(table.source_name)

    def typed(self, table: Table) -> DataFrame:
        """Return all source rows, including duplicates, with columns cast and labels normalized."""
        return cleaning.typed(self.raw(table), table)

    def prepared(self, table: Table) -> DataFrame:
        """Return the first typed row per non-null id. Orphan rows are not removed."""
        return cleaning.prepared(self.raw(table), table)

    def prepared_once(self, table: Table, *columns: str) -> DataFrame:
        """Materialize selected columns of `prepared` for a job that reads them more than once."""
        return spool(self.prepared(table).select(*columns))

    def changes(self, name: str, table: Table) -> DataFrame:
        """Read a table's change log, cast to the table's column types."""
        return cleaning.typed(self.read(name), table)
