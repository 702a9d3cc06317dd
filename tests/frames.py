"""Helpers for building small test DataFrames and inspecting results."""

import datetime
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import literal_rows
from starmart.sources.landed import SCHEMAS
from starmart.sources.warehouse import Warehouse
from starmart.stars import CUSTOMERS, PRODUCTS, SALES

parse_date = datetime.date.fromisoformat
parse_timestamp = datetime.datetime.fromisoformat

# Disable auto-broadcast and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is DDL or a landed table name."""
    return literal_rows(SparkSession.active(), rows, SCHEMAS.get(schema, schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_raw_sale(
    row_no, transaction_id, customer_id=1, amount="10", date="2024-01-05", at=None
):
    """Build a raw sales row for product 1 in store 7."""
    received_at = parse_timestamp(at or "2024-01-05 12:00")
    return (row_no, transaction_id, date, customer_id, 1, 7, None, amount, received_at)


def make_sale(
    transaction_id,
    date="2024-01-05",
    customer_id=1,
    product_id=1,
    amount=10.0,
    store_id=7,
):
    """Build a typed sales row."""
    return (
        transaction_id,
        date and parse_date(date),
        customer_id,
        product_id,
        store_id,
        None,
        amount,
    )


def make_correction(
    change_id, at, transaction_id, amount=None, date="2024-01-05", customer_id=1
):
    """Build a corrections log row. Omitting ``amount`` voids the sale."""
    sale_values = (date, customer_id, 1, 7, None, amount) if amount else (None,) * 6
    return (
        change_id,
        parse_timestamp(at),
        amount is None,
        transaction_id,
        *sale_values,
    )


def make_retail_batches(sales: Iterable[tuple] = ()) -> dict[str, DataFrame]:
    """Build DataFrames for customers 1 and 2, product 1 and the given sales. Names are synthetic."""
    customers = [
        (1, "Ada", "North", parse_date("2020-01-01")),
        (2, "Bo", "South", None),
    ]
    return {
        CUSTOMERS.name: create_df(CUSTOMERS.ddl, customers),
        PRODUCTS.name: create_df(PRODUCTS.ddl, [(1, "Lamp", "Home", 400.0)]),
        SALES.name: create_df(SALES.ddl, sales),
    }


def seed_warehouse(warehouse: Warehouse, sales: Iterable[tuple] = ()) -> None:
    """Write the tables from `make_retail_batches` to the warehouse."""
    batches = make_retail_batches(sales)
    for table in (CUSTOMERS, PRODUCTS, SALES):
        warehouse.replace(table, batches[table.name])


def list_data_files(root_dir: str | Path, path_contains: str = "") -> set[str]:
    """Return Parquet file paths that include ``path_contains``. Each write uses new file names."""
    return {
        str(path)
        for path in Path(root_dir).rglob("*.parquet")
        if path_contains in str(path)
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().simpleString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. On exit they reset to defaults, not prior values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
