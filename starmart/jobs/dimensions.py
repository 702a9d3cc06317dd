"""Maintain the customer and date dimensions."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from starmart.jobs.changes import accept_latest_changes
from starmart.operators.calendars import build_calendar
from starmart.operators.cleaning import (
    CHANGE_ORDER,
    latest_changes,
    typed,
    drop_null_rows,
)
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import lead, row_number, lag, sliced_window
from starmart.runtime import literal_rows, spool, union_all
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse
from starmart.stars import CUSTOMERS, SALES, add_derived_columns

UNKNOWN_CUSTOMER_KEY = 0
# Columns that the update stream adds to the customer dimension.
LAST_CHANGE_COLUMNS = {"last_change_id": "bigint", "last_changed_at": "timestamp_ntz"}

_ATTRIBUTES = ("customer_name", "region", "join_date")

CUSTOMER_HISTORY = Table(
    "dim_customer_history",
    {
        "customer_id": "bigint",
        "version_no": "int",
        **{name: CUSTOMERS.columns[name] for name in _ATTRIBUTES},
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)
CUSTOMER_KEYS = Table(
    "customer_keys",
    {"customer_key": "bigint", "customer_id": "bigint", "load_no": "int"},
    key="customer_key",
)
KEYED_SALES = Table(
    "fact_sales_keyed",
    {**SALES.columns, "customer_key": "bigint"},
    key=SALES.key,
    foreign_keys={"customer_key": CUSTOMER_KEYS.name},
    month_of=SALES.month_of,
)
DATES = Table(
    "dim_dates",
    {
        "calendar_date": "date",
        "calendar_year": "int",
        "calendar_quarter": "string",
        "calendar_month": "int",
        "iso_year": "int",
        "iso_week": "int",
        "iso_weekday": "int",
    },
    key="calendar_date",
)


def merge_customer_updates(
    warehouse: Warehouse, updates_df: DataFrame, as_of: datetime.date | None = None
) -> DataFrame:
    """Upsert the latest raw update for each customer, replacing the table atomically.

    Updates older than a previously merged one are ignored. Returns the stored customers with an
    ``outcome`` of inserted, updated or unchanged. If the dimension is enriched, every customer's
    tenure is recomputed up to ``as_of``.
    """
    table = warehouse.declaration(CUSTOMERS.name)
    state = struct(*_ATTRIBUTES)
    current_df = warehouse.read(table.name).withColumn("old", state)
    accepted_df = typed(accept_latest_changes(warehouse, table, updates_df), table)
    latest_df = accepted_df.select(table.key, state.alias("new"), *CHANGE_ORDER)
    joined_df = current_df.join(latest_df, table.key, "full")
    if LAST_CHANGE_COLUMNS.keys() <= table.columns.keys():
        joined_df = _discard_stale_updates(joined_df)
    # Struct comparison is null-safe per field; the result is null only if a whole struct is null.
    outcome = (
        when(isnull("old"), "inserted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    merged_df = spool(
        joined_df.withColumns(
            {name: coalesce("new", "old")[name] for name in _ATTRIBUTES}
        )
        .withColumn("outcome", outcome)
        .select(*table.source_columns, "outcome")
    )
    warehouse.replace(table, add_derived_columns(merged_df, table.enriched, as_of))
    return warehouse.read(table.name).join(
        merged_df.select(table.key, "outcome"), table.key
    )


def _discard_stale_updates(joined_df: DataFrame) -> DataFrame:
    """Keep ``new`` only if it is newer than the last streamed change, and record it as the last."""
    is_newer = expr("(changed_at, change_id) > (last_changed_at, last_change_id)")
    last_change_cols = {
        name: when(is_newer, col(name.removeprefix("last_"))).otherwise(col(name))
        for name in LAST_CHANGE_COLUMNS
    }
    return joined_df.withColumns(
        {"new": when(is_newer, col("new")), **last_change_cols}
    )


def store_customer_history(
    warehouse: Warehouse, snapshot_df: DataFrame, updates_df: DataFrame
) -> None:
    """Write every version of each customer with its validity period (SCD Type 2).

    ``snapshot_df`` holds the customers before any of the typed updates in ``updates_df``. No-op
    updates create no version, and only a customer's last update at each timestamp is applied.
    """
    state = struct(*_ATTRIBUTES).alias("state")
    deduplicated_df = latest_changes(updates_df, "customer_id", "changed_at")
    states_df = union_all(
        [
            snapshot_df.select("customer_id", state),
            deduplicated_df.select(
                "customer_id", state, col("changed_at").alias("valid_from")
            ),
        ]
    )
    window_args = (["customer_id"], ["valid_from"])
    changes_df = (
        sliced_window(states_df, *window_args, earlier=lag("state"))
        .filter(~col("state").eqNullSafe(col("earlier")))
        .select("customer_id", "state.*", "valid_from")
    )
    versions_df = sliced_window(
        changes_df, *window_args, version_no=row_number(), valid_to=lead("valid_from")
    )
    warehouse.replace(
        CUSTOMER_HISTORY, versions_df.withColumn("is_current", isnull("valid_to"))
    )


def assign_customer_keys(
    warehouse: Warehouse, customers_df: DataFrame, load_no: int
) -> None:
    """Assign consecutive surrogate keys to new customers, in customer ID order.

    Key 0 is reserved for the unknown customer. Keys never change once assigned.
    """
    if warehouse.has(CUSTOMER_KEYS.name):
        keys_df = warehouse.read(CUSTOMER_KEYS.name)
    else:
        keys_df = literal_rows(
            warehouse.spark, [(UNKNOWN_CUSTOMER_KEY, None, 0)], CUSTOMER_KEYS.ddl
        )
    ids_df = (
        drop_null_rows(customers_df, "customer_id").select("customer_id").distinct()
    )
    new_keys_df = sliced_window(
        ids_df.join(keys_df, "customer_id", "left_anti"),
        [],
        ["customer_id"],
        place=row_number(),
    ).select(
        (keys_df.agg(F.max("customer_key")).scalar() + col("place")).alias(
            "customer_key"
        ),
        "customer_id",
        lit(load_no).alias("load_no"),
    )
    warehouse.replace(CUSTOMER_KEYS, keys_df.unionByName(new_keys_df))


def store_keyed_sales(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Write sales with customer surrogate keys, using the unknown customer key if unmatched."""
    keyed_df = lookup_join(sales_df, warehouse.read(CUSTOMER_KEYS.name), "customer_id")
    warehouse.replace(
        KEYED_SALES, keyed_df.fillna({"customer_key": UNKNOWN_CUSTOMER_KEY})
    )


def store_date_dimension(warehouse: Warehouse, df: DataFrame, date_col: str) -> None:
    """Write a contiguous date dimension that covers every date in ``date_col``."""
    warehouse.replace(DATES, build_calendar(df, date_col))
