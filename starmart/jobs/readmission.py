"""Handle late-arriving dimensions: quarantine sales until their customer and product exist."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starmart.jobs.rebuild import row_counts
from starmart.operators.joins import scan_keys_in_batch_ranges, materialize_keys
from starmart.operators.keys import flag_unknown_ids
from starmart.runtime import run_concurrently, spool, union_all
from starmart.schema import Table
from starmart.sources.warehouse import RowCountError, Warehouse
from starmart.stars import CUSTOMERS, SALES, add_derived_columns

# Both tables are append-only. Pending sales are those quarantined but not yet released.
QUARANTINED_SALES = Table(
    "held_sales", {**SALES.columns, "held_in": "date", "reason": "string"}
)
RELEASED_SALES = Table("released_sales", {SALES.key: "bigint", "released_in": "date"})


def init_quarantine(warehouse: Warehouse) -> None:
    """Create the sales tables that `run_cycle` writes to and record the baseline sales count."""
    warehouse.create(SALES)
    warehouse.create(RELEASED_SALES)
    warehouse.create(
        QUARANTINED_SALES, delivered={"before": warehouse.read(SALES.name).count()}
    )


def run_cycle(
    warehouse: Warehouse, cycle: datetime.date, customers: DataFrame, sales: DataFrame
) -> None:
    """Insert new ``customers``, load or quarantine ``sales``, and retry all pending sales.

    ``customers`` must already be typed. Both inputs must have one row per key, and no sale may
    appear in two cycles. Rerunning a cycle creates no duplicates, even after an interruption.
    Raises `RowCountError` unless loaded and pending sales add up to those delivered. The checks
    shuffle only keys, so ``sales`` is read several times and must be deterministic.
    """
    key = SALES.key
    dimension = warehouse.declaration(CUSTOMERS.name)
    new_customers_df = customers.join(
        warehouse.read(dimension.name), dimension.key, "left_anti"
    )
    warehouse.append(
        dimension.name, add_derived_columns(new_customers_df, dimension.enriched)
    )

    quarantined_df = warehouse.read(QUARANTINED_SALES.name).drop("reason")
    pending_df = quarantined_df.join(
        warehouse.read(RELEASED_SALES.name), key, "left_anti"
    )
    candidates_df = union_all([pending_df, sales.select(*SALES.columns)])

    unknown_customer, unknown_product = (
        col(f"_unknown_{name}") for name in SALES.foreign_keys
    )
    reason = when(unknown_customer & unknown_product, "both").when(
        unknown_customer, "customer"
    )
    flagged_df = flag_unknown_ids(
        candidates_df, warehouse.parent_keys(SALES)
    ).withColumn("reason", reason.when(unknown_product, "product"))

    to_release_df = spool(
        flagged_df.filter("reason IS NULL AND held_in IS NOT NULL").select(key)
    )
    # Released keys are few but may span the whole fact table, so scan separately from new keys.
    fact_df = warehouse.read(SALES.name)
    existing_df = union_all(
        scan_keys_in_batch_ranges(fact_df, df, key).join(df, key, "left_semi")
        for df in (to_release_df, sales)
    )
    to_insert_df = flagged_df.filter("reason IS NULL").join(
        materialize_keys(existing_df), key, "left_anti"
    )
    to_quarantine_df = flagged_df.filter("reason IS NOT NULL AND held_in IS NULL").join(
        quarantined_df, key, "left_anti"
    )
    writes = {
        SALES.name: add_derived_columns(
            to_insert_df, warehouse.declaration(SALES.name).enriched
        ),
        QUARANTINED_SALES.name: to_quarantine_df.withColumn("held_in", lit(cycle)),
    }
    run_concurrently(
        warehouse.spark, [partial(warehouse.append, *write) for write in writes.items()]
    )
    warehouse.append(
        RELEASED_SALES.name, to_release_df.withColumn("released_in", lit(cycle))
    )
    _verify_row_counts(warehouse, {cycle.isoformat(): sales.count()})


def read_quarantine_history(warehouse: Warehouse) -> DataFrame:
    """Return every sale ever quarantined, with ``held_in``, ``reason`` and any ``released_in``."""
    released_df = warehouse.read(RELEASED_SALES.name)
    return warehouse.read(QUARANTINED_SALES.name).join(released_df, SALES.key, "left")


def _verify_row_counts(warehouse: Warehouse, cycle_counts: dict[str, int]) -> None:
    delivered_counts = (
        warehouse.properties(QUARANTINED_SALES.name)["delivered"] | cycle_counts
    )
    warehouse.record(QUARANTINED_SALES.name, delivered=delivered_counts)
    table_names = [SALES.name, QUARANTINED_SALES.name, RELEASED_SALES.name]
    loaded, quarantined, released = map(
        row_counts(warehouse, table_names).get, table_names
    )
    if loaded + quarantined - released != (expected := sum(delivered_counts.values())):
        raise RowCountError(
            f"{loaded} sales are stored and {quarantined - released} wait, of {expected}"
        )
