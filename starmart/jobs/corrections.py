"""Apply corrections and cancellations to the sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, isnotnull, isnull, when

from starmart.functions.dates import month_label
from starmart.jobs.changes import accept_latest_changes
from starmart.jobs.quarantine import quarantine
from starmart.operators import keys
from starmart.operators.cleaning import typed
from starmart.runtime import spool
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse
from starmart.stars import SALES, add_derived_columns


def merge_corrections(
    warehouse: Warehouse, corrections_df: DataFrame, batch_id: str = "all"
) -> DataFrame:
    """Apply the latest valid correction for each transaction as a delete, update or insert.

    Corrections that have no transaction ID or would create an orphan row are quarantined under
    ``batch_id``. Those older than a previously merged correction are ignored. Only the affected
    month partitions are rewritten. They are replaced in one atomic step, and only if the row count
    matches the expected count. The merge is idempotent, including when it is retried after an
    interruption.

    Returns the stored sales with an ``outcome`` of inserted, corrected or untouched.
    """
    fact = warehouse.declaration(SALES.name)
    is_void = col("is_void")
    is_matched = col("old_month").isNotNull()

    valid_df = _quarantine_invalid_corrections(
        warehouse, fact, corrections_df, batch_id
    )
    matched_df = (
        warehouse.read(fact.name)
        .join(corrections_df.select(fact.key).distinct(), fact.key, "left_semi")
        .select(fact.key, month_label("sale_date").alias("old_month"))
    )
    accepted_df = typed(accept_latest_changes(warehouse, fact, valid_df), fact)
    changes_df = spool(accepted_df.join(matched_df, fact.key, "left"))
    inserts, deletes, old_months, new_months = changes_df.agg(
        count_if(~is_void & ~is_matched),
        count_if(is_void & is_matched),
        collect_set("old_month"),
        collect_set(when(~is_void, month_label("sale_date"))),
    ).first()
    if months := sorted({*old_months, *new_months}):
        current_df = warehouse.read(fact.name, months)
        updated_df = apply_corrections(
            current_df, add_derived_columns(changes_df, fact.enriched)
        )
        warehouse.replace_parts(
            fact.name, months, updated_df, current_df.count() + inserts - deletes
        )

    outcomes_df = changes_df.select(
        fact.key, when(is_matched, "corrected").otherwise("inserted").alias("outcome")
    )
    merged_df = warehouse.read(fact.name)
    return merged_df.join(outcomes_df, fact.key, "left").fillna(
        {"outcome": "untouched"}
    )


def apply_corrections(sales_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Delete voided sales and upsert the rest, given one typed correction per transaction."""
    upserts_df = corrections_df.filter(~col("is_void")).select(*sales_df.columns)
    return sales_df.join(corrections_df, SALES.key, "left_anti").unionByName(upserts_df)


def _quarantine_invalid_corrections(
    warehouse: Warehouse, fact: Table, corrections_df: DataFrame, batch_id: str
) -> DataFrame:
    reason = when(isnull(fact.key), keys.NULL_ID).when(
        col(keys.IS_ORPHAN) & ~col("is_void"), keys.ORPHAN
    )
    flagged_df = keys.flag_orphans(corrections_df, warehouse.parent_keys(fact))
    checked_df = spool(
        flagged_df.select(*corrections_df.columns, reason.alias(keys.REASON))
    )
    quarantine(
        warehouse,
        "sale_corrections",
        batch_id,
        checked_df.filter(isnotnull(keys.REASON)),
    )
    return checked_df.filter(isnull(keys.REASON)).drop(keys.REASON)
