"""Streaming upsert into the customer dimension, tolerating out-of-order and duplicate updates."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.jobs.dimensions import LAST_CHANGE_COLUMNS
from starmart.operators.cleaning import first_per_key, typed
from starmart.runtime import union_all
from starmart.sources.warehouse import Warehouse, get_affected_partitions
from starmart.stars import CUSTOMERS, add_derived_columns
from starmart.streaming import feeds
from starmart.streaming.feeds import DEFAULT_STREAM_OPTIONS, StreamOptions


def start_customer_upsert(
    warehouse: Warehouse,
    input_folder: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch of updates into ``dim_customers``.

    Adds ``last_change_id`` and ``last_changed_at`` to the dimension. An update only overwrites an
    older record, so the upsert is idempotent and independent of arrival order. The dimension is
    also bucketed by id, so each batch rewrites only the affected buckets.
    """
    existing_table = warehouse.declaration(CUSTOMERS.name)
    table = replace(
        existing_table,
        columns={**existing_table.columns, **LAST_CHANGE_COLUMNS},
        bucket_of=existing_table.key,
    )
    if table != existing_table:
        table = feeds.with_state_buckets(warehouse.spark, table, pace)
        missing_columns = {
            name: lit(None)
            for name in LAST_CHANGE_COLUMNS
            if name not in existing_table.columns
        }
        warehouse.replace(
            table, warehouse.read(table.name).withColumns(missing_columns)
        )
    newest_first = [
        desc_nulls_last("last_changed_at"),
        desc_nulls_last("last_change_id"),
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        buckets = get_affected_partitions(table, batch_df)
        existing_df = warehouse.read(table.name, buckets)
        updated_keys_df = batch_df.select(table.key).distinct()
        versions_df = union_all(
            [
                existing_df.join(updated_keys_df, table.key, "left_semi"),
                add_derived_columns(batch_df, table.enriched),
            ]
        )
        latest_df = first_per_key(versions_df, [table.key], newest_first)
        unchanged_df = existing_df.join(updated_keys_df, table.key, "left_anti")
        warehouse.replace_parts(
            table.name,
            buckets,
            unchanged_df.unionByName(latest_df),
            last_batch=batch_id,
        )

    raw_updates_df = feeds.read_feed(
        warehouse.spark, input_folder, "customer_updates", pace
    )
    updates_df = typed(raw_updates_df, table).withColumnsRenamed(
        {"change_id": "last_change_id", "changed_at": "last_changed_at"}
    )
    return feeds.start(updates_df, upsert_batch, progress_folder, pace)
