"""Join streaming corrections to the sales that they modify, and report unmatched corrections."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.cells import to_number
from starmart.operators.cleaning import first_per_key, drop_null_rows
from starmart.runtime import literal_rows, pin, pin_and_observe, union_all
from starmart.schema import Table
from starmart.sources.landed import SCHEMAS
from starmart.sources.warehouse import Warehouse
from starmart.stars import SALES
from starmart.streaming import feeds
from starmart.streaming.feeds import DEFAULT_STREAM_OPTIONS, StreamOptions

log = logging.getLogger(__name__)

CORRECTION_AUDIT = Table(
    "correction_audit",
    {
        "change_id": "bigint",
        "row_no": "bigint",
        "transaction_id": "bigint",
        "is_void": "boolean",
        "old_amount": "double",
        "new_amount": "double",
    },
)
# Join state: sales and corrections that future rows may still match. ``at`` is the event time.
AUDIT_BACKLOG = Table(
    "audit_backlog",
    {
        "is_sale": "boolean",
        "at": "timestamp_ntz",
        "transaction_id": "bigint",
        "sale_amount": "string",
        "row_no": "bigint",
        "change_id": "bigint",
        "is_void": "boolean",
        "is_matched": "boolean",
    },
)

_CORRECTIONS_TABLE = "sale_corrections"
_END_OF_FEED = "end-of-feed"
_JOIN_WINDOW_CONDITION = "changed_at BETWEEN received_at - interval 24 hours AND received_at + interval 14 days"
_LATEST_EVENT_FILTERS = {"latest_sale": "is_sale", "latest_change": "NOT is_sale"}


def _prepare_corrections(corrections_df: DataFrame, *extra_columns: str) -> DataFrame:
    new_amount = when(col("is_void"), 0.0).otherwise(to_number("sale_amount"))
    columns = ("change_id", "changed_at", "transaction_id", "is_void", *extra_columns)
    return corrections_df.select(*columns, new_amount.alias("new_amount"))


def _prepare_sales(sales_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return drop_null_rows(sales_df, "transaction_id").select(
        "row_no",
        "received_at",
        col("transaction_id").alias("sale_id"),
        "sale_amount",
        *extra_columns,
    )


def _join_corrections_to_sales(
    corrections_df: DataFrame, sales_df: DataFrame, how: str
) -> DataFrame:
    # Few sales are ever corrected, so parse their amounts only after the join.
    joined_df = corrections_df.join(
        sales_df, expr(f"transaction_id = sale_id AND {_JOIN_WINDOW_CONDITION}"), how
    )
    return joined_df.withColumn("old_amount", to_number("sale_amount"))


def start_correction_audit(
    warehouse: Warehouse,
    sales_folder: str,
    corrections_folder: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    max_disorder: str = "1 hour",
) -> StreamingQuery:
    """Start a stream that joins corrections to sales and appends to ``correction_audit``.

    A correction matches each row of its transaction from 24 hours before the sale was received to
    14 days after. An unmatched correction is appended without a sale once both feeds have passed
    its join window, so the state spans about two weeks. Rows more than ``max_disorder`` late are
    excluded from the state; `finalize_correction_audit` finds their matches.

    Each micro-batch uses a batch join, so adaptive query execution can split a skewed transaction
    key. Only rows that may still match later are kept in the state table, ``audit_backlog``.
    """
    spark = warehouse.spark
    warehouse.create(CORRECTION_AUDIT)
    warehouse.create(AUDIT_BACKLOG)
    if _END_OF_FEED in warehouse.parts(CORRECTION_AUDIT.name):
        empty_df = literal_rows(spark, [], CORRECTION_AUDIT.ddl)
        warehouse.write_part(CORRECTION_AUDIT, _END_OF_FEED, empty_df)

    sales_df = feeds.read_feed(spark, sales_folder, SALES.source, pace)
    corrections_df = feeds.read_feed(
        spark, corrections_folder, _CORRECTIONS_TABLE, pace
    )
    common_columns = ("transaction_id", "sale_amount")
    events_df = union_all(
        [
            drop_null_rows(sales_df, "transaction_id").selectExpr(
                "true AS is_sale", "received_at AS at", *common_columns, "row_no"
            ),
            corrections_df.selectExpr(
                "false AS is_sale",
                "changed_at AS at",
                *common_columns,
                "change_id",
                "is_void",
            ),
        ]
    )
    return feeds.start(
        events_df, partial(_audit_batch, warehouse, max_disorder), progress_folder, pace
    )


def _audit_batch(
    warehouse: Warehouse, max_disorder: str, rows: DataFrame, batch: str
) -> None:
    """Write a micro-batch's audit records, then the backlog, which marks the batch as applied."""
    if feeds.is_batch_applied(warehouse, AUDIT_BACKLOG, batch):
        return
    event_time = col("at")
    previous_properties = warehouse.properties(AUDIT_BACKLOG.name)
    max_time_exprs = [
        greatest(
            F.max(when(expr(feed_filter), event_time)),
            _timestamp_literal(previous_properties.get(name)),
        ).cast("string")
        for name, feed_filter in _LATEST_EVENT_FILTERS.items()
    ]
    max_event_times = dict(
        zip(_LATEST_EVENT_FILTERS, rows.agg(*max_time_exprs).first(), strict=True)
    )
    on_time_df = rows.filter(
        event_time
        >= coalesce(_compute_watermark(previous_properties, max_disorder), event_time)
    )
    backlog_df = warehouse.read(AUDIT_BACKLOG.name).withColumn("is_new", lit(False))
    events_df = union_all([backlog_df, on_time_df.withColumn("is_new", lit(True))])
    sales_df = events_df.filter("is_sale")
    corrections_df = pin(
        first_per_key(events_df.filter("NOT is_sale"), ["change_id", "at"], ["is_new"])
    )

    joined_df = _join_corrections_to_sales(
        _prepare_corrections(
            corrections_df.withColumn("changed_at", event_time), "is_new"
        ),
        _prepare_sales(
            sales_df.withColumn("received_at", event_time),
            col("is_new").alias("is_new_sale"),
        ),
        "inner",
    )
    matches_df = pin(
        joined_df.filter("is_new OR is_new_sale").select(*CORRECTION_AUDIT.columns)
    )
    matched_ids_df = matches_df.select(
        "change_id", lit(True).alias("is_found")
    ).distinct()
    corrections_df = corrections_df.join(
        matched_ids_df, "change_id", "left"
    ).withColumn("is_matched", coalesce("is_found", "is_matched", lit(False)))
    expires_at = expr("if(is_sale, at + interval 14 days, at + interval 24 hours)")
    is_expired = coalesce(
        expires_at < _compute_watermark(max_event_times, max_disorder), lit(False)
    )
    unmatched_df = _prepare_corrections(
        corrections_df.filter(is_expired & ~col("is_matched")).withColumn(
            "changed_at", event_time
        )
    )
    warehouse.write_part(CORRECTION_AUDIT, batch, union_all([matches_df, unmatched_df]))
    pending_df = union_all([sales_df, corrections_df]).filter(~is_expired)
    warehouse.replace(AUDIT_BACKLOG, pending_df, last_batch=batch, **max_event_times)


def _compute_watermark(
    max_event_times: Mapping[str, str | None], max_disorder: str
) -> Column:
    """Return the minimum watermark of the two feeds, or null until both have produced rows."""
    sale_time, correction_time = (
        _timestamp_literal(max_event_times.get(name)) for name in _LATEST_EVENT_FILTERS
    )
    min_time = when(sale_time <= correction_time, sale_time).when(
        correction_time < sale_time, correction_time
    )
    return min_time - lit(max_disorder).cast("interval")


def _timestamp_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")


def finalize_correction_audit(
    warehouse: Warehouse, sales_folder: str, corrections_folder: str
) -> DataFrame:
    """Backfill missing records after the stream has consumed both feeds, and return the audit.

    Appends pending corrections as unmatched, and the matches of rows that arrived behind the
    watermark, which are also logged. The table is append-only, so a correction that expired before
    its late sale arrived keeps its unmatched record there; the returned DataFrame excludes it.

    Restarting the stream removes the backfilled records, since more sales may then still arrive.
    """
    reader = warehouse.spark.read
    table_name = CORRECTION_AUDIT.name
    sales_df = _prepare_sales(
        reader.schema(SCHEMAS[SALES.source]).parquet(sales_folder)
    )
    corrections_df = _prepare_corrections(
        reader.schema(SCHEMAS[_CORRECTIONS_TABLE]).parquet(corrections_folder)
    ).distinct()
    audit_key = struct("change_id", "row_no").alias("entry")
    missing_df, metrics = pin_and_observe(
        _join_corrections_to_sales(corrections_df, sales_df, "left")
        .select(*CORRECTION_AUDIT.columns, audit_key)
        .join(
            warehouse.read_without(table_name, _END_OF_FEED).select(audit_key),
            "entry",
            "left_anti",
        ),
        late_matches=count("row_no"),
    )
    if metrics["late_matches"]:
        log.warning(
            "%d matches involve rows that came out of order", metrics["late_matches"]
        )
    warehouse.write_part(CORRECTION_AUDIT, _END_OF_FEED, missing_df)

    late_matches_df = drop_null_rows(missing_df, "row_no").withColumn(
        "row_no", lit(None).cast("bigint")
    )
    audit_df = warehouse.read(table_name).select("*", audit_key)
    return audit_df.join(
        late_matches_df.select(audit_key).distinct(), "entry", "left_anti"
    ).drop("entry")
