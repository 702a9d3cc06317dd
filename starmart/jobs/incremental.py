"""Incrementally load raw sales deliveries into the fact table, deduplicating by transaction ID."""

import datetime
import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from starmart.functions.cells import to_number
from starmart.functions.measures import from_hundredths, sum_hundredths
from starmart.jobs.quarantine import quarantine
from starmart.operators import keys
from starmart.operators.cleaning import ROW_NO, typed, drop_null_rows
from starmart.operators.joins import (
    scan_keys_in_batch_ranges,
    lookup_join,
    materialize_keys,
)
from starmart.runtime import literal_rows, pin, run_concurrently, union_all
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse
from starmart.stars import SALES, add_derived_columns

log = logging.getLogger(__name__)

_KNOWN, _INSERTED = "known", "inserted"
_COUNT_COLUMNS = (
    "rows_in",
    "null_id_rows",
    "known_rows",
    "repeated_rows",
    "orphan_rows",
    "inserted_rows",
)

LOAD_LOG = Table(
    "load_log",
    {
        "delivery": "date",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "rows_after": "bigint",
        "revenue_after": "double",
    },
)


def append_new_sales(
    warehouse: Warehouse,
    batch_id: str,
    raw_df: DataFrame,
    skip_ids_df: DataFrame | None = None,
    quarantine_as: str = SALES.name,
) -> dict[str, float]:
    """Append the first row of each new transaction and return row counts by outcome.

    Rows with a null ID and orphan rows are quarantined under ``batch_id``. IDs already in the fact
    table or in ``skip_ids_df`` are skipped, so retrying an interrupted call creates no duplicates.
    The result also includes ``inserted_cents``, the revenue that was added.

    Validation shuffles only IDs and the few suspect rows; all other rows are appended directly.
    This reads ``raw_df`` several times, so it must be deterministic.
    """
    fact = warehouse.declaration(SALES.name)
    key = col(fact.key)
    reason = col(keys.REASON)
    row_count = col("_copies")
    known_ids_df = warehouse.read(fact.name).select(fact.key)
    if skip_ids_df is not None:
        known_ids_df = known_ids_df.union(skip_ids_df.select(fact.key))

    def find_duplicate_ids() -> DataFrame:
        in_range_df = scan_keys_in_batch_ranges(
            known_ids_df, raw_df, fact.key
        ).withColumn("_known", lit(True))
        return materialize_keys(
            union_all([drop_null_rows(raw_df, fact.key).select(fact.key), in_range_df])
            .groupBy(key)
            .agg(count("*").alias("seen"), count("_known").alias("stored"))
            .filter("seen > greatest(stored, 1)")
            .select(key, (col("stored") > 0).alias("_known"))
        )

    flag_orphans = partial(
        keys.flag_orphans_in_place, raw_df, warehouse.parent_keys(fact)
    )
    flagged_df = lookup_join(
        *run_concurrently(warehouse.spark, [flag_orphans, find_duplicate_ids]), fact.key
    )
    is_suspect = key.isNull() | isnotnull("_known") | col(keys.IS_ORPHAN)
    first_row = min_by(struct(*flagged_df.columns), ROW_NO)
    # Rows with a null ID are not duplicates of each other, so each gets its own group.
    deduplicated_df = (
        flagged_df.filter(is_suspect)
        .groupBy(key, when(key.isNull(), col(ROW_NO)))
        .agg(first_row.alias("row"), count("*").alias("_copies"))
        .select("row.*", row_count)
    )
    outcome = (
        when(key.isNull(), keys.NULL_ID)
        .when(col("_known"), _KNOWN)
        .when(col(keys.IS_ORPHAN), keys.ORPHAN)
        .otherwise(_INSERTED)
    )
    suspect_df = pin(
        deduplicated_df.select(*raw_df.columns, row_count, outcome.alias(keys.REASON))
    )
    clean_df = flagged_df.filter(~is_suspect).select(
        *raw_df.columns, lit(1).alias("_copies"), lit(_INSERTED).alias(keys.REASON)
    )
    checked_df = suspect_df.unionByName(clean_df)
    metric_exprs = {
        "rows_in": F.sum(row_count),
        "null_id_rows": count_if(reason == keys.NULL_ID),
        "known_rows": F.sum(when(reason == _KNOWN, row_count)),
        "repeated_rows": F.sum(when(reason != _KNOWN, row_count - 1)),
        "orphan_rows": count_if(reason == keys.ORPHAN),
        "inserted_rows": count_if(reason == _INSERTED),
        "inserted_cents": sum_hundredths(
            when(reason == _INSERTED, to_number("sale_amount"))
        ),
    }
    metrics = dict(
        zip(metric_exprs, checked_df.agg(*metric_exprs.values()).first(), strict=True)
    )
    inserts_df = add_derived_columns(
        typed(checked_df.filter(reason == _INSERTED), fact), fact.enriched
    )
    rejected_df = suspect_df.filter(reason.isin(keys.NULL_ID, keys.ORPHAN)).drop(
        row_count
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.append, fact.name, inserts_df),
            partial(quarantine, warehouse, quarantine_as, batch_id, rejected_df),
        ],
    )
    return {name: value or 0 for name, value in metrics.items()}


def load_delivery(
    warehouse: Warehouse, delivery_date: datetime.date, raw_df: DataFrame
) -> None:
    """Run `append_new_sales` and record its counts and the new fact table totals in ``load_log``.

    Transactions rejected in an earlier delivery are validated again. Totals are maintained
    incrementally and recomputed only if another writer has modified the fact table.
    """
    warehouse.create(LOAD_LOG)
    row_count, cents = _get_fact_totals(warehouse)
    metrics = append_new_sales(warehouse, delivery_date.isoformat(), raw_df)
    row_count = row_count + metrics["inserted_rows"]
    cents = cents + metrics["inserted_cents"]
    log_rows = [
        (delivery_date, *(metrics[name] for name in _COUNT_COLUMNS), row_count, cents)
    ]
    log_df = literal_rows(warehouse.spark, log_rows, LOAD_LOG.ddl)
    revenue = from_hundredths("revenue_after")
    warehouse.append(LOAD_LOG.name, log_df.withColumn("revenue_after", revenue))
    warehouse.record(
        LOAD_LOG.name,
        fact=warehouse.fingerprint(SALES.name),
        rows=row_count,
        cents=cents,
    )


def _get_fact_totals(warehouse: Warehouse) -> tuple[int, float]:
    cached_totals = warehouse.properties(LOAD_LOG.name)
    if cached_totals.get("fact") == warehouse.fingerprint(SALES.name):
        return cached_totals["rows"], cached_totals["cents"]
    log.info("Counting all rows of %s", SALES.name)
    fact_df = warehouse.read(SALES.name)
    return tuple(fact_df.agg(count("*"), sum_hundredths("sale_amount")).first())
