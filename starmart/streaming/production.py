"""Streaming jobs over raw production runs: data quality metrics and maintenance alerts."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.business import SHIFT_MINUTES
from starmart.functions.cells import is_missing, read_as, to_date, to_number
from starmart.functions.dates import is_late
from starmart.functions.measures import from_hundredths, to_hundredths
from starmart.operators.balances import OPENING_POSITION, split_into_periods
from starmart.operators.cleaning import first_per_key, drop_null_rows
from starmart.operators.joins import scan_keys_in_batch_ranges
from starmart.operators.keys import IS_ORPHAN, flag_orphans
from starmart.runtime import pin, pin_and_observe, run_concurrently
from starmart.schema import Table
from starmart.sources.warehouse import Warehouse, partition_expr
from starmart.stars import PRODUCTION_RUNS_FACT
from starmart.streaming import feeds
from starmart.streaming.feeds import DEFAULT_STREAM_OPTIONS, StreamOptions

FEED_QUALITY = Table(
    "feed_quality",
    {
        "period_start": "date",
        "row_count": "bigint",
        "null_id_rows": "bigint",
        "missing_downtime_rows": "bigint",
        "unreadable_rows": "bigint",
        "orphan_rows": "bigint",
        "late_rows": "bigint",
    },
)
MAINTENANCE_ALERTS = Table(
    "maintenance_alerts",
    {
        "line_id": "bigint",
        "alert_no": "bigint",
        "run_id": "bigint",
        "run_count": "bigint",
        "downtime_minutes": "double",
    },
)
DOWNTIME_BALANCES = Table(
    "downtime_balances",
    {
        "line_id": "bigint",
        "lost_hundredths": "double",
        "run_count": "bigint",
        "alerts": "bigint",
    },
    key="line_id",
    bucket_of="line_id",
)
COUNTED_RUNS = Table("counted_runs", {"run_id": "bigint", "batch": "string"})

_BATCHES_PER_COMPACTION = 100
_PARSED_COLUMNS = ("run_date", "units_produced", "defect_units", "downtime_minutes")


def start_feed_quality(
    warehouse: Warehouse,
    input_folder: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    period_days: int = 7,
) -> StreamingQuery:
    """Start a stream that counts data quality issues in arrival-date windows sliding by one day."""
    warehouse.create(FEED_QUALITY)
    parse_failures = (
        ~is_missing(name) & read_as(name, PRODUCTION_RUNS_FACT.columns[name]).isNull()
        for name in _PARSED_COLUMNS
    )
    quality_checks = {
        "null_id_rows": isnull(PRODUCTION_RUNS_FACT.key),
        "missing_downtime_rows": is_missing("downtime_minutes"),
        "unreadable_rows": reduce(or_, parse_failures),
        "late_rows": is_late("received_at", to_date("run_date"), feeds.LATE_AFTER_DAYS),
    }

    def update_quality_metrics(rows: DataFrame, batch: str) -> None:
        # Pre-aggregate by day so that only the daily counts are exploded into windows.
        window_starts = sequence(date_sub("day", period_days - 1), "day")
        increments_df = (
            flag_orphans(rows, warehouse.parent_keys(PRODUCTION_RUNS_FACT))
            .groupBy("day")
            .agg(
                count("*").alias("row_count"),
                count_if(IS_ORPHAN).alias("orphan_rows"),
                *(count_if(name).alias(name) for name in quality_checks),
            )
            .withColumn("period_start", explode(window_starts))
            .drop("day")
        )
        feeds.add_to_totals(
            warehouse, FEED_QUALITY, ["period_start"], batch, increments_df
        )

    flagged_df = feeds.read_feed(
        warehouse.spark, input_folder, PRODUCTION_RUNS_FACT.source, pace
    ).select(
        F.to_date("received_at").alias("day"),
        *PRODUCTION_RUNS_FACT.foreign_keys,
        *(condition.alias(name) for name, condition in quality_checks.items()),
    )
    return feeds.start(flagged_df, update_quality_metrics, progress_folder, pace)


def start_maintenance_alerts(
    warehouse: Warehouse,
    input_folder: str,
    progress_folder: str,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    limit_minutes: int = SHIFT_MINUTES,
) -> StreamingQuery:
    """Append an alert whenever a line's downtime since its last alert reaches ``limit_minutes``.

    Files must arrive in ``row_no`` order. Runs are deduplicated by ``run_id``, keeping the first
    row no matter how late a duplicate arrives. Negative downtime is treated as zero.
    """
    balances_table = feeds.with_state_buckets(warehouse.spark, DOWNTIME_BALANCES, pace)
    for table in (MAINTENANCE_ALERTS, balances_table, COUNTED_RUNS):
        warehouse.create(table)
    downtime_hundredths = to_hundredths(
        greatest(to_number("downtime_minutes"), lit(0.0))
    )
    runs_df = feeds.read_feed(
        warehouse.spark, input_folder, PRODUCTION_RUNS_FACT.source, pace
    ).select(
        "row_no", "run_id", "line_id", downtime_hundredths.alias("lost_hundredths")
    )
    return feeds.start(
        runs_df,
        partial(_process_alert_batch, warehouse, limit_minutes),
        progress_folder,
        pace,
    )


def _process_alert_batch(
    warehouse: Warehouse, limit_minutes: int, rows: DataFrame, batch: str
) -> None:
    """Write a batch's alerts and downtime balances. Balances go last and mark the batch applied."""
    if feeds.is_batch_applied(warehouse, DOWNTIME_BALANCES, batch):
        return
    previous_runs_df = warehouse.read(COUNTED_RUNS.name).filter(col("batch") != batch)
    seen_run_ids_df = scan_keys_in_batch_ranges(previous_runs_df, rows, "run_id")
    new_runs_df, metrics = pin_and_observe(
        first_per_key(rows, ["run_id"]).join(seen_run_ids_df, "run_id", "left_anti"),
        buckets=collect_set(
            partition_expr(warehouse.declaration(DOWNTIME_BALANCES.name))
        ),
    )
    line_ids_df = new_runs_df.select("line_id").distinct()
    existing_balances_df = warehouse.read(DOWNTIME_BALANCES.name, metrics["buckets"])

    opening_position = lit(OPENING_POSITION)
    entries_df = (
        existing_balances_df.join(line_ids_df, "line_id", "left_semi")
        .select(
            "line_id",
            opening_position,
            opening_position,
            "lost_hundredths",
            "run_count",
            "alerts",
        )
        .union(
            new_runs_df.select(
                "line_id", "row_no", "run_id", "lost_hundredths", lit(1), lit(0)
            )
        )
        .toDF("key", "place", "entry_id", "amount", "entries", "closed")
    )
    # Lower the threshold by half a hundredth, since such a total already rounds up to the limit.
    periods_df = pin(
        split_into_periods(drop_null_rows(entries_df, "key"), limit_minutes * 100 - 0.5)
    )

    alerts_df = (
        periods_df.filter("is_closed")
        .select("key", "closed", "entry_id", "entries", from_hundredths("amount"))
        .toDF(*MAINTENANCE_ALERTS.columns)
    )
    balances_df = (
        first_per_key(periods_df, ["key"], [desc("place")])
        .selectExpr(
            "key", "if(is_closed, 0, amount)", "if(is_closed, 0, entries)", "closed"
        )
        .toDF(*DOWNTIME_BALANCES.columns)
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(_record_counted_runs, warehouse, batch, new_runs_df),
            partial(warehouse.write_part, MAINTENANCE_ALERTS, batch, alerts_df),
        ],
    )
    balances_df = balances_df.unionByName(
        existing_balances_df.join(line_ids_df, "line_id", "left_anti")
    )
    warehouse.replace_parts(
        DOWNTIME_BALANCES.name, metrics["buckets"], balances_df, last_batch=batch
    )


def _record_counted_runs(warehouse: Warehouse, batch: str, runs: DataFrame) -> None:
    """Append a batch's run ids and periodically compact the small files, sorted by ``run_id``."""
    table_name = COUNTED_RUNS.name
    warehouse.append(table_name, runs.withColumn("batch", lit(batch)))
    append_count = warehouse.properties(table_name).get("appended", 0) + 1
    if append_count < _BATCHES_PER_COMPACTION:
        warehouse.record(table_name, appended=append_count)
    else:
        warehouse.replace(
            COUNTED_RUNS, warehouse.read(table_name).orderBy("run_id"), appended=0
        )
