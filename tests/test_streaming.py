"""A stream that fails mid-batch must replay the micro-batch without data loss or duplicates."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.jobs.dimensions import merge_customer_updates
from starmart.sources.warehouse import Warehouse
from starmart.stars import ENRICHED_RETAIL_SCHEMA, SALES
from starmart.streaming import corrections, customers, production, sales
from starmart.streaming.feeds import StreamOptions
from tests.frames import (
    make_correction,
    list_data_files,
    parse_date,
    create_df,
    parse_timestamp,
    make_raw_sale,
    collect_sorted_rows,
    make_sale,
    seed_warehouse,
)
from tests.stops import stopping_at

pytestmark = pytest.mark.usefixtures("spark")

STREAM_OPTIONS = StreamOptions(state_partitions=2)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def write_feed_file(feed_dir, feed_name, rows):
    Path(feed_dir).mkdir(exist_ok=True)
    pq.write_table(
        create_df(feed_name, rows).toArrow(), f"{feed_dir}/{uuid.uuid4()}.parquet"
    )


def make_raw_run(row_no, run_id, downtime_minutes, line_id=1):
    return (
        row_no,
        run_id,
        None,
        line_id,
        1,
        None,
        None,
        None,
        downtime_minutes,
        parse_timestamp("2025-09-01"),
    )


def test_sales_load_uses_only_first_row_per_transaction_across_batches(
    spark, tmp_path, inbox, progress
):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), ENRICHED_RETAIL_SCHEMA.name
    )
    seed_warehouse(warehouse, [make_sale(5)])

    def run_stream():
        sales.start_sales_load(
            spark, inbox, warehouse.location, progress
        ).awaitTermination()

    write_feed_file(
        inbox,
        "raw_sales",
        [make_raw_sale(2, 1, amount="99"), make_raw_sale(1, 1), make_raw_sale(3, 2, 9)],
    )
    with stopping_at("append", SALES.name, after_writing=True):
        run_stream()
    write_feed_file(
        inbox,
        "raw_sales",
        [
            make_raw_sale(4, 2),
            make_raw_sale(5, None),
            make_raw_sale(6, 3),
            make_raw_sale(7, 5),
        ],
    )
    run_stream()
    assert collect_sorted_rows(warehouse.read(SALES.name)) == [
        make_sale(1),
        make_sale(3),
        make_sale(5),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.read("quarantine_fact_sales"), "row_no", "reason"
    )
    assert quarantined_rows == [(3, "orphan"), (5, "null id")]


def test_replayed_batch_is_added_to_totals_once(warehouse, inbox, progress):
    seed_warehouse(warehouse)
    write_feed_file(inbox, "raw_sales", [make_raw_sale(1, 1, at="2024-01-12 23:59")])
    with stopping_at("replace", sales.DAILY_REGION_REVENUE.name, after_writing=True):
        sales.start_daily_region_revenue(warehouse, inbox, progress).awaitTermination()
    write_feed_file(
        inbox, "raw_sales", [make_raw_sale(2, 1, amount="2.5", at="2024-01-13")]
    )
    sales.start_daily_region_revenue(warehouse, inbox, progress).awaitTermination()
    totals_df = warehouse.read(sales.DAILY_REGION_REVENUE.name).drop(
        "cents", "late_cents"
    )
    assert collect_sorted_rows(totals_df) == [
        (parse_date("2024-01-05"), "North", 1, 10.0, 1, 2.5)
    ]


def test_top_customers_are_reranked_after_refund(spark, warehouse, inbox, progress):
    def ingest_and_get_top_customer(rows):
        write_feed_file(inbox, "raw_sales", rows)
        sales.start_top_customers(
            warehouse, inbox, progress, STREAM_OPTIONS, n=1
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(sales.TOP_CUSTOMERS.name), "customer_id", "share_pct"
        )

    assert ingest_and_get_top_customer(
        [make_raw_sale(1, 1, 1, "70"), make_raw_sale(2, 2, 2, "30")]
    ) == [(1, 70.0)]
    assert ingest_and_get_top_customer([make_raw_sale(3, 3, 1, "-60")]) == [(2, 75.0)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_customer_upsert_ignores_late_arriving_stale_update(warehouse, inbox, progress):
    seed_warehouse(warehouse)
    newer = (1, parse_timestamp("2024-02-01"), 1, "New")
    older = (2, parse_timestamp("2024-01-01"), 1, "Old")
    for update in (newer, older):
        write_feed_file(inbox, "customer_updates", [(*update, None, None)] * 2)
        customers.start_customer_upsert(warehouse, inbox, progress).awaitTermination()
    stored_rows = collect_sorted_rows(
        warehouse.read("dim_customers"), "customer_name", "region", "last_change_id"
    )
    assert stored_rows == [("Bo", "South", None), ("New", None, 1)]

    updates = [
        (*older, None, None),
        (3, parse_timestamp("2024-01-01"), 2, "Merged", None, None),
    ]
    merged_df = merge_customer_updates(
        warehouse, create_df("customer_updates", updates)
    )
    assert collect_sorted_rows(merged_df, "customer_name", "last_change_id") == [
        ("Merged", 3),
        ("New", 1),
    ]


def test_correction_is_buffered_for_matching_sales_until_expiry(
    warehouse, tmp_path, inbox, progress
):
    corrections_dir = str(tmp_path / "changes")

    def run_stream():
        corrections.start_correction_audit(
            warehouse, inbox, corrections_dir, progress, STREAM_OPTIONS
        ).awaitTermination()

    def read_audit_rows():
        return collect_sorted_rows(
            warehouse.read(corrections.CORRECTION_AUDIT.name), "change_id", "row_no"
        )

    write_feed_file(inbox, "raw_sales", [make_raw_sale(1, 7, at="2024-01-01")])
    early_correction = make_correction(1, "2024-01-05", 1)
    write_feed_file(
        corrections_dir,
        "sale_corrections",
        [early_correction, early_correction, make_correction(2, "2024-01-05", 2)],
    )
    run_stream()
    assert read_audit_rows() == []
    corrections.finalize_correction_audit(warehouse, inbox, corrections_dir)
    assert read_audit_rows() == [(1, None), (2, None)]

    duplicate_sales = [
        make_raw_sale(row_no, 1, at="2024-01-06") for row_no in range(2, 12)
    ]
    write_feed_file(
        inbox, "raw_sales", [*duplicate_sales, make_raw_sale(12, 2, at="2024-03-01")]
    )
    write_feed_file(
        corrections_dir,
        "sale_corrections",
        [early_correction, make_correction(3, "2024-03-01", 3)],
    )
    run_stream()
    assert read_audit_rows() == [*((1, row_no) for row_no in range(2, 12)), (2, None)]

    # One sale is two hours out of order; the other arrives after its correction has expired.
    late_sales = [
        make_raw_sale(13, 3, at="2024-02-29 22:00"),
        make_raw_sale(14, 2, at="2024-01-04"),
    ]
    write_feed_file(inbox, "raw_sales", late_sales)
    run_stream()
    final_audit_df = corrections.finalize_correction_audit(
        warehouse, inbox, corrections_dir
    )
    assert collect_sorted_rows(
        final_audit_df.filter("change_id > 1"), "change_id", "row_no"
    ) == [(2, 14), (3, 13)]


@pytest.mark.parametrize(
    ("start", "feed", "table", "row"),
    [
        (
            sales.start_top_customers,
            "raw_sales",
            "year_totals",
            lambda n, key: make_raw_sale(n, n, key),
        ),
        (
            customers.start_customer_upsert,
            "customer_updates",
            "dim_customers",
            lambda n, key: (n, parse_timestamp("2024-01-01"), key, "Name", None, None),
        ),
        (
            production.start_maintenance_alerts,
            "raw_runs",
            "downtime_balances",
            lambda n, key: make_raw_run(n, n, "5", key),
        ),
    ],
)
def test_single_row_batch_writes_one_bucket(
    warehouse, inbox, progress, start, feed, table, row
):
    seed_warehouse(warehouse)
    write_feed_file(inbox, feed, [row(number, number) for number in range(60)])
    start(warehouse, inbox, progress).awaitTermination()
    files_before = list_data_files(warehouse.location, table)
    write_feed_file(inbox, feed, [row(60, 7)])
    start(warehouse, inbox, progress).awaitTermination()
    assert len(files_before) >= 8
    assert len(list_data_files(warehouse.location, table) - files_before) == 1


@pytest.mark.parametrize("after_writing", [False, True])
def test_maintenance_alerts_are_emitted_exactly_once(
    warehouse, inbox, progress, after_writing, monkeypatch
):
    monkeypatch.setattr(production, "_BATCHES_PER_COMPACTION", 2)
    first_batch = [
        make_raw_run(1, 1, "500"),
        make_raw_run(2, 2, "400"),
        make_raw_run(3, 3, "900", line_id=None),
    ]
    write_feed_file(inbox, "raw_runs", first_batch)
    with stopping_at("replace_parts", production.DOWNTIME_BALANCES.name, after_writing):
        production.start_maintenance_alerts(
            warehouse, inbox, progress
        ).awaitTermination()
    write_feed_file(
        inbox,
        "raw_runs",
        [
            make_raw_run(4, 3, "900"),
            make_raw_run(5, 4, "-1"),
            make_raw_run(6, 5, "79.995"),
        ],
    )
    production.start_maintenance_alerts(warehouse, inbox, progress).awaitTermination()
    alerts = collect_sorted_rows(warehouse.read(production.MAINTENANCE_ALERTS.name))
    assert alerts == [(1, 1, 1, 1, 500.0), (1, 2, 5, 3, 480.0)]


@pytest.mark.parametrize("after_writing", [False, True])
def test_audit_backlog_retains_only_rows_that_can_still_match(
    warehouse, tmp_path, inbox, progress, after_writing
):
    corrections_dir = str(tmp_path / "changes")

    def run_stream():
        corrections.start_correction_audit(
            warehouse, inbox, corrections_dir, progress
        ).awaitTermination()

    old_sales = [make_raw_sale(n, n, at="2024-01-01") for n in range(50)]
    recent_sales = [
        make_raw_sale(50, 50, at="2024-02-16"),
        make_raw_sale(51, 51, at="2024-03-01"),
    ]
    write_feed_file(inbox, "raw_sales", old_sales + recent_sales)
    initial_corrections = [
        make_correction(1, "2024-01-02", 1),
        make_correction(2, "2024-03-01", 51),
    ]
    write_feed_file(corrections_dir, "sale_corrections", initial_corrections)
    with stopping_at("replace", "audit_backlog", after_writing):
        run_stream()
    run_stream()
    backlog_rows = collect_sorted_rows(
        warehouse.read("audit_backlog"), "row_no", "change_id"
    )
    assert backlog_rows == [(50, None), (51, None), (None, 2)]

    new_sales = [
        make_raw_sale(52, 51, at="2024-03-02"),
        make_raw_sale(53, 9, at="2024-05-01"),
    ]
    write_feed_file(inbox, "raw_sales", new_sales)
    new_corrections = [
        make_correction(3, "2024-03-01", 50),
        make_correction(4, "2024-03-01 00:00:01", 50),
    ]
    write_feed_file(
        corrections_dir,
        "sale_corrections",
        [initial_corrections[1], *new_corrections, make_correction(5, "2024-05-01", 9)],
    )
    run_stream()
    audit_rows = collect_sorted_rows(
        warehouse.read(corrections.CORRECTION_AUDIT.name), "change_id", "row_no"
    )
    assert audit_rows == [(1, 1), (2, 51), (2, 52), (3, 50), (4, None), (5, 53)]
