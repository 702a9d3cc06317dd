"""Jobs that modify a loaded warehouse must be idempotent, including when retried after a failure."""

import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from starmart.jobs import dimensions, readmission, summaries
from starmart.jobs.corrections import merge_corrections
from starmart.jobs.incremental import load_delivery
from starmart.jobs.migrate import migrate_to_enriched, schema_version
from starmart.sources.warehouse import Warehouse
from starmart.stars import CUSTOMERS, ENRICHED_RETAIL_SCHEMA, PRODUCTS, SALES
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

SEVEN_MONTHS_OF_SALES = [make_sale(month, f"2024-0{month}-05") for month in range(1, 8)]


def test_load_delivery_skips_existing_ids_and_revalidates_rejected_ids(warehouse):
    seed_warehouse(warehouse)
    first_batch = [
        make_raw_sale(1, 1),
        make_raw_sale(2, 1, amount="99"),
        make_raw_sale(3, 2, customer_id=9),
    ]
    second_batch = [
        make_raw_sale(4, 1),
        make_raw_sale(5, 2),
        make_raw_sale(6, None),
        make_raw_sale(7, None),
    ]
    for delivery_date, rows in (
        ("2024-01-01", first_batch),
        ("2024-04-01", second_batch),
        ("2024-04-01", second_batch),
    ):
        load_delivery(
            warehouse, parse_date(delivery_date), create_df("raw_sales", rows)
        )
    assert collect_sorted_rows(warehouse.read("load_log")) == [
        (parse_date("2024-01-01"), 3, 0, 0, 1, 1, 1, 1, 10.0),
        (parse_date("2024-04-01"), 4, 2, 1, 0, 0, 1, 2, 20.0),
        (parse_date("2024-04-01"), 4, 2, 2, 0, 0, 0, 2, 20.0),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.read("quarantine_fact_sales"), "row_no", "reason"
    )
    assert quarantined_rows == [(3, "orphan"), (6, "null id"), (7, "null id")]


def test_corrections_rewrite_only_affected_partitions_and_recover_from_failure(
    warehouse,
):
    seed_warehouse(warehouse, SEVEN_MONTHS_OF_SALES)
    july_files = list_data_files(warehouse.location, "2024-07")
    corrections_df = create_df(
        "sale_corrections",
        [
            make_correction(1, "2024-08-01", 1, "55", date="2024-02-06"),
            make_correction(2, "2024-08-02", 1, "66", customer_id=9),
            make_correction(3, "2024-08-01", 3),
            make_correction(4, "2024-08-01", None),
        ],
    )
    with stopping_at("replace_parts", SALES.name):
        merge_corrections(warehouse, corrections_df)

    for _ in range(2):
        merged_df = merge_corrections(warehouse, corrections_df)
        expected = [
            make_sale(1, "2024-02-06", amount=55.0),
            SEVEN_MONTHS_OF_SALES[1],
            *SEVEN_MONTHS_OF_SALES[3:],
        ]
        assert collect_sorted_rows(merged_df.drop("outcome")) == expected
    assert list_data_files(warehouse.location, "2024-07") == july_files
    quarantined_rows = collect_sorted_rows(
        warehouse.read("quarantine_sale_corrections"), "change_id", "reason"
    )
    assert quarantined_rows == [(2, "orphan"), (4, "null id")]


@pytest.mark.parametrize("months", [1, 6])
def test_corrections_commit_atomically_for_few_or_most_partitions(
    warehouse, monkeypatch, months
):
    seed_warehouse(warehouse, SEVEN_MONTHS_OF_SALES)
    july_files = list_data_files(warehouse.location, "2024-07")
    deletes_df = create_df(
        "sale_corrections",
        [make_correction(n, "2024-08-01", n + 1) for n in range(months)],
    )

    def fail_before_commit(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Warehouse, "_check_count", fail_before_commit)
        merge_corrections(warehouse, deletes_df)
    assert collect_sorted_rows(warehouse.read(SALES.name)) == SEVEN_MONTHS_OF_SALES
    assert (
        collect_sorted_rows(merge_corrections(warehouse, deletes_df).drop("outcome"))
        == SEVEN_MONTHS_OF_SALES[months:]
    )
    assert list_data_files(warehouse.location, "2024-07") == july_files


def test_out_of_order_merge_preserves_newer_changes_and_quarantined_rows(warehouse):
    seed_warehouse(warehouse, [make_sale(1), make_sale(2)])
    newer_changes = [
        (1, "2024-08-05", 1, "50"),
        (2, "2024-08-05", 2),
        (3, "2024-08-05", None),
    ]
    older_changes = [
        (4, "2024-08-01", 1, "7"),
        (5, "2024-08-01", 2, "7"),
        (6, "2024-08-01", None),
    ]
    for changes in (newer_changes, older_changes):
        merge_corrections(
            warehouse,
            create_df("sale_corrections", [make_correction(*row) for row in changes]),
        )
    assert collect_sorted_rows(warehouse.read(SALES.name)) == [
        make_sale(1, amount=50.0)
    ]
    assert collect_sorted_rows(
        warehouse.read("quarantine_sale_corrections"), "change_id"
    ) == [(3,), (6,)]

    for updated_at, name in (("2024-02-01", "New"), ("2024-01-01", "Old")):
        update_df = create_df(
            "customer_updates", [(1, parse_timestamp(updated_at), 1, name, None, None)]
        )
        merged_df = dimensions.merge_customer_updates(warehouse, update_df)
    assert collect_sorted_rows(merged_df, "customer_name") == [("Bo",), ("New",)]


def test_load_delivery_recounts_fact_table_only_after_external_write(warehouse, caplog):
    caplog.set_level(logging.INFO, "starmart")
    seed_warehouse(warehouse, [make_sale(1)])

    def load_triggers_recount(*rows):
        caplog.clear()
        load_delivery(warehouse, parse_date("2024-01-01"), create_df("raw_sales", rows))
        return "Counting all rows" in caplog.text

    assert load_triggers_recount(
        make_raw_sale(1, 2), make_raw_sale(2, 8, customer_id=9)
    )
    assert not load_triggers_recount(
        make_raw_sale(3, 3, amount="0.5"), make_raw_sale(4, 9, customer_id=9)
    )
    warehouse.append(SALES.name, create_df(SALES.ddl, [make_sale(4)]))
    assert load_triggers_recount(make_raw_sale(5, 5))
    totals = collect_sorted_rows(
        warehouse.read("load_log"), "rows_after", "revenue_after"
    )
    assert totals == [(2, 20.0), (3, 20.5), (5, 40.5)]
    assert collect_sorted_rows(
        warehouse.read("quarantine_fact_sales"), "transaction_id"
    ) == [(8,), (9,)]


def test_quarantined_sales_are_released_exactly_once_for_late_arriving_customer(
    warehouse,
):
    seed_warehouse(warehouse, [make_sale(1)])
    readmission.init_quarantine(warehouse)
    first_date = parse_date("2024-01-01")
    second_date = parse_date("2024-04-01")

    def run_cycle(cycle_date, customer_ids, sales):
        customers_df = create_df(
            CUSTOMERS.ddl,
            [(customer_id, None, None, None) for customer_id in customer_ids],
        )
        readmission.run_cycle(
            warehouse, cycle_date, customers_df, create_df(SALES.ddl, sales)
        )

    first_batch = [
        make_sale(2),
        make_sale(3, customer_id=8),
        make_sale(4, customer_id=8, product_id=9),
    ]
    run_cycle(first_date, [], first_batch)
    with stopping_at("append", readmission.RELEASED_SALES.name):
        run_cycle(second_date, [1, 8], [make_sale(5, customer_id=8)])
    run_cycle(second_date, [1, 8], [make_sale(5, customer_id=8)])
    run_cycle(first_date, [], first_batch)
    history_df = readmission.read_quarantine_history(warehouse)
    assert collect_sorted_rows(
        history_df, SALES.key, "held_in", "reason", "released_in"
    ) == [
        (3, first_date, "customer", second_date),
        (4, first_date, "both", None),
    ]
    assert collect_sorted_rows(warehouse.read(SALES.name), SALES.key) == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_interrupted_migration_resumes_and_merges_still_work(warehouse):
    seed_warehouse(warehouse, [make_sale(1, "2024-04-05")])
    with stopping_at("replace", SALES.name):
        migrate_to_enriched(warehouse, parse_date("2024-01-01"))
    assert [
        schema_version(warehouse, name) for name in ENRICHED_RETAIL_SCHEMA.table_names
    ] == [2, 2, 1]

    migrate_to_enriched(warehouse, parse_date("2024-01-01"))
    files = list_data_files(warehouse.location)
    migrate_to_enriched(warehouse, parse_date("2030-01-01"))
    assert list_data_files(warehouse.location) == files
    assert all(
        warehouse.read(t.name).columns == list(t.columns)
        for t in ENRICHED_RETAIL_SCHEMA.tables
    )

    merge_corrections(
        warehouse,
        create_df("sale_corrections", [make_correction(1, "2024-08-01", 2, "5")]),
    )
    quarters = collect_sorted_rows(
        warehouse.read(SALES.name), "transaction_id", "sale_quarter"
    )
    assert quarters == [(1, "Q2"), (2, "Q1")]


def test_customer_upsert_is_idempotent(warehouse):
    seed_warehouse(warehouse)
    updates_df = create_df(
        "customer_updates",
        [
            (9, parse_timestamp("2024-01-01"), 1, "Outdated", "North", None),
            (1, parse_timestamp("2024-01-02"), 1, "Ada", None, "2020-01-01"),
            (2, parse_timestamp("2024-01-02"), 2, "Bo", " SOUTH", "never"),
            (3, parse_timestamp("2024-01-02"), 3, None, None, None),
        ],
    )
    first_run_rows = collect_sorted_rows(
        dimensions.merge_customer_updates(warehouse, updates_df)
    )
    assert [row[-1] for row in first_run_rows] == ["updated", "unchanged", "inserted"]
    rerun_rows = collect_sorted_rows(
        dimensions.merge_customer_updates(warehouse, updates_df)
    )
    assert rerun_rows == [(*row[:-1], "unchanged") for row in first_run_rows]


@pytest.mark.usefixtures("as_if_large")
def test_surrogate_keys_are_contiguous_and_stable(warehouse):
    for load_no, ids in ((1, [30, 10, 10, None]), (2, [20, 30, 5]), (1, [30, 10])):
        dimensions.assign_customer_keys(
            warehouse, create_df("customer_id long", zip(ids)), load_no
        )
    expected = [(0, None, 0), (1, 10, 1), (2, 30, 1), (3, 5, 2), (4, 20, 2)]
    assert collect_sorted_rows(warehouse.read("customer_keys")) == expected


def test_refresh_removes_empty_groups_and_preserves_unaffected_partitions(warehouse):
    seed_warehouse(warehouse, SEVEN_MONTHS_OF_SALES[:3])
    summaries.store_monthly_revenue(warehouse)
    march_files = list_data_files(warehouse.location, "2024-03")
    corrections_df = create_df(
        "sale_corrections",
        [make_correction(1, "2024-08-01", 1, "5", date="2024-02-06")],
    )

    assert collect_sorted_rows(
        summaries.refresh_monthly_revenue(warehouse, corrections_df)
    ) == [
        (7, parse_date("2024-01-01"), 1, 10.0, 0, 0.0),
        (7, parse_date("2024-02-01"), 1, 10.0, 2, 15.0),
    ]
    assert summaries.refresh_monthly_revenue(warehouse, corrections_df).isEmpty()
    stored_rows = collect_sorted_rows(warehouse.read(summaries.MONTHLY_REVENUE.name))
    assert stored_rows == [
        (7, parse_date("2024-02-01"), 2, 15.0),
        (7, parse_date("2024-03-01"), 1, 10.0),
    ]
    assert list_data_files(warehouse.location, "2024-03") == march_files


@pytest.fixture
def many_sales(spark):
    return spark.range(90_000).selectExpr(
        "id AS row_no",
        "id AS transaction_id",
        "if(id % 50 = 0, null, date_add('2023-11-01', int(id % 92))) AS sale_date",
        "nullif(id * 7 % 40001, 3) AS customer_id",
        "nullif(id % 7 % 5, 4) AS product_id",
        "7 AS store_id",
        "null AS campaign_id",
        "double(nullif(id % 997, 0)) AS sale_amount",
    )


@pytest.fixture
def products(spark):
    return create_df(
        PRODUCTS.ddl, [(0, "", "A", 1.0), (1, "", "B", 1.0), (2, "", None, 1.0)]
    )


def test_buyer_estimates_count_repeat_buyers_once(warehouse, many_sales, products):
    summaries.store_buyer_sketches(warehouse, many_sales, products)
    exact_counts_df = (
        many_sales.join(products, "product_id")
        .dropna(subset=["category", "sale_date", "customer_id"])
        .selectExpr(
            "*",
            "stack(3, 'month', trunc(sale_date, 'month'), 'year', trunc(sale_date, 'year'), "
            "'all', null) AS (level, start)",
        )
        .groupBy("category", "level", "start")
        .agg(count("*"), count_distinct("customer_id"))
    )
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.05))
        for row in collect_sorted_rows(exact_counts_df)
    ]
    assert collect_sorted_rows(summaries.estimate_buyers(warehouse)) == expected


def test_sample_is_deterministic_and_estimates_revenue_within_tolerance(
    warehouse, many_sales, products
):
    summaries.store_sample(warehouse, many_sales)
    estimates = collect_sorted_rows(
        summaries.estimate_revenue(warehouse, many_sales, products)
    )
    summaries.store_sample(warehouse, many_sales.repartition(3))
    assert (
        collect_sorted_rows(summaries.estimate_revenue(warehouse, many_sales, products))
        == estimates
    )

    amount = col("sale_amount")
    sales_by_category = many_sales.join(products, "product_id", "left").groupBy(
        "category"
    )
    assert estimates == [
        (
            category,
            n,
            pytest.approx(n / 10, abs=1.8 * n**0.5),
            pytest.approx(total, abs=18 * sum_of_squares**0.5),
        )
        for category, n, total, sum_of_squares in collect_sorted_rows(
            sales_by_category.agg(count(amount), F.sum(amount), F.sum(amount**2))
        )
    ]
