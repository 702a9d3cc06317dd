"""Readmission validation must not shuffle full sales rows, even if no dimension can be broadcast."""

from functools import partial

from starmart.jobs import readmission
from starmart.stars import CUSTOMERS, SALES
from tests.frames import (
    parse_date,
    create_df,
    collect_sorted_rows,
    make_sale,
    seed_warehouse,
)
from tests.work import count_shuffled_rows


def test_run_cycle_shuffles_ids_and_sales_once_each(warehouse, as_if_large):
    seed_warehouse(warehouse, [make_sale(2501)])
    readmission.init_quarantine(warehouse)
    sales_df = create_df(
        SALES.ddl,
        [make_sale(2 * n, customer_id=9 if n == 3 else 1) for n in range(5000)],
    )
    empty_customers_df = create_df(CUSTOMERS.ddl, [])
    run_cycle = partial(
        readmission.run_cycle,
        warehouse,
        parse_date("2024-01-01"),
        empty_customers_df,
        sales_df,
    )
    assert count_shuffled_rows(run_cycle) < 2.5 * 5000
    assert warehouse.read(SALES.name).count() == 5000
    quarantined_rows = collect_sorted_rows(
        readmission.read_quarantine_history(warehouse), "transaction_id", "reason"
    )
    assert quarantined_rows == [(6, "customer")]
