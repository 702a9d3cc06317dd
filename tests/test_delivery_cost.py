"""Validating a delivery must not shuffle full rows, even if no dimension can be broadcast."""

from starmart.jobs.incremental import LOAD_LOG, load_delivery
from tests.frames import (
    parse_date,
    create_df,
    make_raw_sale,
    collect_sorted_rows,
    make_sale,
    seed_warehouse,
)
from tests.work import count_shuffled_rows


def test_load_delivery_shuffles_ids_and_rows_once_each(warehouse, as_if_large):
    seed_warehouse(warehouse, [make_sale(0)])
    rows = [make_raw_sale(n, n) for n in range(5000)]
    rows += [
        make_raw_sale(1, 1),
        make_raw_sale(5000, 2, 9),
        make_raw_sale(5001, 5001, 9),
        make_raw_sale(5002, None),
    ]
    raw_df = create_df("raw_sales", rows)
    assert count_shuffled_rows(
        lambda: load_delivery(warehouse, parse_date("2024-01-01"), raw_df)
    ) < 2.5 * len(rows)
    log_rows = collect_sorted_rows(warehouse.read(LOAD_LOG.name).drop("delivery"))
    assert log_rows == [(5004, 1, 1, 2, 1, 4999, 5000, 50_000.0)]
