"""Tests for the core reports against hand-calculated results. All names are fictional."""

import pytest

from starmart.analytics import customers, production, sales
from starmart.plans import retail
from starmart.stars import CUSTOMERS, LINES_DIM, SALES
from tests.frames import create_df, get_physical_plan, collect_sorted_rows, make_sale

pytestmark = pytest.mark.usefixtures("spark")


def make_sales_df(*amounts_by_customer):
    rows = [
        make_sale(n, customer_id=c, amount=a)
        for n, (c, a) in enumerate(amounts_by_customer)
    ]
    return create_df(SALES.ddl, rows)


def make_customers_df(*rows):
    return create_df(CUSTOMERS.ddl, [(*row, None) for row in rows])


def test_revenue_by_region_groups_by_normalized_name_and_excludes_orphans():
    customers_df = make_customers_df(
        (1, "", "east"), (2, "", " EAST"), (3, "", "West"), (4, "", None)
    )
    revenue_df = sales.revenue_by_region(
        make_sales_df((1, 1), (2, 2), (3, None), (4, 8), (9, 16)), customers_df
    )
    assert collect_sorted_rows(revenue_df) == [
        ("East", 3.0, "$3.00", 1),
        ("West", 0.0, "$0.00", 2),
    ]


def test_duplicate_customer_doubles_revenue_unless_deduplicated():
    duplicate_customers_df = make_customers_df((1, "Ada", ""), (1, "Ada", ""))
    sales_df = make_sales_df((1, 10))
    assert collect_sorted_rows(
        sales.top_customer_names(sales_df, duplicate_customers_df), "revenue"
    ) == [(20.0,)]
    assert collect_sorted_rows(
        sales.top_customer_names(sales_df, duplicate_customers_df.distinct()), "revenue"
    ) == [(10.0,)]


def test_revenue_concentration_is_exactly_100_percent_when_top_n_covers_all_names():
    customers_df = make_customers_df((1, "Ada", ""), (2, "Bo", ""))
    concentration_df = sales.revenue_concentration(
        make_sales_df((1, 1.005), (2, 1.005)), customers_df
    )
    assert collect_sorted_rows(concentration_df) == [(5, 2.02, 2.02, 100.0)]


def test_low_cardinality_ranking_stays_lazy():
    assert "Join" in get_physical_plan(
        sales.revenue_by_region(
            make_sales_df((1, 1)), make_customers_df((1, "", "East"))
        )
    )


def test_revenue_concentration_groups_by_customer_name_and_excludes_orphans():
    customers_df = make_customers_df((1, "Ada", ""), (2, "Ada", ""), (3, "Bo", ""))
    sales_df = make_sales_df((1, 30), (2, 30), (3, 40), (9, 100))
    assert collect_sorted_rows(
        sales.revenue_concentration(sales_df, customers_df, n=1)
    ) == [(1, 60.0, 100.0, 60.0)]
    sales_with_refund_df = make_sales_df((1, 30), (3, -30))
    assert collect_sorted_rows(
        sales.revenue_concentration(sales_with_refund_df, customers_df, n=1)
    ) == [(1, 30.0, 0.0, 0.0)]


def test_pareto_top_80_ends_with_customer_reaching_threshold():
    customers_df = make_customers_df((1, "", ""), (2, "", ""), (3, "", ""), (4, "", ""))
    ranking_df = customers.compute_pareto_ranking(
        make_sales_df((1, 0.7), (2, 0.1), (3, 0.1), (4, 0.1)), customers_df
    )
    assert collect_sorted_rows(ranking_df.filter("in_top_80"), "customer_id") == [
        (1,),
        (2,),
    ]


def test_units_by_line_name_keeps_null_name_and_ranks_null_total_last():
    lines_df = create_df(LINES_DIM.ddl, [(1, None, "", 1), (2, "Baking", "", 1)])
    runs_df = create_df(
        "line_id long, units_produced int", [(1, -5), (2, None), (None, 9)]
    )
    ranking_df = production.units_by_line_name(runs_df, lines_df)
    assert collect_sorted_rows(ranking_df) == [("Baking", None, 2), (None, -5, 1)]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, data_root):
    plan = get_physical_plan(retail.category_series(spark, str(data_root / "sf0.001")))
    assert (
        "struct<row_no:bigint,transaction_id:bigint,product_id:bigint,sale_amount:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
