"""Root cause search prunes a plant or line only if none of its combinations can rank first."""

from itertools import product

from starmart.models.root_causes import excess_defect_causes
from starmart.stars import FOOD_PRODUCTS_DIM, LINES_DIM, PRODUCTION_RUNS_FACT
from tests.frames import parse_date, create_df, collect_sorted_rows
from tests.work import count_shuffled_rows


def get_top_root_cause(line_count, get_defect_count):
    combinations = product(range(line_count), range(4), "DN")
    runs = [
        (
            n,
            parse_date("2025-09-01"),
            *combination,
            1000,
            get_defect_count(*combination),
            0.0,
            None,
        )
        for n, combination in enumerate(combinations)
    ]
    lines_df = create_df(
        LINES_DIM.ddl, [(n, "", f"Plant {n // 2}", 1) for n in range(line_count)]
    )
    products_df = create_df(
        FOOD_PRODUCTS_DIM.ddl, [(n, "", "AABB"[n], 1.0, 1) for n in range(4)]
    )
    causes_df = excess_defect_causes(
        create_df(PRODUCTION_RUNS_FACT.ddl, runs), lines_df, products_df, causes=1
    )
    return collect_sorted_rows(causes_df, "line_id", "product_id", "shift_name")


def test_prunes_combinations_for_lines_with_baseline_defect_rate(spark):
    def run_search():
        assert get_top_root_cause(
            1000, lambda *combination: 80 if combination == (7, 2, "N") else 10
        ) == [(7, 2, "N")]

    assert count_shuffled_rows(run_search) < 4 * 8000


def test_finds_root_cause_despite_many_higher_ranked_candidate_lines(spark):
    def get_defect_count(line_id, product_id, shift):
        if line_id < 50:
            return 150 if (line_id + product_id + (shift == "N")) % 2 else 50
        return 170 if (line_id, product_id, shift) == (77, 2, "N") else 100

    assert get_top_root_cause(100, get_defect_count) == [(77, 2, "N")]
