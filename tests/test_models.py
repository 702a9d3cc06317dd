"""Evaluate the models on held-out data and test them on degenerate inputs."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starmart.models import defects, segments
from starmart.models.forecast import backtest_revenue, forecast_revenue
from starmart.models.root_causes import excess_defect_causes
from starmart.runtime import spool
from starmart.sources.landed import LandingZone
from starmart.stars import (
    FOOD_PRODUCTS_DIM,
    LINES_DIM,
    PRODUCTS,
    PRODUCTION_RUNS_FACT,
    SALES,
)
from tests.frames import parse_date, create_df, collect_sorted_rows, make_sale

CUSTOMER_PROFILE_SCHEMA = (
    "customer_id long, recency_days int, active_days long, revenue double"
)


@pytest.fixture(scope="module")
def landed(spark, data_root):
    return LandingZone(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def sales(landed):
    return spool(landed.prepared(SALES))


def run(
    run_id,
    line_id,
    product_id,
    defect_units,
    date="2025-09-01",
    shift="Day",
    units=1000,
):
    return (
        run_id,
        parse_date(date),
        line_id,
        product_id,
        shift,
        units,
        defect_units,
        0.0,
        None,
    )


def make_food_products_df(categories):
    return create_df(
        FOOD_PRODUCTS_DIM.ddl,
        [(n, "", category, 1.0, 1) for n, category in enumerate(categories)],
    )


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("revenues", [[-5, 0], [0, 1, 1.001, 1.002, 1.003, 1e9]])
def test_low_cardinality_profiles_populate_as_many_segments_as_possible(
    warehouse, revenues
):
    profiles_df = create_df(
        CUSTOMER_PROFILE_SCHEMA,
        [(n, 3, 1, value) for n, value in enumerate(revenues + [0] * 200)],
    )
    segments.train_segments(warehouse, profiles_df)
    assigned_segments = collect_sorted_rows(
        segments.assign_segments(warehouse, profiles_df).select("segment").distinct()
    )
    assert len(assigned_segments) == min(5, len({max(value, 0) for value in revenues}))
    new_customer_df = segments.assign_segments(
        warehouse, create_df(CUSTOMER_PROFILE_SCHEMA, [(999, 50, 2, 1e12)])
    )
    assert collect_sorted_rows(new_customer_df, "segment") == [(1,)]


def test_rate_intervals_match_bootstrap(spark):
    rng = np.random.default_rng(1)
    defect_counts = np.minimum(rng.lognormal(2.5, 1, 600).astype(int), 1000)
    runs = [run(n, 1, 0, int(count)) for n, count in enumerate(defect_counts)]
    runs += [run(-n, 1, 1, n, units=3 * n) for n in range(1, 8)] + [run(-9, 1, 1, 2000)]
    skewed, constant = collect_sorted_rows(
        defects.rate_intervals(
            create_df(PRODUCTION_RUNS_FACT.ddl, runs), make_food_products_df("AB")
        )
    )
    bootstrap_means = rng.choice(defect_counts / 10, (20_000, len(defect_counts))).mean(
        axis=1
    )
    assert skewed[1:3] == (600, pytest.approx(defect_counts.mean() / 10))
    assert skewed[3:] == pytest.approx(
        np.percentile(bootstrap_means, [2.5, 97.5]), abs=0.06 * bootstrap_means.std()
    )
    assert constant[1] == 7
    assert constant[2] == constant[3] == constant[4] == pytest.approx(100 / 3)


def test_root_cause_analysis_detects_only_injected_causes(spark):
    rng = np.random.default_rng(2)
    runs = []
    for n in range(3000):
        line = int(rng.integers(8))
        product = int(rng.integers(6))
        shift = "DN"[n % 2]
        rate = (
            0.01
            * (3 if product == 4 else 1)
            * (2.5 if (line, shift) == (5, "N") else 1)
        )
        runs.append(run(n, line, product, int(rng.binomial(1000, rate)), shift=shift))
    runs.append(run(-1, None, None, 10, shift=None))
    lines_df = create_df(
        LINES_DIM.ddl, [(n, "", f"Plant {n % 2}", 1) for n in range(8)]
    )
    causes_df = excess_defect_causes(
        create_df(PRODUCTION_RUNS_FACT.ddl, runs),
        lines_df,
        make_food_products_df("AABBCC"),
    )
    assert collect_sorted_rows(
        causes_df, "rank_no", "line_id", "product_id", "shift_name", "relative_risk"
    ) == [
        (1, None, 4, None, pytest.approx(2.25, rel=0.1)),
        (2, 5, None, "N", pytest.approx(2.3, rel=0.1)),
    ]


def test_three_way_interaction_is_reported_as_single_cause(spark):
    rng = np.random.default_rng(3)
    runs = []
    for n in range(3000):
        factors = int(rng.integers(8)), int(rng.integers(6)), "DN"[n % 2]
        defect_units = int(rng.binomial(1000, 0.05 if factors == (5, 2, "N") else 0.01))
        runs.append(run(n, *factors[:2], defect_units, shift=factors[2]))
    lines_df = create_df(
        LINES_DIM.ddl, [(n, "", f"Plant {n % 2}", 1) for n in range(8)]
    )
    causes_df = excess_defect_causes(
        create_df(PRODUCTION_RUNS_FACT.ddl, runs),
        lines_df,
        make_food_products_df("AABBCC"),
    )
    assert collect_sorted_rows(
        causes_df, "rank_no", "line_id", "product_id", "shift_name"
    ) == [(1, 5, 2, "N")]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(landed, sales):
    products_df = landed.prepared(PRODUCTS)
    backtest_pdf = (
        backtest_revenue(sales, products_df).orderBy("category", "sale_date").toPandas()
    )
    holdout_start = backtest_pdf.sale_date.min()
    daily_revenue_df = (
        sales.join(products_df, "product_id")
        .groupBy("category", "sale_date")
        .sum("sale_amount")
    )
    revenue = {
        (category, date): amount or 0
        for category, date, amount in daily_revenue_df.collect()
    }
    seasonal_naive = [
        revenue.get(
            (
                row.category,
                holdout_start
                + datetime.timedelta((row.sale_date - holdout_start).days % 7 - 7),
            ),
            0,
        )
        for row in backtest_pdf.itertuples()
    ]
    assert len(backtest_pdf) == 28 * backtest_pdf.category.nunique()
    assert list(backtest_pdf.actual_revenue) == pytest.approx(
        [
            revenue.get(key, 0)
            for key in zip(backtest_pdf.category, backtest_pdf.sale_date)
        ]
    )
    forecast_error = (
        (backtest_pdf.forecast_revenue - backtest_pdf.actual_revenue).abs().sum()
    )
    assert forecast_error <= (seasonal_naive - backtest_pdf.actual_revenue).abs().sum()

    masked_amount = when(col("sale_date") >= holdout_start, 1.0).otherwise(
        col("sale_amount")
    )
    masked_backtest_df = backtest_revenue(
        sales.withColumn("sale_amount", masked_amount), products_df
    )
    assert [row[-1] for row in collect_sorted_rows(masked_backtest_df)] == list(
        backtest_pdf.forecast_revenue
    )


def test_forecast_is_flat_for_constant_revenue_and_zero_for_refunds(spark):
    rows = [make_sale(n, f"2024-01-{n:02}") for n in range(1, 29)] + [
        make_sale(0, product_id=2, amount=-5.0)
    ]
    products_df = create_df(
        PRODUCTS.ddl, [(1, "", "Steady", 1.0), (2, "", "Refunds", 1.0)]
    )
    assert collect_sorted_rows(
        forecast_revenue(create_df(SALES.ddl, rows), products_df, horizon_days=1)
    ) == [
        ("Refunds", parse_date("2024-01-29"), 0.0),
        ("Steady", parse_date("2024-01-29"), pytest.approx(10, rel=0.02)),
    ]
