"""Tests for the cleaning, key, join, report and profiling operators on small datasets."""

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from starmart.operators import cleaning, keys, profiling, reports
from starmart.operators.calendars import build_calendar
from starmart.operators.joins import scan_keys_in_batch_ranges, lookup_join
from starmart.schema import Table
from tests.frames import (
    parse_date,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_first_per_key_respects_row_order_and_deduplicates_before_shuffle():
    df = create_df(
        "row_no long, id long, v string", [(3, 1, "c"), (2, 1, None), (1, None, "a")]
    )
    deduplicated_df = cleaning.first_per_key(df, ["id"])
    assert collect_sorted_rows(deduplicated_df) == [(2, 1, None)]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)


def test_conform_to_schema_matches_by_name_rounds_half_to_even_and_raises_on_overflow():
    table = Table("t", {"n": "int", "label": "string"})
    df = create_df(
        "extra int, label string, n double",
        [(0, "a", 2.5), (0, "b", 2.7), (0, "c", 3.5)],
    )
    assert collect_sorted_rows(cleaning.conform_to_schema(df, table)) == [
        (2, "a"),
        (3, "b"),
        (4, "c"),
    ]
    with pytest.raises(ArithmeticException):
        cleaning.conform_to_schema(df.withColumn("n", lit(1e12)), table).collect()


def test_key_violation_types_are_counted_independently():
    batch_df = create_df(
        "id long, parent long", [(1, 1), (1, 9), (None, 9), (2, None), (2, None)]
    )
    parent_dfs = {"parent": create_df("parent long", [(1,), (None,)])}
    counts_df = keys.count_violations(
        batch_df, "id", create_df("id long", [(2,)]), parent_dfs
    )
    assert collect_sorted_rows(counts_df) == [(5, 1, 2, 2, 2)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, hot_key
):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1000)
    fact_df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(2000).groupBy((col("id") % 1000).alias("key")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_thresholds):
        joined_df = (
            lookup_join(fact_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("id"), F.max("count"))
        )
        expected_count = when(isnotnull("key"), 2)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            fact_df.groupBy("key").agg(F.sum("id"), expected_count)
        )
    assert "skew=true" in get_physical_plan(joined_df)


def test_batch_key_range_is_pushed_down_to_scan(spark, tmp_path):
    spark.range(100).write.parquet(str(tmp_path / "stored"))
    scanned_keys_df = scan_keys_in_batch_ranges(
        spark.read.parquet(str(tmp_path / "stored")), spark.range(98, 120), "id"
    )
    assert collect_sorted_rows(scanned_keys_df) == [(98,), (99,)]
    assert "GreaterThanOrEqual(id,98)" in get_physical_plan(scanned_keys_df)
    batch_with_old_id_df = spark.range(98, 120).union(spark.range(3, 4))
    scanned_keys_df = scan_keys_in_batch_ranges(
        spark.read.parquet(str(tmp_path / "stored")), batch_with_old_id_df, "id"
    )
    assert collect_sorted_rows(scanned_keys_df) == [(3,), (98,), (99,)]


def test_totals_by_attribute_matches_join_then_aggregate():
    fact_df = create_df(
        "k long, own string, v long",
        [(1, "x", 1), (1, "y", 2), (9, "x", 4), (None, "x", 8)],
    )
    dimension_df = create_df(
        "k long, label string", [(1, "a"), (1, "a"), (1, None), (None, "b"), (2, "c")]
    )
    for join_type in ("inner", "left"):
        totals_df = reports.totals_by_attribute(
            fact_df, dimension_df, "k", ["label", "own"], join_type, v=F.sum("v")
        )
        expected_df = (
            fact_df.join(dimension_df, "k", join_type).groupBy("label", "own").sum("v")
        )
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


def test_rankings_break_ties_by_label_and_put_nulls_last():
    df = create_df(
        "label string, v int", [(None, 5), ("b", 5), ("a", None), ("c", 5), ("d", 1)]
    )
    expected_ranks = [(1, "b"), (2, "c"), (3, None), (4, "d"), (5, "a")]
    assert (
        collect_sorted_rows(reports.with_rank(df, "v", "label"), "rank_no", "label")
        == expected_ranks
    )
    top_df = reports.top_n(df, "v", "label", 2)
    assert collect_sorted_rows(top_df, "rank_no", "label") == expected_ranks[:2]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
    assert (
        collect_sorted_rows(reports.top_row(df.filter("label = 'a'"), "v", "label"))
        == []
    )
    with pytest.raises(ValueError, match="at least 1"):
        reports.top_n(df, "v", "label", 0)


def test_calendar_spanning_multiple_blocks_matches_python_isocalendar():
    date_bounds_df = create_df(
        "d date", [(parse_date("1575-12-25"),), (None,), (parse_date("1601-01-10"),)]
    )
    days = collect_sorted_rows(
        build_calendar(date_bounds_df, "d"),
        "calendar_date",
        "iso_year",
        "iso_week",
        "iso_weekday",
    )
    assert (
        len(set(days))
        == len(days)
        == (parse_date("1601-01-10") - parse_date("1575-12-25")).days + 1
    )
    assert all(tuple(iso) == date.isocalendar() for date, *iso in days)


def test_profiling_handles_special_characters_in_column_names_and_nan_values():
    df = create_df(
        "`a.b` double, `c d` string", [(float("nan"), "NA"), (None, None), (1.0, " ")]
    )
    assert collect_sorted_rows(profiling.missing_values({"t": df})) == [
        ("t", "a.b", 2, 4, 3),
        ("t", "c d", 2, 4, 3),
    ]
    assert collect_sorted_rows(profiling.duplicate_rows({"t": df})) == [("t", 3, 1, 1)]
    assert collect_sorted_rows(
        profiling.numeric_summary({"t": df}), "value_count", "std_value"
    ) == [(1, None)]


def test_numeric_summary_interpolates_quartiles_and_skips_non_numeric_tables():
    tables = {
        "t": create_df("n int", [(1,), (2,), (3,), (4,)]),
        "words": create_df("s string", [("x",)]),
    }
    summary = collect_sorted_rows(profiling.numeric_summary(tables))
    assert summary == [("t", "n", 4, 2.5, 1.29, 1.0, 1.75, 2.5, 3.25, 4.0)]


def test_mean_of_many_large_ids_preserves_precision(spark):
    ids_df = spark.range(3 * 10**12 + 1, 3 * 10**12 + 600_001, 3)
    assert collect_sorted_rows(
        profiling.numeric_summary({"t": ids_df}), "mean_value"
    ) == [(3e12 + 299_999.5,)]


def test_approx_percentiles_returns_input_values_within_rank_tolerance(spark):
    df = spark.range(50_000, numPartitions=7).selectExpr(
        "if(id % 11 = 0, null, pow(id * 7919 % 50000, 2)) AS x", "double(null) AS empty"
    )
    values = np.sort(df.select("x").dropna().toArrow()["x"])
    percentile_rows = collect_sorted_rows(profiling.approx_percentiles(df))
    assert [row[:3] for row in percentile_rows] == [
        ("x", p, len(values)) for p in (25, 50, 75, 99)
    ]
    for _, percentile, count, value in percentile_rows:
        (rank,) = np.flatnonzero(values == value) + 1
        assert abs(rank - count * percentile / 100) <= 0.001 * count + 1


def test_find_heavy_hitters_includes_keys_at_threshold(spark):
    df = spark.range(30_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id % 3 > 0 THEN id END AS a",
        "if(id < 300, 5, id + 10) AS b",
    )
    heavy_hitters = collect_sorted_rows(profiling.find_heavy_hitters(df, ["a", "b"]))
    assert heavy_hitters == [("a", -1, 300, 30_000), ("b", 5, 300, 30_000)]
