import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.functions import business, cells, dates, measures, text
from tests.frames import parse_date, create_df

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps(expression, data_type, expected):
    """Assert that the expression on column ``x`` maps each key of ``expected`` to its value."""
    results = (
        create_df(f"x {data_type}", [(value,) for value in expected])
        .select(expression)
        .collect()
    )
    assert dict(zip(expected, (value for (value,) in results))) == expected


def test_to_number_accepts_only_finite_decimal_or_scientific_notation():
    valid = {" 1.5 ": 1.5, "1e3": 1000.0, "+.5\xa0": 0.5, "-7.": -7.0, "2\n": 2.0}
    invalid = [
        "?",
        "1,000",
        "$5",
        "7d",
        "2f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        ".",
        "",
    ]
    assert_maps(cells.to_number("x"), "string", valid | dict.fromkeys([*invalid, None]))


def test_to_count_rounds_half_to_even_and_nulls_int32_overflow():
    expected = {
        "2.5": 2,
        "2.7": 3,
        "3.5": 4,
        "-2147483648.5": -(2**31),
        "2147483647.5": None,
    }
    assert_maps(cells.to_count("x"), "string", expected | {"1e999": None})


def test_to_id_preserves_64_bit_precision():
    expected = {"17.0": 17, " -3": -3, "9223372036854775807.0": 2**63 - 1}
    assert_maps(
        cells.to_id("x"), "string", expected | dict.fromkeys(["1.5", "1e3", str(2**63)])
    )


def test_to_date_accepts_only_valid_year_month_day_dates():
    valid = {
        "2024-02-29": parse_date("2024-02-29"),
        " 2024-1-5": parse_date("2024-01-05"),
    }
    invalid = ["2024-02-30", "2024", "0000-01-01", "03/07/2024", "2024-01-05 10:00:00"]
    assert_maps(cells.to_date("x"), "string", valid | dict.fromkeys(invalid))


def test_to_date_supports_additional_formats():
    expected = {
        "2024-01-05": parse_date("2024-01-05"),
        " 3/7/2024": parse_date("2024-03-07"),
        "soon": None,
    }
    assert_maps(cells.to_date("x", ["M/d/yyyy"]), "string", expected)


def test_missing_markers_are_matched_exactly():
    expected = dict.fromkeys([*cells.MISSING_MARKERS, None], True)
    assert_maps(
        cells.is_missing("x"),
        "string",
        expected | {" ": False, "na": False, "NA ": False},
    )


def test_strip_whitespace_and_title_case_match_python():
    samples = [
        " south-west\t",
        "o'neil",
        "3rd  shift",
        "ÉTANG noir\u3000",
        "a_b.c",
        "モヌ",
        "ΟΔΟΣ",
        "",
    ]
    assert_maps(
        text.strip_whitespace("x"),
        "string",
        {value: value.strip() for value in samples},
    )
    assert_maps(
        text.title_case("x"), "string", {value: value.title() for value in samples}
    )


def test_to_label_is_idempotent_and_nulls_values_missing_before_or_after_normalization():
    expected = {
        "NA": None,
        "None": None,
        " none": None,
        " ": None,
        "NA ": "Na",
        "DİYAR": "Diyar",
    }
    assert_maps(
        cells.to_label("x"), "string", expected | {"Na": "Na", "Diyar": "Diyar"}
    )


def test_price_tier_lower_bounds_are_inclusive():
    expected = {
        -1.0: "Low",
        334.99: "Low",
        335.0: "Medium",
        666.99: "Medium",
        667.0: "High",
    }
    unknown = dict.fromkeys([None, float("nan")], "Unknown")
    assert_maps(business.price_tier("x"), "double", expected | unknown)


def test_tenure_years_and_quarter_label():
    tenures = {
        parse_date("2020-01-01"): 4.0,
        parse_date("2028-01-01"): -4.0,
        None: None,
    }
    assert_maps(dates.tenure_years("x", parse_date("2024-01-01")), "date", tenures)
    quarters = {
        parse_date("2024-03-31"): "Q1",
        parse_date("2024-04-01"): "Q2",
        None: None,
    }
    assert_maps(dates.quarter_label("x"), "date", quarters)


def test_half_up_and_half_even_rounding():
    assert_maps(
        measures.round_half_up("x"), "double", {1.005: 1.01, -0.285: -0.29, 0.125: 0.13}
    )
    assert_maps(measures.round_half_even("x"), "double", {0.125: 0.12, 0.375: 0.38})


def test_share_pct_is_zero_for_zero_or_null_denominator():
    assert_maps(
        measures.share_pct(lit(5), "x"), "double", {20.0: 25.0, 0.0: 0.0, None: 0.0}
    )


def test_money_percent_and_quantity_formatting():
    assert_maps(
        measures.format_money("x"),
        "double",
        {1234567.5: "$1,234,567.50", -12.0: "$-12.00"},
    )
    assert_maps(
        measures.format_percent("x"),
        "double",
        {4.15: "4.15%", 4.1: "4.1%", 0.0: "0.0%"},
    )
    minutes = {12344.5: "12,344 minutes", 12345.5: "12,346 minutes"}
    assert_maps(measures.format_quantity("x", "minutes"), "double", minutes)


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_avoids_floating_point_accumulation_error(spark, partitions):
    amount = when(col("id") == 0, 1e13).otherwise(0.01)
    amounts_df = spark.range(100_001, numPartitions=partitions).select(
        amount.alias("x")
    )
    exact_sum, double_sum = amounts_df.agg(
        measures.total("x"), F.round(F.sum("x"), 2)
    ).first()
    assert exact_sum == 1e13 + 1000 != double_sum
