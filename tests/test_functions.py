"""Tests for column expressions using hand-picked boundary values."""

from collections.abc import Callable

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates, text
from starloom.functions.bands import CUSTOMER_TIERS, ORDER_SIZES, Bands
from starloom.functions.columns import column
from tests.rows import NAN, parse_timestamp, day, create_df


def assert_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    data_type: str,
    cases: dict,
) -> None:
    input_df = create_df(spark, f"value {data_type}", ((value,) for value in cases))
    assert (
        dict(
            zip(
                cases,
                (row[0] for row in input_df.select(function(F.col("value"))).collect()),
            )
        )
        == cases
    )


def test_right_closed_bands_include_upper_bound(spark):
    cases = {
        -1: None,
        0: None,
        50: "klein",
        200: "mittel",
        1000: "groß",
        1000.01: "enterprise",
        NAN: None,
        None: None,
    }
    assert_column_function(spark, ORDER_SIZES.right_closed, "double", cases)


def test_left_closed_bands_include_lower_bound(spark):
    cases = {
        49.99: "klein",
        50: "mittel",
        200: "groß",
        1000: "enterprise",
        NAN: "enterprise",
    }
    assert_column_function(spark, ORDER_SIZES.left_closed, "double", cases)


def test_customer_without_registration_date_defaults_to_established_tier(spark):
    cases = {
        -1: "neu",
        89: "neu",
        90: "aktiv",
        364: "aktiv",
        365: "bestandskunde",
        None: "bestandskunde",
    }
    assert_column_function(spark, CUSTOMER_TIERS.left_closed, "int", cases)


@pytest.mark.parametrize(
    ("edges", "labels"), [((), ("a",)), ((2, 1), ("a", "b", "c")), ((1,), ("a", "a"))]
)
def test_bands_reject_invalid_edges_or_labels(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, labels)


def test_null_if_missing_matches_only_exact_null_markers(spark):
    assert_column_function(
        spark,
        text.null_if_missing,
        "string",
        {"": None, "#N/A N/A": None, " NA": " NA", "na": "na", " ": " "},
    )


def test_parse_number_returns_null_for_invalid_input(spark):
    valid_cases = {"2.5": 2.5, "1e3": 1000, " +2.50 ": 2.5, ".5": 0.5, "5.": 5, "-0": 0}
    invalid_inputs = [
        "x",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x10",
        "12,50",
        "1 2",
        "1\n",
        "\t1",
        ".",
        "٣",
        None,
    ]
    assert_column_function(
        spark,
        text.parse_number,
        "string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_parse_integer_returns_null_for_overflow_and_decimals(spark):
    cases = {" +7 ": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None, "7.0": None}
    assert_column_function(spark, text.parse_integer, "string", cases)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    valid_cases = {
        " 2024-01-15 ": parse_timestamp("2024-01-15"),
        "2023-03-12T02:30:00": parse_timestamp("2023-03-12 02:30"),
    }
    invalid_inputs = [
        "nope",
        "2024",
        "2024-1-5",
        "2024-02-30",
        "2024-01-15 24:00:00",
        "2024-01-15T10:00:00Z",
        "0000-01-01",
    ]
    assert_column_function(
        spark,
        text.parse_timestamp,
        "string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_instants_convert_to_utc_regardless_of_session_time_zone(spark):
    cases = {
        "2023-03-12T02:30:00": parse_timestamp("2023-03-12 02:30"),
        "2023-11-05T09:30:00Z": parse_timestamp("2023-11-05 09:30"),
        "2024-01-01T00:30:00+01:00": parse_timestamp("2023-12-31 23:30"),
        "2024-01-01T00:30:00-02:30": parse_timestamp("2024-01-01 03:00"),
        "2024-01-01T00:30:00+25:00": None,
        "2024-01-01 00:30:00": None,
    }
    assert_column_function(
        spark,
        lambda value: dates.instant_as_utc(text.parse_instant(value)),
        "string",
        cases,
    )


def test_fold_lowercases_and_trims_only_ascii_spaces(spark):
    assert_column_function(
        spark,
        text.fold,
        "string",
        {" Web ": "web", "WEB\t": "web\t", "\xa0Ä": "\xa0ä", None: None},
    )


def test_email_domain_returns_text_after_first_at_sign(spark):
    assert_column_function(
        spark,
        text.email_domain,
        "string",
        {"a@b@C.de": "b@C.de", "x": "", "x@": "", "a@b\nc": "b\nc", None: None},
    )


def test_iso_week_year_can_differ_from_calendar_year(spark):
    def extract_week_parts(timestamp: Column) -> Column:
        parts = dates.calendar_parts(timestamp, "order")
        return F.struct(
            parts["order_year"],
            parts["order_week"],
            dates.iso_week_year(timestamp),
            dates.week_start(timestamp),
        )

    cases = {
        parse_timestamp("2021-01-01"): (2021, 53, 2020, day("2020-12-28")),
        parse_timestamp("2024-12-30 23:59"): (2024, 1, 2025, day("2024-12-30")),
    }
    assert_column_function(spark, extract_week_parts, "timestamp_ntz", cases)


def test_days_until_counts_calendar_days(spark):
    cases = {
        parse_timestamp("2024-01-14 23:59"): 1,
        parse_timestamp("2024-01-15 23:59"): 0,
        parse_timestamp("2024-01-16"): -1,
        None: None,
    }
    assert_column_function(
        spark,
        lambda value: dates.days_until(value, day("2024-01-15")),
        "timestamp_ntz",
        cases,
    )


def test_column_escapes_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.`b`").select(column("a.`b`")).collect() == [(0,)]
