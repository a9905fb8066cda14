"""Tests for deduplication, dropping incomplete rows and type coercion."""

import pytest

from starloom.functions.columns import all_not_null
from starloom.operators import cleaning
from starloom.operators.summaries import profile_columns
from tests.compare import assert_same_rows
from tests.rows import NAN, parse_timestamp, create_df

REQUIRED_COLUMNS = ("order_id", "customer_id", "amount")


@pytest.fixture
def orders(spark):
    return create_df(
        spark,
        "order_id string, customer_id string, amount double, status string, channel string",
        [
            ("O1", "C1", 100.0, "paid", "web"),
            ("O1", "C1", 100.0, "paid", "web"),
            ("O1", "", NAN, "paid", None),
            ("O2", None, None, "paid", "web"),
            (None, None, NAN, "paid", "web"),
            (None, None, NAN, "paid", "web"),
        ],
    )


def test_cleaning_keeps_rows_with_three_of_five_values_and_is_idempotent(orders):
    cleaned_df = cleaning.clean(orders)
    assert_same_rows(
        cleaned_df.select("order_id", "customer_id"),
        [("O1", "C1"), ("O1", ""), ("O2", None)],
    )
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)


def test_validation_accepts_nan_and_empty_strings(orders):
    assert_same_rows(
        cleaning.validate(orders, REQUIRED_COLUMNS).select("customer_id", "amount"),
        [("C1", 100.0), ("", NAN)],
    )


def test_quality_checks_report_first_null_required_column(orders):
    valid_df, rejected_df = cleaning.split_by_verdict(
        cleaning.apply_quality_checks(orders, REQUIRED_COLUMNS)
    )
    assert_same_rows(valid_df.select("copies"), [(2,), (1,)])
    assert_same_rows(
        rejected_df.select("verdict", "copies"),
        [("missing_customer_id", 1), ("missing_order_id", 2)],
    )


def test_quality_checks_accept_all_rows_when_no_columns_are_required(orders):
    assert cleaning.split_by_verdict(cleaning.apply_quality_checks(orders, []))[
        1
    ].isEmpty()


@pytest.mark.parametrize(
    ("kept", "expected"),
    [
        ("true", [6, 2, 2, 2, 1, 1, 0]),
        ("order_id IS NULL", [2, 1, 1, 0, 1, 0, 0]),
        ("false", [0] * 7),
    ],
)
def test_audited_cleaning_counts_all_rows_even_when_output_is_empty(
    orders, folder, kept, expected
):
    audit = cleaning.AuditedCleaning(
        "orders", orders.filter(kept), all_not_null(REQUIRED_COLUMNS), REQUIRED_COLUMNS
    )
    audit.rows.repartition("order_id").write.parquet(f"{folder}/out")
    metric_names = [
        "rows_before",
        "repeats",
        "incomplete",
        "rows_after",
        *(f"missing_{name}" for name in REQUIRED_COLUMNS),
    ]
    assert audit.report() == dict(zip(metric_names, expected))


def test_headers_are_normalized(spark):
    df = create_df(spark, "a int, b int, c int", []).toDF(
        " Order Date ", "Order_ID", "A  b.c"
    )
    assert cleaning.normalize_headers(df).columns == [
        "order_date",
        "order_id",
        "a__b.c",
    ]


def test_headers_must_not_collide(spark):
    with pytest.raises(ValueError, match="amount"):
        cleaning.normalize_headers(
            create_df(spark, "a int, b int", []).toDF("amount", "Amount ")
        )


def test_coerce_numbers_preserves_numeric_types_and_skips_missing_columns(spark):
    df = create_df(
        spark, "amount double, quantity int, price string", [(NAN, 2, "2.5")]
    )
    typed_df = cleaning.coerce_numbers(df, ["amount", "quantity", "price", "absent"])
    assert typed_df.dtypes == [
        ("amount", "double"),
        ("quantity", "int"),
        ("price", "double"),
    ]
    assert typed_df.collect() == [(None, 2, 2.5)]


def test_coerce_timestamps_tries_fallback_formats_after_iso(spark):
    df = create_df(
        spark,
        "day string",
        [("2024-01-15",), ("31.12.2023",), ("03/12/2023 02:30",), ("31.02.2023",)],
    )
    typed_df = cleaning.coerce_timestamps(
        df, ["day"], ["dd.MM.yyyy", "MM/dd/yyyy HH:mm"]
    )
    assert [row.day for row in typed_df.collect()] == [
        parse_timestamp("2024-01-15"),
        parse_timestamp("2023-12-31"),
        parse_timestamp("2023-03-12 02:30"),
        None,
    ]


def test_profile_counts_signed_zeros_and_nans_as_one_distinct_value_each(spark):
    df = create_df(
        spark,
        "x double, s string, n int",
        [(0.0, "😀", None), (-0.0, "", None), *[(NAN, None, None)] * 3],
    )
    expected = [("x", 5, 0, 2, 3, None), ("s", 5, 3, 2, 1, 1), ("n", 5, 5, 0, 0, None)]
    assert_same_rows(profile_columns(df), expected)
