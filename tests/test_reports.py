"""Tests for reports on small order datasets whose results can be verified by hand."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.plans import audits, corrections, customers, revenue, star
from starloom.schemas import CUSTOMER_CHANGES, RAW_ORDERS
from tests.compare import assert_same_rows
from tests.plans import get_metric_values
from tests.rows import parse_timestamp, make_customer, day, make_order, table


def create_sales_df(spark, *purchases: tuple[str, str]):
    rows = (
        make_order(f"O{n}", customer_id=buyer, order_date=parse_timestamp(date))
        for n, (buyer, date) in enumerate(purchases)
    )
    return star.sales(table(spark, RAW_ORDERS, rows))


def test_rolling_revenue_counts_distinct_customers_over_seven_day_window(spark):
    sales_df = create_sales_df(
        spark,
        ("a", "2024-01-25"),
        ("a", "2024-01-26"),
        ("b", "2024-02-01"),
        ("b", "2024-02-02"),
    )
    rolling_df = revenue.rolling_revenue(sales_df).sort("date")
    metrics = rolling_df.select(
        "orders_7d", "unique_customers_7d", "month_to_date_revenue"
    ).collect()
    assert metrics == [(1, 1, 10.0), (2, 1, 20.0), (2, 2, 10.0), (2, 1, 20.0)]


def test_week_over_week_ratio_spans_year_boundary_and_is_null_after_gap(spark):
    sales_df = create_sales_df(
        spark,
        ("a", "2023-01-01"),
        ("a", "2023-01-02"),
        ("a", "2023-01-08"),
        ("a", "2023-01-16"),
    )
    weekly_df = revenue.weekly_revenue(sales_df).select(
        "week_year", "order_week", "revenue_ratio"
    )
    assert_same_rows(weekly_df, [(2022, 52, None), (2023, 1, 2.0), (2023, 3, None)])


def test_revenue_uses_customer_segment_as_of_order_date(spark):
    segments = {"2023-02-01": "basis", "2023-04-01": None, "2023-06-01": "plus"}
    versions = (
        make_customer(segment=segment, updated_at=parse_timestamp(date))
        for date, segment in segments.items()
    )
    orders_df = table(
        spark,
        RAW_ORDERS,
        (make_order(order_date=dt.datetime(2023, month, 1)) for month in range(1, 8)),
    )
    monthly_df = customers.revenue_by_segment_as_of(
        orders_df, table(spark, CUSTOMER_CHANGES, versions)
    ).sort("order_month")
    assert [row.segment_then for row in monthly_df.collect()] == ["basis"] * 3 + [
        None
    ] * 2 + ["plus"] * 2


def test_corrections_include_cancellations_but_not_redelivered_duplicates(spark):
    later_batch_date = day("2024-01-18")
    cancellation = make_order(
        "b", status="void", amount=0.0, batch_date=later_batch_date
    )
    orders_df = table(
        spark,
        RAW_ORDERS,
        [
            make_order("a"),
            make_order("a", batch_date=later_batch_date),
            make_order("b"),
            cancellation,
        ],
    )
    assert_same_rows(
        corrections.revenue_overstatement(orders_df),
        [(day("2024-01-01"), 2, 20.0, 1, 10.0, 0.5)],
    )
    assert_same_rows(
        corrections.status_transitions(orders_df), [("paid", "void", 1, 3.0, -10.0)]
    )


def test_batch_drift_detects_amounts_in_cents_and_all_null_column(spark):
    overrides_by_day = {8: {"amount": 1000.0}, 15: {"channel": None}}
    rows = [
        make_order(
            batch_date=dt.date(2024, 1, day_of_month),
            **overrides_by_day.get(day_of_month, {}),
        )
        for day_of_month in range(1, 16)
    ] * 30
    drifted_df = (
        audits.detect_batch_drift(table(spark, RAW_ORDERS, rows))
        .filter("drifted")
        .select("batch_date", "trait")
    )
    expected = [(8, "amount_klein"), (8, "amount_groß"), (15, "null_channel")]
    assert_same_rows(
        drifted_df,
        ((dt.date(2024, 1, day_of_month), metric) for day_of_month, metric in expected),
    )


def test_revenue_cube_computes_exact_distinct_customers_without_row_explosion(spark):
    sales_df = spark.range(10_000).selectExpr(
        "CAST(id % 2000 AS STRING) AS customer_id",
        "make_timestamp_ntz(2024, nullif(pmod(hash(id), 3), 0), 1, 0, 0, 0) AS order_date",
        "CAST(nullif(pmod(hash(id, 1), 3), 0) AS STRING) AS channel",
        "id + 1D AS amount",
    )
    segments = [None, "plus", "plus", "basis"]
    versions = [
        make_customer(str(n), segment=segment)
        for n in range(100)
        for segment in segments[n % 3 : n % 5]
    ]
    customers_df = table(spark, CUSTOMER_CHANGES, versions)
    expected_df = (
        sales_df.join(customers_df, F.col("customer_id") == F.col("id"), "left")
        .withColumns(
            {
                "order_month": F.to_date("order_date"),
                "customer_segment": F.col("segment"),
            }
        )
        .cube(*revenue.CUBE_FLAGS)
        .agg(
            *(F.grouping(dimension) == 1 for dimension in revenue.CUBE_FLAGS),
            *(
                F.sum("amount"),
                F.count("*"),
                F.avg("amount"),
                F.count_distinct("customer_id"),
            ),
        )
    )
    assert_same_rows(
        revenue.revenue_cube(sales_df, customers_df), expected_df.collect()
    )
    assert (
        max(
            get_metric_values(
                revenue.revenue_cube(sales_df, customers_df), "numOutputRows"
            )
        )
        <= 10_000
    )
