"""Tests for both star schemas, using small order datasets whose results can be verified by hand."""

import datetime as dt

import pytest

from starloom.plans import csv_star, editorial, star
from starloom.schemas import ARTICLES, CUSTOMERS, RAW_ORDERS
from starloom.session import default_settings
from starloom.sources.parquet import conform_to_schema
from tests.compare import assert_same_rows
from tests.plans import LARGE_SCALE_CONF, max_partition_fraction, count_shuffled_rows
from tests.rows import (
    NAN,
    make_article,
    parse_timestamp,
    make_customer,
    day,
    create_df,
    make_order,
    table,
)

LOADED_AT = parse_timestamp("2024-01-15 03:00")


def build_lake_fact(spark, orders, customers=()):
    return star.build_fact(
        table(spark, RAW_ORDERS, orders), table(spark, CUSTOMERS, customers)
    )


def test_lake_fact_drops_invalid_and_duplicate_orders(spark):
    valid = [
        make_order("a"),
        make_order("a", batch_date=day("2024-01-16")),
        make_order("a", status="open"),
        make_order("b", amount=NAN),
    ]
    invalid = [
        make_order(None),
        make_order("c", customer_id=None),
        *(make_order("d", amount=amount) for amount in (None, 0, -1)),
    ]
    assert_same_rows(
        build_lake_fact(spark, valid + invalid).select("order_id"),
        [("a",), ("a",), ("b",)],
    )


def test_customer_join_fans_out_per_version_and_excludes_customers_without_email(spark):
    customers = [
        make_customer(),
        make_customer(),
        make_customer(segment="basis"),
        make_customer("C2", email=None),
    ]
    fact_df = build_lake_fact(
        spark, [make_order("a"), make_order("b", customer_id="C2")], customers
    )
    assert_same_rows(
        fact_df.select("order_id", "customer_segment"),
        [("a", "plus"), ("a", "basis"), ("b", None)],
    )


def test_fact_shuffles_orders_once_and_deduplicates_hot_keys_before_shuffle(spark):
    orders_df = spark.range(60_000).selectExpr(
        "least(id, 20000) AS order_id",
        "IF(id < 20000, id % 5000, -1) AS customer_id",
        "1 AS amount",
    )
    with default_settings(spark, LARGE_SCALE_CONF):
        fact_df = star.build_fact(
            conform_to_schema(orders_df, RAW_ORDERS),
            table(spark, CUSTOMERS, [make_customer("7"), make_customer("-1")]),
        )
        assert_same_rows(
            fact_df.groupBy("customer_segment").count(), [(None, 19_996), ("plus", 5)]
        )
        assert max_partition_fraction(fact_df) < 0.2
        assert count_shuffled_rows(fact_df) < 20_100


def test_daily_revenue_groups_undated_orders_under_null(spark):
    orders = [
        make_order("a", order_date=None, channel=" WEB ", quantity=None),
        make_order("b", order_date=None, amount=20.0),
        make_order("c", order_date=None, amount=30.0, customer_id="C2"),
    ]
    expected = (None, None, None, None, "web", None, "klein", 60.0, 3, 20.0, 2, 2)
    assert_same_rows(star.daily_revenue(build_lake_fact(spark, orders)), [expected])


def test_rolling_views_are_row_based_and_views_over_days_are_date_based(spark):
    timestamps = (
        parse_timestamp("2024-01-01") + dt.timedelta(days=10 * i) for i in range(8)
    )
    articles_df = table(
        spark, ARTICLES, (make_article(str(ts), published_at=ts) for ts in timestamps)
    )
    performance_rows = (
        star.article_performance(articles_df).sort("published_at").collect()
    )
    assert [row.views_7d_rolling for row in performance_rows] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
    ]
    assert [
        row.views_7_days for row in editorial.views_over_days(articles_df).collect()
    ] == [1] * 8


@pytest.fixture
def csv_orders(spark):
    rows = [
        ("E1", "C1", "12.5", "2024-01-15", "Web"),
        ("E1", "C1", "12.5", "2024-01-15", "Web"),
        ("E2", "C2", "200", "2024-01-15 18:00:00", "App"),
        ("E3", "C9", "4000", "2024-01-15", "Web"),
        ("E4", None, "-1", "2024-01-15", "Web"),
        ("E5", "C1", "7", "soon", "Web"),
        ("E6", None, None, None, "Web"),
    ]
    return create_df(
        spark,
        "Order_ID string, `Customer Id` string, Amount string, order_date string, channel string",
        rows,
    )


@pytest.fixture
def csv_customers(spark):
    return table(
        spark,
        CUSTOMERS,
        [
            make_customer("C1"),
            make_customer("C2", segment="basis"),
            make_customer(None, segment="probe"),
        ],
    )


def test_csv_fact_keeps_unparseable_and_unmatched_orders(csv_orders, csv_customers):
    fact_df = csv_star.build_star(csv_orders, csv_customers, LOADED_AT)["fact_orders"]
    expected = [
        ("E1", 12.5, "klein", "plus", LOADED_AT),
        ("E2", 200.0, "mittel", "basis", LOADED_AT),
        ("E3", 4000.0, "enterprise", None, LOADED_AT),
        ("E4", -1.0, None, "probe", LOADED_AT),
        ("E5", 7.0, "klein", "plus", LOADED_AT),
    ]
    assert_same_rows(
        fact_df.select(
            "order_id", "amount", "amount_category", "segment", "etl_loaded_at"
        ),
        expected,
    )


def test_revenue_by_band_excludes_nulls_and_sorts_by_amount_band(
    csv_orders, csv_customers
):
    revenue_df = csv_star.build_star(csv_orders, csv_customers, LOADED_AT)[
        "agg_daily_revenue"
    ]
    assert csv_star.sort_by_date_and_band(revenue_df).collect() == [
        (day("2024-01-15"), "klein", 12.5, 1, 12.5, 1),
        (day("2024-01-15"), "mittel", 200.0, 1, 200.0, 2),
        (day("2024-01-15"), "enterprise", 4000.0, 1, 4000.0, 4),
    ]


def test_customer_join_is_skipped_when_join_key_is_missing(csv_orders, csv_customers):
    fact_df = csv_star.build_fact(
        csv_orders.drop("Customer Id"), csv_customers, LOADED_AT
    )
    assert fact_df.columns == [
        "order_id",
        "amount",
        "order_date",
        "channel",
        "amount_category",
        "etl_loaded_at",
    ]


@pytest.mark.parametrize("absent", ["order_date", "Amount"])
def test_aggregate_is_empty_when_required_column_is_missing(
    csv_orders, csv_customers, absent
):
    revenue_df = csv_star.build_star(csv_orders.drop(absent), csv_customers, LOADED_AT)[
        "agg_daily_revenue"
    ]
    assert (revenue_df.columns, revenue_df.count()) == (
        csv_star.REVENUE_BY_BAND.columns,
        0,
    )
