"""Tests that check reports against hand-computed results, independently of their reference SQL."""

import pytest

from starloom.queries.catalog import discover_queries
from tests.background import started
from tests.compare import assert_same_rows
from tests.rows import (
    NAN,
    make_article,
    parse_timestamp,
    make_customer,
    day,
    make_order,
    write_sources,
)

JANUARY = day("2024-01-01")
FIRST = day("2024-01-15")
SECOND = day("2024-01-16")

# C1 has versions in two segments, C2 and C3 tie on revenue, C4 is inactive, C5 has no email and C9 has no record.
CUSTOMERS = [
    *[make_customer("C1", created_at=parse_timestamp("2023-11-20"))] * 2,
    make_customer(
        "C1",
        segment="basic",
        email="c1@Other.example ",
        created_at=parse_timestamp("2023-12-05"),
    ),
    make_customer("C2", created_at=parse_timestamp("2023-11-01")),
    make_customer("C3", created_at=None),
    make_customer("C4", active=False, created_at=parse_timestamp("2023-11-30")),
    make_customer("C5", email=None),
    make_customer(None, email=None),
]
# Orders a through e are valid sales. The rest have a zero, NaN or null amount, or null IDs.
ORDERS = [
    *[
        make_order(
            "a", amount=50.0, order_date=parse_timestamp("2024-01-10"), channel=" WEB"
        )
    ]
    * 2,
    make_order(
        "a",
        amount=50.0,
        order_date=parse_timestamp("2024-01-10"),
        channel=" WEB",
        batch_date=SECOND,
    ),
    make_order(
        "b",
        amount=10.0,
        order_date=parse_timestamp("2024-01-13"),
        channel=None,
        product_id="P2",
        quantity=None,
    ),
    make_order("c", customer_id="C2", amount=20.0, quantity=2),
    make_order("d", customer_id="C3", amount=20.0, product_id=None),
    make_order("e", customer_id="C9", amount=200.0, order_date=None),
    make_order(
        "f", customer_id="C4", amount=0.0, order_date=parse_timestamp("2024-01-20")
    ),
    make_order(
        "g",
        customer_id="C5",
        amount=NAN,
        order_date=parse_timestamp("2024-01-16"),
        batch_date=SECOND,
    ),
    make_order("h", amount=None),
    make_order(None, customer_id=None, product_id=None, quantity=None, order_date=None),
]
# A1's view count is updated in a later batch. Of the four dated sport articles, A1 and A2 tie for first place.
ARTICLES = [
    make_article("A1", views=1),
    make_article("A1", views=8, batch_date=SECOND),
    *[make_article("A2", views=8, author_id=None)] * 2,
    make_article("A3", views=3),
    make_article("A4", views=None),
    make_article("A5", views=4, category=None, author_id="R2"),
    make_article("A6", published_at=None),
    make_article(None),
]
CSV_CELLS = [
    ("12,50", "two", "31.12.2023"),
    ("10,00", "NA", "2024-02-30"),
    ("12,50", "-1", " 2024-01-15 "),
]
CSV_FILES = {
    "full": "Customer ID,amount,order_date\n"
    + "C1,50,2024-01-15\n" * 2
    + "C9,60,2024-01-15\nC2,x,\n,,\n",
    "bare": "﻿\nid,price,gaps\n1,2.5,3\n+2,3,NA\n",
    "clash": "a,A\n",
    "empty": "",
}
PRODUCTS = '[{"id": "P1", "category": "maps"}, {"id": "P1", "category": "books"}, {"id": "P2"}]'
ALL_COLUMNS = "amount|channel|customer_id|order_date|order_id|quantity"


def cube(*groups: tuple) -> list[tuple]:
    """Build cube rows from (month, channel, segment, revenue, orders, customers); `...` marks a rolled-up dimension."""
    return [
        (
            *(None if key is ... else key for key in keys),
            *(key is ... for key in keys),
            revenue,
            order_count,
            revenue / order_count,
            customer_count,
        )
        for *keys, revenue, order_count, customer_count in groups
    ]


EXPECTED = {
    "revenue_cube": cube(
        *[(JANUARY, "web", "plus", 90.0, 3, 3), (JANUARY, "web", "basic", 50.0, 1, 1)],
        *[
            (JANUARY, None, "plus", 10.0, 1, 1),
            (JANUARY, None, "basic", 10.0, 1, 1),
            (None, "web", None, 200.0, 1, 1),
        ],
        *[
            (..., "web", "plus", 90.0, 3, 3),
            (..., "web", "basic", 50.0, 1, 1),
            (..., "web", None, 200.0, 1, 1),
        ],
        *[(..., None, "plus", 10.0, 1, 1), (..., None, "basic", 10.0, 1, 1)],
        *[
            (JANUARY, ..., "plus", 100.0, 4, 3),
            (JANUARY, ..., "basic", 60.0, 2, 1),
            (None, ..., None, 200.0, 1, 1),
        ],
        *[
            (JANUARY, "web", ..., 140.0, 4, 3),
            (JANUARY, None, ..., 20.0, 2, 1),
            (None, "web", ..., 200.0, 1, 1),
        ],
        *[
            (..., ..., "plus", 100.0, 4, 3),
            (..., ..., "basic", 60.0, 2, 1),
            (..., ..., None, 200.0, 1, 1),
        ],
        *[(..., "web", ..., 340.0, 5, 4), (..., None, ..., 20.0, 2, 1)],
        *[
            (JANUARY, ..., ..., 160.0, 6, 3),
            (None, ..., ..., 200.0, 1, 1),
            (..., ..., ..., 360.0, 7, 4),
        ],
    ),
    "revenue_preview": [
        *(
            (2024, 1, 10, 2, "web", segment, "mittel", 50.0, 1, 50.0, 1, 1)
            for segment in ("basic", "plus")
        ),
        *(
            (2024, 1, 13, 2, None, segment, "klein", 10.0, 1, 10.0, 1, None)
            for segment in ("basic", "plus")
        ),
        (2024, 1, 15, 3, "web", "plus", "klein", 40.0, 2, 20.0, 2, 3),
    ],
    "top_customers_by_segment": [
        (JANUARY, "plus", 1, "C1", 2, 60.0, 0.6),
        (JANUARY, "plus", 2, "C2", 1, 20.0, 0.2),
        (JANUARY, "plus", 3, "C3", 1, 20.0, 0.2),
        (JANUARY, "basic", 1, "C1", 2, 60.0, 1.0),
    ],
    "product_revenue": [
        (JANUARY, True, "books", 70.0, 2, 3, 1),
        (JANUARY, True, None, 10.0, 1, None, 1),
        (JANUARY, False, None, 20.0, 1, 1, 0),
        (None, True, "books", 200.0, 1, 1, 1),
    ],
    "registration_cohorts": [(day("2023-11-01"), 2, 3, 2, 2 / 3, 80.0)],
    "revenue_by_tier_and_domain": [
        ("neu", "mail.example", 2, 2, 3, 80.0),
        ("neu", "other.example", 1, 1, 2, 60.0),
        ("bestandskunde", "mail.example", 1, 1, 1, 20.0),
    ],
    "customer_order_summary": [
        (
            "C1",
            parse_timestamp("2024-01-10"),
            parse_timestamp("2024-01-13"),
            47,
            2,
            60.0,
            30.0,
            2,
            3,
            "web",
        ),
        *(
            (
                buyer,
                *[parse_timestamp("2024-01-15 12:00")] * 2,
                45,
                1,
                20.0,
                20.0,
                1,
                None,
                "web",
            )
            for buyer in ("C2", "C3")
        ),
    ],
    "customer_match_report": [
        (JANUARY, "multiplied", 2, 1, 60.0, 120.0),
        (JANUARY, "matched", 2, 2, 40.0, 40.0),
        (None, "unknown", 1, 1, 200.0, 200.0),
    ],
    "batch_reconciliation": [
        (FIRST, 9, 1, 2, 1, 2, 7, 0, 360.0),
        (SECOND, 2, 0, 0, 0, 1, 3, 1, 100.0),
    ],
    "band_rule_comparison": [
        ("mittel", "klein", 1, 50.0),
        ("klein", "klein", 3, 50.0),
        ("groß", "mittel", 1, 200.0),
        ("dropped", "unbanded", 2, 0.0),
        ("enterprise", "unbanded", 1, 0.0),
        ("dropped", "dropped", 1, 10.0),
    ],
    "late_arrival_report": [
        (FIRST, 7, 0, 1, 1, 3, 2, 3.5, 5, 2),
        (SECOND, 2, 1, 0, 0, 1, 0, None, None, 0),
    ],
    "coercion_failure_report": [
        ("amount", "99,99", 3, 2, "10,00"),
        ("quantity", "two", 1, 1, "two"),
        ("order_date", "99.99.9999", 1, 1, "31.12.2023"),
        ("order_date", "9999-99-99", 1, 1, "2024-02-30"),
    ],
    "null_audit": [
        *[
            ("orders", "order_id", 1, 1),
            ("orders", "customer_id", 2, 0),
            ("orders", "amount", 3, 1),
        ],
        *[
            ("customers", "id", 1, 1),
            ("customers", "email", 2, 1),
            ("articles", "article_id", 1, 1),
        ],
    ],
    "csv_header_report": [
        ("customer_id|amount|order_date", 1, "channel|order_id|quantity", "", False),
        ("id|price|gaps", 1, ALL_COLUMNS, "gaps|id|price", False),
        ("a|a", 1, ALL_COLUMNS, "a", True),
        ("", 1, ALL_COLUMNS, "", False),
    ],
    "csv_files_tolerant_load": [
        ("full", 5, 3, 4, True, 2, 160.0),
        ("bare", 2, 2, 2, False, 0, 0.0),
    ],
    "csv_inferred_types": [
        *[("full", "customer_id", "string", 4, 1), ("full", "amount", "string", 4, 1)],
        *[("full", "order_date", "string", 3, 2), ("bare", "id", "bigint", 2, 0)],
        *[("bare", "price", "double", 2, 0), ("bare", "gaps", "double", 1, 1)],
    ],
    "top_articles_per_day": [
        *(("sport", FIRST, article_id, 8, 1, 8 / 19) for article_id in ("A1", "A2")),
        ("sport", FIRST, "A3", 3, 2, 3 / 19),
        (None, FIRST, "A5", 4, 1, 1.0),
    ],
    "author_performance": [
        ("R1", JANUARY, 3, 1, 11, 5.5),
        (None, JANUARY, 1, 1, 8, 8.0),
        ("R2", JANUARY, 1, 1, 4, 4.0),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_sources(
        str(tmp_path_factory.mktemp("data")),
        raw_orders=ORDERS,
        source_customers=CUSTOMERS,
        raw_articles=ARTICLES,
        csv_orders=[
            dict(zip(("amount", "quantity", "order_date"), cells))
            for cells in CSV_CELLS
        ],
        order_csv_files=[
            {"file_name": name, "content": content}
            for name, content in CSV_FILES.items()
        ],
        product_responses=[
            {
                "request_id": 1,
                "attempt": 1,
                "url": "",
                "status_code": 200,
                "body": PRODUCTS,
            }
        ],
    )
    with started(
        request, {name: discover_queries()[name].run for name in EXPECTED}, data_dir
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(results, name):
    assert_same_rows(
        (tuple(row.values()) for row in results[name].result().to_pylist()),
        EXPECTED[name],
    )
