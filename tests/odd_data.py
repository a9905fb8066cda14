"""Generate source tables from small pools of edge-case values to cover combinations of nulls, ties and duplicates.

All data here is synthetic, including the malformed CSV and JSON.
"""

import json
import random

from tests.rows import INFINITY, NAN, parse_timestamp, day, write_sources

CUSTOMER_IDS = [
    None,
    "",
    "c1",
    "C1",
    "C1",
    "C1",
    "C2",
    "C3",
    "C5",
    "C10",
    "Ü1",
    "C😀",
    "Cｚ",
]
TIMESTAMPS = [
    None,
    parse_timestamp("0001-01-01"),
    parse_timestamp("1582-10-10"),
    parse_timestamp("1970-01-01"),
    parse_timestamp("2021-01-01 23:59:59.999999"),
    parse_timestamp("2023-03-12 02:30"),
    parse_timestamp("2023-12-31 23:59:59"),
    parse_timestamp("2024-01-01"),
    parse_timestamp("2024-01-08"),
    parse_timestamp("2024-01-14 23:59:59.999999"),
    parse_timestamp("2024-01-15"),
    parse_timestamp("2024-01-15 10:00"),
    parse_timestamp("2024-01-22"),
    parse_timestamp("2024-02-01"),
    parse_timestamp("2024-02-20 08:00"),
    parse_timestamp("2024-02-29 23:59:59"),
    parse_timestamp("2024-03-01"),
    parse_timestamp("2024-12-30"),
    parse_timestamp("9999-12-31 23:59:59"),
]
BATCH_DATES = [
    day("2023-12-31"),
    day("2024-01-14"),
    day("2024-01-15"),
    day("2024-01-16"),
    day("2024-02-29"),
]
CHANNELS = [None, "", "Web", " web ", "WEB\t", "\xa0Web", "GESCHÄFT", 'a,"b"']
AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    -5.0,
    0.0,
    0.25,
    49.75,
    49.75,
    50.0,
    50.0,
    200.0,
    1000.0,
    1000.5,
]
INVALID_NUMBER_STRINGS = [None, "", "NA", " NA", "12,50", "12d", "1e999", "٣"]
NUMBER_STRINGS = [
    "50",
    "50.0",
    " 200 ",
    "+1e3",
    ".5",
    "5.",
    "-2",
    "0",
    *INVALID_NUMBER_STRINGS,
]
DATE_STRINGS = [
    None,
    "null",
    "2024-01-15",
    " 2024-01-15 ",
    "2024-01-16T23:59:59",
    "2023-03-12 02:30:00",
    "2024-02-30",
    "2024-01-15 24:00:00",
    "2024-1-5",
    "31.12.2023",
]
CSV_VALUES_BY_COLUMN = {
    "amount": NUMBER_STRINGS,
    "quantity": ["1", " +2 "],
    "order_date": DATE_STRINGS,
    "customer_id": CUSTOMER_IDS,
}
CSV_QUOTING_EDGE_CASES = ["#", "a\nb", "a\rb", "a\r\nb", "\\", '""', " "]
EMAILS = [
    None,
    "",
    "@",
    "x",
    "a@b@C.de",
    " A@Mail.example ",
    "a@mail.example",
    "b@mail.example",
    "c@d\ne",
    "z@",
]
HEADERS = [
    ["order_id", "customer_id", "amount", "quantity", "order_date", "channel"],
    [" Order Date ", "AMOUNT", "Customer Id", "note"],
    ["amount", "order_date"],
    ["order_id", "quantity", "Order  Date", "price"],
    ["amount", "Amount "],
    ["customer_id"],
]
MALFORMED_RESPONSE_BODIES = [
    None,
    "",
    "<html>",
    '[{"id": "P1"',
    "null",
    "7",
    "[1]",
    "[{}, null]",
    '{"data": null}',
    "{} {}",
]
JSON_TIMESTAMPS = [
    "2024-01-15T10:00:00",
    "2024-01-15T00:30:00+01:00",
    "2024-01-15T23:30:00-02:30",
    "2024-02-30T00:00:00Z",
]


def write_odd_sources(folder: str, seed: int = 1) -> str:
    choice = (rng := random.Random(seed)).choice

    def generate_rows(count: int, **pools: list) -> list[dict]:
        rows = [
            {name: choice(pool) for name, pool in pools.items()} for _ in range(count)
        ]
        redelivered_rows = [
            {**row, "batch_date": choice(BATCH_DATES)} for row in rows[: count // 5]
        ]
        return rows + redelivered_rows + rows[: count // 10]

    def generate_customers(count: int, ids: list) -> list[dict]:
        return generate_rows(
            count,
            id=ids,
            name=[None, "", "Änne", "Zoë"],
            email=EMAILS + [f"{index}@own.example" for index in range(15)],
            segment=[None, "basis", "plus"],
            created_at=TIMESTAMPS,
            active=[None, False, True, True, True],
            updated_at=TIMESTAMPS[1:],
            batch_date=BATCH_DATES,
        )

    def format_csv_field(text: str | None) -> str:
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"\n') or rng.random() < 0.1
            else text
        )

    def generate_csv_content() -> str:
        header = choice(HEADERS)
        pools = [
            CSV_VALUES_BY_COLUMN.get(
                name.strip().lower().replace(" ", "_"), [*CHANNELS, "two\nlines"]
            )
            for name in header
        ]
        records = [
            [choice(pool) for pool in pools][: choice([2, 9, 9, 9])]
            for _ in range(choice([0, 3, 25]))
        ]
        lines = [
            ",".join(map(format_csv_field, fields))
            for fields in [header, *records, [], *records[:2]]
        ]
        suffix = choice(
            ["", "\n", "\n", "\n", "\n", "\n1,2,3,4,5,6,7", '\n"open', '\n"a"b']
        )
        return (
            choice(["", "", "\ufeff", "\n"])
            + choice(["\n", "\r\n"]).join(lines)
            + suffix
        )

    def generate_response_body(**pools: list) -> str | None:
        records = [
            {name: choice(pool) for name, pool in pools.items() if rng.random() < 0.9}
            for _ in range(choice([1, 6]))
        ]
        payload = choice(
            [
                records,
                records,
                records,
                records[0],
                [],
                {"data": records},
                {"data": records[0]},
            ]
        )
        return (
            choice(MALFORMED_RESPONSE_BODIES)
            if rng.random() < 0.25
            else json.dumps(payload, indent=choice([None, 1]))
        )

    def generate_article_body() -> str | None:
        return generate_response_body(
            article_id=[None, "A1", "A2", "A3", 7],
            title=[None, 'ä "x"\n😀'],
            category=[None, "sport"],
            published_at=[None, "soon", "2024-01-15", 5, *JSON_TIMESTAMPS],
            views=[None, 3, 9, "9", -1, 12.5, "many", True, 2**31 - 1, 2**31, [1]],
            Author_Id=["R1"],
        )

    def generate_product_body() -> str | None:
        return generate_response_body(
            id=[None, "P1", "P2", 3],
            category=[None, "book", "abo"],
            price=[None, 5, 2.5, "on request", "3", True],
            review=[
                None,
                {},
                4,
                {"stars": 4, "votes": 2.5},
                {"stars": 4.5, "votes": 2**40},
            ],
            shipping=[
                {"box": {}},
                {"box": {"grams": 100, "size": {"cm": {"x": None}}}},
            ],
            tags=[None, [], ["b", "a", None], "a"],
        )

    statuses = [None, 404, 500, 200, 200, 200, 200, 304]
    return write_sources(
        folder,
        raw_orders=generate_rows(
            500,
            order_id=[None, "", *(f"O{index}" for index in range(150))],
            customer_id=[*CUSTOMER_IDS, "late", "unknown"],
            product_id=[None, "", "3", *(f"P{index}" for index in range(9))],
            amount=AMOUNTS,
            quantity=[None, -1, 0, 2, 2**31 - 1],
            order_date=TIMESTAMPS,
            status=[None, "open", "paid"],
            channel=CHANNELS,
            batch_date=BATCH_DATES,
        ),
        csv_orders=[
            *generate_rows(
                300,
                **{**CSV_VALUES_BY_COLUMN, "quantity": NUMBER_STRINGS},
                order_id=[None, "#N/A", "E1"],
                channel=CHANNELS,
            ),
            *(
                {"order_id": text, "amount": "1", "channel": text}
                for text in CSV_QUOTING_EDGE_CASES
            ),
            {},
        ],
        order_csv_files=[
            {"file_name": f"{index}.csv", "content": content}
            for index, content in enumerate(
                ["", "\n\r\n", '"amount', *(generate_csv_content() for _ in range(60))]
            )
        ],
        source_customers=[
            *generate_customers(22, CUSTOMER_IDS),
            {"id": "bare"},
            {"id": "C2", "email": "", "active": True},
        ],
        customer_changes=generate_customers(
            50, [*CUSTOMER_IDS, "late", "late", *(f"N{index}" for index in range(12))]
        ),
        raw_articles=generate_rows(
            300,
            article_id=[None, *(f"A{index}" for index in range(120))],
            title=[None, "", "Tor fällt", "Kurs fällt"],
            category=[None, "", "sport", "sport", "Sport "],
            published_at=TIMESTAMPS,
            views=[None, None, -1, 0, 5, 9, 9, 2**31 - 1],
            author_id=[None, "R1", "R2"],
            batch_date=BATCH_DATES,
        ),
        article_responses=[
            {
                "response_id": n,
                "request_date": choice(BATCH_DATES),
                "status_code": choice(statuses),
                "body": generate_article_body(),
            }
            for n in range(80)
        ],
        product_responses=[
            {
                "request_id": n,
                "attempt": attempt,
                "url": "u",
                "status_code": choice(statuses),
                "body": generate_product_body(),
            }
            for n in range(50)
            for attempt in rng.sample(range(5), choice([1, 2, 4]))
        ],
    )
