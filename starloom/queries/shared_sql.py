"""SQL subqueries and expressions shared by the queries. Each source table is exposed as a view of the same name."""

ORDER_COLUMNS = (
    "order_id, customer_id, product_id, amount, quantity, order_date, status, channel"
)
CUSTOMER_COLUMNS = "id, name, email, segment, created_at"
ARTICLE_COLUMNS = "article_id, title, category, published_at, views, author_id"
REVENUE_GROUP = "order_year, order_month, order_day, order_week, channel, customer_segment, amount_category"

IS_VALID_ORDER = "order_id IS NOT NULL AND customer_id IS NOT NULL AND amount > 0"
CHANNEL = "lower(trim(channel, ' '))"
ORDER_MONTH = "date_trunc('month', order_date)::DATE"
LAKE_BAND = """CASE WHEN amount < 50 THEN 'klein' WHEN amount < 200 THEN 'mittel' WHEN amount < 1000 THEN 'groß'
    ELSE 'enterprise' END"""
CSV_BAND = """CASE WHEN amount <= 0 OR isnan(amount) THEN NULL WHEN amount <= 50 THEN 'klein'
    WHEN amount <= 200 THEN 'mittel' WHEN amount <= 1000 THEN 'groß' WHEN amount > 1000 THEN 'enterprise' END"""
CALENDAR = """year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
    day(order_date)::INT AS order_day, week(order_date)::INT AS order_week"""
LOADED_AT = "TIMESTAMP '2024-01-15 03:00:00' AS etl_loaded_at"
AUDIT = f"'2024-01-15' AS etl_run_date, {LOADED_AT}"
REVENUE_MEASURES = "sum(amount) AS total_revenue, count(*) AS order_count, avg(amount) AS avg_order_value"

EARLIER_ORDERS = "(FROM raw_orders WHERE batch_date <= DATE '2024-01-15')"
LATER_ORDERS = "(FROM raw_orders WHERE batch_date > DATE '2024-01-15')"
VALID_ORDERS = (
    f"(SELECT DISTINCT {ORDER_COLUMNS} FROM raw_orders WHERE {IS_VALID_ORDER})"
)
SALES = f"(SELECT * REPLACE ({CHANNEL} AS channel) FROM {VALID_ORDERS} WHERE isfinite(amount))"
ACTIVE_CUSTOMERS = f"(SELECT {CUSTOMER_COLUMNS} FROM source_customers WHERE active)"
VALID_CUSTOMERS = f"(SELECT DISTINCT * FROM {ACTIVE_CUSTOMERS} WHERE id IS NOT NULL AND email IS NOT NULL)"
STORED_CUSTOMERS = "(SELECT *, NULL::DATE AS batch_date FROM source_customers)"
CUSTOMER_VERSIONS = f"(FROM {STORED_CUSTOMERS} UNION ALL FROM customer_changes)"


def order_by_desc(sort_columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in sort_columns.split(", "))


def latest_per_key(relation: str, key: str, sort_columns: str) -> str:
    order_by = order_by_desc(sort_columns)
    return f"(FROM {relation} WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def latest_customers(versions: str) -> str:
    return latest_per_key(versions, "id", CHANGE_PRECEDENCE)


CHANGE_PRECEDENCE = "updated_at, batch_date, active, name, email, segment, created_at"
CORRECTION_PRECEDENCE = (
    "batch_date, status, amount, order_date, customer_id, product_id, quantity, channel"
)
CURRENT_ORDERS = latest_per_key("raw_orders", "order_id", CORRECTION_PRECEDENCE)
CURRENT_ARTICLES = latest_per_key(
    "raw_articles",
    "article_id",
    "batch_date, views, published_at, category, title, author_id",
)


def valid_articles(articles: str = "raw_articles") -> str:
    return f"(SELECT DISTINCT {ARTICLE_COLUMNS} FROM {articles} WHERE article_id IS NOT NULL)"


def fact(orders: str = "raw_orders", within: str = "") -> str:
    return f"""(
    SELECT {within} customer_id, order_id, product_id, amount, quantity, order_date, status, {CHANNEL} AS channel,
           {LAKE_BAND} AS amount_category, {CALENDAR}, segment AS customer_segment, name AS customer_name
    FROM (SELECT DISTINCT {within} {ORDER_COLUMNS} FROM {orders} WHERE {IS_VALID_ORDER})
    LEFT JOIN {VALID_CUSTOMERS} ON id = customer_id)"""


def daily_revenue(orders: str = "raw_orders", within: str = "") -> str:
    return f"""(
    SELECT {within} {REVENUE_GROUP}, {REVENUE_MEASURES}, count(DISTINCT customer_id) AS unique_customers,
           sum(quantity)::BIGINT AS total_units_sold
    FROM {fact(orders, within)} GROUP BY ALL)"""


def customer_dimension(
    customers: str = VALID_CUSTOMERS, as_of: str = "2024-01-15"
) -> str:
    return f"""(
    SELECT {CUSTOMER_COLUMNS},
           CASE WHEN strpos(email, '@') = 0 THEN '' ELSE substr(email, strpos(email, '@') + 1) END AS email_domain,
           (DATE '{as_of}' - created_at::DATE)::INT AS days_since_registration,
           CASE WHEN days_since_registration < 90 THEN 'neu' WHEN days_since_registration < 365 THEN 'aktiv'
                ELSE 'bestandskunde' END AS customer_tier
    FROM {customers})"""


def article_performance(articles: str = valid_articles()) -> str:
    return f"""(
    SELECT {ARTICLE_COLUMNS},
           (sum(views) OVER (PARTITION BY category ORDER BY published_at NULLS FIRST, article_id, views NULLS FIRST,
               title NULLS FIRST, author_id NULLS FIRST ROWS 6 PRECEDING))::BIGINT AS views_7d_rolling,
           (dense_rank() OVER (PARTITION BY category, published_at::DATE ORDER BY views DESC NULLS LAST))::INT
               AS rank_in_category
    FROM {articles})"""


def nullify_missing_markers(text: str) -> str:
    return f"""CASE WHEN {text} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN {text} END"""


def number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def timestamp(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
        THEN TRY_CAST(trim({text}) AS TIMESTAMP) END"""


def count_non_null(columns: str) -> str:
    return " + ".join(f"({name} IS NOT NULL)::INT" for name in columns.split(", "))


CSV_COLUMNS = "order_id, customer_id, amount, quantity, order_date, channel"
_CSV_VALUES = ", ".join(
    f"{nullify_missing_markers(name)} AS {name}" for name in CSV_COLUMNS.split(", ")
)
CSV_CELLS = f"(SELECT {_CSV_VALUES} FROM csv_orders)"
CLEAN_CSV_CELLS = (
    f"(SELECT DISTINCT * FROM {CSV_CELLS} WHERE {count_non_null(CSV_COLUMNS)} >= 3)"
)
CSV_CUSTOMERS = (
    "(SELECT id, name, email, created_at FROM source_customers WHERE active)"
)
CLEAN_CSV_CUSTOMERS = f"(SELECT DISTINCT * FROM {CSV_CUSTOMERS} WHERE {count_non_null('id, name, email, created_at')} >= 2)"


def typed_orders(raw_orders: str) -> str:
    return f"""(
    SELECT *, {CSV_BAND} AS amount_category, {LOADED_AT}
    FROM (SELECT * REPLACE ({number("amount")} AS amount, {number("quantity")} AS quantity,
                            {timestamp("order_date")} AS order_date) FROM {raw_orders}))"""


CSV_FACT = f"""(
    SELECT * EXCLUDE (id) FROM {typed_orders(CLEAN_CSV_CELLS)}
    LEFT JOIN {CLEAN_CSV_CUSTOMERS} ON id IS NOT DISTINCT FROM customer_id)"""


def revenue_by_band(orders: str = CSV_FACT) -> str:
    return f"""(
    SELECT order_date::DATE AS date, amount_category, {REVENUE_MEASURES} FROM {orders}
    WHERE order_date IS NOT NULL AND amount_category IS NOT NULL GROUP BY ALL)"""


_CELL = r'("([^"]|"")*"|[^",\n]*)'
PARSED_FILES = rf"""(
    SELECT file_name, rows[2:] AS records, list_bool_and(well_quoted) AS well_quoted,
           CASE WHEN well_quoted[1] THEN list_transform(rows[1],
               lambda name: replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_'))
               ELSE [] END AS names
    FROM (
        SELECT file_name,
               list_transform(lines, lambda line: regexp_full_match(line, '{_CELL}(,{_CELL})*')) AS well_quoted,
               list_transform(lines, lambda line: list_transform(regexp_extract_all(',' || line, ',{_CELL}', 1),
                   lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)) AS rows
        FROM (
            SELECT file_name, list_filter(regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''),
                '((?:"[^"]*"?|[^"\n])*?)(?:\r?\n|$)', 1), lambda line: line <> '') AS lines
            FROM order_csv_files)))"""
ACCEPTED_FILES = f"""(
    SELECT file_name, names, list_transform(records,
        lambda cells: list_transform(names, lambda name, place: {nullify_missing_markers("cells[place]")})) AS records
    FROM {PARSED_FILES}
    WHERE well_quoted AND len(names) > 0 AND list_unique(names) = len(names)
      AND len(list_filter(records, lambda cells: len(cells) > len(names))) = 0)"""
_FILE_CELLS = ", ".join(
    f"cells[list_position(names, '{name}')] AS {name}"
    for name in (
        "order_id",
        "customer_id",
        "amount",
        "quantity",
        "price",
        "order_date",
        "channel",
    )
)
FILE_RECORDS = (
    f"(SELECT file_name, names, unnest(records) AS cells FROM {ACCEPTED_FILES})"
)
FILE_ORDERS = f"(SELECT file_name, {_FILE_CELLS} FROM {FILE_RECORDS})"
CLEAN_FILE_ORDERS = typed_orders(f"""(
    SELECT file_name, names, {_FILE_CELLS} FROM (SELECT DISTINCT * FROM {FILE_RECORDS})
    WHERE list_count(cells) >= len(names) * 6 // 10)""")


def _extract_records(payload: str) -> str:
    return f"""CASE json_type({payload}) WHEN 'OBJECT' THEN [{payload}] WHEN 'ARRAY' THEN
        CASE WHEN len(list_filter(json_type({payload}, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
             THEN json_extract({payload}, '$[*]') END END"""


def extract_text(name: str) -> str:
    return f"CASE WHEN json_type(record, '$.{name}') NOT IN ('OBJECT', 'ARRAY') THEN record->>'{name}' END AS {name}"


def extract_number(path: str) -> str:
    return f"""CASE WHEN json_type(record, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (record->>'$.{path}')::DOUBLE END"""


_BODY = "CASE WHEN status_code < 400 AND json_valid(body) THEN body END::JSON"
PARSED_ARTICLE_RESPONSES = f"""(
    SELECT *, {_extract_records("payload")} AS records FROM (SELECT *, {_BODY} AS payload FROM article_responses))"""
ARTICLE_RECORDS = rf"""(
    SELECT response_id, request_date, {extract_text("article_id")}, {extract_text("title")}, {extract_text("category")},
           CASE WHEN regexp_full_match(moment, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(moment[:19] AS TIMESTAMP) - to_minutes(coalesce(
                    (TRY_CAST(moment[21:22] AS INT) * 60 + TRY_CAST(moment[24:25] AS INT))
                    * CASE moment[20] WHEN '-' THEN -1 ELSE 1 END, 0)) END AS published_at,
           CASE WHEN regexp_full_match(record->>'views', '[+-]?\d+') OR {extract_number("views")} % 1 = 0
                THEN TRY_CAST(record->>'views' AS INT) END AS views,
           {extract_text("author_id")}
    FROM (SELECT *, record->>'published_at' AS moment
          FROM (SELECT response_id, request_date, unnest(records) AS record FROM {PARSED_ARTICLE_RESPONSES})))"""
SUCCESSFUL_PRODUCT_ATTEMPTS = f"""(
    SELECT request_id, attempt, {_extract_records("payload")} AS records
    FROM (SELECT *, CASE WHEN json_exists(parsed, '$.data') THEN parsed->'$.data' ELSE parsed END AS payload
          FROM (SELECT *, {_BODY} AS parsed FROM product_responses))
    WHERE attempt IN (1, 2, 3) AND records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1)"""
PRODUCT_RECORDS = (
    f"(SELECT request_id, unnest(records) AS record FROM {SUCCESSFUL_PRODUCT_ATTEMPTS})"
)
