"""Individual steps of the two pipelines, each applied to a full input to show one rule in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates, text
from starloom.functions.bands import ORDER_SIZES
from starloom.functions.columns import all_not_null
from starloom.operators import cleaning
from starloom.plans import csv_star, extracts, star
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import RUN, Inputs
from starloom.schemas import ORDERS


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer rows and columns that the CSV job extracts."""
    return Inputs(spark, data_dir).csv_customers()


ACTIVE_CUSTOMERS_SQL = f"FROM {sql.CSV_CUSTOMERS}"


def changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers updated on or after the run date."""
    return extracts.extract_changed_customers(
        Inputs(spark, data_dir).source_customers(), dates.timestamp_literal(RUN.date)
    )


CHANGED_SINCE_SQL = f"""
    SELECT {sql.CUSTOMER_COLUMNS} FROM source_customers WHERE active AND updated_at >= DATE '2024-01-15'"""


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw orders and count the occurrences of each distinct row."""
    return cleaning.deduplicate_with_counts(
        Inputs(spark, data_dir).orders().select(*ORDERS.columns)
    )


DROP_DUPLICATE_ROWS_SQL = (
    f"SELECT {sql.ORDER_COLUMNS}, count(*) AS copies FROM raw_orders GROUP BY ALL"
)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop CSV orders with too few non-null values."""
    return cleaning.drop_sparse_rows(Inputs(spark, data_dir).csv_orders())


DROP_SPARSE_ROWS_SQL = (
    f"FROM {sql.CSV_CELLS} WHERE {sql.count_non_null(sql.CSV_COLUMNS)} >= 3"
)


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders with no nulls in the required columns."""
    return Inputs(spark, data_dir).orders().filter(all_not_null(ORDERS.required))


REQUIRE_NOT_NULL_SQL = "FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL"


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders eligible for the fact table: required columns are non-null and the amount is positive."""
    return Inputs(spark, data_dir).orders().filter(star.is_valid_order())


POSITIVE_AMOUNTS_SQL = f"FROM raw_orders WHERE {sql.IS_VALID_ORDER}"


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select id, segment and name from valid customers, renamed to match the fact table."""
    return star.select_customer_attributes(Inputs(spark, data_dir).valid_customers())


PROJECT_RENAME_SQL = f"""
    SELECT id AS customer_id, segment AS customer_segment, name AS customer_name FROM {sql.VALID_CUSTOMERS}"""


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run date and load time audit columns to the raw orders."""
    return RUN.stamp(Inputs(spark, data_dir).orders())


AUDIT_COLUMNS_SQL = f"SELECT *, {sql.AUDIT} FROM raw_orders"


def enrich_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw order, valid or not, with customer segment and name. Null join keys never match."""
    inputs = Inputs(spark, data_dir)
    orders = inputs.orders()
    customers = inputs.valid_customers()
    return star.join_customers(
        orders, customers, star.find_hot_customers(orders, customers)
    )


ENRICH_SEGMENT_SQL = f"""
    SELECT customer_id, * EXCLUDE (customer_id) FROM raw_orders LEFT JOIN ({PROJECT_RENAME_SQL}) USING (customer_id)"""


def rolling_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a rolling sum of views over each valid article and the six preceding articles in its category."""
    return star.with_rolling_views(
        star.validate_articles(Inputs(spark, data_dir).articles())
    )


ROLLING_VIEWS_SQL = (
    f"SELECT * EXCLUDE (rank_in_category) FROM {sql.article_performance()}"
)


def daily_category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid articles by views within each category and day."""
    return star.with_daily_rank(
        star.validate_articles(Inputs(spark, data_dir).articles())
    )


DAILY_CATEGORY_RANK_SQL = (
    f"SELECT * EXCLUDE (views_7d_rolling) FROM {sql.article_performance()}"
)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV orders with order_date parsed as a timestamp."""
    return cleaning.coerce_timestamps(
        Inputs(spark, data_dir).csv_orders(), ["order_date"]
    )


COERCE_TIMESTAMPS_SQL = f"SELECT * REPLACE ({sql.timestamp('order_date')} AS order_date) FROM {sql.CSV_CELLS}"


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV orders with amount and quantity parsed as numbers."""
    return cleaning.coerce_numbers(
        Inputs(spark, data_dir).csv_orders(), csv_star.NUMBER_COLUMNS
    )


COERCE_NUMBERS_SQL = f"""
    SELECT * REPLACE ({sql.number("amount")} AS amount, {sql.number("quantity")} AS quantity) FROM {sql.CSV_CELLS}"""


def band_right_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin raw order amounts into the CSV job's right-closed size bands, where 50 is small."""
    band = ORDER_SIZES.right_closed(F.col("amount"))
    return (
        Inputs(spark, data_dir)
        .orders()
        .select("order_id", "amount", band.alias("amount_category"))
    )


BAND_RIGHT_CLOSED_SQL = (
    f"SELECT order_id, amount, {sql.CSV_BAND} AS amount_category FROM raw_orders"
)


def band_left_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin valid order amounts into the lake's left-closed size bands, where 50 is medium."""
    band = ORDER_SIZES.left_closed(F.col("amount"))
    return positive_amounts(spark, data_dir).select(
        "order_id", "amount", band.alias("amount_category")
    )


BAND_LEFT_CLOSED_SQL = f"SELECT order_id, amount, {sql.LAKE_BAND} AS amount_category {POSITIVE_AMOUNTS_SQL}"


def normalize_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw channel spelling with its normalized value and row count."""
    orders = Inputs(spark, data_dir).orders().withColumnRenamed("channel", "spelling")
    return orders.groupBy("spelling").agg(
        text.fold("spelling").alias("channel"), F.count("*").alias("row_count")
    )


NORMALIZE_CHANNEL_SQL = f"""
    SELECT channel AS spelling, {sql.CHANNEL} AS channel, count(*) AS row_count FROM raw_orders GROUP BY 1, 2"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the calendar year, month, day and ISO week from each raw order's date."""
    orders = Inputs(spark, data_dir).orders().select("order_id", "order_date")
    return orders.withColumns(dates.calendar_parts("order_date", "order"))


CALENDAR_PARTS_SQL = f"SELECT order_id, order_date, {sql.CALENDAR} FROM raw_orders"
