"""The CSV job's star schema.

Its rules are more lenient than the lake's: rows only need to meet a completeness threshold, unparseable values become
null without dropping the row, bands are right-closed, and steps with missing input columns are skipped.
"""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.bands import ORDER_SIZES
from starloom.functions.columns import all_not_null
from starloom.functions.dates import day_of, timestamp_literal
from starloom.operators.cleaning import (
    clean,
    coerce_numbers,
    coerce_timestamps,
    normalize_headers,
)
from starloom.operators.joins import enrich
from starloom.plans.star import revenue_measures
from starloom.schemas import DATE, DOUBLE, LONG, STRING, Table
from starloom.sources.parquet import empty_table

log = logging.getLogger(__name__)

CUSTOMER_COLUMNS = ("id", "name", "email", "created_at")
NUMBER_COLUMNS = ("amount", "quantity", "price")
REVENUE_BY_BAND = Table(
    "agg_daily_revenue",
    {
        "date": DATE,
        "amount_category": STRING,
        "total_revenue": DOUBLE,
        "order_count": LONG,
        "avg_order_value": DOUBLE,
    },
)


def cast_orders(orders: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Normalize column names, cast types and add the order size band. No rows are dropped."""
    typed = coerce_timestamps(
        coerce_numbers(normalize_headers(orders), NUMBER_COLUMNS),
        ["order_date"],
        date_formats,
    )
    if "amount" not in typed.columns:
        return typed
    return typed.withColumn(
        "amount_category", ORDER_SIZES.right_closed(F.col("amount"))
    )


def normalize_orders(
    orders: DataFrame, loaded_at: dt.datetime, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast the orders and add the load timestamp."""
    return cast_orders(orders, date_formats).withColumn(
        "etl_loaded_at", timestamp_literal(loaded_at)
    )


def join_customers(
    orders: DataFrame, customers: DataFrame, raw_orders: DataFrame | None = None
) -> DataFrame:
    """Enrich the orders with all customer columns. If provided, raw_orders is used to detect hot keys."""
    skew_reference = None if raw_orders is None else normalize_headers(raw_orders)
    return enrich(
        orders, customers, "customer_id", "id", "_customer", like_left=skew_reference
    )


def build_fact(
    orders: DataFrame, customers: DataFrame, loaded_at: dt.datetime
) -> DataFrame:
    """Clean the CSV orders and active customers, then join them into the fact table.

    Cleaning runs before casting, so 7.5 and 7.50 are not duplicates and unparseable values count as non-null.
    """
    return join_customers(
        normalize_orders(clean(orders), loaded_at), clean(customers), orders
    )


def revenue_by_band(fact: DataFrame) -> DataFrame:
    """Aggregate revenue by day and order size band, excluding orders without a date or a band."""
    required_columns = ("order_date", "amount", "amount_category")
    if missing_columns := [
        name for name in required_columns if name not in fact.columns
    ]:
        log.warning(
            "skipped the daily revenue: the orders lack %s", ", ".join(missing_columns)
        )
        return empty_table(fact.sparkSession, REVENUE_BY_BAND)
    complete_orders = fact.filter(all_not_null(required_columns))
    return complete_orders.groupBy(
        day_of("order_date").alias("date"), "amount_category"
    ).agg(*revenue_measures())


def sort_by_date_and_band(revenue: DataFrame) -> DataFrame:
    """Add band_order and sort by date, then by ascending size band."""
    return revenue.withColumn(
        "band_order", ORDER_SIZES.position(F.col("amount_category"))
    ).sort("date", "band_order")


def build_star(
    orders: DataFrame, customers: DataFrame, loaded_at: dt.datetime
) -> dict[str, DataFrame]:
    """Build the fact, dimension and aggregate tables, keyed by table name."""
    fact = build_fact(orders, customers, loaded_at)
    return {
        "fact_orders": fact,
        "dim_customers": clean(customers),
        "agg_daily_revenue": revenue_by_band(fact),
    }
