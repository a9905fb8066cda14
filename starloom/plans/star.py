"""The data lake's star schema: the order fact table, the customer dimension and two aggregate tables.

Validation removes only exact duplicates. All distinct versions of an order, customer or article are kept, so a customer
with two versions doubles their orders in the join. The audits in starloom.plans.audits measure the impact.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.bands import CUSTOMER_TIERS, ORDER_SIZES, Bands
from starloom.functions.columns import all_not_null, is_finite
from starloom.functions.dates import calendar_parts, day_of, days_until
from starloom.functions.text import email_domain, fold
from starloom.operators.cleaning import validate
from starloom.operators.joins import HotKeys, clean_and_join, find_hot_keys, salted_join
from starloom.operators.windows import (
    DenseRank,
    with_ranked_trailing_window,
    with_trailing_window,
    with_dense_rank,
)
from starloom.schemas import ARTICLES, CUSTOMERS, FACT_ORDERS, ORDERS

REVENUE_GROUP = (
    "order_year",
    "order_month",
    "order_day",
    "order_week",
    "channel",
    "customer_segment",
    "amount_category",
)
ROLLING_ARTICLES = 7
PUBLICATION_ORDER = ("published_at", "article_id", "views", "title", "author_id")


def is_valid_order() -> Column:
    """Check for non-null required columns and a positive amount. NaN passes, as Spark sorts it above every number."""
    return all_not_null(ORDERS.required) & (F.col("amount") > 0)


def is_sale() -> Column:
    """Check for a valid order with a finite amount. Reports use this filter because NaN propagates through sums."""
    return is_valid_order() & is_finite(F.col("amount"))


def valid_orders(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return valid orders, deduplicated across batches unless `within` includes the batch column."""
    return orders.select(*ORDERS.columns, *within).filter(is_valid_order()).distinct()


def sales(orders: DataFrame) -> DataFrame:
    """Select distinct valid orders with finite amounts and normalize their channel."""
    return valid_orders(orders.filter(is_sale())).withColumn("channel", fold("channel"))


def valid_customers(customers: DataFrame) -> DataFrame:
    return validate(customers.select(*CUSTOMERS.columns), CUSTOMERS.required)


def validate_articles(articles: DataFrame) -> DataFrame:
    return validate(articles.select(*ARTICLES.columns), ARTICLES.required)


def find_hot_customers(orders: DataFrame, customers: DataFrame) -> HotKeys:
    """Find the keys to salt when joining orders to valid customers. Pass raw orders, which are cheap to sample."""
    return find_hot_keys(orders, select_customer_attributes(customers), ["customer_id"])


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select and rename the customer columns used in the fact table."""
    return customers.select("id", "segment", "name").toDF(
        "customer_id", "customer_segment", "customer_name"
    )


def join_customers(
    orders: DataFrame, customers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join orders to every version of their customer. Unmatched orders get a null segment and name."""
    joined = salted_join(
        orders, select_customer_attributes(customers), ["customer_id"], hot=hot_keys
    )
    return joined.select(
        "customer_id", *(name for name in joined.columns if name != "customer_id")
    )


def derive_fact_columns(size_bands: Bands = ORDER_SIZES) -> dict[str, Column]:
    """Return expressions for the fact columns that depend only on the order."""
    return {
        "channel": fold("channel"),
        "amount_category": size_bands.left_closed(F.col("amount")),
        **calendar_parts("order_date", "order"),
    }


def build_fact_from_validated(
    orders: DataFrame,
    customers: DataFrame,
    hot_keys: HotKeys,
    size_bands: Bands = ORDER_SIZES,
) -> DataFrame:
    """Build the fact table from already validated orders and customers."""
    return _project_fact(join_customers(orders, customers, hot_keys), size_bands)


def _project_fact(joined: DataFrame, size_bands: Bands = ORDER_SIZES) -> DataFrame:
    # Add the derived columns after the join to keep them out of the shuffle.
    fact = joined.withColumns(derive_fact_columns(size_bands))
    customer_cols = ["customer_segment", "customer_name"]
    return fact.select(
        "customer_id", *fact.drop("customer_id", *customer_cols).columns, *customer_cols
    )


def validate_and_build_fact(
    orders: DataFrame,
    customers: DataFrame,
    validate_orders: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the fact table from raw orders and valid customers.

    `validate_orders` must return the valid rows of any subset of the orders.
    """
    return _project_fact(
        clean_and_join(
            orders,
            select_customer_attributes(customers),
            ["customer_id"],
            validate_orders,
        )
    )


def build_fact(
    orders: DataFrame, customers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Validate raw orders and active customers, then build the fact table."""
    return validate_and_build_fact(
        orders, valid_customers(customers), partial(valid_orders, within=within)
    )


def select_partition_columns(orders: DataFrame) -> DataFrame:
    """Derive partition columns from raw orders to estimate partition sizes without building the fact table."""
    return orders.withColumns(calendar_parts("order_date", "order")).select(
        *FACT_ORDERS.partition_by
    )


def build_customer_dimension(
    customers: DataFrame, as_of: dt.date, tiers: Bands = CUSTOMER_TIERS
) -> DataFrame:
    """Add email domain, days since registration and tier. A null registration date maps to the oldest tier."""
    days_since_registration = days_until("created_at", as_of)
    return customers.withColumns(
        {
            "email_domain": email_domain("email"),
            "days_since_registration": days_since_registration,
            "customer_tier": tiers.left_closed(days_since_registration),
        }
    )


def revenue_measures() -> list[Column]:
    return [
        F.sum("amount").alias("total_revenue"),
        F.count("amount").alias("order_count"),
        F.avg("amount").alias("avg_order_value"),
    ]


def daily_revenue(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue by day, channel, segment and order size. Null keys are kept, and customer counts are exact."""
    return fact.groupBy(*within, *REVENUE_GROUP).agg(
        *revenue_measures(),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_units_sold"),
    )


def preview(revenue: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of daily revenue, sorted by the grouping columns with nulls last."""
    return revenue.orderBy(*map(F.asc_nulls_last, REVENUE_GROUP)).limit(num_rows)


def _rolling_views(span: int, by_time: WindowSpec) -> dict[str, Column]:
    return {"views_7d_rolling": F.sum("views").over(by_time.rowsBetween(1 - span, 0))}


def with_rolling_views(articles: DataFrame, span: int = ROLLING_ARTICLES) -> DataFrame:
    """Add views_7d_rolling: the sum of views over the current and previous `span - 1` articles in the category.

    Despite the column name, the window is row-based. For a calendar-day window, see editorial.views_over_days.
    """
    return with_trailing_window(
        articles,
        ["category"],
        PUBLICATION_ORDER,
        span - 1,
        partial(_rolling_views, span),
    )


def with_daily_rank(articles: DataFrame) -> DataFrame:
    """Add rank_in_category: the dense rank by views within each category and publication day."""
    articles_with_day = articles.withColumn("_day", day_of("published_at"))
    return with_dense_rank(
        articles_with_day, ["category", "_day"], "views", "rank_in_category"
    ).drop("_day")


def article_performance(articles: DataFrame) -> DataFrame:
    """Add rolling views and daily rank to validated articles."""
    ranked = with_ranked_trailing_window(
        articles.withColumn("_day", day_of("published_at")),
        ["category"],
        PUBLICATION_ORDER,
        ROLLING_ARTICLES - 1,
        partial(_rolling_views, ROLLING_ARTICLES),
        DenseRank("rank_in_category", ["category", "_day"], "views"),
    )
    return ranked.select(*articles.columns, "views_7d_rolling", "rank_in_category")
