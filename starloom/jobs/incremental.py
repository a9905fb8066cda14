"""Jobs that incrementally update stored tables from a new batch instead of rebuilding them.

Applying a batch is idempotent. Only the affected partitions are rewritten, and only the list of those partitions
is collected to the driver.
"""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starloom.files import exists, materialize
from starloom.functions.columns import all_not_null, any_of
from starloom.functions.dates import date_literal, month_start, timestamp_literal
from starloom.operators.joins import (
    find_hot_keys,
    join_null_safe,
    look_up,
    salted_join,
    split_by_bloom_filter,
)
from starloom.operators.versions import get_latest_versions
from starloom.plans import corrections, customers, editorial, extracts, star
from starloom.run import Run
from starloom.schemas import (
    AGG_DAILY_REVENUE,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DATE,
    FACT_ORDERS,
    INT,
    LONG,
    ORDERS,
    RAW_ARTICLES,
    RAW_ORDERS,
    Table,
)
from starloom.session import cached, single_row_df
from starloom.sinks.parquet import (
    repartition_for_write,
    build_partition_filter,
    find_large_partitions,
    replace_partitions,
)
from starloom.sinks.snapshots import SnapshotTable
from starloom.sinks.warehouse import Warehouse
from starloom.sources.parquet import conform_to_schema, empty_table, read_table

log = logging.getLogger(__name__)

# An order stays in the partition of the month in which it was first stored, so corrections rewrite recent months only.
ORDER_STATE = Table(
    "order_state",
    {**RAW_ORDERS.types, "first_month": DATE},
    partition_by=("first_month",),
)
CUSTOMER_STATE = Table("customer_state", CUSTOMER_CHANGES.types)
ARTICLE_STATE = Table(
    "article_state",
    {
        **RAW_ARTICLES.types,
        "views_7d_rolling": LONG,
        "rank_in_category": INT,
        "month": DATE,
    },
    partition_by=("month",),
)


def append_new_orders(
    deliveries: DataFrame, warehouse: Warehouse, table: str = "fact_orders"
) -> None:
    """Append orders with new ids, keeping all valid versions from each order's earliest batch that has any."""
    valid_orders = deliveries.filter(star.is_valid_order())
    first_batches = valid_orders.groupBy("order_id").agg(
        F.min("batch_date").alias("batch_date")
    )
    if warehouse.exists(table):
        stored_ids = warehouse.read(table).select("order_id").distinct()
        first_batches = first_batches.join(stored_ids, "order_id", "anti")
        # Materialize first so that a task retried during the append can't read rows written by that same append.
        first_batches = materialize(first_batches, "new-order-ids")
        if first_batches.isEmpty():
            return
    new_orders = look_up(
        valid_orders.distinct(),
        first_batches,
        ["order_id", "batch_date"],
        "inner",
        like_rows=valid_orders,
    )
    warehouse.append(
        new_orders.select(
            *ORDERS.columns, F.col("batch_date").cast("string").alias("etl_run_date")
        ),
        table,
    )


def merge_orders(deliveries: DataFrame, state: SnapshotTable) -> None:
    """Merge incoming orders into an ORDER_STATE table, which holds the latest version of each order.

    Deletes are kept as tombstones so that a late-arriving older version can't restore a deleted order.
    Use current_orders to read the table.
    """
    incoming = deliveries.filter(F.col("order_id").isNotNull()).select(
        *RAW_ORDERS.columns
    )
    stored = state.read()
    if state.next_version():
        corrected_months = stored.join(
            incoming.select("order_id").distinct(), "order_id", "semi"
        ).select("first_month")
        affected_months = (
            corrected_months.union(incoming.select(month_start("batch_date")))
            .distinct()
            .collect()
        )
        stored = stored.filter(build_partition_filter(affected_months))
    candidates = stored.unionByName(incoming, allowMissingColumns=True)
    merged = candidates.groupBy("order_id").agg(
        F.max(F.struct(*corrections.PRECEDENCE)).alias("latest"),
        F.coalesce(F.min("first_month"), month_start(F.min("batch_date"))).alias(
            "first_month"
        ),
    )
    state.write(merged.select("order_id", "latest.*", "first_month"))


def current_orders(state: SnapshotTable) -> DataFrame:
    """Return the orders whose latest version is valid."""
    return state.read().filter(star.is_valid_order()).select(*RAW_ORDERS.columns)


def upsert_customers(changes: DataFrame, state: SnapshotTable) -> None:
    """Upsert changes, or a full customer table, into a CUSTOMER_STATE table. Changes may arrive in any order.

    Changed ids are spread across the whole table, so they are written as a delta layer and merged on read.
    """
    state.add_layer(
        conform_to_schema(changes, CUSTOMER_CHANGES), customers.latest_state
    )


def current_customers(state: SnapshotTable) -> DataFrame:
    """Return the latest version of each stored customer, including inactive ones."""
    return customers.latest_state(state.read())


def _month_array_literal(months: Sequence[Row]) -> Column:
    return F.array(*(date_literal(month) for (month,) in months))


def _add_neighbour_months(
    months: Sequence[Row], article_counts: DataFrame, direction: int
) -> list[Row]:
    """Add the months within any category's rolling window after (direction=1) or before (-1) the given months.

    article_counts holds the number of articles per category and month. Undated articles sort first.
    """

    def sort_key(month: Column) -> Column:
        return direction * F.coalesce(F.unix_date(month), F.lit(float("-inf")))

    months_passed = F.size(
        F.filter(
            _month_array_literal(months),
            lambda m: sort_key(m) < sort_key(F.col("month")),
        )
    )
    gap_window = Window.partitionBy("category", "months_passed").orderBy(
        sort_key(F.col("month"))
    )
    other_months = article_counts.filter(~build_partition_filter(months)).withColumn(
        "months_passed", months_passed
    )
    neighbour_months = other_months.withColumn(
        "between", F.sum("articles").over(gap_window) - F.col("articles")
    ).filter(
        (F.col("months_passed") > 0) & (F.col("between") < star.ROLLING_ARTICLES - 1)
    )
    return [*months, *neighbour_months.select("month").distinct().collect()]


def refresh_articles(deliveries: DataFrame, state: SnapshotTable) -> None:
    """Merge new and updated articles into an ARTICLE_STATE table and recompute rolling views and ranks.

    Rewrites the months that gain or lose an article, plus any later months whose rolling sums depend on them.
    Use current_performance to read the table.
    """
    month = month_start("published_at").alias("month")
    incoming = deliveries.filter(F.col("article_id").isNotNull()).select(
        *RAW_ARTICLES.columns, month
    )
    if not state.next_version():
        state.write(star.article_performance(editorial.get_latest_articles(incoming)))
        return
    stored = (
        state.read().filter(F.col("article_id").isNotNull()).select(*incoming.columns)
    )
    matched = stored.join(
        incoming.select("article_id").distinct(), "article_id", "semi"
    )
    affected_months = matched.unionByName(incoming).select("month").distinct().collect()
    if not affected_months:
        return
    with cached(
        stored.groupBy("category", "month").agg(F.count("*").alias("articles"))
    ) as article_counts:
        months_to_write = _add_neighbour_months(affected_months, article_counts, 1)
        months_to_read = _add_neighbour_months(months_to_write, article_counts, -1)

    versions = stored.filter(build_partition_filter(months_to_read)).unionByName(
        incoming
    )
    performance = star.article_performance(
        editorial.get_latest_articles(versions)
    ).filter(build_partition_filter(months_to_write))
    # Add one null-id placeholder row per month so that a partition is overwritten even if it has no articles left.
    placeholders = single_row_df(deliveries.sparkSession).select(
        F.explode(_month_array_literal(months_to_write)).alias("month")
    )
    state.write(performance.unionByName(placeholders, allowMissingColumns=True))


def current_performance(state: SnapshotTable) -> DataFrame:
    """Return each stored article with its rolling views and daily rank."""
    return (
        state.read().filter(F.col("article_id").isNotNull()).drop("batch_date", "month")
    )


def _order_month_filter(month: dt.date | None) -> Column:
    """Build a filter for a month's orders (undated orders if None), using a range to allow Parquet predicate pushdown."""
    if month is None:
        return F.col("order_date").isNull()
    end = F.add_months(date_literal(month), 1).cast("timestamp_ntz")
    return (F.col("order_date") >= timestamp_literal(month)) & (
        F.col("order_date") < end
    )


def refresh_revenue(
    new_orders: DataFrame,
    prior_orders: DataFrame | None,
    source_customers: DataFrame,
    path: str,
    run: Run,
) -> DataFrame:
    """Update the stored daily revenue from new orders and those received in earlier batches.

    Exact distinct customer counts aren't additive, so every month affected by the new orders is recomputed in
    full. Returns the groups that are new or whose order_count changed, with previous_order_count.
    """
    spark = new_orders.sparkSession

    def read_stored_revenue() -> DataFrame:
        if exists(spark, path):
            return read_table(spark, path, AGG_DAILY_REVENUE)
        return empty_table(spark, AGG_DAILY_REVENUE)

    orders = new_orders.select(*ORDERS.columns)
    if prior_orders is not None:
        months = (
            new_orders.filter(star.is_valid_order())
            .select(month_start("order_date"))
            .distinct()
            .collect()
        )
        orders = orders.union(
            prior_orders.select(*ORDERS.columns).filter(
                any_of(_order_month_filter(*month) for month in months)
            )
        )
    refreshed = star.daily_revenue(
        star.build_fact(orders, extracts.active_customers(source_customers))
    )

    stored_counts = read_stored_revenue().select(
        *star.REVENUE_GROUP, F.col("order_count").alias("previous_order_count")
    )
    compared = join_null_safe(
        refreshed, stored_counts, star.REVENUE_GROUP, "left"
    ).fillna({"previous_order_count": 0})
    compared = materialize(compared, "revenue")
    changed = compared.filter(F.col("order_count") != F.col("previous_order_count"))
    if (
        partitions := changed.select(*AGG_DAILY_REVENUE.partition_by)
        .distinct()
        .collect()
    ):
        output_df = run.stamp(
            compared.filter(build_partition_filter(partitions))
        ).select(*AGG_DAILY_REVENUE.columns)
        replace_partitions(
            output_df,
            path,
            AGG_DAILY_REVENUE.partition_by,
            AGG_DAILY_REVENUE.small_partitions,
        )
    log.info("refreshed %d months of daily revenue", len(partitions))

    previous_counts = changed.select(*star.REVENUE_GROUP, "previous_order_count")
    return join_null_safe(
        read_stored_revenue(), previous_counts, star.REVENUE_GROUP, "inner"
    )


def backfill_late_customers(
    path: str, source_customers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Backfill segment and name on stored fact rows for late-arriving customers found in changes.

    source_customers is the table the fact was built from. Returns the fact rows with no match in it, as currently
    stored, with a `repaired` flag. In large month partitions, only the rows that may need repair are shuffled.
    """
    spark = changes.sparkSession
    join_keys = ["customer_id"]
    partition_columns = FACT_ORDERS.partition_by
    fact = read_table(spark, path, FACT_ORDERS)
    late_attrs = F.col("late")
    is_valid = all_not_null(CUSTOMERS.required)
    known_ids = (
        extracts.active_customers(source_customers.filter(is_valid), ["id"])
        .distinct()
        .toDF(*join_keys)
    )
    versions = extracts.active_customers(
        changes.filter(is_valid), ["id", "updated_at", "segment", "name"]
    )
    latest = get_latest_versions(versions, "id", ["updated_at", "segment", "name"])
    customer_attrs = latest.select("id", F.struct("segment", "name")).toDF(
        *join_keys, "late"
    )
    unknown_ids = fact.select(*join_keys).distinct().join(known_ids, join_keys, "anti")
    unmatched = materialize(
        unknown_ids.join(customer_attrs, join_keys, "left"), "late-customers"
    )
    late_customers = unmatched.filter(late_attrs.isNotNull())
    hot_keys = find_hot_keys(fact, unmatched, join_keys, unique_right=True)

    def join_stored_fact(lookup_df: DataFrame) -> DataFrame:
        candidates, _ = split_by_bloom_filter(
            read_table(spark, path, FACT_ORDERS), lookup_df, join_keys
        )
        return salted_join(
            candidates, lookup_df, join_keys, "inner", hot=hot_keys, null_safe=True
        )

    outdated = join_stored_fact(late_customers).filter(
        F.struct("customer_segment", "customer_name") != late_attrs
    )
    if months := outdated.select(*partition_columns).distinct().collect():
        to_rewrite = fact.filter(build_partition_filter(months))
        is_large = build_partition_filter(
            find_large_partitions(to_rewrite, partition_columns)
        )
        candidates, unchanged = split_by_bloom_filter(
            to_rewrite.filter(is_large), late_customers, join_keys
        )
        # Small partitions go through the join in full so that each is still written as a single file.
        repaired = salted_join(
            candidates.union(to_rewrite.filter(~is_large)),
            late_customers,
            join_keys,
            hot=hot_keys,
        ).withColumns(
            {
                f"customer_{name}": F.when(
                    late_attrs.isNotNull(), late_attrs[name]
                ).otherwise(F.col(f"customer_{name}"))
                for name in ("segment", "name")
            }
        )
        output_df = repartition_for_write(
            repaired.select(*FACT_ORDERS.columns), partition_columns
        ).union(unchanged)
        replace_partitions(output_df, path, partition_columns)
    log.info("repaired fact rows in %d months", len(months))

    return join_stored_fact(unmatched).select(
        *FACT_ORDERS.columns, late_attrs.isNotNull().alias("repaired")
    )
