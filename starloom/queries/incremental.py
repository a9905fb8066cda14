"""Incremental loads: an initial load of the batches through the run date, followed by the remaining batches."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.files import create_scratch_dir
from starloom.jobs import incremental as jobs
from starloom.plans import customers, star
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import (
    AFTER_RUN,
    END_OF_JANUARY,
    LATER_RUN,
    RUN,
    THROUGH_RUN,
    Inputs,
)
from starloom.run import Days
from starloom.sinks.lake import publish, table_folder
from starloom.sinks.snapshots import SnapshotTable
from starloom.sinks.warehouse import ParquetWarehouse


def _create_state_table(spark: SparkSession, table: schemas.Table) -> SnapshotTable:
    return SnapshotTable(spark, create_scratch_dir(spark, table.name), table)


def fact_new_orders_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only orders with new ids, so that reloading the latest batches is idempotent."""
    orders = Inputs(spark, data_dir).orders()
    warehouse = ParquetWarehouse(spark, create_scratch_dir(spark, "warehouse"))
    for date_range in (THROUGH_RUN, AFTER_RUN, AFTER_RUN):
        jobs.append_new_orders(date_range.select(orders), warehouse)
    return warehouse.read("fact_orders")


FACT_NEW_ORDERS_APPEND_SQL = f"""
    SELECT DISTINCT {sql.ORDER_COLUMNS}, batch_date::VARCHAR AS etl_run_date FROM raw_orders WHERE {sql.IS_VALID_ORDER}
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY order_id)"""


def orders_latest_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into a table with one row per order. An invalid correction deletes the order."""
    orders = Inputs(spark, data_dir).orders()
    state = _create_state_table(spark, jobs.ORDER_STATE)
    for date_range in (THROUGH_RUN, AFTER_RUN):
        jobs.merge_orders(date_range.select(orders), state)
    return jobs.current_orders(state)


ORDERS_LATEST_STATE_MERGE_SQL = f"FROM {sql.CURRENT_ORDERS} WHERE {sql.IS_VALID_ORDER}"


def dim_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily changes into the customer dimension, preserving unchanged customers and ignoring stale changes."""
    inputs = Inputs(spark, data_dir)
    state = _create_state_table(spark, jobs.CUSTOMER_STATE)
    jobs.upsert_customers(inputs.source_customers(), state)
    for date_range in (Days(last=END_OF_JANUARY), Days.after(END_OF_JANUARY)):
        jobs.upsert_customers(date_range.select(inputs.customer_changes()), state)
    return customers.build_current_dimension(
        jobs.current_customers(state), LATER_RUN.date
    )


def _current_dimension_sql(versions: str, as_of: str) -> str:
    return sql.customer_dimension(
        f"(FROM {sql.latest_customers(versions)} WHERE active AND email IS NOT NULL)",
        as_of,
    )


DIM_CUSTOMERS_UPSERT_SQL = (
    f"FROM {_current_dimension_sql(sql.CUSTOMER_VERSIONS, '2024-02-29')}"
)


def dim_customers_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the customer dimension before and after the changes: additions, removals, and attribute or tier updates."""
    inputs = Inputs(spark, data_dir)
    old_dim = customers.build_current_dimension(
        customers.latest_state(inputs.source_customers()), RUN.date
    )
    new_dim = customers.build_current_dimension(
        customers.latest_state(inputs.customer_versions()), LATER_RUN.date
    )
    return customers.diff_dimensions(old_dim, new_dim)


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in ("created_at", "customer_tier", "email", "name", "segment")
)
DIM_CUSTOMERS_DIFF_SQL = f"""
    SELECT id,
           CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
           old.segment AS old_segment, new.segment AS new_segment,
           old.customer_tier AS old_tier, new.customer_tier AS new_tier
    FROM {_current_dimension_sql(sql.STORED_CUSTOMERS, "2024-01-15")} AS old
    FULL JOIN ({DIM_CUSTOMERS_UPSERT_SQL}) AS new USING (id)
    WHERE changed_columns IS DISTINCT FROM ''"""


def daily_revenue_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily revenue table with new and late-arriving orders. Return groups whose order count changed."""
    inputs = Inputs(spark, data_dir)
    prior_orders = THROUGH_RUN.select(inputs.orders())
    new_orders = AFTER_RUN.select(inputs.orders())
    root = create_scratch_dir(spark, "revenue")
    revenue = star.daily_revenue(
        star.build_fact(prior_orders, inputs.active_customers())
    )
    publish(RUN.stamp(revenue), root, schemas.AGG_DAILY_REVENUE)
    table_dir = table_folder(root, schemas.AGG_DAILY_REVENUE)
    return jobs.refresh_revenue(
        new_orders, prior_orders, inputs.source_customers(), table_dir, LATER_RUN
    ).drop(*schemas.AUDIT_COLUMN_TYPES)


_SAME_GROUP = " AND ".join(
    f"new.{name} IS NOT DISTINCT FROM old.{name}"
    for name in sql.REVENUE_GROUP.split(", ")
)
DAILY_REVENUE_LATE_REFRESH_SQL = f"""
    SELECT new.*, coalesce(old.order_count, 0) AS previous_order_count
    FROM {sql.daily_revenue()} AS new LEFT JOIN {sql.daily_revenue(sql.EARLIER_ORDERS)} AS old ON {_SAME_GROUP}
    WHERE new.order_count <> previous_order_count"""


def fact_late_customer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, backfill late-arriving customers, and return the previously unmatched rows."""
    inputs = Inputs(spark, data_dir)
    root = create_scratch_dir(spark, "fact")
    fact = star.build_fact(inputs.orders(), inputs.active_customers())
    publish(
        RUN.stamp(fact),
        root,
        schemas.FACT_ORDERS,
        like_rows=star.select_partition_columns(inputs.orders()),
    )
    table_dir = table_folder(root, schemas.FACT_ORDERS)
    unmatched = jobs.backfill_late_customers(
        table_dir, inputs.source_customers(), inputs.customer_changes()
    )
    return unmatched.select(
        "order_id",
        "customer_id",
        "amount",
        "order_date",
        "customer_segment",
        "customer_name",
        "repaired",
    )


_USABLE_CHANGES = "(FROM customer_changes WHERE active AND email IS NOT NULL)"
FACT_LATE_CUSTOMER_REPAIR_SQL = f"""
    SELECT order_id, customer_id, amount, order_date, segment AS customer_segment, name AS customer_name,
           id IS NOT NULL AS repaired
    FROM {sql.VALID_ORDERS}
    LEFT JOIN {sql.latest_per_key(_USABLE_CHANGES, "id", "updated_at, segment, name")} ON id = customer_id
    WHERE customer_id NOT IN (SELECT id FROM {sql.VALID_CUSTOMERS})"""


def article_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles with updated view counts into the performance table, so that each article is counted once."""
    articles = Inputs(spark, data_dir).articles()
    state = _create_state_table(spark, jobs.ARTICLE_STATE)
    for date_range in (THROUGH_RUN, AFTER_RUN):
        jobs.refresh_articles(date_range.select(articles), state)
    return jobs.current_performance(state)


ARTICLE_PERFORMANCE_REFRESH_SQL = (
    f"FROM {sql.article_performance(sql.CURRENT_ARTICLES)}"
)
