"""Customer reports: current state, change history and purchase behavior."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.functions.columns import all_not_null, sum_or_zero
from starloom.functions.dates import (
    day_of,
    days_until,
    month_start,
    calendar_months_between,
    timestamp_literal,
)
from starloom.functions.text import fold
from starloom.operators.components import group_by_shared_values
from starloom.operators.joins import look_up
from starloom.operators.versions import (
    as_of_join,
    compare_snapshots,
    get_latest_versions,
    build_validity_periods,
)
from starloom.plans import star
from starloom.plans.extracts import active_customers
from starloom.plans.revenue import drop_undated_sales, monthly_totals
from starloom.schemas import CUSTOMER_CHANGES, CUSTOMERS
from starloom.sources.parquet import conform_to_schema

CHANGE_PRECEDENCE = (
    "updated_at",
    "batch_date",
    "active",
    "name",
    "email",
    "segment",
    "created_at",
)
COMPARED_COLUMNS = ("created_at", "customer_tier", "email", "name", "segment")


def union_customer_versions(source: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the source customer rows, which have no batch_date, with their later change records."""
    return conform_to_schema(source, CUSTOMER_CHANGES).unionByName(changes)


def latest_state(versions: DataFrame) -> DataFrame:
    """Return each customer's latest version. Inactive customers are kept so a stale change can't reactivate them."""
    return get_latest_versions(
        conform_to_schema(versions, CUSTOMER_CHANGES), "id", CHANGE_PRECEDENCE
    )


def build_current_dimension(state: DataFrame, as_of: dt.date) -> DataFrame:
    """Build the dimension with one row per customer whose latest state is active and has an email address."""
    return star.build_customer_dimension(
        active_customers(state).filter(all_not_null(CUSTOMERS.required)), as_of
    )


def diff_dimensions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return customers added, removed or changed between two snapshots, with their old and new segment and tier."""
    return compare_snapshots(old_df, new_df, "id", COMPARED_COLUMNS).select(
        "id",
        "change_type",
        "changed_columns",
        F.col("old.segment").alias("old_segment"),
        F.col("new.segment").alias("new_segment"),
        F.col("old.customer_tier").alias("old_tier"),
        F.col("new.customer_tier").alias("new_tier"),
    )


def _deduplicate_segment_versions(versions: DataFrame) -> DataFrame:
    """Keep one segment per ID and timestamp, breaking ties by the maximum segment value."""
    valid_versions = versions.filter(all_not_null(["id", "updated_at"]))
    return valid_versions.groupBy("id", "updated_at").agg(
        F.max("segment").alias("segment")
    )


def build_segment_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's segment."""
    return build_validity_periods(
        _deduplicate_segment_versions(versions), "id", "updated_at", "segment"
    )


def revenue_by_segment_as_of(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate raw orders into monthly revenue by the customer's segment at order time and current segment.

    Orders that predate a customer's first version use that version. Most orders resolve to the first or latest
    version; only those in between, for customers whose segment changed, go through the as-of join.
    """
    # Wrap each state in a struct so that a change to a null segment is also forward-filled.
    states = _deduplicate_segment_versions(versions).select(
        F.col("id").alias("customer_id"),
        "updated_at",
        F.struct("updated_at", "segment").alias("then"),
    )
    segment = F.struct("then.segment")
    boundary_states = states.groupBy("customer_id").agg(
        F.min("then").alias("first"),
        F.max("then").alias("now"),
        (F.min(segment) != F.max(segment)).alias("varies"),
    )
    is_current = F.col("order_date") >= F.col("now.updated_at")
    needs_as_of_join = (
        F.col("varies")
        & (F.col("order_date") > F.col("first.updated_at"))
        & ~is_current
    )
    group_columns = {
        "segment_then": F.when(is_current, F.col("now.segment")).otherwise(
            F.col("first.segment")
        ),
        "segment_now": F.col("now.segment"),
        "open": F.when(needs_as_of_join, F.struct("customer_id", "order_date")),
    }
    enriched_sales = look_up(
        drop_undated_sales(star.sales(orders)),
        boundary_states,
        ["customer_id"],
        like_rows=orders,
    )
    totals = materialize(
        monthly_totals(enriched_sales.withColumns(group_columns), *group_columns),
        "segment-totals",
    )

    unresolved = totals.filter(F.col("open").isNotNull()).select("*", "open.*")
    resolved = as_of_join(unresolved, states, "customer_id", "order_date", "updated_at")
    return (
        totals.filter(F.col("open").isNull())
        .unionByName(
            resolved.withColumn("segment_then", F.col("then.segment")).select(
                *totals.columns
            )
        )
        .groupBy("order_month", "segment_then", "segment_now")
        .agg(*(F.sum(name).alias(name) for name in ("order_count", "total_revenue")))
    )


def revenue_by_tier_and_domain(sales: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and revenue by tier and email domain.

    A customer counts once in every group in which it has a version.
    """
    customer_groups = dimension.select(
        F.col("id").alias("customer_id"),
        "customer_tier",
        fold("email_domain").alias("email_domain"),
    ).distinct()
    customer_totals = sales.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue")
    )
    return (
        customer_groups.join(customer_totals, "customer_id", "left")
        .groupBy("customer_tier", "email_domain")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("orders").alias("buyer_count"),
            sum_or_zero("orders").alias("order_count"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )


def registration_cohorts(sales: DataFrame, source_customers: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue for each monthly registration cohort by months since registration."""
    customer_cohorts = (
        source_customers.filter(all_not_null(["id", "created_at"]))
        .groupBy(F.col("id").alias("customer_id"))
        .agg(month_start(F.min("created_at")).alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    activity = (
        monthly_totals(drop_undated_sales(sales), "customer_id")
        .join(customer_cohorts, "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "months_since"
            ),
        )
        .agg(
            F.count("*").alias("buyers"), F.sum("total_revenue").alias("total_revenue")
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("buyer_share"),
        "total_revenue",
    )


def filter_sales_through(sales: DataFrame, end_date: dt.date) -> DataFrame:
    """Return sales dated on or before end_date."""
    return sales.filter(
        F.col("order_date") < timestamp_literal(end_date + dt.timedelta(days=1))
    )


def summarize_customer_orders(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute each buyer's recency, frequency, monetary value, longest order gap and main channel as of a date."""
    # Pre-aggregate to one row per customer, day and channel so that high-volume customers don't skew the windows.
    daily_totals = (
        filter_sales_through(sales, as_of)
        .groupBy("customer_id", day_of("order_date").alias("day"), "channel")
        .agg(
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.count("*").alias("orders"),
            F.sum("amount").alias("revenue"),
        )
        .withColumn(
            "gap",
            F.datediff(
                "day",
                F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")),
            ),
        )
        .withColumn(
            "channel_orders",
            F.sum("orders").over(Window.partitionBy("customer_id", "channel")),
        )
    )
    channel_sort_key = F.when(
        F.col("channel").isNotNull(), F.struct(-F.col("channel_orders"), "channel")
    )
    return daily_totals.groupBy("customer_id").agg(
        F.min("first").alias("first_order"),
        F.max("last").alias("last_order"),
        days_until(F.max("last"), as_of).alias("recency_days"),
        F.sum("orders").alias("order_count"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("revenue") / F.sum("orders")).alias("avg_order_value"),
        (F.count_if(F.col("gap") > 0) + 1).alias("order_days"),
        F.max(F.nullif("gap", F.lit(0))).alias("longest_gap_days"),
        F.min(channel_sort_key)["channel"].alias("main_channel"),
    )


def resolve_identity_groups(versions: DataFrame) -> DataFrame:
    """Group customer IDs into connected components linked by shared current or past email addresses."""
    email = fold("email")
    valid_email = F.when(email.rlike(r"\A[^@]+@[^@]+\z"), email)
    id_email_pairs = versions.filter(F.col("id").isNotNull()).select(
        "id", valid_email.alias("address")
    )
    return group_by_shared_values(id_email_pairs, "id", "address")
