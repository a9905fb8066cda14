"""Reports on the impact of orders redelivered with corrected values, since the fact table counts every version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import is_finite, sum_or_zero
from starloom.functions.dates import month_start
from starloom.operators.windows import with_trailing_window
from starloom.plans.star import is_sale
from starloom.schemas import ORDERS

# The latest batch takes precedence. Rows within a batch have no event order, so the other columns break ties.
PRECEDENCE = (
    "batch_date",
    "status",
    "amount",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "channel",
)


def with_next_version(raw_orders: DataFrame) -> DataFrame:
    """Return each distinct order version with its latest batch_date and its successor in the `next` struct."""
    versions = (
        raw_orders.filter(F.col("order_id").isNotNull())
        .groupBy(*ORDERS.columns)
        .agg(F.max("batch_date").alias("batch_date"))
    )
    next_version = F.lag(F.struct("status", "amount", "batch_date"))
    order_by = [F.desc(name) for name in PRECEDENCE]
    return with_trailing_window(
        versions, ["order_id"], order_by, 1, lambda w: {"next": next_version.over(w)}
    )


def revenue_overstatement(raw_orders: DataFrame) -> DataFrame:
    """Calculate how much of each month's reported revenue comes from superseded order versions."""
    is_replaced = F.col("next").isNotNull()
    replaced_revenue = sum_or_zero(F.when(is_replaced, F.col("amount")))
    return (
        with_next_version(raw_orders)
        .filter(is_sale())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("reported_orders"),
            F.sum("amount").alias("reported_revenue"),
            F.count_if(is_replaced).alias("replaced_orders"),
            replaced_revenue.alias("replaced_revenue"),
            (replaced_revenue / F.sum("amount")).alias("replaced_share"),
        )
    )


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Summarize corrections per status transition: count, average days between versions and total amount change."""
    amount_change = F.col("next.amount") - F.col("amount")
    return (
        with_next_version(raw_orders)
        .filter(F.col("next").isNotNull())
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("corrections"),
            F.avg(F.datediff("next.batch_date", "batch_date")).alias(
                "avg_days_between"
            ),
            sum_or_zero(F.when(is_finite(amount_change), amount_change)).alias(
                "amount_change"
            ),
        )
    )
