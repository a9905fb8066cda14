"""Catch up on pending daily runs, using point-in-time customer data for each run date."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal, timestamp_literal
from starloom.operators.joins import look_up
from starloom.plans import customers, star
from starloom.run import Days, Run, utc_now
from starloom.schemas import DIM_CUSTOMERS, FACT_ORDERS
from starloom.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def _join_customer_as_of(
    orders: DataFrame,
    versions: DataFrame,
    first_run_date: dt.date,
    proxy_orders: DataFrame,
) -> DataFrame:
    """Add the segment and name from the highest-precedence customer version as of each order's batch_date.

    At most one version is kept per customer and run, so the history array is bounded by the number of runs.
    """
    known_from = F.greatest("batch_date", date_literal(first_run_date)).alias(
        "known_from"
    )
    histories = (
        versions.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("customer_id"), known_from)
        .agg(F.max(F.struct(*customers.CHANGE_PRECEDENCE)).alias("version"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("version", "known_from")).alias("history"))
    )
    as_of_version = F.array_max(
        F.filter("history", lambda entry: entry["known_from"] <= F.col("batch_date"))
    )["version"]
    is_valid_customer = F.col("winner.active") & F.col("winner.email").isNotNull()
    return (
        look_up(orders, histories, ["customer_id"], like_rows=proxy_orders)
        .withColumn("winner", as_of_version)
        .withColumns(
            {
                f"customer_{name}": F.when(is_valid_customer, F.col(f"winner.{name}"))
                for name in ("segment", "name")
            }
        )
    )


def _collect_distinct_dates(df: DataFrame, col_name: str) -> set[dt.date]:
    return {
        date
        for (date,) in df.select(col_name)
        .distinct()
        .select(F.col(col_name).cast("date"))
        .collect()
    }


def catch_up(
    end_date: dt.date | None,
    warehouse: Warehouse,
    orders: DataFrame,
    source_customers: DataFrame,
    changes: DataFrame,
    loaded_at: dt.datetime | None = None,
) -> list[dt.date]:
    """Process and return the batch dates missing from the fact table, through end_date (None for all).

    All runs share one Spark job and one append regardless of their number, so a failed call can simply be
    retried. The customer dimension is rebuilt as of the latest run.
    """
    loaded_dates = (
        _collect_distinct_dates(warehouse.read(FACT_ORDERS.name), "etl_run_date")
        if warehouse.exists(FACT_ORDERS.name)
        else set()
    )
    pending_dates = sorted(
        _collect_distinct_dates(Days(last=end_date).select(orders), "batch_date")
        - loaded_dates
    )
    if not pending_dates:
        return []
    latest_run = Run(max(loaded_dates.union(pending_dates)), loaded_at or utc_now())
    versions = customers.union_customer_versions(
        source_customers, Days(last=latest_run.date).select(changes)
    )
    # Write the fact table last, because its rows mark the runs as complete.
    dimension = customers.build_current_dimension(
        customers.latest_state(versions), latest_run.date
    )
    warehouse.replace(latest_run.stamp(dimension), DIM_CUSTOMERS.name)

    pending_orders = orders.filter(F.col("batch_date").isin(pending_dates))
    valid_orders = star.valid_orders(pending_orders, within=["batch_date"])
    audit_columns = {
        "etl_run_date": F.col("batch_date").cast("string"),
        "etl_loaded_at": timestamp_literal(latest_run.loaded_at),
    }
    fact = _join_customer_as_of(
        valid_orders, versions, pending_dates[0], pending_orders
    ).withColumns({**star.derive_fact_columns(), **audit_columns})
    warehouse.append(fact.select(*FACT_ORDERS.columns), FACT_ORDERS.name)
    log.info("caught up with %d runs, through %s", len(pending_dates), latest_run.date)
    return pending_dates
