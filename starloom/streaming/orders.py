"""Streaming queries for orders.

Late orders are never dropped, so there is no watermark on order dates. Orders can also be redelivered after any
delay, so by default the deduplication state is retained indefinitely, on disk and evenly partitioned by the full row.
If the redelivery delay is bounded, pass it as `remember`, such as "60 days", to expire state after that period.
"""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.files import exists
from starloom.functions.bands import ORDER_SIZES
from starloom.functions.columns import all_not_null, first_match
from starloom.functions.dates import day_of, week_start
from starloom.functions.text import fold
from starloom.operators.cleaning import PASSED, missing_value_checks, split_by_verdict
from starloom.operators.joins import HotKeys, salted_join
from starloom.plans import csv_drop, csv_star, star
from starloom.schemas import (
    AUDIT_COLUMN_TYPES,
    DATE,
    DOUBLE,
    FACT_ORDERS,
    LONG,
    ORDERS,
    STRING,
    TIMESTAMP,
    Table,
)
from starloom.session import run_concurrently, single_row_df
from starloom.sinks.parquet import overwrite
from starloom.sinks.snapshots import SnapshotTable
from starloom.sources.csv import accepted_files, parse_drop_files
from starloom.sources.parquet import read_table
from starloom.streaming.repeats import deduplicate_stream
from starloom.streaming.runner import StreamConfig

LIVE_FACT = Table(
    "live_fact_orders",
    {
        name: data_type
        for name, data_type in FACT_ORDERS.types.items()
        if name not in AUDIT_COLUMN_TYPES
    },
    partition_by=FACT_ORDERS.partition_by,
)
LIVE_REVENUE = Table(
    "live_daily_revenue",
    {
        "date": DATE,
        "channel": STRING,
        "amount_category": STRING,
        "total_revenue": DOUBLE,
        "order_count": LONG,
        "avg_order_value": DOUBLE,
        "unique_customers": LONG,
    },
)
VALIDATION_COUNTS = Table(
    "verdict_counts", {"batch_date": DATE, "verdict": STRING, "row_count": LONG}
)
FIRST_WEEK_ORDERS = Table(
    "first_week_orders",
    {
        **{
            name: ORDERS.types[name]
            for name in ("order_id", "customer_id", "amount", "order_date", "status")
        },
        "created_at": TIMESTAMP,
    },
)


def start_fact_stream(
    orders: DataFrame,
    customers: DataFrame,
    output_dir: str,
    stream_config: StreamConfig,
    hot_keys: HotKeys = HotKeys(),
    remember: str | None = None,
) -> StreamingQuery:
    """Join incoming orders to a static table of valid customers and append them to a LIVE_FACT directory.

    hot_keys comes from running star.find_hot_customers on historical orders, and may change between restarts.
    """
    deduplicated_orders = deduplicate_stream(
        orders.filter(star.is_valid_order()).select(*ORDERS.columns), remember
    )
    return stream_config.append_to(
        star.build_fact_from_validated(deduplicated_orders, customers, hot_keys),
        output_dir,
        LIVE_FACT,
    )


def start_daily_revenue_stream(
    orders: DataFrame,
    revenue_table: SnapshotTable,
    stream_config: StreamConfig,
    remember: str | None = None,
) -> StreamingQuery:
    """Maintain a LIVE_REVENUE table, updating past days as late orders arrive.

    Structured Streaming has no exact distinct count. Instead, customers are deduplicated per group and then counted,
    so no group stores its full set of customers. `remember` applies only to orders: a new order for a past day can
    arrive at any time and must not double-count its customer.
    """
    group_columns = [
        day_of("order_date").alias("date"),
        fold("channel").alias("channel"),
        ORDER_SIZES.left_closed(F.col("amount")).alias("amount_category"),
    ]
    sales = orders.filter(star.is_sale()).select(*ORDERS.columns)
    deduplicated_sales = deduplicate_stream(sales, remember).select(
        *group_columns, "amount"
    )
    distinct_customers = deduplicate_stream(sales.select(*group_columns, "customer_id"))
    totals = (
        deduplicated_sales.unionByName(distinct_customers, allowMissingColumns=True)
        .groupBy("date", "channel", "amount_category")
        .agg(*star.revenue_measures(), F.count("customer_id").alias("unique_customers"))
    )
    return stream_config.keep_current(totals, revenue_table, large_state=True)


def start_csv_revenue_stream(
    files_df: DataFrame, revenue_table: SnapshotTable, stream_config: StreamConfig
) -> StreamingQuery:
    """Maintain a REVENUE_BY_BAND table as CSV files arrive.

    Each file is cleaned independently, so the only state is one row per day and band. Malformed files are skipped
    and counted in the query's progress under the observed metric `files`.
    """
    parsed_df = parse_drop_files(files_df).observe(
        "files", F.count("rejection").alias("rejected")
    )
    orders = csv_drop.clean_orders(accepted_files(parsed_df))
    return stream_config.keep_current(csv_star.revenue_by_band(orders), revenue_table)


def start_validation_stream(
    orders: DataFrame, output_dir: str, stream_config: StreamConfig
) -> StreamingQuery:
    """Route each row to <output_dir>/passed or, with its verdict, to <output_dir>/quarantine, and record the counts.

    Each micro-batch overwrites its own subdirectories, so replaying one after a failure is idempotent.
    """
    verdict = first_match(
        {**missing_value_checks(ORDERS.required), "non_positive": F.col("amount") <= 0},
        PASSED,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_by_verdict(batch_df)
        outputs = {
            "passed": valid_df.drop("verdict"),
            "quarantine": rejected_df,
            "counts": batch_df.groupBy("batch_date", "verdict").agg(
                F.count("*").alias("row_count")
            ),
        }
        run_concurrently(
            batch_df.sparkSession,
            (
                partial(overwrite, df, f"{output_dir}/{name}/increment={batch_id}")
                for name, df in outputs.items()
            ),
        )

    return stream_config.for_each_increment(
        orders.withColumn("verdict", verdict), write_batch
    )


def summarize_validation_results(spark: SparkSession, output_dir: str) -> DataFrame:
    """Sum the counts from start_validation_stream by batch_date and verdict, with each verdict's share of that date."""
    counts = read_table(spark, f"{output_dir}/counts", VALIDATION_COUNTS)
    totals = counts.groupBy("batch_date", "verdict").agg(
        F.sum("row_count").alias("row_count")
    )
    return totals.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("batch_date")),
    )


def start_first_week_orders_stream(
    orders: DataFrame,
    customer_changes: DataFrame,
    output_dir: str,
    stream_config: StreamConfig,
    hot_keys: HotKeys = HotKeys(),
) -> StreamingQuery:
    """Append sales placed within seven days of the customer's registration to a FIRST_WEEK_ORDERS directory.

    The stream-stream join buffers both sides in state, keyed by customer and calendar week, so each registration is
    compared with only two weeks of orders. Customers in hot_keys are also salted. Salting determines how state is
    partitioned, so the hot keys from the first start are saved with the checkpoint and reused on every restart.
    """
    window_end = F.col("created_at") + F.expr("INTERVAL 168 HOURS")
    registrations = deduplicate_stream(
        customer_changes.filter(all_not_null(["id", "created_at"])).select(
            F.col("id").alias("customer_id"), "created_at"
        )
    ).withColumn(
        "open_week",
        F.explode(F.array(week_start("created_at"), week_start(window_end))),
    )
    sales = orders.filter(star.is_sale() & F.col("order_date").isNotNull()).select(
        *ORDERS.columns
    )
    in_first_week = (
        (week_start("order_date") == F.col("open_week"))
        & (F.col("order_date") >= F.col("created_at"))
        & (F.col("order_date") < window_end)
    )
    hot_keys = _load_or_save_hot_keys(
        orders.sparkSession, hot_keys, f"{stream_config.checkpoint}/hot_keys"
    )
    joined_df = salted_join(
        sales,
        registrations,
        ["customer_id"],
        "inner",
        hot=hot_keys,
        condition=in_first_week,
    )
    # Deduplicate the small join output rather than all orders, which halves the state size.
    deduplicated_df = deduplicate_stream(
        joined_df.select(*ORDERS.columns, "created_at")
    )
    return stream_config.append_to(deduplicated_df, output_dir, FIRST_WEEK_ORDERS)


def _load_or_save_hot_keys(
    spark: SparkSession, hot_keys: HotKeys, path: str
) -> HotKeys:
    """Load the left-side hot keys saved at path, first saving the given ones if none exist."""
    if not exists(spark, f"{path}/_SUCCESS"):
        single_row_df(spark).select(
            F.lit(json.dumps(list(hot_keys.left.items())))
        ).write.mode("overwrite").text(path)
    return HotKeys(left=dict(json.loads(spark.read.text(path).first().value)))
