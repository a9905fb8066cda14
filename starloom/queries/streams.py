"""Streaming queries that replay historical data. Each stops after every increment and resumes from its checkpoint."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.files import materialize, create_scratch_dir
from starloom.jobs.incremental import CUSTOMER_STATE, current_customers
from starloom.operators.joins import find_hot_keys
from starloom.plans import csv_star, star
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import Inputs
from starloom.sinks.snapshots import SnapshotTable
from starloom.sources.parquet import read_table
from starloom.streaming import orders as order_streams
from starloom.streaming import upserts
from starloom.streaming.replay import Feed, replay
from starloom.streaming.runner import StreamConfig


def _create_feed(
    spark: SparkSession,
    data_dir: str,
    table: schemas.Table,
    arrival: Column | None = None,
) -> Feed:
    df = Inputs(spark, data_dir).read(table)
    return Feed(
        df,
        create_scratch_dir(spark, "inbox"),
        F.unix_date("batch_date") if arrival is None else arrival,
    )


def _create_output_and_checkpoint(spark: SparkSession) -> tuple[str, StreamConfig]:
    """Return a new output path and a stream config with a new checkpoint location."""
    root = create_scratch_dir(spark, "stream")
    return f"{root}/output", StreamConfig(f"{root}/progress")


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table as order files arrive, writing each row exactly once across restarts."""
    orders = _create_feed(spark, data_dir, schemas.RAW_ORDERS)
    customers = materialize(Inputs(spark, data_dir).valid_customers(), "customers")
    hot_keys = star.find_hot_customers(orders.rows, customers)
    output_dir, config = _create_output_and_checkpoint(spark)
    replay(
        [orders],
        lambda stream: order_streams.start_fact_stream(
            stream, customers, output_dir, config, hot_keys
        ),
    )
    return read_table(spark, output_dir, order_streams.LIVE_FACT)


STREAM_FACT_ORDERS_SQL = f"FROM {sql.fact()}"


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of daily revenue per channel and order size, updated as late orders arrive."""
    orders = _create_feed(spark, data_dir, schemas.RAW_ORDERS)
    output_dir, config = _create_output_and_checkpoint(spark)
    revenue = SnapshotTable(spark, output_dir, order_streams.LIVE_REVENUE)
    replay(
        [orders],
        lambda stream: order_streams.start_daily_revenue_stream(
            stream, revenue, config
        ),
    )
    return revenue.read()


STREAM_DAILY_REVENUE_SQL = f"""
    SELECT order_date::DATE AS date, channel, {sql.LAKE_BAND} AS amount_category, {sql.REVENUE_MEASURES},
           count(DISTINCT customer_id) AS unique_customers
    FROM {sql.SALES} GROUP BY ALL"""


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each changed customer's latest state from a stream of changes that can arrive out of order."""
    changes = _create_feed(spark, data_dir, schemas.CUSTOMER_CHANGES)
    output_dir, config = _create_output_and_checkpoint(spark)
    state = SnapshotTable(spark, output_dir, CUSTOMER_STATE)
    replay(
        [changes], lambda stream: upserts.start_customer_upsert(stream, state, config)
    )
    return current_customers(state)


STREAM_CUSTOMER_UPSERT_SQL = f"FROM {sql.latest_customers('customer_changes')}"


def stream_article_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each category's daily article ranking as article API responses arrive."""
    responses = _create_feed(
        spark, data_dir, schemas.ARTICLE_RESPONSES, F.unix_date("request_date")
    )
    output_dir, config = _create_output_and_checkpoint(spark)
    ranking = SnapshotTable(spark, output_dir, upserts.ARTICLE_RANKING)
    replay(
        [responses],
        lambda stream: upserts.start_article_ranking(stream, ranking, config),
    )
    return ranking.read().drop("week")


STREAM_ARTICLE_RANKING_SQL = f"""
    SELECT *, (dense_rank() OVER (PARTITION BY category, date ORDER BY views DESC NULLS LAST))::INT AS rank_in_category
    FROM (SELECT category, published_at::DATE AS date, article_id, max(views) AS views, count(*) AS sightings
          FROM {sql.ARTICLE_RECORDS} WHERE article_id IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL)"""


def stream_csv_revenue_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate running revenue per day and order size as order CSV files arrive, processing each exactly once."""
    csv_files = _create_feed(
        spark, data_dir, schemas.ORDER_CSV_FILES, F.hash("file_name")
    )
    output_dir, config = _create_output_and_checkpoint(spark)
    revenue = SnapshotTable(spark, output_dir, csv_star.REVENUE_BY_BAND)
    replay(
        [csv_files],
        lambda stream: order_streams.start_csv_revenue_stream(stream, revenue, config),
    )
    return revenue.read()


STREAM_CSV_REVENUE_BY_BAND_SQL = f"FROM {sql.revenue_by_band(sql.CLEAN_FILE_ORDERS)}"


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders as they arrive, quarantine invalid rows, and count rows per batch date and validation result."""
    orders = _create_feed(spark, data_dir, schemas.RAW_ORDERS)
    output_dir, config = _create_output_and_checkpoint(spark)
    replay(
        [orders],
        lambda stream: order_streams.start_validation_stream(
            stream, output_dir, config
        ),
    )
    return order_streams.summarize_validation_results(spark, output_dir)


STREAM_QUALITY_COUNTS_SQL = """
    SELECT batch_date,
           CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN customer_id IS NULL THEN 'missing_customer_id'
                WHEN amount IS NULL THEN 'missing_amount' WHEN amount <= 0 THEN 'non_positive'
                ELSE 'passed' END AS verdict,
           count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS share
    FROM raw_orders GROUP BY 1, 2"""


def stream_new_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders placed in a customer's first week, whether the order or the customer record arrives first."""
    orders, changes = (
        _create_feed(spark, data_dir, table)
        for table in (schemas.RAW_ORDERS, schemas.CUSTOMER_CHANGES)
    )
    hot_keys = find_hot_keys(orders.rows, None, ["customer_id"])
    output_dir, config = _create_output_and_checkpoint(spark)
    replay(
        [orders, changes],
        lambda *streams: order_streams.start_first_week_orders_stream(
            *streams, output_dir, config, hot_keys
        ),
    )
    return read_table(spark, output_dir, order_streams.FIRST_WEEK_ORDERS)


STREAM_NEW_CUSTOMER_ORDERS_SQL = f"""
    SELECT order_id, customer_id, amount, order_date, status, created_at
    FROM {sql.SALES} JOIN (SELECT DISTINCT id, created_at FROM customer_changes)
        ON id = customer_id AND order_date >= created_at AND order_date < created_at + INTERVAL 168 HOURS"""
