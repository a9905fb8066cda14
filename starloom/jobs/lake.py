"""Daily data lake pipeline: extract and stage, transform and publish, then load the warehouse.

Each phase reads only the persisted output of the previous one, so a scheduler can run and retry them individually,
or call run_daily to run all three.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import files
from starloom.functions.columns import all_not_null
from starloom.functions.dates import date_literal, timestamp_literal
from starloom.jobs import extract_log
from starloom.jobs.phases import phase
from starloom.operators.cleaning import AuditedCleaning
from starloom.operators.summaries import count_rows_by_table
from starloom.plans import extracts, star
from starloom.run import ALL_DAYS, Days, Run, utc_now
from starloom.schemas import (
    AGG_ARTICLE_PERFORMANCE,
    AGG_DAILY_REVENUE,
    ARTICLES,
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_ORDERS,
    INPUT_TABLES,
    LONG,
    ORDERS,
    STAR_TABLES,
    STRING,
    Table,
)
from starloom.session import cached, run_concurrently, single_row_df
from starloom.sinks.lake import Lake, publish, read_published, table_folder
from starloom.sinks.parquet import check_partition_columns
from starloom.sinks.warehouse import WriteMode, Warehouse, get_mode_by_name
from starloom.sources.parquet import empty_table, read_with_schema_drift
from starloom.sources.responses import parse_responses

log = logging.getLogger(__name__)

LOAD_LOG = Table(
    "etl_load_log", {"table_name": STRING, "row_count": LONG, "etl_run_date": STRING}
)


def stage_run(
    lake: Lake,
    run_date: dt.date,
    orders: DataFrame,
    source_customers: DataFrame,
    article_responses: DataFrame,
) -> dict:
    """Stage one day's raw extracts and return that day's extract log entry.

    All active customers are staged because the customer dimension is rebuilt from them.
    """
    spark = orders.sparkSession
    day = Days.only(run_date)
    staging_path = lake.staging.day_folder(run_date)
    with cached(
        parse_responses(day.select(article_responses, "request_date"))
    ) as responses:
        extracted = (
            day.select(orders),
            extracts.active_customers(source_customers),
            extracts.extract_article_records(responses),
        )
        run_concurrently(
            spark,
            (
                partial(publish, df, staging_path, table)
                for df, table in zip(extracted, INPUT_TABLES)
            ),
        )
        extract_log.upsert_entries(
            lake, day, single_row_df(spark).select(date_literal(run_date)), responses
        )
    entry = day.select(extract_log.read(spark, lake), "run_date").first().asDict()
    log.info("staged %s", entry)
    return entry


def extract_and_stage(
    lake: Lake,
    days: Days,
    orders: DataFrame,
    customer_changes: DataFrame,
    article_responses: DataFrame,
) -> None:
    """Stage each day's incremental extracts without cleaning: orders, changed active customers and typed articles.

    Each extract takes one write regardless of the number of days, and empty extracts create no directory. The
    extracts are for incremental use only: running transform on one of these days would see only the customers that
    changed that day. Every day with data from any source is recorded in the extract log.
    """
    start_of_day = F.col("batch_date").cast("timestamp_ntz")
    changed_customers = extracts.extract_changed_customers(
        customer_changes, start_of_day, [*CUSTOMERS.columns, "batch_date"]
    )
    with cached(
        parse_responses(days.select(article_responses, "request_date"))
    ) as responses:
        extracted = (
            orders.withColumnRenamed("batch_date", "run_date"),
            changed_customers.withColumnRenamed("batch_date", "run_date"),
            extracts.extract_article_records(responses).withColumnRenamed(
                "request_date", "run_date"
            ),
        )
        writes = (
            partial(lake.staging.write_days, df, table, days)
            for df, table in zip(extracted, INPUT_TABLES)
        )
        run_concurrently(orders.sparkSession, writes)
        extract_log.upsert_entries(
            lake, days, days.select(customer_changes).select("batch_date"), responses
        )


def _read_staged(spark: SparkSession, input_path: str, table: Table) -> DataFrame:
    """Read a staged extract with its declared schema, or return an empty DataFrame if it was not staged."""
    path = table_folder(input_path, table)
    return read_with_schema_drift(
        spark, [path] if files.exists(spark, path) else [], table
    )


def _build_validation(df: DataFrame, table: Table) -> AuditedCleaning:
    return AuditedCleaning(table.name, df, all_not_null(table.required), table.required)


def _materialize_validated(
    spark: SparkSession, input_path: str, table: Table
) -> DataFrame:
    """Validate and materialize a staged table so that validation runs once even when several steps read it."""
    validation = _build_validation(_read_staged(spark, input_path, table), table)
    valid_df = files.materialize(validation.rows, table.name)
    validation.report()
    return valid_df


def transform(
    spark: SparkSession, run: Run, input_path: str, output_path: str
) -> DataFrame:
    """Validate one day's staged extracts, publish the four star-schema tables and return their row counts."""
    if not files.exists(spark, input_path):
        raise FileNotFoundError(f"nothing is staged at {input_path}")
    for table in STAR_TABLES:
        check_partition_columns(table.columns, table.partition_by)

    def publish_with_metadata(
        df: DataFrame, table: Table, like_rows: DataFrame | None = None
    ) -> DataFrame:
        return publish(run.stamp(df), output_path, table, like_rows)

    def publish_orders(customers: DataFrame) -> None:
        staged = _read_staged(spark, input_path, ORDERS)
        audits = []

        def validate_orders(orders: DataFrame) -> DataFrame:
            audits.append(_build_validation(orders, ORDERS))
            return audits[-1].rows.filter(star.is_valid_order())

        fact = publish_with_metadata(
            star.validate_and_build_fact(staged, customers, validate_orders),
            FACT_ORDERS,
            star.select_partition_columns(staged),
        )
        AuditedCleaning.report(*audits)
        publish_with_metadata(star.daily_revenue(fact), AGG_DAILY_REVENUE)

    def publish_commerce() -> None:
        customers = _materialize_validated(spark, input_path, CUSTOMERS)
        dimension = star.build_customer_dimension(customers, run.date)
        run_concurrently(
            spark,
            [
                partial(publish_orders, customers),
                partial(publish_with_metadata, dimension, DIM_CUSTOMERS),
            ],
        )

    def publish_editorial() -> None:
        publish_with_metadata(
            star.article_performance(
                _materialize_validated(spark, input_path, ARTICLES)
            ),
            AGG_ARTICLE_PERFORMANCE,
        )

    run_concurrently(spark, [publish_commerce, publish_editorial])
    return count_rows_by_table(
        {table.name: read_published(spark, output_path, table) for table in STAR_TABLES}
    )


def is_loaded(
    warehouse: Warehouse, run_date: dt.date, tables: Sequence[Table] = STAR_TABLES
) -> bool:
    """Return whether the warehouse load log records a completed load of all the given tables for run_date."""
    if not warehouse.exists(LOAD_LOG.name):
        return False
    log_entries = (
        warehouse.read_run(LOAD_LOG.name, run_date).select("table_name").collect()
    )
    return {table.name for table in tables} <= {row.table_name for row in log_entries}


def load_warehouse(
    spark: SparkSession,
    run_date: dt.date,
    lake: Lake,
    warehouse: Warehouse,
    tables: Sequence[Table] = STAR_TABLES,
    reload: bool = False,
) -> DataFrame:
    """Load a run's published tables into the warehouse and return the row count per table.

    The fact table is appended; dimensions and aggregates are overwritten, even if the new data is empty. The run is
    recorded in the load log only after every table has loaded, so an interrupted load can simply be retried. A
    completed load is skipped unless reload is set.
    """
    published = {
        table.name: read_published(spark, lake.processed.day_folder(run_date), table)
        for table in tables
    }
    row_counts = count_rows_by_table(published)
    if is_loaded(warehouse, run_date, tables):
        if not reload:
            log.info("skipped the load of %s: it has finished before", run_date)
            return row_counts
        warehouse.append_run(empty_table(spark, LOAD_LOG), LOAD_LOG.name, run_date)

    def load_table(name: str) -> None:
        if get_mode_by_name(name) is WriteMode.REPLACE:
            warehouse.replace(published[name], name)
        else:
            warehouse.append_run(published[name], name, run_date)

    run_concurrently(spark, (partial(load_table, name) for name in published))
    arrow_counts = row_counts.toArrow()
    loaded_counts = spark.createDataFrame(arrow_counts)
    warehouse.append_run(
        loaded_counts.withColumn("etl_run_date", F.lit(run_date.isoformat())),
        LOAD_LOG.name,
        run_date,
    )
    log.info("loaded the run of %s: %s", run_date, arrow_counts.to_pylist())
    return loaded_counts


def run_daily(
    spark: SparkSession,
    run: Run,
    lake: Lake,
    warehouse: Warehouse,
    source_customers: DataFrame,
    article_responses: DataFrame,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Run the pipeline for one day, from the three sources to the warehouse, and return the row count per table.

    If orders is not provided, it is read from the day's directory in the lake's raw zone. Rerunning a day replaces
    the data previously loaded for it.
    """
    with phase("extract"):
        if orders is None:
            orders = lake.read_raw_orders(spark, Days.only(run.date))
        stage_run(lake, run.date, orders, source_customers, article_responses)
    with phase("transform"):
        transform(
            spark,
            run,
            lake.staging.day_folder(run.date),
            lake.processed.day_folder(run.date),
        )
    with phase("load"):
        return load_warehouse(spark, run.date, lake, warehouse, reload=True)


def backfill(
    lake: Lake,
    orders: DataFrame,
    source_customers: DataFrame,
    days: Days = ALL_DAYS,
    loaded_at: dt.datetime | None = None,
) -> None:
    """Rebuild the published fact and revenue tables for the given days, as if each batch had been run separately.

    The batch date is an extra grouping column, so the number of Spark jobs is independent of the number of days.
    """
    audit_columns = {
        "etl_run_date": F.col("run_date").cast("string"),
        "etl_loaded_at": timestamp_literal(loaded_at or utc_now()),
    }
    order_batches = days.select(orders).withColumnRenamed("batch_date", "run_date")
    customers = extracts.active_customers(source_customers)
    fact = star.build_fact(order_batches, customers, within=["run_date"])
    lake.processed.write_days(fact.withColumns(audit_columns), FACT_ORDERS, days)

    published = lake.processed.read_days(orders.sparkSession, FACT_ORDERS, days)
    revenue = star.daily_revenue(published, within=["run_date"])
    lake.processed.write_days(
        revenue.withColumns(audit_columns), AGG_DAILY_REVENUE, days
    )
