"""The lake's star schema and the jobs that build and load it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.files import create_scratch_dir
from starloom.functions.columns import sum_or_zero
from starloom.jobs import extract_log
from starloom.jobs import lake as jobs
from starloom.jobs.catch_up import catch_up
from starloom.operators.summaries import union_with_label, union_all
from starloom.plans import star
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import (
    AFTER_RUN,
    END_OF_JANUARY,
    LATER_RUN,
    RUN,
    THROUGH_RUN,
    Inputs,
)
from starloom.run import ALL_DAYS, Days, Run
from starloom.session import run_concurrently
from starloom.sinks.lake import Lake, publish
from starloom.sinks.warehouse import WriteMode, ParquetWarehouse, TableExistsError
from starloom.sources.parquet import empty_table


def _publish_to_scratch(
    df: DataFrame, table: schemas.Table, like_rows: DataFrame | None = None
) -> DataFrame:
    return publish(
        RUN.stamp(df), create_scratch_dir(df.sparkSession, table.name), table, like_rows
    )


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table: valid orders with size band, calendar columns, and customer segment and name."""
    inputs = Inputs(spark, data_dir)
    fact = star.build_fact(inputs.orders(), inputs.active_customers())
    return _publish_to_scratch(
        fact,
        schemas.FACT_ORDERS,
        like_rows=star.select_partition_columns(inputs.orders()),
    )


FACT_ORDERS_SQL = f"SELECT *, {sql.AUDIT} FROM {sql.fact()}"


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension with email domain, days since registration and tier."""
    dimension = star.build_customer_dimension(
        Inputs(spark, data_dir).valid_customers(), RUN.date
    )
    return _publish_to_scratch(dimension, schemas.DIM_CUSTOMERS)


DIM_CUSTOMERS_SQL = f"SELECT *, {sql.AUDIT} FROM {sql.customer_dimension()}"


def daily_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by channel, customer segment and order size directly from the raw orders."""
    inputs = Inputs(spark, data_dir)
    return star.daily_revenue(
        star.build_fact(inputs.orders(), inputs.active_customers())
    )


DAILY_REVENUE_BY_SEGMENT_SQL = f"FROM {sql.daily_revenue()}"


def agg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily revenue aggregate for the revenue dashboards."""
    return _publish_to_scratch(
        daily_revenue_by_segment(spark, data_dir), schemas.AGG_DAILY_REVENUE
    )


AGG_DAILY_REVENUE_SQL = f"SELECT *, {sql.AUDIT} FROM {sql.daily_revenue()}"


def revenue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of daily revenue as a post-run sanity check."""
    return star.preview(daily_revenue_by_segment(spark, data_dir))


REVENUE_PREVIEW_SQL = f"FROM {sql.daily_revenue()} ORDER BY ALL NULLS LAST LIMIT 5"


def agg_article_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each article's rolling views and daily rank for the editorial dashboards."""
    performance = star.article_performance(
        star.validate_articles(Inputs(spark, data_dir).articles())
    )
    return _publish_to_scratch(performance, schemas.AGG_ARTICLE_PERFORMANCE)


AGG_ARTICLE_PERFORMANCE_SQL = f"SELECT *, {sql.AUDIT} FROM {sql.article_performance()}"


def extract_and_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three extracts for every day, rerun one day, and count rows and distinct IDs per staged extract."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(create_scratch_dir(spark, "staging"))
    for days in (ALL_DAYS, Days.only(RUN.date)):
        jobs.extract_and_stage(
            lake,
            days,
            inputs.orders(),
            inputs.customer_changes(),
            inputs.article_responses(),
        )

    def count_staged_rows(table: schemas.Table) -> DataFrame:
        return (
            lake.staging.read_days(spark, table)
            .groupBy("run_date", F.lit(table.name).alias("table_name"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(table.key).alias("distinct_ids"),
            )
        )

    return union_all(
        run_concurrently(
            spark, (partial(count_staged_rows, table) for table in schemas.INPUT_TABLES)
        )
    )


EXTRACT_AND_STAGE_JOB_SQL = f"""
    SELECT run_date, table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
    FROM (SELECT batch_date AS run_date, 'orders' AS table_name, order_id AS id FROM raw_orders
          UNION ALL SELECT batch_date, 'customers', id FROM customer_changes WHERE active AND updated_at >= batch_date
          UNION ALL SELECT request_date, 'articles', article_id FROM {sql.ARTICLE_RECORDS})
    GROUP BY ALL"""


def daily_extract_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every day, rerun the latest, and return the log of staged row counts and article response outcomes."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(create_scratch_dir(spark, "staging"))
    sources = inputs.orders(), inputs.customer_changes(), inputs.article_responses()
    jobs.extract_and_stage(lake, ALL_DAYS, *sources)
    if latest_date := extract_log.read(spark, lake).agg(F.max("run_date")).first()[0]:
        jobs.extract_and_stage(lake, Days.only(latest_date), *sources)
    return extract_log.read(spark, lake)


DAILY_EXTRACT_LOG_SQL = f"""
    SELECT run_date, count(*) FILTER (event = 'order') AS order_rows,
           count(*) FILTER (event = 'customer') AS customer_rows, count(*) FILTER (event = 'article') AS article_rows,
           count(*) FILTER (event IN ('failed', 'unreadable', 'empty', 'used')) AS answers,
           count(*) FILTER (event = 'failed') AS failed_answers,
           count(*) FILTER (event = 'unreadable') AS unreadable_answers,
           count(*) FILTER (event = 'empty') AS empty_answers, count(*) FILTER (event = 'used') AS used_answers
    FROM (SELECT batch_date AS run_date, 'order' AS event FROM raw_orders
          UNION ALL SELECT batch_date, CASE WHEN active AND updated_at >= batch_date THEN 'customer' END
                    FROM customer_changes
          UNION ALL SELECT request_date, 'article' FROM {sql.ARTICLE_RECORDS}
          UNION ALL SELECT request_date, CASE WHEN status_code IS NULL OR status_code >= 400 THEN 'failed'
                        WHEN records IS NULL THEN 'unreadable' WHEN len(records) = 0 THEN 'empty' ELSE 'used' END
                    FROM {sql.PARSED_ARTICLE_RESPONSES})
    GROUP BY ALL"""


def _stage_and_transform(
    inputs: Inputs, lake: Lake, run: Run, deliveries: Days
) -> DataFrame:
    """Stage and transform a range of daily batches as a single run."""
    staging_dir = lake.staging.day_folder(run.date)
    extracts = (
        deliveries.select(inputs.orders()),
        inputs.active_customers(),
        deliveries.select(inputs.articles()),
    )
    run_concurrently(
        inputs.spark,
        (
            partial(publish, df, staging_dir, table)
            for df, table in zip(extracts, schemas.INPUT_TABLES)
        ),
    )
    return jobs.transform(
        inputs.spark, run, staging_dir, lake.processed.day_folder(run.date)
    )


def lake_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all batches as one staged input and return the run summary: tabelle (table) and zeilen (rows)."""
    lake = Lake(create_scratch_dir(spark, "transform"))
    return _stage_and_transform(Inputs(spark, data_dir), lake, RUN, ALL_DAYS).toDF(
        "tabelle", "zeilen"
    )


LAKE_TRANSFORM_JOB_SQL = f"""
    SELECT 'fact_orders' AS tabelle, count(*) AS zeilen FROM {sql.fact()}
    UNION ALL SELECT 'dim_customers', count(*) FROM {sql.customer_dimension()}
    UNION ALL SELECT 'agg_daily_revenue', count(*) FROM {sql.daily_revenue()}
    UNION ALL SELECT 'agg_article_performance', count(*) FROM {sql.article_performance()}"""


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two runs, load them sequentially, and count the warehouse rows per table and run."""
    inputs = Inputs(spark, data_dir)
    root = create_scratch_dir(spark, "load")
    lake = Lake(f"{root}/lake")
    warehouse = ParquetWarehouse(spark, f"{root}/warehouse", schema="mart")
    runs = {RUN: THROUGH_RUN, LATER_RUN: AFTER_RUN}
    run_concurrently(
        spark,
        (
            partial(_stage_and_transform, inputs, lake, run, days)
            for run, days in runs.items()
        ),
    )
    for run in runs:
        jobs.load_warehouse(spark, run.date, lake, warehouse)
    counts = {
        table.name: warehouse.read(table.name)
        .groupBy("etl_run_date")
        .agg(F.count("*").alias("row_count"))
        for table in schemas.STAR_TABLES
    }
    return union_with_label(counts, "table_name")


_LATER_ARTICLES = sql.valid_articles(
    "(FROM raw_articles WHERE batch_date > DATE '2024-01-15')"
)
WAREHOUSE_LOAD_JOB_SQL = f"""
    SELECT table_name, etl_run_date, count(*) AS row_count
    FROM (SELECT 'fact_orders' AS table_name, '2024-01-15' AS etl_run_date FROM {sql.fact(sql.EARLIER_ORDERS)}
          UNION ALL SELECT 'fact_orders', '2024-02-29' FROM {sql.fact(sql.LATER_ORDERS)}
          UNION ALL SELECT 'dim_customers', '2024-02-29' FROM {sql.VALID_CUSTOMERS}
          UNION ALL SELECT 'agg_daily_revenue', '2024-02-29' FROM {sql.daily_revenue(sql.LATER_ORDERS)}
          UNION ALL SELECT 'agg_article_performance', '2024-02-29' FROM {_LATER_ARTICLES})
    GROUP BY ALL"""


def warehouse_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new orders over existing ones using each write mode and the load policy, and summarize each table."""
    orders = Inputs(spark, data_dir).orders()
    is_old = F.col("batch_date") < RUN.date
    old_df = orders.filter(is_old)
    new_df = orders.filter(~is_old)
    empty_df = orders.filter(F.lit(False))
    root = create_scratch_dir(spark, "modes")

    def run_case(
        case: str,
        table: str,
        initial_df: DataFrame,
        incoming_df: DataFrame,
        mode: WriteMode | None,
    ) -> DataFrame:
        warehouse = ParquetWarehouse(spark, root, schema=case)
        warehouse.write(initial_df, table, WriteMode.APPEND)
        try:
            outcome = (
                "written" if warehouse.write(incoming_df, table, mode) else "skipped"
            )
        except TableExistsError:
            outcome = "refused"
        stored_df = warehouse.read(table) if warehouse.exists(table) else empty_df
        return stored_df.agg(
            F.lit(outcome).alias("outcome"),
            F.count("*").alias("row_count"),
            sum_or_zero("quantity").alias("quantity_sum"),
        )

    cases = {
        "append": ("orders", old_df, new_df, WriteMode.APPEND),
        "replace": ("orders", old_df, new_df, WriteMode.REPLACE),
        "fail": ("orders", old_df, new_df, WriteMode.FAIL),
        "fail_absent": ("orders", empty_df, new_df, WriteMode.FAIL),
        "replace_empty": ("orders", old_df, empty_df, WriteMode.REPLACE),
        "policy_aggregate": ("agg_daily_revenue", old_df, new_df, None),
        "policy_unknown": ("order_archive", old_df, new_df, None),
    }
    results = run_concurrently(
        spark, (partial(run_case, case, *args) for case, args in cases.items())
    )
    return union_with_label(dict(zip(cases, results)), "case_name")


WAREHOUSE_WRITE_MODES_SQL = """
    WITH orders AS (SELECT batch_date < DATE '2024-01-15' AS is_old, quantity FROM raw_orders),
    sides AS (SELECT count(*) FILTER (is_old) > 0 AS has_old, count(*) FILTER (NOT is_old) > 0 AS has_new FROM orders),
    cases AS (
        SELECT *, CASE WHEN case_name = 'replace_empty' OR NOT has_new THEN 'skipped'
                       WHEN case_name = 'fail' AND has_old THEN 'refused' ELSE 'written' END AS outcome
        FROM (SELECT *, unnest(['append', 'replace', 'fail', 'fail_absent', 'replace_empty', 'policy_aggregate',
                                'policy_unknown']) AS case_name FROM sides))
    SELECT case_name, outcome, count(is_old) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
    FROM cases LEFT JOIN orders ON CASE
        WHEN NOT is_old THEN outcome = 'written'
        WHEN case_name IN ('replace', 'policy_aggregate') THEN outcome = 'skipped'
        ELSE case_name <> 'fail_absent' END
    GROUP BY ALL"""


def lake_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact and revenue tables for every batch in one job, then read back the revenue for all runs."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(create_scratch_dir(spark, "backfill"))
    jobs.backfill(lake, inputs.orders(), inputs.source_customers())
    revenue = lake.processed.read_days(spark, schemas.AGG_DAILY_REVENUE)
    return revenue.select(
        "etl_run_date", *revenue.drop("run_date", *schemas.AUDIT_COLUMN_TYPES).columns
    )


LAKE_BACKFILL_JOB_SQL = f"""
    SELECT batch_date::VARCHAR AS etl_run_date, * EXCLUDE (batch_date) FROM {sql.daily_revenue(within="batch_date,")}"""


def lake_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending daily runs in three calls, joining each order to its customer as of the order's batch date."""
    inputs = Inputs(spark, data_dir)
    warehouse = ParquetWarehouse(spark, create_scratch_dir(spark, "warehouse"))
    for end_date in (END_OF_JANUARY, None, None):
        catch_up(
            end_date,
            warehouse,
            inputs.orders(),
            inputs.source_customers(),
            inputs.customer_changes(),
        )
    fact = (
        warehouse.read("fact_orders")
        if warehouse.exists("fact_orders")
        else empty_table(spark, schemas.FACT_ORDERS)
    )
    return fact.drop("etl_loaded_at")


_KNOWN_VERSIONS = f"""(
    SELECT versions.*, run_date
    FROM (SELECT DISTINCT customer_id, batch_date AS run_date FROM raw_orders)
    JOIN {sql.CUSTOMER_VERSIONS} AS versions ON id = customer_id AND coalesce(batch_date <= run_date, true)
    QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY {sql.order_by_desc(sql.CHANGE_PRECEDENCE)}) = 1)"""
LAKE_CATCH_UP_JOB_SQL = f"""
    SELECT customer_id, order_id, product_id, amount, quantity, order_date, status, {sql.CHANNEL} AS channel,
           {sql.LAKE_BAND} AS amount_category, {sql.CALENDAR}, segment AS customer_segment, name AS customer_name,
           orders.batch_date::VARCHAR AS etl_run_date
    FROM (SELECT DISTINCT * FROM raw_orders WHERE {sql.IS_VALID_ORDER}) AS orders
    LEFT JOIN (FROM {_KNOWN_VERSIONS} WHERE active AND email IS NOT NULL)
        ON id = customer_id AND run_date = orders.batch_date"""
