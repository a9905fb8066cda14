"""Revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from starloom.files import create_scratch_dir
from starloom.plans import buyer_sketches, extracts, revenue
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import Inputs
from starloom.sinks.parquet import write_parquet


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue subtotals over month, channel and segment, with exact customer counts at every level."""
    inputs = Inputs(spark, data_dir)
    return revenue.revenue_cube(inputs.sales(), inputs.valid_customers())


REVENUE_CUBE_SQL = f"""
    SELECT order_month, channel, customer_segment, grouping(order_month) = 1 AS all_months,
           grouping(channel) = 1 AS all_channels, grouping(customer_segment) = 1 AS all_segments,
           {sql.REVENUE_MEASURES}, count(DISTINCT customer_id) AS unique_customers
    FROM (SELECT *, {sql.ORDER_MONTH} AS order_month, segment AS customer_segment
          FROM {sql.SALES} LEFT JOIN {sql.VALID_CUSTOMERS} ON id = customer_id)
    GROUP BY CUBE (order_month, channel, customer_segment) HAVING count(*) > 0"""


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week revenue per ISO week and channel, handling year boundaries."""
    return revenue.weekly_revenue(Inputs(spark, data_dir).sales())


WEEKLY_REVENUE_SQL = f"""
    WITH weeks AS (
        SELECT date_trunc('week', order_date)::DATE AS week_start, channel, isoyear(order_date)::INT AS week_year,
               week(order_date)::INT AS order_week, sum(amount) AS total_revenue, count(*) AS order_count,
               count(DISTINCT customer_id) AS unique_customers
        FROM {sql.SALES} WHERE order_date IS NOT NULL GROUP BY ALL)
    SELECT weeks.*, previous.total_revenue AS previous_revenue,
           weeks.total_revenue / previous.total_revenue AS revenue_ratio
    FROM weeks LEFT JOIN weeks AS previous
        ON previous.week_start = weeks.week_start - 7 AND previous.channel IS NOT DISTINCT FROM weeks.channel"""


def rolling_revenue_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day revenue and distinct buyers, plus month-to-date revenue, per channel and day."""
    return revenue.rolling_revenue(Inputs(spark, data_dir).sales())


ROLLING_REVENUE_7_DAYS_SQL = f"""
    WITH sales AS (SELECT *, order_date::DATE AS day FROM {sql.SALES} WHERE order_date IS NOT NULL)
    SELECT date, days.channel, sum(amount) FILTER (day = date) AS day_revenue,
           sum(amount) FILTER (day > date - 7) AS revenue_7d, count(*) FILTER (day > date - 7) AS orders_7d,
           count(DISTINCT customer_id) FILTER (day > date - 7) AS unique_customers_7d,
           sum(amount) FILTER (day >= date_trunc('month', date)) AS month_to_date_revenue
    FROM (SELECT DISTINCT day AS date, channel FROM sales) AS days
    JOIN sales ON sales.channel IS NOT DISTINCT FROM days.channel AND day BETWEEN date - 30 AND date
    GROUP BY date, days.channel"""


def top_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue per segment and month, with their revenue share."""
    inputs = Inputs(spark, data_dir)
    return revenue.top_customers(inputs.sales(), inputs.valid_customers())


TOP_CUSTOMERS_BY_SEGMENT_SQL = f"""
    SELECT order_month, customer_segment,
           (row_number() OVER (segment_month ORDER BY round(total_revenue, 2) DESC, customer_id))::INT AS place,
           customer_id, order_count, total_revenue,
           total_revenue / sum(total_revenue) OVER segment_month AS revenue_share
    FROM (SELECT {sql.ORDER_MONTH} AS order_month, segment AS customer_segment, customer_id, count(*) AS order_count,
                 sum(amount) AS total_revenue
          FROM {sql.SALES} LEFT JOIN (SELECT DISTINCT id, segment FROM {sql.VALID_CUSTOMERS}) ON id = customer_id
          WHERE order_date IS NOT NULL GROUP BY ALL)
    WINDOW segment_month AS (PARTITION BY order_month, customer_segment)
    QUALIFY place <= 10"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue and units sold by product category, using categories from the product API."""
    inputs = Inputs(spark, data_dir)
    products = extracts.extract_product_records(
        extracts.resolve_product_requests(inputs.product_responses())
    )
    return revenue.product_revenue(inputs.sales(), products)


PRODUCT_REVENUE_SQL = f"""
    SELECT {sql.ORDER_MONTH} AS order_month, id IS NOT NULL AS in_catalogue, category, sum(amount) AS total_revenue,
           count(*) AS order_count, sum(quantity)::BIGINT AS total_units_sold,
           count(DISTINCT product_id) AS products_sold
    FROM {sql.SALES}
    LEFT JOIN (SELECT record->>'id' AS id, min(record->>'category') AS category FROM {sql.PRODUCT_RECORDS} GROUP BY 1)
        ON id = product_id
    GROUP BY ALL"""


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct buyers per channel from persisted daily sketches."""
    sketches = buyer_sketches.build_daily_sketches(Inputs(spark, data_dir).orders())
    return buyer_sketches.estimate_buyers(
        write_parquet(sketches, create_scratch_dir(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month and channel, to check whether the amount buckets still fit the data."""
    return revenue.amount_quantiles(Inputs(spark, data_dir).sales())
