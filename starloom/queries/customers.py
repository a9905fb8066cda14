"""Customer reports."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import enrich
from starloom.plans import customers, star
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import LATER_RUN, RUN, Inputs


def enrich_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customer changes to the source customers on id, suffixing the joined columns with _customer."""
    inputs = Inputs(spark, data_dir)
    changes = inputs.customer_changes().withColumnRenamed("id", "customer_id")
    return enrich(changes, inputs.source_customers(), "customer_id", "id", "_customer")


ENRICH_WIDE_SQL = """
    SELECT changes.* RENAME (id AS customer_id), stored.name AS name_customer, stored.email AS email_customer,
           stored.segment AS segment_customer, stored.created_at AS created_at_customer,
           stored.active AS active_customer, stored.updated_at AS updated_at_customer
    FROM customer_changes AS changes
    LEFT JOIN source_customers AS stored ON stored.id IS NOT DISTINCT FROM changes.id"""


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 segment history from the customer table and its daily changes."""
    return customers.build_segment_history(Inputs(spark, data_dir).customer_versions())


_SEGMENT_VERSIONS = f"""(
    SELECT id, updated_at, max(segment) AS segment FROM {sql.CUSTOMER_VERSIONS}
    WHERE id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL)"""
CUSTOMER_SEGMENT_HISTORY_SQL = f"""
    SELECT id, segment, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current
    FROM (FROM {_SEGMENT_VERSIONS}
          QUALIFY [segment] IS DISTINCT FROM lag([segment]) OVER (PARTITION BY id ORDER BY updated_at))"""


def revenue_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment at order time and their current segment."""
    inputs = Inputs(spark, data_dir)
    return customers.revenue_by_segment_as_of(
        inputs.orders(), inputs.customer_versions()
    )


REVENUE_BY_SEGMENT_AS_OF_SQL = f"""
    WITH versions AS (FROM {_SEGMENT_VERSIONS}),
    ends AS (SELECT id, first(segment ORDER BY updated_at) AS earliest, last(segment ORDER BY updated_at) AS newest
             FROM versions GROUP BY id)
    SELECT {sql.ORDER_MONTH} AS order_month,
           CASE WHEN updated_at IS NULL THEN earliest ELSE segment END AS segment_then, newest AS segment_now,
           count(*) AS order_count, sum(amount) AS total_revenue
    FROM (FROM {sql.SALES} WHERE order_date IS NOT NULL)
    ASOF LEFT JOIN versions ON versions.id = customer_id AND order_date >= updated_at
    LEFT JOIN ends ON ends.id = customer_id
    GROUP BY ALL"""


def revenue_by_tier_and_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, buyer count and revenue by customer tier and email domain."""
    inputs = Inputs(spark, data_dir)
    dimension = star.build_customer_dimension(inputs.valid_customers(), RUN.date)
    return customers.revenue_by_tier_and_domain(inputs.sales(), dimension)


REVENUE_BY_TIER_AND_DOMAIN_SQL = f"""
    SELECT customer_tier, email_domain, count(DISTINCT id) AS customer_count,
           count(DISTINCT customer_id) AS buyer_count, count(amount) AS order_count,
           coalesce(sum(amount), 0) AS total_revenue
    FROM (SELECT DISTINCT id, customer_tier, lower(trim(email_domain, ' ')) AS email_domain FROM {sql.customer_dimension()})
    LEFT JOIN {sql.SALES} ON id = customer_id
    GROUP BY ALL"""


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer counts and revenue for each monthly registration cohort, by months since registration."""
    inputs = Inputs(spark, data_dir)
    return customers.registration_cohorts(inputs.sales(), inputs.source_customers())


REGISTRATION_COHORTS_SQL = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM source_customers
              WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id))
    SELECT cohort_month, months_since, cohort_size, count(DISTINCT id) AS buyers, buyers / cohort_size AS buyer_share,
           sum(amount) AS total_revenue
    FROM (SELECT *, date_diff('month', cohort_month, order_date::DATE)::INT AS months_since
          FROM {sql.SALES} JOIN members ON id = customer_id)
    WHERE months_since >= 0 GROUP BY cohort_month, months_since, cohort_size"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per buyer with recency, frequency and monetary (RFM) metrics as of the run date."""
    return customers.summarize_customer_orders(
        Inputs(spark, data_dir).sales(), LATER_RUN.date
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
           (DATE '2024-02-29' - last_order::DATE)::INT AS recency_days, count(*) AS order_count,
           sum(amount) AS total_revenue, avg(amount) AS avg_order_value, count(DISTINCT order_date::DATE) AS order_days,
           max(nullif(gap, 0))::INT AS longest_gap_days,
           first(channel ORDER BY uses DESC, channel) FILTER (channel IS NOT NULL) AS main_channel
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, channel) AS uses,
                 order_date::DATE - lag(order_date::DATE) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
          FROM {sql.SALES} WHERE order_date::DATE <= DATE '2024-02-29')
    GROUP BY customer_id"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by shared email addresses to avoid double-counting buyers."""
    return customers.resolve_identity_groups(
        Inputs(spark, data_dir).customer_versions()
    )


CUSTOMER_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT id, lower(trim(email, ' ')) AS address FROM {sql.CUSTOMER_VERSIONS} WHERE id IS NOT NULL),
    links AS (
        SELECT uses.id, other.id AS linked FROM uses JOIN uses AS other USING (address)
        WHERE regexp_full_match(address, '[^@]+@[^@]+')),
    reach AS (
        SELECT DISTINCT id, id AS reached FROM uses
        UNION SELECT reach.id, linked FROM reach JOIN links ON links.id = reached)
    SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id"""
