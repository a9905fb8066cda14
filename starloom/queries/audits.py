"""Data quality queries that profile the inputs and audit the load jobs."""

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.files import create_scratch_dir
from starloom.functions.columns import all_not_null
from starloom.jobs.ingest import gate_rows
from starloom.operators.cleaning import cleaning_counts, meets_completeness_threshold
from starloom.operators.summaries import (
    find_frequent_values,
    profile_columns,
    union_with_label,
    union_all,
)
from starloom.operators.versions import find_conflicting_keys
from starloom.plans import audits, corrections
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import Inputs

# Maps each lake input to (column list, source relation, required columns).
_LAKE_INPUTS = {
    "orders": (sql.ORDER_COLUMNS, "raw_orders", ("order_id", "customer_id", "amount")),
    "customers": (sql.CUSTOMER_COLUMNS, sql.ACTIVE_CUSTOMERS, ("id", "email")),
    "articles": (sql.ARTICLE_COLUMNS, "raw_articles", ("article_id",)),
}


def _all_not_null_sql(names: tuple[str, ...]) -> str:
    return " AND ".join(["true", *(f"{name} IS NOT NULL" for name in names)])


def orders_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write passed and rejected orders separately, and return each distinct order with its row count and verdict."""
    orders = Inputs(spark, data_dir).orders().select(*schemas.ORDERS.columns)
    return union_all(
        gate_rows(orders, schemas.ORDERS.required, create_scratch_dir(spark, "gate"))
    )


ORDERS_QUALITY_GATE_SQL = f"""
    SELECT {sql.ORDER_COLUMNS}, count(*) AS copies,
           CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN customer_id IS NULL THEN 'missing_customer_id'
                WHEN amount IS NULL THEN 'missing_amount' ELSE 'passed' END AS verdict
    FROM raw_orders GROUP BY ALL"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and incomplete rows removed from each input of the lake and CSV jobs."""
    inputs = Inputs(spark, data_dir)
    lake_counts = {
        table.name: cleaning_counts(df, all_not_null(table.required))
        for table, df in inputs.lake_inputs()
    }
    csv_inputs = {"orders": inputs.csv_orders(), "customers": inputs.csv_customers()}
    csv_counts = {
        name: cleaning_counts(df, meets_completeness_threshold(df.schema))
        for name, df in csv_inputs.items()
    }
    return union_with_label(
        {
            "lake": union_with_label(lake_counts, "table_name"),
            "csv": union_with_label(csv_counts, "table_name"),
        },
        "rule_set",
    )


CLEANING_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{rule_set}' AS rule_set, '{table}' AS table_name, total AS rows_before, total - different AS repeats,
               different - kept AS incomplete, kept AS rows_after
        FROM (SELECT (SELECT count(*) FROM {source}) AS total, count(*) AS different, count(*) FILTER ({is_complete}) AS kept
              FROM (SELECT DISTINCT {columns} FROM {source}))"""
    for rule_set, table, columns, source, is_complete in (
        *(
            ("lake", name, columns, source, _all_not_null_sql(required))
            for name, (columns, source, required) in _LAKE_INPUTS.items()
        ),
        (
            "csv",
            "orders",
            "*",
            sql.CSV_CELLS,
            f"{sql.count_non_null(sql.CSV_COLUMNS)} >= 3",
        ),
        (
            "csv",
            "customers",
            "*",
            sql.CSV_CUSTOMERS,
            f"{sql.count_non_null('id, name, email, created_at')} >= 2",
        ),
    )
)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per required column, attributing each row to its first failed null check."""
    inputs = Inputs(spark, data_dir).lake_inputs()
    return union_with_label(
        {table.name: audits.count_null_rejections(df, table) for table, df in inputs},
        "table_name",
    )


NULL_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {index + 1} AS check_order, count(*) AS null_rows
        FROM (SELECT DISTINCT {columns} FROM {source}) WHERE {name} IS NULL AND {_all_not_null_sql(required[:index])}"""
    for table, (columns, source, required) in _LAKE_INPUTS.items()
    for index, name in enumerate(required)
)


def coercion_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CSV value patterns that silently become null when amounts, quantities and dates are cast."""
    return audits.summarize_coercion_failures(
        Inputs(spark, data_dir).read(schemas.CSV_ORDERS)
    )


COERCION_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, regexp_replace({name}, '[0-9]', '9', 'g') AS shape, count(*) AS failed_cells,
               count(DISTINCT {name}) AS distinct_values, min({name}) AS example
        FROM {sql.CSV_CELLS} WHERE {name} IS NOT NULL AND ({parse(name)}) IS NULL GROUP BY ALL"""
    for name, parse in (
        ("amount", sql.number),
        ("quantity", sql.number),
        ("order_date", sql.timestamp),
    )
)


def conflicting_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that still have multiple versions after cleaning, and the columns that differ between them."""
    inputs = Inputs(spark, data_dir).lake_inputs()
    return union_with_label(
        {table.name: find_conflicting_keys(df, table.key) for table, df in inputs},
        "table_name",
    )


def _differing_columns_sql(columns: str) -> str:
    names = sorted(columns.split(", "))
    return ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in names
    )


CONFLICTING_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS versions,
               concat_ws(',', {_differing_columns_sql(columns)}) AS differing_columns
        FROM (SELECT DISTINCT {columns} FROM {source}) WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, (columns, source, (key, *_)) in _LAKE_INPUTS.items()
)


def customer_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the order-customer join, reporting unmatched revenue by cause and revenue duplicated by fan-out."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_customer_matches(inputs.orders(), inputs.source_customers())


_CUSTOMER_VERSIONS = f"(SELECT id AS customer_id, count(*) AS versions FROM {sql.VALID_CUSTOMERS} GROUP BY id)"
CUSTOMER_MATCH_REPORT_SQL = f"""
    SELECT order_month, match_status, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
           sum(amount) AS total_revenue, sum(amount * coalesce(versions, 1)) AS fact_revenue
    FROM (SELECT *, {sql.ORDER_MONTH} AS order_month,
                 CASE WHEN versions = 1 THEN 'matched' WHEN versions > 1 THEN 'multiplied'
                      WHEN customer_id IN (SELECT id FROM source_customers WHERE active) THEN 'no_email'
                      WHEN customer_id IN (SELECT id FROM source_customers) THEN 'inactive'
                      ELSE 'unknown' END AS match_status
          FROM {sql.SALES} LEFT JOIN {_CUSTOMER_VERSIONS} USING (customer_id))
    GROUP BY ALL"""


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's order row counts between the raw input and the fact table."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_batches(inputs.orders(), inputs.source_customers())


BATCH_RECONCILIATION_SQL = f"""
    WITH delivered AS (SELECT batch_date, count(*) AS raw_rows FROM raw_orders GROUP BY ALL),
    different AS (
        SELECT batch_date, count(*) AS different_rows,
               count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR amount IS NULL) AS incomplete,
               count(*) FILTER (order_id IS NOT NULL AND customer_id IS NOT NULL AND amount <= 0) AS non_positive,
               count(*) FILTER ({sql.IS_VALID_ORDER}) AS valid
        FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY batch_date),
    loaded AS (
        SELECT batch_date, count(*) AS loaded_rows, count(*) FILTER (NOT isfinite(amount)) AS non_finite,
               sum(amount) FILTER (isfinite(amount)) AS revenue
        FROM {sql.fact(within="batch_date,")} GROUP BY batch_date)
    SELECT batch_date, raw_rows, raw_rows - different_rows AS repeats, incomplete, non_positive,
           coalesce(loaded_rows, 0) - valid AS join_extra, coalesce(loaded_rows, 0) AS fact_rows,
           coalesce(non_finite, 0) AS non_finite, coalesce(revenue, 0) AS fact_revenue
    FROM delivered JOIN different USING (batch_date) LEFT JOIN loaded USING (batch_date)"""


def band_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cleaning and banding rules of the CSV and lake jobs on the same orders."""
    return audits.compare_band_rules(Inputs(spark, data_dir).orders())


BAND_RULE_COMPARISON_SQL = f"""
    SELECT CASE WHEN {sql.IS_VALID_ORDER} THEN {sql.LAKE_BAND} ELSE 'dropped' END AS lake_outcome,
           CASE WHEN {sql.count_non_null(sql.ORDER_COLUMNS)} - coalesce(isnan(amount)::INT, 0) < 4 THEN 'dropped'
                ELSE coalesce({sql.CSV_BAND}, 'unbanded') END AS csv_outcome,
           count(*) AS order_count, coalesce(sum(amount) FILTER (amount > 0 AND isfinite(amount)), 0) AS total_revenue
    FROM (SELECT DISTINCT {sql.ORDER_COLUMNS} FROM raw_orders) GROUP BY 1, 2"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's arrival delays, redelivered orders and number of earlier dates to reprocess."""
    return audits.summarize_late_arrivals(Inputs(spark, data_dir).orders())


LATE_ARRIVAL_REPORT_SQL = """
    SELECT batch_date, count(*) AS row_count, count(*) FILTER (NOT is_first) AS redelivered,
           count(*) FILTER (is_first AND delay IS NULL) AS undated, count(*) FILTER (is_first AND delay < 0) AS early,
           count(*) FILTER (is_first AND delay = 0) AS on_time, count(*) FILTER (is_first AND delay > 0) AS late,
           median(delay) FILTER (is_first AND delay > 0) AS median_delay,
           max(delay) FILTER (is_first AND delay > 0) AS max_delay,
           count(DISTINCT order_date::DATE) FILTER (is_first AND delay > 0) AS days_touched
    FROM (SELECT *, (batch_date - order_date::DATE)::INT AS delay,
                 batch_date = min(batch_date) OVER (PARTITION BY order_id) AS is_first
          FROM (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL))
    GROUP BY batch_date"""


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's reported revenue comes from superseded order versions."""
    return corrections.revenue_overstatement(Inputs(spark, data_dir).orders())


REVENUE_OVERSTATEMENT_SQL = f"""
    WITH replaced AS (FROM {sql.VALID_ORDERS} EXCEPT SELECT {sql.ORDER_COLUMNS} FROM {sql.CURRENT_ORDERS})
    SELECT {sql.ORDER_MONTH} AS order_month, count(*) FILTER (reported) AS reported_orders,
           sum(amount) FILTER (reported) AS reported_revenue, count(*) FILTER (NOT reported) AS replaced_orders,
           coalesce(sum(amount) FILTER (NOT reported), 0) AS replaced_revenue,
           replaced_revenue / reported_revenue AS replaced_share
    FROM (SELECT *, true AS reported FROM {sql.VALID_ORDERS} UNION ALL SELECT *, false FROM replaced)
    WHERE isfinite(amount) GROUP BY 1"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order corrections by status transition, with average days elapsed and net amount change."""
    return corrections.status_transitions(Inputs(spark, data_dir).orders())


_OLDEST_FIRST = ", ".join(
    f"{name} NULLS FIRST" for name in sql.CORRECTION_PRECEDENCE.split(", ")
)
ORDER_STATUS_TRANSITIONS_SQL = f"""
    SELECT from_status, status AS to_status, count(*) AS corrections, avg(days) AS avg_days_between,
           coalesce(sum(change) FILTER (isfinite(change)), 0) AS amount_change
    FROM (SELECT status, lag(status) OVER history AS from_status, amount - lag(amount) OVER history AS change,
                 batch_date - lag(batch_date) OVER history AS days
          FROM (SELECT {sql.ORDER_COLUMNS}, max(batch_date) AS batch_date FROM raw_orders
                WHERE order_id IS NOT NULL GROUP BY ALL)
          WINDOW history AS (PARTITION BY order_id ORDER BY {_OLDEST_FIRST}))
    WHERE days IS NOT NULL GROUP BY ALL"""


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches whose null rates or order size distribution drift from the previous four weeks."""
    return audits.detect_batch_drift(Inputs(spark, data_dir).orders())


_TRAITS = {
    **{f"null_{name}": f"{name} IS NULL" for name in sql.ORDER_COLUMNS.split(", ")},
    "amount_not_positive": "amount <= 0",
    **{
        f"amount_{band}": f"{sql.CSV_BAND} = '{band}'"
        for band in ("klein", "mittel", "groß", "enterprise")
    },
}
_TRAIT_COUNTS = " UNION ALL ".join(
    f"""SELECT batch_date, '{name}' AS trait, count(*) AS row_count, count(*) FILTER ({condition}) AS hits
        FROM raw_orders GROUP BY batch_date"""
    for name, condition in _TRAITS.items()
)
DELIVERY_DRIFT_REPORT_SQL = f"""
    WITH counts AS ({_TRAIT_COUNTS})
    SELECT * EXCLUDE (rows_before),
           2 * (asin(sqrt(share)) - asin(sqrt(baseline_share))) / sqrt(1 / row_count + 1 / rows_before) AS score,
           coalesce(abs(score) > 4, false) AS drifted
    FROM (SELECT counts.batch_date, counts.trait, counts.row_count, counts.hits / counts.row_count AS share,
                 sum(past.hits) / sum(past.row_count) AS baseline_share, sum(past.row_count) AS rows_before
          FROM counts LEFT JOIN counts AS past
              ON past.trait = counts.trait AND counts.batch_date - past.batch_date BETWEEN 1 AND 28
          GROUP BY ALL)"""

_PROFILED = (schemas.RAW_ORDERS, schemas.SOURCE_CUSTOMERS, schemas.RAW_ARTICLES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null count, cardinality, skew and maximum length for every column of the three raw inputs."""
    inputs = Inputs(spark, data_dir)
    return union_with_label(
        {table.name: profile_columns(inputs.read(table)) for table in _PROFILED},
        "table_name",
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               (SELECT coalesce(max(uses), 0) FROM (SELECT count({name}) AS uses FROM {table.name} GROUP BY {name}))
                   AS top_count,
               max(CASE WHEN typeof({name}) = 'VARCHAR' THEN length({name}::VARCHAR) END)::INT AS max_length
        FROM {table.name}"""
    for table in _PROFILED
    for name in table.columns
)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for at least 1% of raw orders, with approximate counts."""
    return find_frequent_values(
        Inputs(spark, data_dir).orders(), ["customer_id", "product_id"]
    )
