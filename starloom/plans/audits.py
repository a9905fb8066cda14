"""Data quality and reconciliation reports for the load jobs. All reports take raw, uncleaned input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.bands import ORDER_SIZES
from starloom.functions.columns import all_not_null, first_match, is_finite, sum_or_zero
from starloom.functions.dates import day_of, month_start
from starloom.functions.text import (
    mask_digits,
    null_if_missing,
    parse_number,
    parse_timestamp,
)
from starloom.operators.cleaning import (
    deduplicate_with_counts,
    meets_completeness_threshold,
    null_metrics,
)
from starloom.plans.extracts import active_customers
from starloom.plans.star import is_valid_order, sales, valid_customers
from starloom.schemas import CUSTOMERS, ORDERS, Table

COERCIONS = {
    "amount": parse_number,
    "quantity": parse_number,
    "order_date": parse_timestamp,
}


def count_null_rejections(df: DataFrame, table: Table) -> DataFrame:
    """Count distinct rejected rows per required column, attributing each row to its first null column."""
    # Complete rows don't affect the counts, so filter first and shuffle only the few rejected rows.
    rejected = (
        df.select(*table.columns).filter(~all_not_null(table.required)).distinct()
    )
    column_metrics = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("check_order"),
            F.col(f"missing_{name}").alias("null_rows"),
        )
        for position, name in enumerate(table.required, start=1)
    )
    return rejected.agg(*null_metrics(table.required)).select(
        F.inline(F.array(*column_metrics))
    )


def summarize_coercion_failures(csv_orders: DataFrame) -> DataFrame:
    """Summarize values that are silently coerced to null, grouped by column and digit-masked pattern."""
    unparseable = csv_orders.select(
        *(
            F.when(parse(F.col(name)).isNull(), null_if_missing(F.col(name))).alias(
                name
            )
            for name, parse in COERCIONS.items()
        )
    )
    return (
        unparseable.unpivot([], None, "column_name", "text")
        .filter(F.col("text").isNotNull())
        .groupBy("column_name", mask_digits("text").alias("shape"))
        .agg(
            F.count("*").alias("failed_cells"),
            F.count_distinct("text").alias("distinct_values"),
            F.min("text").alias("example"),
        )
    )


def _fact_rows_per_order() -> Column:
    """Return an order's join fan-out: one fact row per valid customer version, or one if there is no match."""
    return F.greatest("versions", F.lit(1))


def summarize_customer_matches(
    orders: DataFrame, source_customers: DataFrame
) -> DataFrame:
    """Summarize monthly revenue by customer match status: one match, multiple matches, or the reason for no match."""
    is_valid = F.col("active") & all_not_null(CUSTOMERS.required)
    customers = source_customers.groupBy(F.col("id").alias("customer_id")).agg(
        F.count_distinct(F.when(is_valid, F.struct(*CUSTOMERS.columns))).alias(
            "versions"
        ),
        F.bool_or("active").alias("active"),
    )
    # Pre-aggregate to one row per customer and month to avoid a skewed join.
    customer_totals = (
        sales(orders)
        .groupBy(month_start("order_date").alias("order_month"), "customer_id")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    )
    match_status = first_match(
        {
            "matched": F.col("versions") == 1,
            "multiplied": F.col("versions") > 1,
            "no_email": F.col("active"),
            "inactive": F.col("versions").isNotNull(),
        },
        otherwise="unknown",
    )
    return (
        customer_totals.join(customers, "customer_id", "left")
        .groupBy("order_month", match_status.alias("match_status"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.count("*").alias("customer_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum(F.col("revenue") * _fact_rows_per_order()).alias("fact_revenue"),
        )
    )


def reconcile_batches(raw_orders: DataFrame, source_customers: DataFrame) -> DataFrame:
    """Reconcile row counts per batch: raw_rows - repeats - incomplete - non_positive + join_extra = fact_rows."""
    is_complete = all_not_null(ORDERS.required)
    is_valid = is_valid_order()
    has_finite_amount = is_finite(F.col("amount"))
    # Pre-aggregate to one row per customer and batch to avoid a skewed join.
    customer_totals = (
        deduplicate_with_counts(raw_orders)
        .groupBy("batch_date", "customer_id")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.count_if(~is_complete).alias("incomplete"),
            F.count_if(is_complete & ~is_valid).alias("non_positive"),
            F.count_if(is_valid).alias("valid"),
            F.count_if(is_valid & ~has_finite_amount).alias("non_finite"),
            F.sum(F.when(is_valid & has_finite_amount, F.col("amount"))).alias(
                "revenue"
            ),
        )
    )
    version_counts = (
        valid_customers(active_customers(source_customers))
        .groupBy(F.col("id").alias("customer_id"))
        .agg(F.count("*").alias("versions"))
    )
    fan_out = _fact_rows_per_order()
    return (
        customer_totals.join(version_counts, "customer_id", "left")
        .groupBy("batch_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("raw_rows", "repeats", "incomplete", "non_positive")
            ),
            F.sum(F.col("valid") * (fan_out - 1)).alias("join_extra"),
            F.sum(F.col("valid") * fan_out).alias("fact_rows"),
            F.sum(F.col("non_finite") * fan_out).alias("non_finite"),
            sum_or_zero(F.col("revenue") * fan_out).alias("fact_revenue"),
        )
    )


def compare_band_rules(orders: DataFrame) -> DataFrame:
    """Cross-tabulate order counts and revenue by outcome under the lake's rules and the CSV job's rules."""
    amount = F.col("amount")
    lake_outcome = F.when(is_valid_order(), ORDER_SIZES.left_closed(amount)).otherwise(
        "dropped"
    )
    csv_band = F.coalesce(ORDER_SIZES.right_closed(amount), F.lit("unbanded"))
    csv_outcome = F.when(
        meets_completeness_threshold(ORDERS.schema), csv_band
    ).otherwise("dropped")
    return (
        orders.select(*ORDERS.columns)
        .distinct()
        .groupBy(lake_outcome.alias("lake_outcome"), csv_outcome.alias("csv_outcome"))
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero(F.when((amount > 0) & is_finite(amount), amount)).alias(
                "total_revenue"
            ),
        )
    )


def summarize_late_arrivals(raw_orders: DataFrame) -> DataFrame:
    """Summarize each batch's redelivered orders, arrival delays of new orders and number of past dates affected."""
    delay = F.datediff("batch_date", day_of("order_date"))
    # Pre-aggregate to one row per order, batch and order date so that orders with many versions don't skew the window.
    arrivals = (
        raw_orders.filter(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id", "batch_date", delay.alias("delay"))
        .agg(F.count("*").alias("rows"))
    )
    arrival_conditions = {
        "redelivered": F.col("batch_date")
        > F.min("batch_date").over(Window.partitionBy("order_id")),
        "undated": F.col("delay").isNull(),
        "early": F.col("delay") < 0,
        "on_time": F.col("delay") == 0,
        "late": F.col("delay") > 0,
    }
    histogram = (
        arrivals.withColumn("kind", first_match(arrival_conditions))
        .groupBy(
            "batch_date",
            "kind",
            F.when(F.col("kind") == "late", F.col("delay")).alias("days_late"),
        )
        .agg(F.sum("rows").alias("rows"))
    )
    return histogram.groupBy("batch_date").agg(
        F.sum("rows").alias("row_count"),
        *(
            sum_or_zero(F.when(F.col("kind") == kind, F.col("rows"))).alias(kind)
            for kind in arrival_conditions
        ),
        F.percentile("days_late", 0.5, F.col("rows")).alias("median_delay"),
        F.max("days_late").alias("max_delay"),
        F.count("days_late").alias("days_touched"),
    )


def detect_batch_drift(
    raw_orders: DataFrame, baseline_days: int = 28, threshold: float = 4
) -> DataFrame:
    """Detect drift by comparing each batch's null rates and amount distribution with a trailing baseline.

    `score` is the z-score of the difference in proportions, or null without a baseline. `drifted` is true when its
    absolute value exceeds the threshold. This catches upstream changes that would pass validation, such as a source
    that starts omitting a column or sending cents instead of euros.
    """
    amount = F.col("amount")
    indicators = {
        **{f"null_{name}": F.col(name).isNull() for name in ORDERS.columns},
        "amount_not_positive": amount <= 0,
        **{
            f"amount_{band}": ORDER_SIZES.right_closed(amount) == band
            for band in ORDER_SIZES.labels
        },
    }
    counts = (
        raw_orders.groupBy("batch_date")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(cond).alias(name) for name, cond in indicators.items()),
        )
        .unpivot(["batch_date", "row_count"], list(indicators), "trait", "trait_rows")
    )
    baseline_window = (
        Window.partitionBy("trait")
        .orderBy(F.unix_date("batch_date"))
        .rangeBetween(-baseline_days, -1)
    )
    total = F.col("row_count")
    matches = F.col("trait_rows")
    baseline_total = F.sum(total).over(baseline_window)
    baseline_matches = F.sum(matches).over(baseline_window)
    share = matches / total
    baseline_share = baseline_matches / baseline_total
    # The arcsine square root transform makes a proportion's variance depend only on the row count, even near 0 and 1.
    z_score = (
        2
        * (F.asin(F.sqrt(share)) - F.asin(F.sqrt(baseline_share)))
        / F.sqrt(1 / total + 1 / baseline_total)
    )
    return counts.select(
        "batch_date",
        "trait",
        "row_count",
        share.alias("share"),
        baseline_share.alias("baseline_share"),
        z_score.alias("score"),
        F.coalesce(F.abs(z_score) > threshold, F.lit(False)).alias("drifted"),
    )
