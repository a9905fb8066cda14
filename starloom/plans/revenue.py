"""Revenue reports built on the output of starloom.plans.star.sales.

Sales are pre-aggregated by customer or product before any join, reducing each hot key to one row per period. Windows
run over daily or weekly aggregates, so their partition sizes are bounded by the date range.
"""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import day_of, iso_week_year, month_start, week_start
from starloom.operators.joins import join_null_safe

CUBE_FLAGS = {
    "order_month": "all_months",
    "channel": "all_channels",
    "customer_segment": "all_segments",
}
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def drop_undated_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("order_date").isNotNull())


def monthly_totals(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute order_count and total_revenue, grouped by order_month and the given columns."""
    return sales.groupBy(
        month_start("order_date").alias("order_month"), *group_cols
    ).agg(F.count("*").alias("order_count"), F.sum("amount").alias("total_revenue"))


def _count_versions_by_segment(customers: DataFrame) -> DataFrame:
    """Count record versions per customer and segment."""
    return customers.groupBy(
        F.col("id").alias("customer_id"), F.col("segment").alias("customer_segment")
    ).agg(F.count("*").alias("versions"))


def revenue_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a revenue cube over month, channel and segment, with exact distinct customer counts.

    As in the fact table, an order counts once per valid version of its customer. The all_* flags distinguish a
    rolled-up dimension from a null value in the data.
    """

    def is_first_row(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("customer_id", *partition_cols).orderBy(*order_cols)
            )
            == 1
        )

    # Count only one row per customer in each cube cell. This makes distinct counts additive, so subtotals roll up
    # from the finest grain and no task has to hold state for every (customer, cell) pair.
    flagged = monthly_totals(sales, "channel", "customer_id").repartition("customer_id")
    flagged = flagged.withColumn(
        "first_of_channel", is_first_row(["channel"], ["order_month"])
    )
    flagged = flagged.withColumn(
        "first_of_month", is_first_row(["order_month"], ["channel"])
    )
    flagged = flagged.withColumn(
        "first_of_all", is_first_row([], ["order_month", "channel"])
    )
    segments = _count_versions_by_segment(customers).withColumn(
        "first_segment", is_first_row([], ["customer_segment"])
    )

    def aggregate_grouping_set(
        all_months: bool, all_channels: bool, all_segments: bool
    ) -> Column:
        if all_months:
            is_counted = F.col("first_of_all" if all_channels else "first_of_channel")
        else:
            is_counted = F.col("first_of_month") if all_channels else F.lit(True)
        if all_segments:
            is_counted &= F.coalesce("first_segment", F.lit(True))
        flags = zip(CUBE_FLAGS.values(), (all_months, all_channels, all_segments))
        version_count = F.coalesce("versions", F.lit(1))
        return F.struct(
            *(F.lit(is_rolled_up).alias(flag) for flag, is_rolled_up in flags),
            *(
                F.sum(F.col(name) * version_count).alias(name)
                for name in ("total_revenue", "order_count")
            ),
            F.count_if(is_counted).alias("customers"),
        )

    grouping_sets = F.array(
        *starmap(aggregate_grouping_set, product((False, True), repeat=len(CUBE_FLAGS)))
    )
    return (
        flagged.join(segments, "customer_id", "left")
        .groupBy(*CUBE_FLAGS)
        .agg(grouping_sets.alias("subsets"))
        .select(*CUBE_FLAGS, F.inline("subsets"))
        .withColumns(
            {
                dimension: F.when(~F.col(flag), F.col(dimension))
                for dimension, flag in CUBE_FLAGS.items()
            }
        )
        .groupBy(*CUBE_FLAGS, *CUBE_FLAGS.values())
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("order_count").alias("order_count"),
            (F.sum("total_revenue") / F.sum("order_count")).alias("avg_order_value"),
            F.sum("customers").alias("unique_customers"),
        )
    )


def weekly_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue per ISO week and channel, compared with the previous calendar week."""
    weekly_totals = (
        drop_undated_sales(sales)
        .groupBy(week_start("order_date").alias("week_start"), "channel")
        .agg(
            F.sum("amount").alias("total_revenue"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    previous_week_window = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_revenue = F.sum("total_revenue").over(previous_week_window)
    return weekly_totals.select(
        "week_start",
        "channel",
        iso_week_year("week_start").alias("week_year"),
        F.weekofyear("week_start").alias("order_week"),
        "total_revenue",
        "order_count",
        "unique_customers",
        previous_revenue.alias("previous_revenue"),
        (F.col("total_revenue") / previous_revenue).alias("revenue_ratio"),
    )


def rolling_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    """Compute trailing revenue, orders and distinct customers, plus month-to-date revenue, per channel and order date.

    Each day a customer orders emits a +1 delta, followed by a -1 when that day leaves the window or the customer next
    orders, whichever comes first. The running sum of the deltas is the exact distinct count for any window length.
    """
    daily_customer_totals = (
        drop_undated_sales(sales)
        .groupBy("channel", "customer_id", day_of("order_date").alias("date"))
        .agg(F.sum("amount").alias("revenue"), F.count("*").alias("orders"))
    )
    next_order_date = F.lead("date").over(
        Window.partitionBy("channel", "customer_id").orderBy("date")
    )
    entry_delta = F.struct("date", F.lit(1).alias("buyers"), "revenue", "orders")
    exit_delta = F.struct(
        F.col("until").alias("date"),
        F.lit(-1).alias("buyers"),
        F.lit(0).alias("revenue"),
        F.lit(0).alias("orders"),
    )
    daily_deltas = (
        daily_customer_totals.withColumn(
            "until", F.least(next_order_date, F.date_add("date", days))
        )
        .select("channel", F.inline(F.array(entry_delta, exit_delta)))
        .groupBy("channel", "date")
        .agg(*(F.sum(name).alias(name) for name in ("buyers", "revenue", "orders")))
    )
    cumulative_window = Window.partitionBy("channel").orderBy(F.unix_date("date"))
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    month_to_date_window = Window.partitionBy("channel", month_start("date")).orderBy(
        "date"
    )
    return (
        daily_deltas.select(
            "date",
            "channel",
            "orders",
            F.col("revenue").alias("day_revenue"),
            F.sum("revenue").over(trailing_window).alias(f"revenue_{days}d"),
            F.sum("orders").over(trailing_window).alias(f"orders_{days}d"),
            F.sum("buyers").over(cumulative_window).alias(f"unique_customers_{days}d"),
        )
        .filter(F.col("orders") > 0)
        .withColumn(
            "month_to_date_revenue", F.sum("day_revenue").over(month_to_date_window)
        )
        .drop("orders")
    )


def top_customers(sales: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by revenue per month and segment, with their revenue share.

    Revenue is rounded to cents for ranking, so floating-point summation order cannot affect ties.
    """
    group_cols = ["order_month", "customer_segment"]
    customer_totals = monthly_totals(drop_undated_sales(sales), "customer_id").join(
        _count_versions_by_segment(customers), "customer_id", "left"
    )
    # Spark pushes a row_number filter down as a per-task limit, so no task receives all of a segment's customers.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.round("total_revenue", 2).desc(), "customer_id"
    )
    top_ranked = customer_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    segment_totals = customer_totals.groupBy(*group_cols).agg(
        F.sum("total_revenue").alias("segment_revenue")
    )
    return join_null_safe(top_ranked, segment_totals, group_cols, "inner").select(
        *group_cols,
        "place",
        "customer_id",
        "order_count",
        "total_revenue",
        (F.col("total_revenue") / F.col("segment_revenue")).alias("revenue_share"),
    )


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue and units per product category. Duplicate products use their minimum category."""
    catalogue = products.groupBy(F.col("id").alias("product_id")).agg(
        F.min("category").alias("category"), F.lit(True).alias("listed")
    )
    product_totals = sales.groupBy(
        month_start("order_date").alias("order_month"), "product_id"
    ).agg(
        F.sum("amount").alias("revenue"),
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
    )
    return (
        product_totals.join(catalogue, "product_id", "left")
        .groupBy(
            "order_month", F.col("listed").isNotNull().alias("in_catalogue"), "category"
        )
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("total_units_sold"),
            F.count("product_id").alias("products_sold"),
        )
    )


def amount_quantiles(sales: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute approximate order amount quantiles per month and channel using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), int(1 / relative_error)
    )
    return (
        sales.groupBy(month_start("order_date").alias("order_month"), "channel")
        .agg(F.count("*").alias("order_count"), approx_quantiles.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
