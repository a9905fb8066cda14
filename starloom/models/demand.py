"""Daily demand baselines per channel, for forecasting and anomaly detection.

Daily revenue is noisy because a few large orders dominate it, while order counts are stable. The model therefore
fits the order count, as a weekday level times a trend, and multiplies it by the channel's mean order value. It works
on one row per channel and day, so every window partition is bounded by the number of dates.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import day_of
from starloom.plans.revenue import drop_undated_sales
from starloom.run import Days

TREND_DAYS = 84
NEIGHBOUR_DAYS = 14
# Approximate relative day-to-day variation beyond sampling noise (overdispersion) that should not trigger an alert.
BASELINE_DAILY_VARIATION = 0.05


def _aggregate_daily_channel_sales(sales: DataFrame, days: Days) -> DataFrame:
    """Aggregate orders, revenue and squared amounts per channel and date, zero-filling missing dates within `days`."""
    metrics = ("orders", "revenue", "squares")
    observed = (
        drop_undated_sales(sales)
        .groupBy("channel", day_of("order_date").alias("date"))
        .agg(F.count("*"), F.sum("amount"), F.sum(F.col("amount") ** 2))
        .toDF("channel", "date", *metrics)
    )
    # Explode a date spine from each channel's first row to avoid a second scan of the sales.
    is_first = F.row_number().over(Window.partitionBy("channel").orderBy("date")) == 1
    date_spine = F.when(
        F.col("is_first"), F.sequence(F.lit(days.first), F.lit(days.last))
    ).otherwise(F.array())
    return (
        observed.withColumn("is_first", is_first)
        .select(
            "channel",
            *metrics,
            F.posexplode(F.array_prepend(date_spine, F.col("date"))).alias(
                "place", "date"
            )
        )
        .groupBy("channel", "date")
        .agg(
            *(
                F.sum(F.when(F.col("place") == 0, F.col(name)).otherwise(0)).alias(name)
                for name in metrics
            )
        )
    )


def _with_baselines(daily_sales: DataFrame, training_days: Days) -> DataFrame:
    """Add per-channel baseline columns estimated from inlier days: weekday_level, order_value, order_square and pace.

    A day is an inlier (`usual`) if its order count is near its weekday's median, which excludes promotions and
    outages. pace is the ratio of an inlier day's orders to its weekday level.
    """
    by_channel = Window.partitionBy("channel")
    by_weekday = Window.partitionBy("channel", F.weekday("date"))
    orders = F.when(
        F.col("date").between(training_days.first, training_days.last), F.col("orders")
    )
    # The square root of a Poisson count has a standard deviation of about 0.5, regardless of its mean.
    sqrt_median = F.sqrt(F.median(orders).over(by_weekday))
    flagged = daily_sales.withColumn(
        "usual", F.abs(F.sqrt(orders) - sqrt_median) <= 2 + 0.2 * sqrt_median
    )

    def inlier_value(name: str) -> Column:
        return F.when(F.col("usual"), F.col(name))

    def leave_one_out_sum(name: str) -> Column:
        # Exclude each day from its own baseline, so that one very large order cannot mask itself.
        return F.sum(inlier_value(name)).over(by_channel) - F.zeroifnull(
            inlier_value(name)
        )

    def mean_per_order(name: str) -> Column:
        return F.zeroifnull(
            F.try_divide(leave_one_out_sum(name), leave_one_out_sum("orders"))
        )

    return flagged.withColumns(
        {
            "weekday_level": F.zeroifnull(
                F.avg(inlier_value("orders")).over(by_weekday)
            ),
            "order_value": mean_per_order("revenue"),
            "order_square": mean_per_order("squares"),
        }
    ).withColumn("pace", F.try_divide(inlier_value("orders"), F.col("weekday_level")))


def forecast_revenue(sales: DataFrame, history: Days, horizon: int = 14) -> DataFrame:
    """Forecast each channel's daily revenue for `horizon` days after the history.

    Also returns actual_revenue and naive_revenue, a seasonal naive forecast that repeats the history's last week.
    """
    date_range = Days(history.first, history.last + dt.timedelta(days=horizon))
    sales_in_range = sales.filter(
        day_of("order_date").between(date_range.first, date_range.last)
    )
    by_channel = Window.partitionBy("channel")
    days_ahead = F.datediff("date", F.lit(history.last))
    recent_pace = F.when(days_ahead > -TREND_DAYS, F.col("pace"))
    trend = (
        F.regr_intercept(recent_pace, days_ahead).over(by_channel)
        + F.regr_slope(recent_pace, days_ahead).over(by_channel) * days_ahead
    )
    forecast = (
        F.col("weekday_level")
        * F.greatest(F.coalesce(trend, F.lit(1.0)), F.lit(0.0))
        * F.col("order_value")
    )
    last_week_revenue = F.when(days_ahead.between(-6, 0), F.col("revenue")).otherwise(
        0.0
    )
    return (
        _with_baselines(
            _aggregate_daily_channel_sales(sales_in_range, date_range), history
        )
        .select(
            "channel",
            "date",
            F.col("revenue").alias("actual_revenue"),
            F.sum(last_week_revenue)
            .over(Window.partitionBy("channel", F.weekday("date")))
            .alias("naive_revenue"),
            forecast.alias("forecast_revenue"),
            F.sum(F.when(days_ahead <= 0, F.col("orders")))
            .over(by_channel)
            .alias("past_orders"),
        )
        .filter((days_ahead > 0) & (F.col("past_orders") > 0))
        .drop("past_orders")
    )


def flag_anomalous_days(
    sales: DataFrame, trading_days: Days, threshold: float = 4.5
) -> DataFrame:
    """Compute z-scores of order count and revenue against their expected values, per channel and day.

    Expected values use the rolling mean pace of nearby inlier days. They are zero outside the trading days, so
    clusters of misdated orders are also detected. is_anomaly is true if either absolute score exceeds the threshold.
    """
    window = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)
    )
    expected_orders = F.when(
        F.col("date").between(trading_days.first, trading_days.last),
        F.col("weekday_level") * F.coalesce(F.avg("pace").over(window), F.lit(1.0)),
    ).otherwise(0.0)
    daily_sales = _with_baselines(
        _aggregate_daily_channel_sales(sales, trading_days), trading_days
    ).withColumns(
        {
            "expected_orders": expected_orders,
            "expected_revenue": expected_orders * F.col("order_value"),
        }
    )
    # Revenue divided by this scale has the variance of a Poisson count.
    scale = F.try_divide("order_square", "order_value")
    order_score = _anscombe_z_score(F.col("orders"), F.col("expected_orders"))
    revenue_score = F.zeroifnull(
        _anscombe_z_score(
            F.try_divide("revenue", scale), F.try_divide("expected_revenue", scale)
        )
    )
    return daily_sales.select(
        "channel",
        "date",
        F.col("orders").alias("order_count"),
        "expected_orders",
        order_score.alias("order_score"),
        F.col("revenue").alias("total_revenue"),
        "expected_revenue",
        revenue_score.alias("revenue_score"),
        (F.greatest(F.abs(order_score), F.abs(revenue_score)) > threshold).alias(
            "is_anomaly"
        ),
    )


def _anscombe_z_score(actual: Column, expected: Column) -> Column:
    """Return the z-score of a count against its expected value, using the Anscombe transform."""
    residual = 2 * (F.sqrt(actual + 3 / 8) - F.sqrt(expected + 3 / 8))
    return residual / F.sqrt(1 + expected * BASELINE_DAILY_VARIATION**2)
