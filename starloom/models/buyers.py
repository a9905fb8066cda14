"""Customer models: clustering, repeat purchase prediction and segment classification.

Features are per-customer sums and counts, so even a hot key is aggregated in parallel to one fixed-width row.
"""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.functions.columns import all_not_null, any_of
from starloom.functions.dates import days_until
from starloom.functions.text import fold
from starloom.models.classify import make_feature, is_held_out, predict_labels
from starloom.plans import star
from starloom.plans.customers import filter_sales_through
from starloom.plans.revenue import drop_undated_sales

LOOK_BACK_DAYS = (7, 14, 28, 56, 112)
# Number of top channels that get their own feature. All other channels share one.
MAIN_CHANNELS = 8


def cluster_buyers(
    sales: DataFrame, as_of: dt.date, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised order count, revenue and recency (RFM)."""
    buyers = materialize(
        filter_sales_through(sales, as_of)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("total_revenue"),
            days_until(F.max("order_date"), as_of).alias("recency_days"),
        ),
        "buyers",
    )
    log_features = [
        F.log("order_count"),
        F.log("total_revenue"),
        F.log1p("recency_days"),
    ]
    stats = buyers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return buyers.withColumn("cluster", F.lit(0))
    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _aggregate_activity(age_days: Column) -> Column:
    """Aggregate a customer's orders before a cutoff date, given each order's age in days at that date."""
    past_age = F.when(age_days > 0, age_days)
    return F.struct(
        F.count(past_age).alias("orders"),
        F.min(past_age).alias("newest"),
        F.max(past_age).alias("oldest"),
        *(
            F.count_if(past_age <= days).alias(f"last_{days}")
            for days in LOOK_BACK_DAYS
        ),
    )


def _activity_features(activity: Column) -> Column:
    daily_rate = activity["orders"] / (activity["oldest"] + LOOK_BACK_DAYS[1])
    return array_to_vector(
        F.array(
            F.log(daily_rate),
            F.log1p(activity["newest"]),
            # Expected number of orders since the last one, at the customer's average daily rate.
            F.log1p(daily_rate * activity["newest"]),
            *(F.log1p(activity[f"last_{days}"]) for days in LOOK_BACK_DAYS),
        )
    )


def predict_repeat_purchases(
    sales: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Return each existing buyer's probability of ordering in the date range, along with the actual outcome.

    A logistic regression is trained on the preceding period of the same length, for which outcomes are known.
    """
    horizon = (last_day - first_day).days + 1
    age_days = days_until("order_date", first_day)
    buyers = materialize(
        drop_undated_sales(sales)
        .groupBy("customer_id")
        .agg(
            _aggregate_activity(age_days).alias("now"),
            _aggregate_activity(age_days - horizon).alias("before"),
            F.bool_or(age_days.between(1 - horizon, 0)).alias("ordered_again"),
        )
        .filter(F.col("now.orders") > 0),
        "buyers",
    )
    training = buyers.filter(F.col("before.orders") > 0).select(
        _activity_features(F.col("before")).alias("features"),
        (F.col("now.orders") > F.col("before.orders")).cast("double").alias("label"),
    )
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-2, predictionCol="probability"
        )
        scored = regression.fit(training).transform(
            buyers.withColumn("features", _activity_features(F.col("now")))
        )
    else:
        scored = buyers.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    return scored.select(
        "customer_id",
        F.col("now.orders").alias("past_orders"),
        "ordered_again",
        "probability",
    )


def _log_bucket_conditions(
    value: Column, buckets_per_doubling: int, num_buckets: int
) -> list[Column]:
    """Return one condition per log-scale bucket. Nulls and values up to 1 go in the first; the last is unbounded."""
    bucket = F.least(
        F.floor(F.log2(F.greatest(value, F.lit(1))) * buckets_per_doubling),
        F.lit(num_buckets - 1),
    )
    return [bucket == index for index in range(num_buckets)]


def _build_order_features(orders: DataFrame) -> DataFrame:
    """Build sparse per-customer features: sale counts by amount, quantity and channel, plus a bucketed total count."""
    channel_counts = (
        orders.filter(star.is_sale()).groupBy(fold("channel").alias("channel")).count()
    )
    main_channels = [
        row.channel
        for row in channel_counts.sort(F.desc("count"), "channel").take(MAIN_CHANNELS)
    ]
    in_channel = [F.col("channel").eqNullSafe(channel) for channel in main_channels]
    conditions = [
        *_log_bucket_conditions(F.col("amount"), 2, 26),
        *_log_bucket_conditions(F.col("quantity"), 1, 6),
        *in_channel,
    ]
    counts = [F.count_if(condition) for condition in (*conditions, ~any_of(in_channel))]
    volume_one_hot = [
        in_bucket.cast("long")
        for in_bucket in _log_bucket_conditions(F.count("*"), 1, 8)
    ]
    dense_features = F.transform(
        F.array(*counts, *volume_one_hot),
        lambda count, index: make_feature(index, count),
    )
    features = F.filter(dense_features, lambda feature: feature["uses"] > 0)
    return star.sales(orders).groupBy("customer_id").agg(features.alias("features"))


def predict_segments(orders: DataFrame, source_customers: DataFrame) -> DataFrame:
    """Predict each buyer's segment from raw orders alone, training on buyers with exactly one known segment."""
    known_segments = (
        source_customers.filter(all_not_null(["id", "segment"]))
        .groupBy(F.col("id").alias("customer_id"))
        .agg(
            F.when(F.min("segment") == F.max("segment"), F.min("segment")).alias(
                "known_segment"
            )
        )
    )
    buyers = materialize(
        _build_order_features(orders).join(known_segments, "customer_id", "left"),
        "buyers",
    )
    buyers = buyers.withColumn("held_out", is_held_out("customer_id"))
    return predict_labels(buyers, "customer_id", "known_segment", "predicted_segment")
