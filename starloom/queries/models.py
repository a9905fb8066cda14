"""Model predictions. Each model is trained on historical data, and its output includes actuals where available."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.models import articles, buyers, demand, recommend
from starloom.plans import editorial, star
from starloom.queries.inputs import LATER_RUN, RUN, Inputs
from starloom.run import Days

PREDICTED_MONTH = Days(dt.date(2024, 2, 1), dt.date(2024, 2, 29))
FORECAST_HISTORY = Days(dt.date(2023, 9, 1), dt.date(2024, 2, 15))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five groups by recency, frequency and monetary value, to complement segments and tiers."""
    return buyers.cluster_buyers(Inputs(spark, data_dir).sales(), LATER_RUN.date)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of ordering again next month."""
    return buyers.predict_repeat_purchases(
        Inputs(spark, data_dir).sales(), PREDICTED_MONTH.first, PREDICTED_MONTH.last
    )


def customer_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's segment from their orders, to suggest values for missing segments."""
    inputs = Inputs(spark, data_dir)
    return buyers.predict_segments(inputs.orders(), inputs.source_customers())


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily revenue per channel, alongside actuals and a previous-week baseline."""
    return demand.forecast_revenue(Inputs(spark, data_dir).sales(), FORECAST_HISTORY)


def revenue_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected orders and revenue per channel and day, and flag anomalies."""
    inputs = Inputs(spark, data_dir)
    start_date, end_date = (
        inputs.orders().agg(F.min("batch_date"), F.max("batch_date")).first()
    )
    return demand.flag_anomalous_days(
        inputs.sales(), Days(start_date or RUN.date, end_date or RUN.date)
    )


def article_views_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict views for each new article, so that editors can see which ones beat expectations."""
    return articles.predict_views(
        editorial.get_latest_articles(Inputs(spark, data_dir).articles()),
        PREDICTED_MONTH.first,
    )


def article_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's category from its title, to suggest values for missing categories."""
    return articles.predict_categories(
        editorial.get_latest_articles(Inputs(spark, data_dir).articles())
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products to each buyer for next month, excluding their previous purchases."""
    in_training_period = F.col("order_date") < timestamp_literal(PREDICTED_MONTH.first)
    purchases = (
        Inputs(spark, data_dir)
        .orders()
        .filter(star.is_sale() & F.col("product_id").isNotNull() & in_training_period)
    )
    return recommend.recommend_products(purchases)
