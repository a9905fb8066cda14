"""Tests that models outperform simple baselines on held-out data without data leakage."""

import datetime as dt
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.models import articles, buyers, demand, recommend
from starloom.plans import editorial, star
from starloom.queries import models
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import Inputs
from starloom.run import Days
from starloom.schemas import RAW_ARTICLES, RAW_ORDERS
from tests.compare import assert_same_rows, connect
from tests.rows import make_article, parse_timestamp, day, create_df, make_order, table

FEBRUARY = models.PREDICTED_MONTH


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.001")


def test_clusters_have_low_inertia_and_converge(spark, data_dir):
    result = models.customer_clusters(spark, data_dir).toPandas()
    features = np.log(
        np.column_stack(
            [result.order_count, result.total_revenue, result.recency_days + 1]
        )
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), result.cluster].sum()
        <= 0.35 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() >= 0.95


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 5.0], [5.0, 5.0, 9.0]])
def test_identical_buyers_share_cluster_with_fewer_buyers_than_clusters(spark, amounts):
    orders_df = table(
        spark,
        RAW_ORDERS,
        (make_order(customer_id=f"C{n}", amount=x) for n, x in enumerate(amounts)),
    )
    result = buyers.cluster_buyers(star.sales(orders_df), FEBRUARY.last).toPandas()
    assert len(result) == len(amounts)
    assert len(result[["total_revenue", "cluster"]].drop_duplicates()) == len(
        set(amounts)
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_repeat_purchase_model_beats_auc_and_brier_score_baselines(spark, data_dir):
    result = models.repeat_purchase_model(spark, data_dir).toPandas()
    labels = result.ordered_again
    assert result.probability.between(0, 1).all()
    assert (
        area_under_curve(result.probability, labels)
        >= area_under_curve(result.past_orders, labels) + 0.03
    )
    assert ((result.probability - labels) ** 2).mean() <= 0.8 * labels.astype(
        float
    ).var(ddof=0)
    expected = connect(data_dir).sql(f"""
        SELECT customer_id, count(*) FILTER (order_date < DATE '2024-02-01') AS past,
               bool_or({sql.ORDER_MONTH} = DATE '2024-02-01')
        FROM {sql.SALES} GROUP BY customer_id HAVING past > 0""")
    assert_same_rows(
        result.drop(columns="probability").itertuples(index=False), expected.fetchall()
    )


@pytest.mark.parametrize(
    ("query", "label", "margin"),
    [
        (models.customer_segment_model, "segment", 0.15),
        (models.article_category_model, "category", 0.3),
    ],
)
def test_holdout_accuracy_beats_majority_class_baseline(
    spark, data_dir, query, label, margin
):
    result = query(spark, data_dir).toPandas()
    actual = result[f"known_{label}"]
    predicted = result[f"predicted_{label}"]
    assert set(predicted) <= set(actual[~result.held_out].dropna())
    holdout_mask = result.held_out & actual.notna()
    assert (actual == predicted)[holdout_mask].mean() >= actual[
        holdout_mask
    ].value_counts(normalize=True).max() + margin


@pytest.mark.parametrize(
    ("taught", "expected"), [([], None), (["tor"], "tor"), (["tor", "kurs"], "kurs")]
)
def test_holdout_categories_are_excluded_from_training(spark, taught, expected):
    rows = [
        make_article(f"{word}1", title=word, category=f" {word.upper()}")
        for word in taught
    ]
    rows += [
        make_article("A5", title="Kurs!", category="secret"),
        make_article("A6", title="", category=" "),
    ]
    predictions_df = articles.predict_categories(
        table(spark, RAW_ARTICLES, rows)
    ).where("held_out")
    assert_same_rows(predictions_df, [("A5", "secret", True, expected)])


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    result = models.daily_revenue_forecast(spark, data_dir)
    error_exprs = (
        F.sum(F.abs(F.col(name) - F.col("actual_revenue")))
        for name in ("forecast_revenue", "naive_revenue")
    )
    model_error, baseline_error, min_forecast = result.agg(
        *error_exprs, F.min("forecast_revenue")
    ).first()
    assert model_error < baseline_error and min_forecast >= 0
    expected = connect(data_dir).sql(
        f"""
        SELECT channel, DATE '2024-02-16' + ahead AS date, coalesce(sum(amount) FILTER (day = date), 0),
               coalesce(sum(amount) FILTER (day = DATE '2024-02-09' + ahead % 7), 0)
        FROM (SELECT *, order_date::DATE AS day, unnest(range(14))::INT AS ahead,
                     DATE '2024-02-16' + ahead AS date FROM {sql.SALES})
        GROUP BY 1, 2 HAVING bool_or(day BETWEEN DATE '2023-09-01' AND DATE '2024-02-15')"""
    )
    assert_same_rows(result.drop("forecast_revenue"), expected.fetchall())


def test_anomaly_detection_flags_spike_outage_and_outlier_order_but_not_weekly_seasonality(
    spark,
):
    date_range = Days(day("2024-01-01"), day("2024-03-10"))
    anomalous_volumes = {
        day("2024-01-24"): 150,
        day("2024-02-08"): 0,
        day("1970-01-01"): 20,
    }
    dates = (date_range.first + dt.timedelta(days=offset) for offset in range(70))
    volumes = {
        date: 15 if date.weekday() == 6 else 45 + date.day % 9 for date in dates
    } | anomalous_volumes
    rows = [
        make_order(f"{date} {n}", order_date=parse_timestamp(str(date)))
        for date, volume in volumes.items()
        for n in range(volume)
    ]
    rows.append(
        make_order("huge", order_date=parse_timestamp("2024-02-20"), amount=50_000.0)
    )
    anomalies_df = demand.flag_anomalous_days(
        star.sales(table(spark, RAW_ORDERS, rows)), date_range
    ).where("is_anomaly")
    assert {row.date for row in anomalies_df.collect()} == {
        *anomalous_volumes,
        day("2024-02-20"),
    }


def test_views_model_beats_category_mean_baseline(spark, data_dir):
    result = models.article_views_model(spark, data_dir).toPandas()
    latest_df = (
        connect(data_dir)
        .sql(f"FROM {sql.CURRENT_ARTICLES}")
        .df()
        .fillna({"category": "none"})
    )
    assert set(result.article_id) == set(
        latest_df.article_id[latest_df.published_at >= "2024-02-01"]
    )
    labeled_df = latest_df[latest_df.views >= 0].assign(
        outcome=lambda df: np.log1p(df.views.astype(float))
    )
    train_df = labeled_df[labeled_df.published_at < "2024-02-01"]
    test_df = labeled_df.merge(result[["article_id", "predicted_views"]])
    baseline = test_df.category.map(train_df.groupby("category").outcome.mean()).fillna(
        train_df.outcome.mean()
    )
    model_rmsle, baseline_rmsle = (
        np.sqrt(((x - test_df.outcome) ** 2).mean())
        for x in (np.log1p(test_df.predicted_views), baseline)
    )
    assert model_rmsle <= 0.92 * baseline_rmsle


def test_recommendations_beat_popularity_baseline(spark, data_root):
    conn = connect(f"{data_root}/sf0.1")
    purchases_sql = f"SELECT customer_id, product_id FROM {sql.SALES} WHERE product_id IS NOT NULL AND {sql.ORDER_MONTH}"
    train_pairs, test_pairs = (
        set(conn.sql(f"{purchases_sql} {op} DATE '2024-02-01'").fetchall())
        for op in "<="
    )
    popular_products = [
        product_id
        for product_id, _ in Counter(
            sorted(product for _, product in train_pairs)
        ).most_common()
    ]
    baseline = {
        pair
        for buyer in {buyer for buyer, _ in train_pairs}
        for pair in islice(
            (
                (buyer, product)
                for product in popular_products
                if (buyer, product) not in train_pairs
            ),
            5,
        )
    }
    recommendations = {
        tuple(row)
        for row in models.product_recommendations(spark, f"{data_root}/sf0.1")
        .drop("place")
        .collect()
    }
    assert len(recommendations) == len(baseline) and not recommendations & train_pairs
    assert len(recommendations & test_pairs) > len(baseline & test_pairs)


def test_recommends_all_unpurchased_products_up_to_limit(spark, monkeypatch):
    monkeypatch.setattr(recommend, "RANKS_PER_BLOCK", 4)
    products_by_buyer = {"all": range(12), "most": range(10), "one": [0]}
    purchases = [
        (buyer, f"P{number}")
        for buyer, numbers in products_by_buyer.items()
        for number in numbers
    ]
    result = recommend.recommend_products(
        create_df(spark, "customer_id string, product_id string", purchases)
    ).toPandas()
    assert result.groupby("customer_id").place.agg(sorted).to_dict() == {
        "most": [1, 2],
        "one": [1, 2, 3, 4, 5],
    }
    assert set(result.product_id[result.customer_id == "most"]) == {"P10", "P11"}
    assert not {"P0", "P10", "P11"} & set(
        result.product_id[result.customer_id == "one"]
    )


def test_future_orders_do_not_leak_into_repeat_purchase_model_or_forecast(small):
    sales_df = small.sales()
    input_dfs = (sales_df, sales_df.where("order_date < TIMESTAMP_NTZ '2024-02-01'"))
    repeat_predictions = (
        buyers.predict_repeat_purchases(df, FEBRUARY.first, FEBRUARY.last)
        for df in input_dfs
    )
    assert_same_rows(*(df.drop("ordered_again") for df in repeat_predictions))
    forecasts = (
        demand.forecast_revenue(df, Days(day("2023-09-01"), day("2024-01-31")))
        for df in input_dfs
    )
    assert_same_rows(*(df.drop("actual_revenue") for df in forecasts))


def test_views_model_has_no_target_leakage(small):
    latest_df = editorial.get_latest_articles(small.articles())
    masked_df = latest_df.withColumn(
        "views", F.expr("IF(published_at < TIMESTAMP_NTZ '2024-02-01', views, NULL)")
    )
    assert_same_rows(
        *(
            articles.predict_views(df, FEBRUARY.first).drop("views")
            for df in (latest_df, masked_df)
        )
    )


def test_category_model_supports_high_cardinality_labels(spark):
    rows = [
        make_article(f"{n}-{suffix}", title=f"the word{n}", category=f"desk{n}")
        for n in range(300)
        for suffix in (1, 2, 5)
    ]
    predictions_df = articles.predict_categories(table(spark, RAW_ARTICLES, rows))
    assert predictions_df.where("predicted_category = known_category").count() == len(
        rows
    )


def test_category_with_high_prior_can_be_predicted_without_matching_tokens(spark):
    rows = [make_article(f"{n}-1", title="goal", category="sport") for n in range(30)]
    rows.append(
        make_article(
            "rare-1", title="quince pear plum fig lime date", category="garden"
        )
    )
    # Sport vs. garden scores: 30 * 1/37 vs. 1 * 2/13 for one "quince"; 30 * (1/37)**3 vs. 1 * (2/13)**3 for three.
    expected = {
        "quince": "sport",
        "quince quince quince": "garden",
        "quince in a new light": "sport",
        "new": "sport",
    }
    rows += [make_article(f"{title}-5", title=title) for title in expected]
    predictions_df = articles.predict_categories(
        table(spark, RAW_ARTICLES, rows)
    ).where("held_out")
    expected_rows = [(f"{title}-5", category) for title, category in expected.items()]
    assert_same_rows(
        predictions_df.select("article_id", "predicted_category"), expected_rows
    )
