"""Article models: view count prediction and title-based category classification."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.functions.dates import timestamp_literal
from starloom.functions.text import fold
from starloom.models.classify import make_feature, is_held_out, predict_labels
from starloom.operators.joins import look_up

VIEW_FACTORS = ("category", "hour", "author_id")
# Shrink each effect towards zero by adding this many pseudo-observations with zero residual.
PRIOR_ARTICLES = 4


def predict_views(articles: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Predict views for articles published on or after cutoff_date, training on earlier articles.

    Log views are modelled as a global mean plus category, hour and author effects. Each effect is fitted to the
    residuals of the previous ones. Effects are kept as DataFrames because the number of authors is unbounded.
    """
    articles = materialize(
        articles.select("article_id", "views", "category", "author_id", "published_at"),
        "articles",
    ).withColumn("hour", F.hour("published_at"))
    is_before_cutoff = F.col("published_at") < timestamp_literal(cutoff_date)
    training_df = articles.filter(is_before_cutoff & (F.col("views") >= 0))
    scoring_df = articles.filter(~is_before_cutoff)

    log_views = F.log1p("views")
    prediction = F.lit(training_df.agg(F.avg(log_views)).first()[0] or 0.0)
    for factor in VIEW_FACTORS:
        effect = (
            F.sum(log_views - prediction) / (F.count("*") + PRIOR_ARTICLES)
        ).alias(f"{factor}_effect")
        effects_df = materialize(training_df.groupBy(factor).agg(effect), "effects")
        training_df, scoring_df = (
            look_up(df, effects_df, [factor], null_safe=True)
            for df in (training_df, scoring_df)
        )
        prediction += F.coalesce(f"{factor}_effect", F.lit(0.0))
    return scoring_df.select(
        "article_id",
        "views",
        F.greatest(F.expm1(prediction), F.lit(0.0)).alias("predicted_views"),
    )


def predict_categories(articles: DataFrame) -> DataFrame:
    """Predict each article's category from its title words, skipping null titles. Expects one row per article_id."""
    words = F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    features_df = articles.filter(F.col("title").isNotNull()).select(
        "article_id",
        F.nullif(fold("category"), F.lit("")).alias("known_category"),
        is_held_out("article_id").alias("held_out"),
        F.transform(words, lambda word: make_feature(word, F.lit(1))).alias("features"),
    )
    return predict_labels(
        materialize(features_df, "titles"),
        "article_id",
        "known_category",
        "predicted_category",
    )
