"""Editorial reports on articles, categories and authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import all_not_null
from starloom.functions.dates import day_of, month_start
from starloom.operators.joins import look_up
from starloom.operators.versions import get_latest_versions
from starloom.operators.windows import with_value_window, with_median_flag

RECOUNT_PRECEDENCE = (
    "batch_date",
    "views",
    "published_at",
    "category",
    "title",
    "author_id",
)
CATEGORY_DAY = ("category", "date")


def get_latest_articles(raw_articles: DataFrame) -> DataFrame:
    """Deduplicate articles by article_id, keeping the version from the latest batch."""
    return get_latest_versions(raw_articles, "article_id", RECOUNT_PRECEDENCE)


def _with_date(articles: DataFrame) -> DataFrame:
    return articles.withColumn("date", day_of("published_at"))


def _join_daily_metrics(
    articles: DataFrame, daily_metrics: DataFrame, deliveries: DataFrame | None
) -> DataFrame:
    """Join daily category metrics to articles.

    The join is salted because key cardinality does not grow with data volume. Pass the raw articles as `deliveries`,
    since they are cheap to sample for hot keys.
    """
    sample_source = None if deliveries is None else _with_date(deliveries)
    return look_up(
        articles,
        daily_metrics,
        CATEGORY_DAY,
        "inner",
        like_rows=sample_source,
        null_safe=True,
    )


def views_over_days(
    articles: DataFrame, days: int = 7, deliveries: DataFrame | None = None
) -> DataFrame:
    """Add each category's total views and article count over a trailing window of calendar days.

    The window runs over daily category aggregates, which are then joined back. Undated articles get null.
    """
    articles = _with_date(articles)
    trailing_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    has_date = F.col("date").isNotNull()
    trailing_totals = (
        articles.groupBy(*CATEGORY_DAY)
        .agg(F.sum("views").alias("views"), F.count("*").alias("articles"))
        .select(
            *CATEGORY_DAY,
            F.when(has_date, F.sum("views").over(trailing_window)).alias(
                f"views_{days}_days"
            ),
            F.when(has_date, F.sum("articles").over(trailing_window)).alias(
                f"articles_{days}_days"
            ),
        )
    )
    return _join_daily_metrics(articles, trailing_totals, deliveries).drop("date")


def top_articles(raw_articles: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the most viewed articles per category and day, including ties, with their share of the group's views."""
    article_views = (
        _with_date(
            raw_articles.filter(
                all_not_null(["article_id", "published_at"]) & (F.col("views") > 0)
            )
        )
        .groupBy(*CATEGORY_DAY, "article_id")
        .agg(F.max("views").alias("views"))
    )
    ranked = with_value_window(
        article_views,
        CATEGORY_DAY,
        "views",
        lambda window: {
            "rank_in_category": F.dense_rank().over(window.orderBy(F.desc("views"))),
            "view_share": F.col("views")
            / F.sum(F.col("views") * F.col("frequency")).over(window),
        },
        like_rows=_with_date(raw_articles),
    )
    return ranked.filter(F.col("rank_in_category") <= max_rank)


def author_performance(
    articles: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Compute article count, total views and median views per author and month.

    lead_count is the number of articles that had the most views for their category and publication day.
    """
    articles = _with_date(articles.filter(F.col("published_at").isNotNull()))
    daily_max_views = articles.groupBy(*CATEGORY_DAY).agg(
        F.max("views").alias("best_views")
    )
    group_cols = ["author_id", "published_month"]
    histogram = (
        _join_daily_metrics(articles, daily_max_views, deliveries)
        .groupBy("author_id", month_start("date").alias("published_month"), "views")
        .agg(
            F.count("*").alias("frequency"),
            F.count_if(F.col("views") == F.col("best_views")).alias("leads"),
        )
    )
    return (
        with_median_flag(histogram, group_cols, "views")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("article_count"),
            F.sum("leads").alias("lead_count"),
            F.sum(F.col("views") * F.col("frequency")).alias("total_views"),
            F.avg(F.when(F.col("is_middle"), F.col("views"))).alias("median_views"),
        )
    )
