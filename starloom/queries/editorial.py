"""Editorial reports."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import editorial, star
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import Inputs


def article_views_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling category view and article counts to each article, over seven calendar days (not seven rows)."""
    raw_articles = Inputs(spark, data_dir).articles()
    return editorial.views_over_days(
        star.validate_articles(raw_articles), deliveries=raw_articles
    )


ARTICLE_VIEWS_7_DAYS_SQL = f"""
    SELECT *, CASE WHEN published_at IS NOT NULL THEN sum(views) OVER span END::BIGINT AS views_7_days,
           CASE WHEN published_at IS NOT NULL THEN count(*) OVER span END AS articles_7_days
    FROM {sql.valid_articles()}
    WINDOW span AS (PARTITION BY category ORDER BY published_at::DATE RANGE INTERVAL 6 DAYS PRECEDING)"""


def top_articles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles with the three highest view counts per category and day, with their share of views."""
    return editorial.top_articles(Inputs(spark, data_dir).articles())


TOP_ARTICLES_PER_DAY_SQL = """
    SELECT *, (dense_rank() OVER (category_day ORDER BY views DESC))::INT AS rank_in_category,
           views / sum(views) OVER category_day AS view_share
    FROM (SELECT category, published_at::DATE AS date, article_id, max(views) AS views FROM raw_articles
          WHERE article_id IS NOT NULL AND published_at IS NOT NULL AND views > 0 GROUP BY ALL)
    WINDOW category_day AS (PARTITION BY category, date)
    QUALIFY rank_in_category <= 3"""


def author_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly author metrics: article count, views, and articles ranked first for their category and day."""
    raw_articles = Inputs(spark, data_dir).articles()
    return editorial.author_performance(
        editorial.get_latest_articles(raw_articles), raw_articles
    )


AUTHOR_PERFORMANCE_SQL = f"""
    SELECT author_id, date_trunc('month', published_at)::DATE AS published_month, count(*) AS article_count,
           count(*) FILTER (views = best) AS lead_count, sum(views)::BIGINT AS total_views,
           median(views::DOUBLE) AS median_views
    FROM (SELECT *, max(views) OVER (PARTITION BY category, published_at::DATE) AS best
          FROM {sql.CURRENT_ARTICLES} WHERE published_at IS NOT NULL)
    GROUP BY 1, 2"""
