"""Streaming queries that upsert each micro-batch into a target table, which is their only state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.columns import all_not_null
from starloom.functions.dates import day_of, week_start
from starloom.jobs.incremental import upsert_customers
from starloom.operators.windows import with_dense_rank
from starloom.plans.editorial import CATEGORY_DAY
from starloom.plans.extracts import extract_article_records
from starloom.schemas import DATE, INT, LONG, STRING, Table
from starloom.session import cached
from starloom.sinks.parquet import build_partition_filter
from starloom.sinks.snapshots import SnapshotTable
from starloom.sources.responses import parse_responses
from starloom.streaming.runner import StreamConfig

ARTICLE_RANKING = Table(
    "article_ranking",
    {
        "category": STRING,
        "date": DATE,
        "article_id": STRING,
        "views": INT,
        "sightings": LONG,
        "rank_in_category": INT,
        "week": DATE,
    },
    partition_by=("week",),
    small_partitions=True,
)


def start_customer_upsert(
    changes_df: DataFrame, target: SnapshotTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert each customer's latest change into a CUSTOMER_STATE table, regardless of arrival order."""
    return config.for_each_increment(
        changes_df, lambda batch_df, _: upsert_customers(batch_df, target)
    )


def _aggregate_article_views(df: DataFrame) -> DataFrame:
    return df.groupBy("week", *CATEGORY_DAY, "article_id").agg(
        F.max("views").alias("views"), F.sum("sightings").alias("sightings")
    )


def merge_article_batch(
    batch_df: DataFrame, batch_id: int, target: SnapshotTable
) -> None:
    """Merge a micro-batch into an ARTICLE_RANKING table and recompute ranks in the affected week partitions.

    Batch n is written as table version n. This makes the merge idempotent: a batch retried after a failure is
    detected and skipped, so its records aren't counted twice.
    """
    expected_id = target.next_version()
    if batch_id == expected_id - 1:
        return
    if batch_id != expected_id:
        raise RuntimeError(
            f"the ranking expects increment {expected_id}, not {batch_id}: it belongs to another stream"
        )
    with cached(_aggregate_article_views(batch_df)) as updates_df:
        existing_df = target.read().filter(
            build_partition_filter(updates_df.select("week").distinct().collect())
        )
        merged_df = _aggregate_article_views(
            existing_df.drop("rank_in_category").unionByName(updates_df)
        )
        target.write(
            with_dense_rank(merged_df, CATEGORY_DAY, "views", "rank_in_category")
        )


def start_article_ranking(
    responses_df: DataFrame, target: SnapshotTable, config: StreamConfig
) -> StreamingQuery:
    """Update daily rankings per category from article service responses, skipping malformed ones."""
    articles_df = extract_article_records(parse_responses(responses_df)).filter(
        all_not_null(["article_id", "published_at"])
    )
    updates_df = articles_df.withColumns(
        {
            "date": day_of("published_at"),
            "week": week_start("published_at"),
            "sightings": F.lit(1),
        }
    )
    return config.for_each_increment(
        updates_df, lambda df, batch_id: merge_article_batch(df, batch_id, target)
    )
