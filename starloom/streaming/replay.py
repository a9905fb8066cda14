"""Replay historical data through a streaming query to backfill its state and output before it goes live."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.schemas import Table
from starloom.session import run_concurrently
from starloom.sources.parquet import repartition_across_cores
from starloom.streaming.runner import parquet_stream


@dataclass(frozen=True)
class Feed:
    """A replay source: historical rows, the stream's input directory, and a numeric column defining arrival order."""

    rows: DataFrame
    inbox: str
    arrival: Column

    def increments(self, num_batches: int) -> list[DataFrame]:
        """Split the rows by arrival order into batches of roughly equal size."""
        arrival = F.coalesce(self.arrival.cast("double"), F.lit(0.0))
        quantiles = [i / num_batches for i in range(1, num_batches)]
        splits = (
            self.rows.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0]
            if quantiles
            else []
        )
        bounds = [float("-inf"), *(splits or [0.0] * len(quantiles)), float("inf")]
        return [
            self.rows.filter((arrival > low) & (arrival <= high))
            for low, high in pairwise(bounds)
        ]

    def deliver(self, batch_df: DataFrame) -> None:
        repartition_across_cores(batch_df).write.mode("append").parquet(self.inbox)

    def stream(self) -> DataFrame:
        return parquet_stream(
            self.rows.sparkSession, self.inbox, Table.of(self.rows.schema)
        )


def replay(
    feeds: Sequence[Feed],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write the feeds to their input directories in batches.

    After each batch, `start_query` is called with one stream per feed. It must resume a query that processes all
    available data and then terminates.
    """
    spark = feeds[0].rows.sparkSession
    for batches in zip(
        *run_concurrently(
            spark, (partial(feed.increments, num_batches) for feed in feeds)
        )
    ):
        run_concurrently(
            spark,
            (partial(feed.deliver, batch_df) for feed, batch_df in zip(feeds, batches)),
        )
        start_query(*(feed.stream() for feed in feeds)).awaitTermination()
