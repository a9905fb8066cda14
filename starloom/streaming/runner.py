"""File stream sources and helpers for starting checkpointed, resumable streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.schemas import Table
from starloom.session import default_settings, get_parallelism
from starloom.sinks.snapshots import SnapshotTable
from starloom.sources.csv import with_file_names

# After an outage, the backlog is processed in micro-batches of this size, which bounds the work per task.
MAX_INCREMENT_BYTES = 64 << 30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Per-order state outgrows the heap, so use RocksDB. Changelog checkpointing uploads only each micro-batch's changes.
# Join state format version 3 uses one state store per join instead of four.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def parquet_stream(
    spark: SparkSession, inbox: str, table: Table, max_bytes: int = MAX_INCREMENT_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory using the table's schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(inbox)
    )


def read_csv_file_stream(
    spark: SparkSession, inbox: str, max_bytes: int = MAX_INCREMENT_BYTES
) -> DataFrame:
    """Stream CSV files from a directory as one (file_name, content) row per file."""
    return with_file_names(
        spark.readStream.option("maxBytesPerTrigger", max_bytes).text(
            inbox, wholetext=True
        )
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    With an interval such as "1 minute", the query keeps running. Without one, it processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start or resume a streaming query. Explicit session settings take precedence over the defaults."""
        defaults = {"spark.sql.shuffle.partitions": get_parallelism(spark)}
        if (
            large_state
            and spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
            == _ROCKSDB_PROVIDER
        ):
            defaults |= _ROCKSDB_STATE_CONF
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(spark, defaults):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def append_to(self, df: DataFrame, path: str, table: Table) -> StreamingQuery:
        """Append a stateful stream to a Parquet directory. The sink's metadata log provides exactly-once output."""
        writer = (
            df.select(*table.columns).writeStream.format("parquet").option("path", path)
        )
        return self.start(
            df.sparkSession, writer.partitionBy(*table.partition_by), large_state=True
        )

    def keep_current(
        self, agg_df: DataFrame, target: SnapshotTable, large_state: bool = False
    ) -> StreamingQuery:
        """Overwrite the target table with a small streaming aggregate after each micro-batch."""
        writer = agg_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: target.write(batch_df)
        )
        return self.start(agg_df.sparkSession, writer, large_state)

    def for_each_increment(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The last batch is retried after a failure."""
        return self.start(df.sparkSession, df.writeStream.foreachBatch(process_batch))
