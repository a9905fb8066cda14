"""Compact the small files that repeated appends leave in a partitioned Parquet table."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import join_null_safe
from starloom.operators.summaries import union_all
from starloom.schemas import FACT_ORDERS, Table
from starloom.session import default_settings
from starloom.sinks.parquet import build_partition_filter, replace_partitions

log = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20
# Compacted files are smaller than their combined inputs, so the first pass can produce too many files per partition.
_MAX_PASSES = 3
# Coalescing avoids a shuffle but needs a scan per partition. Only the largest are coalesced, to keep the plan small.
_MAX_SCANS = 128


def _scan(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(folder)


def get_partition_file_stats(
    spark: SparkSession, folder: str, table: Table = FACT_ORDERS
) -> DataFrame:
    """Return the count and total bytes of non-empty files per partition. Only the Parquet footers are read."""
    file_metadata = _scan(spark, folder, table).select(
        *table.partition_by, "_metadata.file_path", "_metadata.file_size"
    )
    by_partition = file_metadata.distinct().groupBy(*table.partition_by)
    return by_partition.agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    spark: SparkSession,
    folder: str,
    target_bytes: int = TARGET_BYTES,
    table: Table = FACT_ORDERS,
) -> int:
    """Rewrite partitions whose average file size is below 1/4 or above 2x the target, and return their count.

    The data is unchanged. Small files are coalesced by the tasks that read them, and oversized files are split by a
    shuffle. Spark replaces a partition's files only after all new ones are written, so task failures leave the
    table intact. Concurrent writes to the table are not supported.
    """
    ideal_file_count = F.col("bytes") / target_bytes
    has_small_files = F.col("files") > F.ceil(4 * ideal_file_count)
    needs_rewrite = has_small_files | (F.col("files") < ideal_file_count / 2)
    rewritten = set()
    for _ in range(_MAX_PASSES):
        candidate_stats = spark.createDataFrame(
            get_partition_file_stats(spark, folder, table)
            .filter(needs_rewrite)
            .toArrow()
        )
        if not (partitions := candidate_stats.drop("files", "bytes").collect()):
            break
        sizes = candidate_stats.filter(has_small_files).select(
            F.struct(*table.partition_by), "bytes"
        )
        to_coalesce, df = dict(sizes.orderBy(F.desc("bytes")).take(_MAX_SCANS)), _scan(
            spark, folder, table
        )
        output_dfs = [
            df.filter(build_partition_filter([partition])).coalesce(
                math.ceil(size / target_bytes)
            )
            for partition, size in to_coalesce.items()
        ]
        if to_shuffle := [
            partition for partition in partitions if partition not in to_coalesce
        ]:
            output_dfs.append(
                _repartition_by_output_file(
                    df, to_shuffle, candidate_stats, table.partition_by, target_bytes
                )
            )
        with default_settings(spark, _build_compaction_conf(target_bytes)):
            replace_partitions(
                union_all(output_df.select(*table.columns) for output_df in output_dfs),
                folder,
                table.partition_by,
            )
        rewritten.update(partitions)
    log.info("compacted %d partitions of %s", len(rewritten), folder)
    return len(rewritten)


def _build_compaction_conf(target_bytes: int) -> dict[str, object]:
    return {
        # coalesce assigns the same number of input splits to each output file, so their actual sizes must be similar.
        "spark.sql.files.maxPartitionBytes": math.ceil(target_bytes / 4),
        "spark.sql.files.openCostInBytes": math.ceil(target_bytes / 1024),
        "spark.sql.files.minPartitionNum": 1,
        # Otherwise Spark runs a union of single-partition DataFrames as a single task.
        "spark.sql.unionOutputPartitioning": "false",
    }


def _repartition_by_output_file(
    df: DataFrame,
    partitions: Sequence[Row],
    partition_stats: DataFrame,
    partition_cols: Sequence[str],
    target_bytes: int,
) -> DataFrame:
    """Shuffle the rows of the given table partitions into one task per output file."""
    # Safe to broadcast: one row per table partition.
    file_allocation = F.broadcast(
        _with_file_allocation(
            partition_stats.filter(build_partition_filter(partitions)),
            partition_cols,
            target_bytes,
        )
    )
    filtered_df = df.filter(build_partition_filter(partitions))
    # Hashing the file path and row index also distributes duplicate rows, and is deterministic across task retries.
    hashed_df = filtered_df.withColumn(
        "origin", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    file_index = (F.col("first_file") + F.pmod("origin", F.col("files"))).cast("int")
    num_tasks = file_allocation.agg(F.sum("files")).first()[0]
    return join_null_safe(
        hashed_df, file_allocation, partition_cols, "inner"
    ).repartitionById(num_tasks, file_index)


def _with_file_allocation(
    partition_stats: DataFrame, partition_cols: Sequence[str], target_bytes: int
) -> DataFrame:
    """Compute each partition's target file count and the global index of its first file."""
    file_counts = partition_stats.select(
        *partition_cols, F.ceil(F.col("bytes") / target_bytes).alias("files")
    )
    return file_counts.withColumn(
        "first_file",
        F.sum("files").over(Window.orderBy(*partition_cols)) - F.col("files"),
    )
