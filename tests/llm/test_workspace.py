"""Tests for Python worker memory usage when a workspace materializes intermediate results."""

from pyspark.sql import functions as F

from starloom.llm.batches import map_batches
from starloom.llm.workspace import Workspace


def test_long_texts_reach_python_in_small_batches_without_truncation(spark):
    def measure_batches(batches):
        return ([[batch.num_rows], [batch.nbytes]] for batch in batches)

    texts_df = spark.range(300, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    with Workspace(spark, "batches") as workspace:
        row_counts, byte_sizes = zip(
            *workspace.store(
                map_batches(texts_df, measure_batches, "rows long, size long")
            ).collect()
        )
    assert sum(row_counts) == 300 and sum(byte_sizes) >= 300 * 100_000
    assert max(byte_sizes) < 5 << 20
