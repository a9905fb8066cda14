"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(df: DataFrame, state_ttl: str | None = None) -> DataFrame:
    """Emit the first occurrence of each distinct row. If state_ttl is set, a row can be emitted again once it expires.

    Unlike a batch distinct, streaming dropDuplicates shuffles every copy of a row to one task. To limit skew, each
    task first deduplicates within every Arrow batch it reads.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # Normalize NaNs, because the state store compares bytes and NaN has multiple bit patterns.
    nan_normalized_columns = {
        name: F.nanvl(name, F.lit(float("nan")))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    pre_deduplicated_df = df.mapInArrow(deduplicate_batches, df.schema).withColumns(
        nan_normalized_columns
    )
    if state_ttl is None:
        return pre_deduplicated_df.dropDuplicates()
    watermarked_df = pre_deduplicated_df.withColumn(
        "_arrived", F.current_timestamp()
    ).withWatermark("_arrived", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(df.columns).drop("_arrived")
