"""Writers for Parquet directories.

Every task writes a file to each partition it has rows for. This suits large partitions: tasks stay as balanced as
after the last shuffle, even if one month holds a third of the rows. With small_partitions, rows are first rebalanced
by partition columns, which costs a shuffle but writes one file per small partition. Spark still splits large ones.
"""

import datetime as dt
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.functions.columns import all_of, any_of
from starloom.functions.dates import date_literal
from starloom.schemas import Table
from starloom.session import default_settings
from starloom.sources.parquet import read_table

# AQE coalesces by byte size alone, which would leave one task opening files for hundreds of small partitions.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}
LARGE_PARTITION_ROWS = 250_000


def build_partition_filter(partitions: Sequence[Row]) -> Column:
    """Build a null-safe filter on partition values that Spark can use for partition pruning."""

    def null_safe_equals(name: str, value: object) -> Column:
        return F.col(name).eqNullSafe(
            date_literal(value) if isinstance(value, dt.date) else value
        )

    return any_of(
        all_of(starmap(null_safe_equals, partition.asDict().items()))
        for partition in partitions
    )


def find_large_partitions(
    rows: DataFrame, partition_by: Sequence[str], min_fraction: float = 0.0
) -> list[Row]:
    """Return partitions that are large enough for multiple files and hold at least `min_fraction` of the rows."""
    row_counts = (
        rows.groupBy(*partition_by)
        .count()
        .select(F.struct(*partition_by), "count")
        .collect()
    )
    min_rows = max(
        LARGE_PARTITION_ROWS, min_fraction * sum(count for _, count in row_counts)
    )
    return [partition for partition, count in row_counts if count >= min_rows]


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so each partition is written by as few tasks as its size allows."""
    return rows.hint("rebalance", *partition_by)


def check_partition_columns(
    columns: Sequence[str], partition_by: Sequence[str]
) -> None:
    if missing := [name for name in partition_by if name not in columns]:
        raise ValueError(f"can't partition by absent columns: {', '.join(missing)}")


def _save(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    small_partitions: bool,
    overwrite_mode: str,
) -> None:
    check_partition_columns(rows.columns, partition_by)
    if small_partitions:
        rows = repartition_for_write(rows, partition_by)
    with default_settings(
        rows.sparkSession, _SMALL_PARTITION_CONF if partition_by else {}
    ):
        rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).partitionBy(*partition_by).parquet(folder)


def overwrite(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    small_partitions: bool = False,
) -> None:
    """Overwrite the entire directory."""
    _save(rows, folder, partition_by, small_partitions, "static")


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    small_partitions: bool = False,
) -> DataFrame:
    """Overwrite a directory and read it back, preserving the original types and column order."""
    overwrite(rows, folder, partition_by, small_partitions)
    return read_table(rows.sparkSession, folder, Table.of(rows.schema))


def replace_partitions(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    small_partitions: bool = False,
) -> None:
    """Replace only the partitions present in `rows`, using dynamic partition overwrite.

    Spark commits them only after every task has succeeded, so `rows` may be derived from the same directory.
    """
    _save(rows, folder, partition_by, small_partitions, "dynamic")
