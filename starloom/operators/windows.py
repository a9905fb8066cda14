"""Skew-resistant window functions for groups that are too large for one task.

A standard Spark window sorts each group in a single task, which fails when one category holds a third of the rows.
These operators instead range-partition the rows evenly, or operate on each group's distinct values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.functions.columns import any_of
from starloom.operators.joins import join_null_safe, look_up
from starloom.session import get_parallelism

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


@dataclass(frozen=True)
class DenseRank:
    """Specification of a dense rank column within each group, ordered by value descending with nulls last."""

    name: str
    within: Sequence[str]
    value: str

    def over(self, window: WindowSpec) -> Column:
        return F.dense_rank().over(window.orderBy(F.desc_nulls_last(self.value)))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID (_range) and a globally increasing ID (_position)."""
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def _row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition: the lower 33 bits of monotonically_increasing_id."""
    return F.col("_position").bitwiseAND((1 << 33) - 1)


def with_trailing_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    preceding: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that look at most `preceding` rows back, such as a lag or a sum over a row frame.

    `build_columns` receives the ordered window and returns the new columns. order_by must be unique within a group.

    The first rows of each range partition are replicated to earlier partitions. Each row is computed in the partition
    that owns the row `preceding` positions earlier, since that partition contains its entire frame. At most
    preceding^2 rows are copied per partition.
    """
    replicated = _replicate_boundary_rows(
        _range_partition(df, [*partition_by, *order_by]), preceding
    )
    return _apply_window_per_partition(
        _repartition_by_target(replicated), partition_by, preceding, build_columns
    )


def with_ranked_trailing_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    preceding: int,
    build_columns: WindowColumns,
    rank: DenseRank,
) -> DataFrame:
    """Add trailing window columns and a dense rank in the same two shuffles that with_trailing_window needs.

    Ranks are computed on the distinct values and sent to the partitions that need them, so rows with a skewed value
    stay evenly distributed across the range partitions.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    replicated = _replicate_boundary_rows(
        materialize(_range_partition(df, [*partition_by, *order_by]), "ranges"),
        preceding,
    )
    rank_keys = ["_host", *rank.within, rank.value]
    ranks = (
        replicated.select(*rank_keys)
        .distinct()
        .withColumn(rank.name, rank.over(Window.partitionBy(*rank.within)))
    )
    ranked = (
        _repartition_by_target(replicated.unionByName(ranks, allowMissingColumns=True))
        .withColumn(rank.name, F.max(rank.name).over(Window.partitionBy(*rank_keys)))
        .filter(F.col("_position").isNotNull())
    )
    return _apply_window_per_partition(ranked, partition_by, preceding, build_columns)


def _replicate_boundary_rows(partitioned: DataFrame, preceding: int) -> DataFrame:
    """Emit each row once per partition that needs it, with the target partition ID in _host."""
    if preceding < 1:
        raise ValueError("preceding must be at least 1")
    source_id = F.col("_range")
    # Range boundaries are actual rows, so only the last partition can be empty. A frame therefore starts at most
    # `preceding` partitions back.
    first_target_id = F.when(
        _row_index_in_partition() < preceding,
        F.greatest(source_id - preceding, F.lit(0)),
    ).otherwise(source_id)
    return partitioned.withColumn(
        "_host", F.explode(F.sequence(first_target_id, source_id))
    )


def _repartition_by_target(df: DataFrame) -> DataFrame:
    return df.repartitionById(get_parallelism(df.sparkSession), "_host")


def _apply_window_per_partition(
    replicated: DataFrame,
    partition_by: Sequence[str],
    preceding: int,
    build_columns: WindowColumns,
) -> DataFrame:
    source_id = F.col("_range")
    target_id = F.col("_host")
    partition_window = Window.partitionBy("_host").orderBy(*partition_by, "_position")
    group_window = Window.partitionBy("_host", *partition_by).orderBy("_position")
    owns_frame_start = F.coalesce(
        F.lag(source_id == target_id, preceding).over(partition_window), target_id == 0
    )
    return (
        replicated.withColumn("_computed_here", owns_frame_start)
        .withColumns(dict(build_columns(group_window)))
        .filter("_computed_here")
        .drop("_range", "_position", "_host", "_computed_here")
    )


def forward_fill(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls in the given columns with the last preceding non-null value in the group.

    Rows that tie on order_by go to the same task, so end it with a tiebreaker column.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned = materialize(
        _range_partition(df, [*partition_by, *order_by]), "ranges"
    )
    range_keys = ["_range", *partition_by]
    last_values = partitioned.groupBy(*range_keys).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_position"))).alias(
                name
            )
            for name in columns
        )
    )
    prior_ranges = (
        Window.partitionBy(*partition_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_columns = {name: f"_carried_{name}" for name in columns}
    # Only a partition's first group can continue from an earlier partition, so this has at most one row per partition.
    carry_over = last_values.select(
        *range_keys,
        *(
            F.last(name, ignorenulls=True).over(prior_ranges).alias(carry_columns[name])
            for name in columns
        ),
    ).filter(any_of(F.col(name).isNotNull() for name in carry_columns.values()))

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = partitioned.withColumns(
        {name: F.last(name, ignorenulls=True).over(running_window) for name in columns}
    )
    return (
        join_null_safe(filled, F.broadcast(carry_over), range_keys, "left")
        .withColumns({name: F.coalesce(name, carry_columns[name]) for name in columns})
        .select(*df.columns)
    )


def with_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number per group, offsetting local positions by the group's row count in earlier partitions."""
    partitioned = materialize(
        _range_partition(df, [*partition_by, *order_by]), "ranges"
    )
    range_keys = ["_range", *partition_by]
    running_window = Window.partitionBy(*partition_by).orderBy("_range")
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(
            *range_keys,
            (F.sum("_rows").over(running_window) - F.col("_last")).alias("_shift"),
        )
    )
    row_number = F.col("_position") + F.col("_shift")
    return join_null_safe(partitioned, offsets, range_keys, "inner").select(
        *df.columns, row_number.alias(output_column)
    )


def value_counts(
    df: DataFrame, partition_by: Sequence[str], value_column: str
) -> DataFrame:
    """Count each distinct value per group. Partial aggregation collapses duplicates before the shuffle."""
    return df.groupBy(*partition_by, value_column).agg(F.count("*").alias("frequency"))


def with_value_window(
    df: DataFrame,
    partition_by: Sequence[str],
    value_column: str,
    build_columns: WindowColumns,
    like_rows: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that depend only on a row's value, such as ranks and group totals.

    `build_columns` receives the unordered window over value_counts, so it can weight values by frequency. The input
    is never partitioned by group: results are attached with a salted join, and like_rows is passed to look_up as an
    optional proxy for hot key detection. Intended for count columns, which have low cardinality: n distinct counts
    sum to at least about n^2/2, so a group with a trillion total views has under 1.5 million distinct values.
    """
    per_value = value_counts(df, partition_by, value_column).withColumns(
        dict(build_columns(Window.partitionBy(*partition_by)))
    )
    join_keys = [*partition_by, value_column]
    return look_up(
        df,
        per_value.drop("frequency"),
        join_keys,
        "inner",
        like_rows=like_rows,
        null_safe=True,
    )


def with_dense_rank(
    df: DataFrame, partition_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add a dense rank within each group, ordered by value descending with nulls last."""
    rank = DenseRank(output_column, partition_by, value_column)
    return with_value_window(
        df, partition_by, value_column, lambda w: {output_column: rank.over(w)}
    )


def with_median_flag(
    counts: DataFrame, partition_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add is_middle to value_counts output, flagging the one or two non-null values whose mean is the group median."""
    window = Window.partitionBy(*partition_by)
    frequency = F.when(F.col(value_column).isNotNull(), F.col("frequency"))
    cumulative = F.sum(frequency).over(window.orderBy(value_column))
    total = F.sum(frequency).over(window)
    return counts.withColumn(
        "is_middle", (2 * (cumulative - frequency) <= total) & (total <= 2 * cumulative)
    )
