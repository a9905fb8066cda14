"""Table profiling: row counts, column statistics and frequent keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import column, first_match, sum_or_zero
from starloom.session import single_row_df

SKETCH_MERGE_PARTITIONS = 512


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with table_name and row_count."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row, null and distinct counts, top value frequency and max string length.

    All columns are counted in a single scan, with one grouping set per column so that values keep their types.
    """
    columns = df.columns
    length = F.coalesce(
        *(F.length(column(name)) for name, dtype in df.dtypes if dtype == "string"),
        F.lit(None).cast("int"),
    )
    # Columns outside a row's grouping set are always null.
    is_not_null = F.coalesce(
        *(F.when(column(name).isNotNull(), True) for name in columns), F.lit(False)
    )
    value_counts = df.groupingSets(
        [[column(name)] for name in columns], *map(column, columns)
    ).agg(
        first_match({name: F.grouping(column(name)) == 0 for name in columns}).alias(
            "_column"
        ),
        F.count("*").alias("_rows"),
    )
    value_stats = value_counts.select(
        "_column", "_rows", is_not_null.alias("_is_value"), length.alias("_length")
    )
    # An empty table has no groups, so add placeholders to ensure every column gets a row.
    placeholders = single_row_df(df.sparkSession).select(
        F.explode(F.lit(columns)).alias("_column")
    )
    non_null_count = F.when(F.col("_is_value"), F.col("_rows"))
    return (
        value_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.col("_column").alias("column_name"))
        .agg(
            sum_or_zero("_rows").alias("row_count"),
            (sum_or_zero("_rows") - sum_or_zero(non_null_count)).alias("null_count"),
            F.count(non_null_count).alias("distinct_count"),
            F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_count"),
            F.max("_length").alias("max_length"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each given column. Returns column_name, key_value, estimated_rows and total_rows.

    Values in at least `share` of a column's non-null rows are always returned, those below share / 2 never are,
    and counts are accurate to within share / 4 of those rows. Each task keeps a fixed-size frequent-items sketch, so
    no input rows are shuffled.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    top_k = int(2 / share) + 1
    # A sketch that tracks m items has an error below 3.5 / m of the row count.
    max_tracked = 8 * top_k
    unpivoted = df.select(*(column(name).cast("string") for name in columns)).unpivot(
        [], None, "column_name", "value"
    )
    # Merge the sketches in two stages, so that no single task has to merge them all.
    sketches = (
        unpivoted.filter(F.col("value").isNotNull())
        .withColumn(
            "merger", F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_PARTITIONS))
        )
        .groupBy("column_name", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    estimates = sketches.groupBy("column_name").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    return estimates.select(
        "column_name",
        F.inline("top").alias("key_value", "estimated_rows"),
        "total_rows",
    ).filter(F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
