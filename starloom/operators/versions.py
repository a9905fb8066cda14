"""Operators for versioned records: deduplication, snapshot diffs, SCD Type 2 history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import concat_matching_labels
from starloom.operators.joins import look_up
from starloom.operators.windows import forward_fill, with_trailing_window


def get_latest_versions(
    df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Return the latest row for each non-null key, ordered by the precedence columns with nulls lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle. The remaining columns break ties,
    so the result doesn't depend on input order, duplicates or batching.
    """
    other_columns = [
        name for name in df.columns if name != key and name not in precedence
    ]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*precedence, *other_columns)).alias("latest"))
        .select(key, "latest.*")
        .select(*df.columns)
    )


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return key_value, versions and differing_columns for each key with more than one distinct row."""
    version_count = F.count("*")
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, version_count - 1)
        for name in df.columns
        if name != key
    }
    # Duplicate keys are rare and can be found from the key column alone, so compare full rows only for those keys.
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    return (
        look_up(df, duplicate_keys, [key], "inner")
        .distinct()
        .groupBy(F.col(key).alias("key_value"))
        .agg(
            version_count.alias("versions"),
            concat_matching_labels(conflict_conditions).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Find the keys that were added, removed or changed between two snapshots with one row per key.

    Returns the key, change_type, changed_columns, and each side's compared columns in the `old` and `new` structs.
    """
    joined = old_df.select(key, F.struct(*columns).alias("old")).join(
        new_df.select(key, F.struct(*columns).alias("new")), key, "full"
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = concat_matching_labels(
        {name: ~before[name].eqNullSafe(after[name]) for name in columns}
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        key,
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
        "old",
        "new",
    )


def build_validity_periods(
    versions: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Merge each key's consecutive versions with the same value into contiguous validity periods (SCD Type 2).

    Requires one version per key and timestamp. Returns the key, the value, valid_from, valid_to (exclusive, null
    for the current period) and is_current.
    """
    # Wrap the value in a struct to distinguish a null value from a missing previous version.
    value_struct = F.struct(value_column)
    lagged = with_trailing_window(
        versions,
        [key],
        [time_column],
        1,
        lambda w: {"previous": F.lag(value_struct).over(w)},
    )
    period_starts = lagged.filter(~value_struct.eqNullSafe(F.col("previous"))).select(
        key, value_column, F.col(time_column).alias("valid_from")
    )
    periods = with_trailing_window(
        period_starts,
        [key],
        [F.desc("valid_from")],
        1,
        lambda w: {"valid_to": F.lag("valid_from").over(w)},
    )
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str
) -> DataFrame:
    """Join each event to its key's last non-null value of each state column at or before the event time.

    Requires one state per key and timestamp. A state with a null timestamp applies from the beginning. Events and
    states are unioned and forward-filled instead of joined, so the cost stays linear even if a key is hot on both sides.
    """
    value_columns = [name for name in states.columns if name not in (key, state_time)]
    # States sort before events with the same timestamp. The hash lets range partitioning split up tied events.
    tiebreaker = F.xxhash64(*events.columns, F.spark_partition_id())
    timeline = events.withColumns(
        {"_time": F.col(event_time), "_event": tiebreaker}
    ).unionByName(
        states.withColumnRenamed(state_time, "_time"), allowMissingColumns=True
    )
    filled = forward_fill(timeline, [key], ["_time", "_event"], value_columns)
    return filled.filter(F.col("_event").isNotNull()).drop("_time", "_event")
