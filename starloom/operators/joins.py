"""Equi-joins that mitigate data skew by salting hot keys.

A hot key's rows are distributed across salt buckets, and the other side's matching rows are replicated to every
bucket. All other keys are joined as usual, and Spark can still broadcast a side that is small enough.
The choice of hot keys affects only partitioning, never the result.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from starloom.functions.columns import all_of, all_not_null, column, unique_column_name
from starloom.session import get_parallelism

log = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# A key outside the top 256 has under 0.4% of the rows. It is joined unsalted and left to adaptive query execution.
MAX_HOT_KEYS = 256
# Bloom filter sizing, in 64-bit words. Exceeding its capacity only sends more false positives to the exact join.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 20

_STABLE_TYPES = (StringType, IntegralType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes mapped to their number of salt buckets, for each side of a join."""

    left: Mapping[int, int] = field(default_factory=dict)
    right: Mapping[int, int] = field(default_factory=dict)


def _hash_join_key(on: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish (null, a) from (a, null).
    return F.xxhash64(
        *(part for name in on for part in (column(name), column(name).isNull()))
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(
    left: DataFrame,
    right: DataFrame | None,
    on: Sequence[str],
    unique_right: bool = False,
) -> HotKeys:
    """Detect hot keys by sampling the join keys. Runs one Spark job, unless the right side can be broadcast.

    The left side can be any DataFrame with the same key distribution, such as its input before an expensive
    shuffle. The right side must be the actual join input, because a left join assumes that its hot keys exist. It
    isn't sampled if it is None or known to have one row per key.
    """
    if right is not None and _is_broadcastable(right):
        return HotKeys()
    sampled = _sample_keys(left, on, "left")
    if right is not None and not unique_right:
        sampled = sampled.unionByName(_sample_keys(right, on, "right"))
    top_keys = (
        sampled.groupBy("side", "key")
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    # Cap each key's bucket count at its sampled row count, so replicated rows never outnumber their matches.
    parallelism = get_parallelism(left.sparkSession)
    bucket_counts = {"left": {}, "right": {}}
    for side, key, count in top_keys:
        bucket_counts[side][key] = min(count, parallelism)
    return HotKeys(**bucket_counts)


def _sample_keys(df: DataFrame, on: Sequence[str], side: str) -> DataFrame:
    keys = df.select(*map(column, on)).sample(SAMPLE_FRACTION, seed=0)
    return keys.select(F.lit(side).alias("side"), _hash_join_key(on).alias("key"))


def _salt_bucket_count(on: Sequence[str], bucket_counts: Mapping[int, int]) -> Column:
    """Return the number of salt buckets for a row's join key, or 1 if the key isn't hot."""
    key_hash = _hash_join_key(on)
    buckets_by_key = F.map_from_arrays(
        F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
    )
    return F.when(key_hash.isin(*bucket_counts), buckets_by_key[key_hash]).otherwise(1)


def _assign_salt(df: DataFrame, salt_col: str, num_buckets: Column) -> DataFrame:
    # The salt must be deterministic across task retries. That rules out random numbers, and also floats, whose last
    # digits can depend on summation order. The partition id spreads duplicate rows across buckets.
    stable_cols = [
        column(f.name) for f in df.schema if isinstance(f.dataType, _STABLE_TYPES)
    ]
    bucket = F.pmod(F.hash(*stable_cols, F.spark_partition_id()), num_buckets)
    return df.withColumn(salt_col, F.when(num_buckets > 1, bucket).otherwise(0))


def _replicate_across_salts(
    df: DataFrame, salt_col: str, num_buckets: Column
) -> DataFrame:
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    hot: HotKeys | None = None,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Run a salted left or inner join on keys of the same name and type. Returns left, then non-key right columns.

    Hot keys are detected with find_hot_keys unless provided. With null_safe, null keys match each other.
    Inner joins accept an additional condition on the non-key columns.
    """
    if how != "inner" and (how != "left" or condition is not None):
        raise ValueError(
            "only inner joins, and left joins without a further condition, can be salted"
        )
    if mismatched_keys := [
        name for name in on if left.schema[name].dataType != right.schema[name].dataType
    ]:
        raise TypeError(f"join keys differ in type: {', '.join(mismatched_keys)}")
    if hot is None:
        hot = find_hot_keys(left, right, on)

    output_cols = [*left.columns, *(name for name in right.columns if name not in on)]
    left_salt, right_salt = (
        unique_column_name(f"_{side}_salt", left, right) for side in ("left", "right")
    )
    salts = []
    if hot.left:
        num_buckets = _salt_bucket_count(on, hot.left)
        left, right = _assign_salt(
            left, left_salt, num_buckets
        ), _replicate_across_salts(right, left_salt, num_buckets)
        salts.append(left_salt)
    if hot.right:
        num_buckets = _salt_bucket_count(on, hot.right)
        num_replicas = (
            num_buckets
            if null_safe
            else F.when(all_not_null(on), num_buckets).otherwise(1)
        )
        left, right = _replicate_across_salts(
            left, right_salt, num_replicas
        ), _assign_salt(right, right_salt, num_buckets)
        salts.append(right_salt)

    aliases = {
        name: unique_column_name(f"_partner_{index}", left, right)
        for index, name in enumerate([*on, *salts])
    }
    right = right.withColumnsRenamed(aliases)
    keys_match = all_of(
        (
            column(name).eqNullSafe(F.col(alias))
            if null_safe and name in on
            else column(name) == F.col(alias)
        )
        for name, alias in aliases.items()
    )
    joined = left.join(
        right, keys_match if condition is None else keys_match & condition, how
    )
    if hot.right and how == "left":
        # Drop unmatched replicas: the original left row has its matches in other salt buckets.
        joined = joined.filter(
            F.col(aliases[right_salt]).isNotNull() | (num_replicas == 1)
        )
    return joined.select(*map(column, output_cols))


def clean_and_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    clean: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a salted left join of clean(left), reusing one shuffle for both the cleaning and the join.

    `clean` may filter and deduplicate rows. It is called on subsets of left with disjoint keys. Rows with hot keys
    still need two shuffles, so that neither a hot key nor a heavily duplicated row is concentrated in one task.
    """
    if _is_broadcastable(right):
        return salted_join(clean(left), right, on, hot=HotKeys())

    def join_unsalted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return salted_join(
            clean(left_df.repartition(*map(column, on))), right_df, on, hot=HotKeys()
        )

    if (hot := find_hot_keys(left, right, on)) == HotKeys():
        return join_unsalted(left, right)
    is_hot = _hash_join_key(on).isin(*hot.left, *hot.right)
    salted = salted_join(clean(left.filter(is_hot)), right.filter(is_hot), on, hot=hot)
    return join_unsalted(left.filter(~is_hot), right.filter(~is_hot)).union(salted)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split df into rows that may have a match in `keys` and rows that definitely don't. Null keys match each other.

    Uses a broadcast Bloom filter of bounded size, so df is not shuffled. `keys` is read several times.
    """
    key_hash = _hash_join_key(on)
    num_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def bit(shift: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )

    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    mask = bit(0).bitwiseOR(bit(6)).bitwiseOR(bit(12))
    word_col = unique_column_name("_word", df)
    bits_col = unique_column_name("_bits", df)
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    like_rows: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run a salted join to a lookup table with unique keys. If given, like_rows replaces df for hot key detection."""
    hot = find_hot_keys(
        df if like_rows is None else like_rows, lookup_df, on, unique_right=True
    )
    return salted_join(df, lookup_df, on, how, hot=hot, null_safe=null_safe)


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    suffix: str,
    like_left: DataFrame | None = None,
) -> DataFrame:
    """Add the right side's non-key columns with a null-safe left join. Duplicate right keys fan out the left rows.

    Conflicting right column names get the suffix. Keys of different types are compared as strings, and if either
    key column is missing, left is returned unchanged. If given, like_left replaces left for hot key detection.
    """
    if left_key not in left.columns or right_key not in right.columns:
        log.warning(
            "skipped a join: it needs the columns %s and %s", left_key, right_key
        )
        return left
    left_names = {name.lower() for name in left.columns}
    attributes = [
        column(name).alias(name + suffix if name.lower() in left_names else name)
        for name in right.columns
        if name != right_key
    ]
    left_type = left.schema[left_key].dataType
    right_type = right.schema[right_key].dataType
    key_type = left_type if left_type == right_type else "string"
    join_key = column(left_key).cast(key_type).alias("_key")
    right = right.select(column(right_key).cast(key_type).alias("_key"), *attributes)
    hot = find_hot_keys(
        (left if like_left is None else like_left).select(join_key), right, ["_key"]
    )
    return salted_join(
        left.select("*", join_key), right, ["_key"], hot=hot, null_safe=True
    ).drop("_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on columns of the same name using null-safe equality, without salting."""
    aliases = {
        name: unique_column_name(f"_partner_{index}", left, right)
        for index, name in enumerate(on)
    }
    condition = all_of(
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
