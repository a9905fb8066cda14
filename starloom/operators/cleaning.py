"""Deduplication and completeness filtering, with metrics on the dropped rows.

Completeness has two definitions. The lake requires specific columns (all_not_null); the CSV job only requires most
columns to be populated (meets_completeness_threshold). Both are predicates, so every operator here works with either.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from starloom.functions.columns import all_not_null, column, first_match, sum_or_zero
from starloom.functions.dates import instant_as_utc
from starloom.functions.text import null_if_missing, parse_number, parse_timestamp
from starloom.session import ObservedMetrics

log = logging.getLogger(__name__)

MIN_COMPLETENESS_PERCENT = 60
PASSED = "passed"


def min_non_null_count(
    num_columns: Column, min_percent: int = MIN_COMPLETENESS_PERCENT
) -> Column:
    """Return the required number of non-null values per row, rounded down: at 60%, five or six columns need three."""
    return F.floor(num_columns * min_percent / 100)


def meets_completeness_threshold(
    schema: StructType, min_percent: int = MIN_COMPLETENESS_PERCENT
) -> Column:
    """Return true for rows with enough populated columns. Null and NaN count as missing; empty strings do not."""
    non_null_count = sum(_has_value(field).cast("int") for field in schema)
    return non_null_count >= min_non_null_count(F.lit(len(schema)), min_percent)


def _has_value(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def drop_sparse_rows(
    df: DataFrame, min_percent: int = MIN_COMPLETENESS_PERCENT
) -> DataFrame:
    return df.filter(meets_completeness_threshold(df.schema, min_percent))


def clean(df: DataFrame, min_percent: int = MIN_COMPLETENESS_PERCENT) -> DataFrame:
    """Drop exact duplicates and rows below the completeness threshold. Does not deduplicate by key."""
    return drop_sparse_rows(df, min_percent).distinct()


def validate(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop exact duplicates and rows with a null in any required column. Does not deduplicate by key."""
    return df.filter(all_not_null(required)).distinct()


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in `copies`. Duplicates are combined before the shuffle."""
    return df.groupBy(*map(column, df.columns)).agg(F.count("*").alias("copies"))


def missing_value_checks(required: Sequence[str]) -> dict[str, Column]:
    return {f"missing_{name}": column(name).isNull() for name in required}


def apply_quality_checks(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Deduplicate and add `copies` and `verdict`: passed, or missing_<column> for the first null required column."""
    verdict = (
        first_match(missing_value_checks(required), PASSED)
        if required
        else F.lit(PASSED)
    )
    return deduplicate_with_counts(df).withColumn("verdict", verdict)


def split_by_verdict(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of apply_quality_checks into passed and rejected rows."""
    passed = F.col("verdict") == PASSED
    return checked_df.filter(passed), checked_df.filter(~passed)


def cleaning_metrics(is_complete: Column) -> list[Column]:
    """Return aggregates over deduplicate_with_counts that account for every input row, for agg or observe."""
    rows_before = sum_or_zero("copies")
    return [
        rows_before.alias("rows_before"),
        (rows_before - F.count("*")).alias("repeats"),
        F.count_if(~is_complete).alias("incomplete"),
        F.count_if(is_complete).alias("rows_after"),
    ]


def null_metrics(required: Sequence[str]) -> list[Column]:
    """Return missing_<column> aggregates that count each incomplete row under its first null required column."""
    return [
        F.count_if(all_not_null(required[:index]) & column(name).isNull()).alias(
            f"missing_{name}"
        )
        for index, name in enumerate(required)
    ]


def cleaning_counts(df: DataFrame, is_complete: Column) -> DataFrame:
    """Return a single row with rows_before, repeats, incomplete and rows_after."""
    return deduplicate_with_counts(df).agg(*cleaning_metrics(is_complete))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"column names collide once normalised: {', '.join(collisions)}"
        )
    return df.toDF(*names)


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Replace missing-value markers such as N/A with null in every string column."""
    return df.withColumns(
        {
            name: null_if_missing(column(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def coerce_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as numbers, skipping absent ones. Numeric columns keep their type, and NaN becomes null."""
    dtypes = dict(df.dtypes)
    coerced = {}
    for name in columns:
        if dtypes.get(name) == "string":
            coerced[name] = parse_number(column(name))
        elif dtypes.get(name) in ("double", "float"):
            coerced[name] = F.when(~F.isnan(column(name)), column(name))
    return df.withColumns(coerced)


def coerce_timestamps(
    df: DataFrame, columns: Iterable[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Convert columns to timestamp_ntz, skipping absent ones.

    Strings are parsed as ISO first, falling back to each of the given datetime patterns, such as dd.MM.yyyy.
    """
    dtypes = dict(df.dtypes)
    coerced = {}
    for name in filter(dtypes.__contains__, columns):
        value = column(name)
        if dtypes[name] == "string":
            coerced[name] = F.coalesce(
                parse_timestamp(value),
                *(_parse_with_format(value, pattern) for pattern in formats),
            )
        elif dtypes[name] == "timestamp":
            coerced[name] = instant_as_utc(value)
        else:
            coerced[name] = value.try_cast("timestamp_ntz")
    return df.withColumns(coerced)


def _parse_with_format(text: Column, pattern: str) -> Column:
    return instant_as_utc(
        F.try_to_timestamp(F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X"))
    )


class AuditedCleaning:
    """Clean a table and collect metrics on dropped rows in the same pass, avoiding a second shuffle.

    Write `rows` once, then call `report`.
    """

    def __init__(
        self,
        name: str,
        df: DataFrame,
        is_complete: Column,
        required: Sequence[str] = (),
    ) -> None:
        self.name = name
        self._measured = ObservedMetrics(
            deduplicate_with_counts(df),
            [*cleaning_metrics(is_complete), *null_metrics(required)],
        )
        self.rows = self._measured.rows.filter(is_complete).drop("copies")

    def report(self, *other_parts: Self) -> dict[str, int]:
        """Log and return the cleaning_metrics and null_metrics counts, summed with the table's other parts."""
        part_metrics = [part._measured.values() for part in (self, *other_parts)]
        counts = {
            name: sum(metrics[name] for metrics in part_metrics)
            for name in part_metrics[0]
        }
        log.info("cleaned %s: %s", self.name, counts)
        return counts
