"""Compare range-partitioned windows with plain Python, on inputs small enough that most frames span several ranges."""

import re
import statistics
from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators import windows
from starloom.plans import editorial, star
from starloom.session import default_settings
from tests.compare import assert_same_rows
from tests.plans import LARGE_SCALE_CONF, max_partition_fraction
from tests.rows import create_df

COLUMNS = "key string, time int, value int"
keyed_values = st.lists(
    st.tuples(st.sampled_from([None, "a", "a", "b"]), st.none() | st.integers(-3, 3)),
    min_size=5,
    max_size=60,
)


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with default_settings(spark, LARGE_SCALE_CONF):
        yield


def add_time_index(pairs: list[tuple]) -> list[tuple]:
    return [(key, time, value) for time, (key, value) in enumerate(pairs)]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
        )
    ]


def values(rows: list[tuple]) -> list[int]:
    return [value for _, _, value in rows if value is not None]


@given(pairs=keyed_values, preceding=st.sampled_from([1, 2, 6]))
@example(pairs=[("a", 1)] * 8, preceding=6)
@example(pairs=[("a", number) for number in range(200)], preceding=6)
@example(pairs=[], preceding=6)
def test_trailing_window(spark, pairs, preceding):
    rows = add_time_index(pairs)
    result_df = windows.with_trailing_window(
        create_df(spark, COLUMNS, rows),
        ["key"],
        ["time"],
        preceding,
        lambda window: {
            "seen": F.collect_list("value").over(window.rowsBetween(-preceding, 0))
        },
    )
    expected = [
        (*row, values(group[max(0, i - preceding) : i + 1]))
        for group in group_by_key(rows)
        for i, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)


@given(pairs=keyed_values)
@example(pairs=[("a", 1), *[("a", None)] * 30, *[("b", None)] * 10])
def test_forward_fill(spark, pairs):
    rows = add_time_index(pairs)
    expected = [
        (key, time, [None, *values(group[: i + 1])][-1])
        for group in group_by_key(rows)
        for i, (key, time, _) in enumerate(group)
    ]
    assert_same_rows(
        windows.forward_fill(
            create_df(spark, COLUMNS, rows), ["key"], ["time"], ["value"]
        ),
        expected,
    )


@given(pairs=keyed_values)
def test_row_numbers(spark, pairs):
    rows = add_time_index(pairs)
    expected = [
        (*row, row_number)
        for group in group_by_key(rows)
        for row_number, row in enumerate(reversed(group), start=1)
    ]
    assert_same_rows(
        windows.with_row_number(
            create_df(spark, COLUMNS, rows), ["key"], [F.desc("time")], "n"
        ),
        expected,
    )


@given(pairs=keyed_values)
@example(pairs=[("a", 9), ("a", 9), ("a", 5), ("a", None)])
@example(pairs=[("a", sign * 7**power) for power in range(12) for sign in (1, -1)])
def test_dense_rank(spark, pairs):
    rows = add_time_index(pairs)
    expected = [
        (
            key,
            time,
            value,
            1 + sum(value is None or other > value for other in set(values(group))),
        )
        for group in group_by_key(rows)
        for key, time, value in group
    ]
    assert_same_rows(
        windows.with_dense_rank(
            create_df(spark, COLUMNS, rows), ["key"], "value", "rank"
        ),
        expected,
    )


@given(pairs=keyed_values)
def test_average_of_flagged_values_equals_median(spark, pairs):
    rows = add_time_index(pairs)
    counts_df = windows.value_counts(create_df(spark, COLUMNS, rows), ["key"], "value")
    medians_df = (
        windows.with_median_flag(counts_df, ["key"], "value")
        .filter("is_middle")
        .groupBy("key")
        .avg("value")
    )
    expected = [
        (group[0][0], float(statistics.median(values(group))))
        for group in group_by_key(rows)
        if values(group)
    ]
    assert_same_rows(medians_df, expected)


def test_single_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    lagged_df = windows.with_trailing_window(
        df, ["key"], ["id"], 1, lambda window: {"before": F.lag("id").over(window)}
    )
    assert max_partition_fraction(lagged_df.filter("before = id - 1")) < 0.2


def create_skewed_articles_df(spark):
    """Create an articles DataFrame in which a third of the rows share the same category, date and view count."""
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    return spark.range(90_000, numPartitions=8).select(
        F.col("id").cast("string").alias("article_id"),
        F.concat(F.lit("Title "), "id").alias("title"),
        (skewed_id % 11).cast("string").alias("category"),
        F.timestamp_seconds(skewed_id * 600)
        .cast("timestamp_ntz")
        .alias("published_at"),
        (skewed_id + 1).cast("int").alias("views"),
        F.lit("R1").alias("author_id"),
    )


@pytest.mark.parametrize(
    "report",
    [star.with_daily_rank, star.article_performance, editorial.views_over_days],
)
def test_partition_sizes_stay_below_twice_the_median_under_skew(spark, report):
    report_df = report(create_skewed_articles_df(spark))
    by_partition = report_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [
        size
        for _, size, _ in by_partition.agg(
            F.count("*"), F.max(report_df.columns[-1])
        ).collect()
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 2 * statistics.median(sizes)


def test_rank_and_rolling_views_shuffle_titles_only_once(spark):
    performance_df = star.article_performance(
        create_skewed_articles_df(spark).limit(100)
    )
    plan = performance_df._sc._jvm.PythonSQLUtils.explainString(
        performance_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*title", plan)) == 1
