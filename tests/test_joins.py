"""Tests that salted joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.session import default_settings
from tests.compare import assert_same_rows
from tests.plans import LARGE_SCALE_CONF, max_partition_fraction
from tests.rows import create_df


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with default_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def three_rows_are_hot(monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 3)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join(spark, three_rows_are_hot, how, null_safe):
    row_counts = {
        "both": (9, 4),
        "left": (9, 1),
        "right": (1, 3),
        "only left": (9, 0),
        "only right": (0, 9),
        "rare": (1, 0),
    }
    row_counts[None] = (4, 3)
    # Use n // 2 to generate pairs of duplicate rows.
    left_rows, right_rows = (
        [
            (key, n // 2)
            for key, counts in row_counts.items()
            for n in range(counts[side])
        ]
        for side in (0, 1)
    )
    expected = []
    for key, a in left_rows:
        matches = [
            b
            for right_key, b in right_rows
            if right_key == key and (null_safe or key is not None)
        ]
        expected += [(key, a, b) for b in matches or [None] * (how == "left")]

    input_dfs = create_df(spark, "key string, a int", left_rows), create_df(
        spark, "key string, b int", right_rows
    )
    hot_keys = joins.find_hot_keys(*input_dfs, ["key"])
    assert (len(hot_keys.left), len(hot_keys.right)) == (4, 4)
    assert_same_rows(
        joins.salted_join(*input_dfs, ["key"], how, hot=hot_keys, null_safe=null_safe),
        expected,
    )


def _create_skewed_df(spark, value_col: str) -> DataFrame:
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(90_000, numPartitions=32).select(
        key.alias("key"), key.alias(value_col)
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_side):
    skewed_df = _create_skewed_df(spark, "a")
    uniform_df = spark.range(90_000).select(F.col("id").alias("key"), "id")
    input_dfs = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    assert (
        max_partition_fraction(
            DataFrame.join(*input_dfs, "key", "left").filter("a IS NOT NULL")
        )
        > 0.33
    )
    assert (
        max_partition_fraction(
            joins.salted_join(*input_dfs, ["key"]).filter("a IS NOT NULL")
        )
        < 0.25
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        joins.salted_join(df, df, ["id"], "full")
    with pytest.raises(TypeError):
        joins.salted_join(df, df.select(F.col("id").cast("int")), ["id"])


def test_enrich_suffixes_conflicting_columns_and_matches_null_keys(spark):
    orders_df = create_df(
        spark, "customer_id string, name string", [("1", "a"), (None, "b"), ("9", "c")]
    )
    customers_df = create_df(
        spark,
        "id int, name string, city string",
        [(1, "x", "u"), (1, "y", "v"), (None, "z", "w")],
    )
    enriched_df = joins.enrich(
        orders_df, customers_df, "customer_id", "id", "_customer"
    )
    assert enriched_df.columns == ["customer_id", "name", "name_customer", "city"]
    expected = [
        ("1", "a", "x", "u"),
        ("1", "a", "y", "v"),
        (None, "b", "z", "w"),
        ("9", "c", None, None),
    ]
    assert_same_rows(enriched_df, expected)


def test_clean_and_join_matches_cleaning_before_join(spark, three_rows_are_hot):
    row_counts = {
        "both": (9, 4),
        "left": (9, 1),
        "right": (2, 3),
        "usual": (2, 2),
        "alone": (2, 0),
        None: (4, 3),
    }
    left_df = create_df(
        spark,
        "key string, a int",
        [(key, n // 2) for key, (count, _) in row_counts.items() for n in range(count)],
    )
    right_df = create_df(
        spark,
        "key string, b int",
        [(key, n) for key, (_, count) in row_counts.items() for n in range(count)],
    )
    joined_df = joins.clean_and_join(
        left_df, right_df, ["key"], lambda df: df.distinct()
    )
    assert_same_rows(joined_df, left_df.distinct().join(right_df, "key", "left"))


@pytest.mark.parametrize(
    ("max_words", "most_let_through"), [(1 << 20, 300), (1, 10_000)]
)
def test_bloom_filter_split_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_let_through
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    df = spark.range(10_000).selectExpr("CAST(nullif(id, 0) AS STRING) AS key", "id")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, df.filter("id % 100 = 0"), ["key"]
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert (
        unmatched_df.filter("id % 100 = 0").isEmpty()
        and candidates_df.count() <= most_let_through
    )
