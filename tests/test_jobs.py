"""Tests for batch jobs, including reruns and failure handling."""

import logging
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom import schemas
from starloom.jobs import compaction
from starloom.run import Run
from tests.compare import assert_same_rows
from tests.plans import track_shuffled_rows
from tests.rows import parse_timestamp, make_customer, day, make_order, table

FIRST, SECOND = (
    Run(day(date), parse_timestamp("2024-01-20"))
    for date in ("2024-01-15", "2024-01-16")
)
ORDERS = [
    make_order("a"),
    make_order("a"),
    make_order("b", order_date=None),
    make_order("c", amount=0.0),
    make_order(None),
    make_order("a", batch_date=SECOND.date),
    make_order("d", batch_date=SECOND.date, order_date=parse_timestamp("2023-12-31")),
]


@pytest.fixture(scope="module")
def customers(spark):
    """Return two customer versions differing only in a column the fact table omits, so duplicates are expected."""
    return table(
        spark,
        schemas.SOURCE_CUSTOMERS,
        [make_customer(), make_customer(email="other@mail.example")],
    )


@pytest.fixture(scope="module")
def responses(spark):
    response = {
        "response_id": 1,
        "request_date": FIRST.date,
        "status_code": 200,
        "body": '[{"article_id": "A1"}]',
    }
    return table(spark, schemas.ARTICLE_RESPONSES, [response])


def test_compaction_merges_and_splits_files_only_where_needed_and_preserves_rows(
    spark, folder, monkeypatch
):
    table_spec = schemas.Table(
        "t", {"value": schemas.LONG, "month": schemas.INT}, partition_by=("month",)
    )
    fragmented_df = spark.range(0, 6, 1, 6)
    compact_df = spark.range(0, 3, 1, 1)
    oversized_df = spark.range(0, 40_000, 1, 1)
    for df, value_expr, month_expr in (
        (fragmented_df, "0L", "CAST(NULL AS INT)"),
        (compact_df, "id", "1"),
        (oversized_df, "xxhash64(id)", "2"),
    ):
        df.selectExpr(f"{value_expr} AS value", f"{month_expr} AS month").write.parquet(
            folder, "append", "month"
        )
    original_rows = spark.read.parquet(folder).collect()
    files_before = set(Path(folder).rglob("*.parquet"))

    original_replace = compaction.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError)
    ):
        failing_col = F.when(F.col("month") == 2, F.raise_error("lost")).otherwise(
            F.col("value")
        )
        patch.setattr(
            compaction,
            "replace_partitions",
            lambda df, *args: original_replace(
                df.withColumn("value", failing_col), *args
            ),
        )
        compaction.compact(spark, folder, 100_000, table_spec)
    assert set(Path(folder).glob("month=*/*.parquet")) == files_before

    assert [
        compaction.compact(spark, folder, 100_000, table_spec) for _ in range(2)
    ] == [2, 0]
    assert_same_rows(
        compaction.get_partition_file_stats(spark, folder, table_spec).drop("bytes"),
        [(None, 1), (1, 1), (2, 4)],
    )
    assert [path.parent.name for path in files_before if path.exists()] == ["month=1"]
    assert_same_rows(spark.read.parquet(folder), original_rows)


# When partitions exceed the scan limit, the smallest one's 100 rows are shuffled, plus its row in the compaction plan.
@pytest.mark.parametrize(("scans", "moved"), [(3, 0), (2, 100 + 1)])
def test_compaction_merges_small_files_without_shuffle_using_one_task_per_file(
    spark, folder, monkeypatch, scans, moved
):
    table_spec = schemas.Table(
        "t", {"value": schemas.LONG, "month": schemas.INT}, partition_by=("month",)
    )
    month_expr = "IF(id % 9 = 0, NULL, CAST(id % 2 AS INT)) AS month"
    df = spark.range(900, numPartitions=6).selectExpr(
        "xxhash64(id) AS value", month_expr
    )
    df.write.parquet(folder, "append", "month")
    monkeypatch.setattr(compaction, "_MAX_SCANS", scans, raising=False)
    shuffled_rows = track_shuffled_rows(monkeypatch, compaction, "replace_partitions")
    assert compaction.compact(spark, folder, table=table_spec) == 3
    assert_same_rows(spark.read.parquet(folder), df)
    assert shuffled_rows == {folder: moved}
    task_ids = [path.name.split("-")[1] for path in Path(folder).rglob("*.parquet")]
    assert len(task_ids) == len(set(task_ids)) == 3
