"""Tests for Parquet directories, data lake zones, snapshots, and both warehouse types."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom import files
from starloom.schemas import FACT_ORDERS, INT, STRING, Table
from starloom.sinks.parquet import replace_partitions, write_parquet
from starloom.sinks.snapshots import SnapshotTable
from starloom.sinks.warehouse import WriteMode, get_mode_by_name
from tests.compare import assert_same_rows
from tests.rows import parse_timestamp, day, create_df

MONTHLY_TABLE = Table(
    "monthly", {"month": INT, "value": STRING}, partition_by=("month",)
)


def create_monthly_df(spark, *rows):
    return create_df(spark, "month int, value string", rows)


def test_partitioned_write_preserves_types_column_order_and_null_partitions(
    spark, folder
):
    df = create_df(
        spark,
        "code string, month int, value string",
        [("007", None, "a"), (None, None, "b")],
    )
    written_df = write_parquet(df, folder, ["code", "month"])
    assert written_df.dtypes == df.dtypes
    assert_same_rows(written_df, df)


def test_missing_partition_column_raises_before_overwrite(spark, folder):
    write_parquet(create_monthly_df(spark, (1, "a")), folder)
    with pytest.raises(ValueError, match="year"):
        write_parquet(create_monthly_df(spark), folder, ["year"])
    assert spark.read.parquet(folder).count() == 1


def test_replace_partitions_preserves_other_partitions(spark, folder):
    write_parquet(
        create_monthly_df(spark, (1, "a"), (2, "b"), (None, "c")), folder, ["month"]
    )
    replace_partitions(
        create_monthly_df(spark, (2, "B"), (None, "C")), folder, ["month"]
    )
    assert_same_rows(
        spark.read.parquet(folder).select("value"), [("a",), ("B",), ("C",)]
    )


def test_snapshot_write_replaces_only_affected_partitions(spark, folder):
    snapshot_table = SnapshotTable(spark, folder, MONTHLY_TABLE)
    assert snapshot_table.read().isEmpty()
    snapshot_table.write(create_monthly_df(spark, (1, "a"), (2, "b"), (None, "c")))
    snapshot_table.write(
        snapshot_table.read().filter("month = 2").withColumn("value", F.lit("B"))
    )
    assert_same_rows(snapshot_table.read(), [(1, "a"), (2, "B"), (None, "c")])
    assert snapshot_table.superseded() == [f"file:{folder}/version=0/month=2"]


def test_failed_or_uncommitted_snapshot_leaves_table_usable(spark, folder):
    snapshot_table = SnapshotTable(spark, folder, MONTHLY_TABLE)
    snapshot_table.write(create_monthly_df(spark, (1, "a")))
    with pytest.raises((PySparkException, Py4JJavaError)):
        snapshot_table.write(
            snapshot_table.read().withColumn(
                "value", F.raise_error("lost").cast("string")
            )
        )
    # Simulate a write interrupted after moving its files into place but before committing the version.
    create_monthly_df(spark, (1, "half")).drop("month").write.parquet(
        f"{folder}/version=1/month=1"
    )
    assert_same_rows(snapshot_table.read(), [(1, "a")])
    snapshot_table.write(create_monthly_df(spark, (2, "b")))
    assert_same_rows(snapshot_table.read(), [(1, "a"), (2, "b")])


def test_write_mode_is_derived_from_table_name():
    modes = [
        get_mode_by_name(name)
        for name in ("dim_unknown", "old_agg_views", "fact_orders")
    ]
    assert modes == [WriteMode.REPLACE, WriteMode.REPLACE, WriteMode.APPEND]


def test_snapshot_read_does_not_list_versions(spark, folder, monkeypatch):
    snapshot_table = SnapshotTable(spark, folder, MONTHLY_TABLE)
    for version in range(6):
        assert snapshot_table.next_version() == version
        snapshot_table.write(create_monthly_df(spark, (version % 2, str(version))))
    monkeypatch.delattr(files, "glob")
    assert_same_rows(snapshot_table.read(), [(0, "4"), (1, "5")])
