"""Tests for SparkSession sharing and scratch directories."""

import threading
from types import SimpleNamespace

import pytest

from starloom.files import materialize, create_scratch_dir
from starloom.session import run_concurrently, default_settings

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_default_settings_respect_session_config_and_reset_when_last_context_exits(
    spark,
):
    first, second = (
        default_settings(spark, {CONFIG_KEY: 7, "spark.sql.shuffle.partitions": 3})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (
            spark.conf.get(CONFIG_KEY),
            spark.conf.get("spark.sql.shuffle.partitions"),
        ) == ("7", "8")
    assert (
        spark.conf.get(CONFIG_KEY, None),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (None, "8")


def test_actions_run_concurrently_and_all_finish_before_error_is_raised(spark):
    start_barrier = threading.Barrier(2, timeout=30)
    results = []

    def fail():
        start_barrier.wait()
        raise KeyError

    with pytest.raises(KeyError):
        run_concurrently(
            spark,
            [
                fail,
                lambda: results.append(
                    (start_barrier.wait(), spark.range(3).count())[1]
                ),
            ],
        )
    assert results == [3]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "step")
