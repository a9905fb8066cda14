"""Utilities for creating a Spark session and sharing it between independent jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def start_session(app_name: str = "starloom") -> SparkSession:
    """Get or create the CLI's Spark session. Master, memory and shuffle partitions are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals. Unlike createDataFrame, this starts no Python worker."""
    return spark.range(1, numPartitions=1).drop("id")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages Spark won't coalesce: shuffle partitions if set, otherwise one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def default_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply config defaults for keys that are not already set on the session.

    Contexts may overlap across threads. Each key is reference-counted and unset when the last context using it exits.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in values
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, str(values[key]))
            _settings_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ObservedMetrics:
    """Aggregate metrics collected during a write, avoiding a separate pass over the data.

    Run one action on `rows`, then call `values`. If there is a shuffle between `rows` and that action, tasks that are
    rerun after an executor loss are double-counted.
    """

    def __init__(self, rows: DataFrame, metrics: Sequence[Column]) -> None:
        self._observation = Observation()
        self._separately = rows.agg(*metrics)
        self.rows = rows.observe(self._observation, *metrics)

    def values(self) -> dict:
        # If the rows produce no output, Spark prunes that part of the plan along with its observed metrics.
        with suppress(Py4JJavaError):
            if observed := self._observation.get:
                return observed
        return self._separately.first().asDict()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so one job's straggler tasks don't leave the cluster idle.

    All actions finish before the first failure, if any, is raised. The threads inherit job groups and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
