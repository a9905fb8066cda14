"""Helpers for inspecting Spark execution plans and metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Disable auto-broadcast joins and partition coalescing so that small inputs are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _iter_operators(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    yield plan
    children = plan.children()
    child_plans = (
        [plan.plan()]
        if plan.nodeName().endswith("QueryStage")
        else map(children.apply, range(children.size()))
    )
    for child in child_plans:
        yield from _iter_operators(child)


def get_metric_values(df: DataFrame, metric_name: str) -> list[int]:
    """Execute a DataFrame and return a metric, such as numOutputRows, for each operator that reports it."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    operator_metrics = (
        operator.metrics() for operator in _iter_operators(execution.executedPlan())
    )
    return [
        metrics.apply(metric_name).value()
        for metrics in operator_metrics
        if metrics.contains(metric_name)
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    return sum(get_metric_values(df, "shuffleRecordsWritten"))


def track_shuffled_rows(
    monkeypatch, module: object, writer_name: str
) -> dict[str, int]:
    """Patch a module's writer function and return a dict that accumulates shuffled row counts per output folder."""
    original_write = getattr(module, writer_name)
    counts_by_folder = {}

    def tracked_write(df: DataFrame, folder: str, *args):
        counts_by_folder[folder] = counts_by_folder.get(
            folder, 0
        ) + count_shuffled_rows(df)
        return original_write(df, folder, *args)

    monkeypatch.setattr(module, writer_name, tracked_write)
    return counts_by_folder
