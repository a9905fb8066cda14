"""Audit log of the rows each daily run staged from its three sources and the article responses it discarded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import first_match
from starloom.operators.summaries import union_all
from starloom.run import Days
from starloom.schemas import ARTICLES, CUSTOMERS, DATE, LONG, ORDERS, STRING, Table
from starloom.session import run_concurrently
from starloom.sinks.lake import Lake
from starloom.sinks.snapshots import SnapshotTable

_EXTRACTS = {"order_rows": ORDERS, "customer_rows": CUSTOMERS, "article_rows": ARTICLES}
_OUTCOME_COLUMNS = (
    "failed_answers",
    "unreadable_answers",
    "empty_answers",
    "used_answers",
)

EXTRACT_LOG = Table(
    "extract_log",
    {
        "run_date": DATE,
        **dict.fromkeys((*_EXTRACTS, "answers", *_OUTCOME_COLUMNS), LONG),
    },
)
# Staged alongside each day's extracts.
DISCARDED_RESPONSES = Table(
    "discarded_answers", {"response_id": LONG, "reason": STRING}
)


def _get_log_snapshots(spark: SparkSession, lake: Lake) -> SnapshotTable:
    return SnapshotTable(spark, f"{lake.root}/{EXTRACT_LOG.name}", EXTRACT_LOG)


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the extract log, which has one row per run_date."""
    return _get_log_snapshots(spark, lake).read()


def upsert_entries(
    lake: Lake, days: Days, run_dates: DataFrame, responses: DataFrame
) -> None:
    """Upsert the log entries for newly staged days, taking row counts from the staged files.

    Dates in run_dates get an entry even with no staged rows or responses. responses is the output of parse_responses.
    """
    spark = responses.sparkSession
    failure = F.col("failure")
    responses = responses.withColumnRenamed("request_date", "run_date")
    outcome_conditions = (
        failure != "unreadable",
        failure.isNotNull(),
        F.size("records") == 0,
        F.lit(True),
    )

    def read_staged_events(name: str) -> DataFrame:
        return lake.staging.read_days(spark, _EXTRACTS[name], days).select(
            "run_date", F.lit(name)
        )

    def write_entries() -> None:
        events = [
            responses.select(
                "run_date", first_match(dict(zip(_OUTCOME_COLUMNS, outcome_conditions)))
            ),
            run_dates.select("*", F.lit("run")),
            *run_concurrently(
                spark, (partial(read_staged_events, name) for name in _EXTRACTS)
            ),
        ]
        entries = (
            union_all(df.toDF("run_date", "event") for df in events)
            .groupBy("run_date")
            .agg(
                *(
                    F.count_if(F.col("event") == name).alias(name)
                    for name in (*_EXTRACTS, *_OUTCOME_COLUMNS)
                )
            )
            .withColumn("answers", sum(map(F.col, _OUTCOME_COLUMNS)))
        )
        unchanged_entries = read(spark, lake).filter(~days.contain(F.col("run_date")))
        _get_log_snapshots(spark, lake).write(
            entries.unionByName(unchanged_entries).hint("rebalance")
        )

    discarded = responses.filter(failure.isNotNull()).withColumn("reason", failure)
    run_concurrently(
        spark,
        [
            write_entries,
            partial(lake.staging.write_days, discarded, DISCARDED_RESPONSES, days),
        ],
    )
