"""Tests for streaming queries with restarts, replayed micro-batches and out-of-order data."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starloom import schemas
from starloom.operators import joins
from starloom.plans.csv_star import REVENUE_BY_BAND
from starloom.sinks.snapshots import SnapshotTable
from starloom.streaming import orders as streams
from starloom.streaming import upserts
from starloom.streaming.runner import StreamConfig, read_csv_file_stream, parquet_stream
from tests.compare import assert_same_rows
from tests.rows import NAN, parse_timestamp, make_customer, day, make_order, table


class FileStreamSource:
    def __init__(self, spark, folder: str, table_def: schemas.Table) -> None:
        self.spark = spark
        self.folder = f"{folder}/{table_def.name}"
        self.layout = table_def

    def receive(self, *rows: dict):
        """Append rows to the source directory and return a streaming DataFrame over all its files."""
        table(self.spark, self.layout, rows).write.mode("append").parquet(self.folder)
        return parquet_stream(self.spark, self.folder, self.layout)


@pytest.fixture
def progress(folder):
    return StreamConfig(f"{folder}/progress")


def delete_checkpoint_commit(config: StreamConfig, batch_id: int) -> None:
    """Delete a micro-batch's checkpoint commit to simulate a crash after its output was written."""
    for path in Path(config.checkpoint, "commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(batch_id):
            path.unlink()


def test_fact_stream_writes_exactly_once_across_redelivery_and_crash(
    spark, folder, progress
):
    source = FileStreamSource(spark, folder, schemas.RAW_ORDERS)
    customers_df = table(spark, schemas.CUSTOMERS, [make_customer()])

    def run_stream(*rows):
        streams.start_fact_stream(
            source.receive(*rows), customers_df, f"{folder}/fact", progress
        ).awaitTermination()

    run_stream(
        make_order("a"), make_order("a"), make_order("b", amount=NAN, order_date=None)
    )
    delete_checkpoint_commit(progress, 0)
    run_stream(
        make_order("b", amount=-NAN, order_date=None, batch_date=day("2025-01-01")),
        make_order("c", order_date=parse_timestamp("1970-01-01")),
    )
    fact_df = spark.read.parquet(f"{folder}/fact").select(
        "order_id", "order_year", "customer_segment"
    )
    assert_same_rows(
        fact_df, [("a", 2024, "plus"), ("b", None, "plus"), ("c", 1970, "plus")]
    )


@pytest.mark.parametrize(("remember", "rows"), [("1 day", 3), ("1 millisecond", 4)])
def test_deduplication_state_expires_without_dropping_late_orders(
    spark, folder, progress, remember, rows
):
    source = FileStreamSource(spark, folder, schemas.RAW_ORDERS)
    customers_df = table(spark, schemas.CUSTOMERS, [])
    for batch in (
        [make_order("a")],
        [make_order("b")],
        [make_order("a"), make_order("c", order_date=parse_timestamp("1970-01-01"))],
    ):
        stream = source.receive(*batch)
        streams.start_fact_stream(
            stream, customers_df, f"{folder}/fact", progress, remember=remember
        ).awaitTermination()
    assert spark.read.parquet(f"{folder}/fact").count() == rows


@pytest.mark.parametrize("remember", [None, "1 day"])
def test_running_stream_updates_revenue_after_each_micro_batch(spark, folder, remember):
    source = FileStreamSource(spark, folder, schemas.RAW_ORDERS)
    revenue_table = SnapshotTable(spark, f"{folder}/revenue", streams.LIVE_REVENUE)
    zero_interval_config = StreamConfig(f"{folder}/progress", "0 seconds")
    query = streams.start_daily_revenue_stream(
        source.receive(make_order("a")), revenue_table, zero_interval_config, remember
    )
    try:
        query.processAllAvailable()
        assert_same_rows(
            revenue_table.read().select("order_count", "unique_customers"), [(1, 1)]
        )
        source.receive(
            make_order("a"), make_order("b"), make_order("c", customer_id="C2")
        )
        query.processAllAvailable()
        assert_same_rows(
            revenue_table.read().select("order_count", "unique_customers"), [(3, 2)]
        )
    finally:
        query.stop()


def test_validation_routes_each_row_exactly_once_and_summary_counts_match(
    spark, folder, progress
):
    source = FileStreamSource(spark, folder, schemas.RAW_ORDERS)
    streams.start_validation_stream(
        source.receive(make_order("a"), make_order("a"), make_order(None)),
        folder,
        progress,
    ).awaitTermination()
    delete_checkpoint_commit(progress, 0)
    streams.start_validation_stream(
        source.receive(make_order("b", amount=0.0)), folder, progress
    ).awaitTermination()

    assert_same_rows(
        spark.read.parquet(f"{folder}/passed").select("order_id"), [("a",), ("a",)]
    )
    quarantined_df = spark.read.parquet(f"{folder}/quarantine").select(
        "order_id", "verdict"
    )
    assert_same_rows(
        quarantined_df, [(None, "missing_order_id"), ("b", "non_positive")]
    )
    summary_df = streams.summarize_validation_results(spark, folder).drop("batch_date")
    assert_same_rows(
        summary_df,
        [("passed", 2, 0.5), ("missing_order_id", 1, 0.25), ("non_positive", 1, 0.25)],
    )


def test_stream_stream_join_handles_either_arrival_order_when_hot_keys_change(
    spark, folder, progress, monkeypatch
):
    order_source = FileStreamSource(spark, folder, schemas.RAW_ORDERS)
    change_source = FileStreamSource(spark, folder, schemas.CUSTOMER_CHANGES)
    registered_at = parse_timestamp("2024-01-10 12:00")
    order_times = {
        "before": "2024-01-10 11:59",
        "at once": "2024-01-10 12:00",
        "last": "2024-01-17 11:59",
    }
    early_orders = [
        make_order(order_id, order_date=parse_timestamp(ts))
        for order_id, ts in {**order_times, "after": "2024-01-17 12:00"}.items()
    ]
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 1)
    hot_keys = joins.find_hot_keys(
        table(spark, schemas.RAW_ORDERS, early_orders), None, ["customer_id"]
    )
    assert hot_keys.left

    first_inputs = order_source.receive(*early_orders), change_source.receive(
        make_customer("C2", created_at=registered_at)
    )
    streams.start_first_week_orders_stream(
        *first_inputs, f"{folder}/pairs", progress, hot_keys
    ).awaitTermination()
    registrations = (
        make_customer(customer_id, created_at=registered_at)
        for customer_id in ("C1", "C1", "C2")
    )
    second_inputs = order_source.receive(
        make_order("waited for", customer_id="C2")
    ), change_source.receive(*registrations)
    streams.start_first_week_orders_stream(
        *second_inputs, f"{folder}/pairs", progress
    ).awaitTermination()
    joined_df = spark.read.parquet(f"{folder}/pairs").select("order_id")
    assert_same_rows(joined_df, [("at once",), ("last",), ("waited for",)])


def test_ranking_upsert_is_idempotent_on_micro_batch_replay(spark, folder, progress):
    source = FileStreamSource(spark, folder, schemas.ARTICLE_RESPONSES)
    ranking_table = SnapshotTable(spark, f"{folder}/ranking", upserts.ARTICLE_RANKING)

    def make_response(article_id: str, views: int) -> dict:
        body = f'{{"article_id": "{article_id}", "views": {views}, "published_at": "2024-01-15T08:00:00Z"}}'
        return {"status_code": 200, "body": body}

    upserts.start_article_ranking(
        source.receive(make_response("a", 5), make_response("b", 3)),
        ranking_table,
        progress,
    ).awaitTermination()
    delete_checkpoint_commit(progress, 0)
    stream = source.receive(
        make_response("b", 9), {"status_code": 200, "body": "<html>"}
    )
    upserts.start_article_ranking(stream, ranking_table, progress).awaitTermination()
    ranked_df = ranking_table.read().select(
        "article_id", "views", "sightings", "rank_in_category"
    )
    assert_same_rows(ranked_df, [("a", 5, 1, 2), ("b", 9, 2, 1)])

    with pytest.raises(StreamingQueryException, match="another stream"):
        upserts.start_article_ranking(
            stream, ranking_table, StreamConfig(f"{folder}/other")
        ).awaitTermination()


def test_csv_stream_processes_each_file_once(spark, tmp_path, progress):
    (landing_dir := tmp_path / "drop").mkdir()
    revenue_table = SnapshotTable(spark, str(tmp_path / "revenue"), REVENUE_BY_BAND)
    valid_csv = "amount,order_date\n50,2024-01-15\n50,2024-01-15\n"
    # The second file has a deliberately unclosed quote so that it is rejected.
    for files, expected_rejected in (
        ({"a.csv": valid_csv, "b.csv": valid_csv + '"'}, 1),
        ({"c.csv": valid_csv}, 0),
    ):
        for name, content in files.items():
            (landing_dir / name).write_text(content)
        query = streams.start_csv_revenue_stream(
            read_csv_file_stream(spark, str(landing_dir)), revenue_table, progress
        )
        query.awaitTermination()
        assert query.lastProgress.observedMetrics["files"].rejected == expected_rejected
    assert_same_rows(
        revenue_table.read(), [(day("2024-01-15"), "klein", 100.0, 2, 50.0)]
    )


def test_state_expiry_does_not_double_count_customers(spark, folder, progress):
    source = FileStreamSource(spark, folder, schemas.RAW_ORDERS)
    revenue_table = SnapshotTable(spark, f"{folder}/out", streams.LIVE_REVENUE)
    for order in (
        make_order("a"),
        make_order("b", customer_id="C2"),
        make_order("late"),
    ):
        streams.start_daily_revenue_stream(
            source.receive(order), revenue_table, progress, "1 millisecond"
        ).awaitTermination()
    assert_same_rows(
        revenue_table.read().select("order_count", "unique_customers"), [(3, 2)]
    )
