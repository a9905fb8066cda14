"""Tests that incremental jobs are idempotent, order-independent, and rewrite only affected month partitions."""

import datetime as dt
import random
from pathlib import Path

import pytest

from starloom import schemas
from starloom.jobs import incremental as jobs
from starloom.plans import customers, editorial, star
from starloom.run import Run
from starloom.session import default_settings
from starloom.sinks.parquet import write_parquet
from starloom.sinks.snapshots import SnapshotTable
from starloom.sources.parquet import conform_to_schema, read_table
from tests.compare import assert_same_rows
from tests.plans import LARGE_SCALE_CONF, count_shuffled_rows, track_shuffled_rows
from tests.rows import (
    make_article,
    parse_timestamp,
    make_customer,
    day,
    make_order,
    table,
)

RUN = Run(day("2024-02-29"), parse_timestamp("2024-02-29 03:00"))
DECEMBER = day("2023-12-01")
FEBRUARY = day("2024-02-01")
MARCH = day("2024-03-01")


def orders(spark, *rows):
    return table(spark, schemas.RAW_ORDERS, rows)


def changes(spark, *rows):
    return table(spark, schemas.CUSTOMER_CHANGES, rows)


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def get_written_partitions(folder: str, files_before: set[Path]) -> set[str]:
    return {
        path.parent.name.split("=")[1]
        for path in list_data_files(folder) - files_before
    }


def test_merge_applies_inserts_updates_and_deletes_and_ignores_replayed_batch(
    spark, folder
):
    state = SnapshotTable(spark, folder, jobs.ORDER_STATE)
    initial_df = orders(
        spark,
        make_order("old", batch_date=DECEMBER),
        make_order("updated"),
        make_order("deleted"),
    )
    jobs.merge_orders(initial_df, state)
    files_before = list_data_files(folder)
    amounts = {"updated": 20.0, "deleted": 0.0, "new": 30.0}
    jobs.merge_orders(
        orders(
            spark,
            *(
                make_order(key, amount=x, batch_date=MARCH)
                for key, x in amounts.items()
            ),
        ),
        state,
    )
    assert get_written_partitions(folder, files_before) == {"2024-01-01", "2024-03-01"}

    jobs.merge_orders(initial_df, state)
    expected = [("old", 10.0), ("updated", 20.0), ("new", 30.0)]
    assert_same_rows(jobs.current_orders(state).select("order_id", "amount"), expected)


def test_stale_change_does_not_overwrite_or_reactivate_customer(spark, folder):
    state = SnapshotTable(spark, folder, jobs.CUSTOMER_STATE)
    source_rows = [
        make_customer("same"),
        make_customer("kept"),
        make_customer("left", active=False),
        make_customer("cleared"),
    ]
    jobs.upsert_customers(table(spark, schemas.SOURCE_CUSTOMERS, source_rows), state)
    stale_rows = (
        make_customer(key, segment="stale", updated_at=parse_timestamp("2024-01-01"))
        for key in ("kept", "left")
    )
    jobs.upsert_customers(
        changes(spark, *stale_rows, make_customer("cleared", segment=None)), state
    )
    dimension_df = customers.build_current_dimension(
        jobs.current_customers(state), RUN.date
    )
    assert_same_rows(
        dimension_df.select("id", "segment"),
        [("same", "plus"), ("kept", "plus"), ("cleared", None)],
    )


def test_upserts_limit_write_amplification_and_layer_count(spark, folder):
    state = SnapshotTable(spark, folder, jobs.CUSTOMER_STATE)
    jobs.upsert_customers(
        changes(spark, *(make_customer(f"C{i}") for i in range(5000))), state
    )
    files_before = list_data_files(folder)
    for i in range(6):
        jobs.upsert_customers(
            changes(spark, make_customer(f"C{i}", segment="new", batch_date=MARCH)),
            state,
        )
    assert (
        spark.read.parquet(*map(str, list_data_files(folder) - files_before)).count()
        < 20
    )
    assert len({Path(path).parent for path in state.read().inputFiles()}) <= 3
    assert_same_rows(
        jobs.current_customers(state).groupBy("segment").count(),
        [("plus", 4994), ("new", 6)],
    )


def test_revenue_refresh_rewrites_only_changed_partitions(spark, folder):
    folder += "/revenue"
    customers_df = changes(spark, make_customer())
    november_order = make_order("november", order_date=parse_timestamp("2023-11-05"))
    existing_df = orders(
        spark,
        november_order,
        make_order("december", order_date=parse_timestamp("2023-12-05")),
        make_order("january"),
    )
    incoming_df = orders(
        spark,
        november_order,
        make_order("late", order_date=parse_timestamp("2023-12-05")),
        make_order("undated", order_date=None),
    )
    jobs.refresh_revenue(existing_df, None, customers_df, folder, RUN)

    files_before = list_data_files(folder)
    changed_df = jobs.refresh_revenue(
        incoming_df, existing_df, customers_df, folder, RUN
    )
    counts_df = changed_df.select(
        "order_month", "previous_order_count", "order_count", "unique_customers"
    )
    assert_same_rows(counts_df, [(12, 1, 2, 1), (None, 0, 1, 1)])
    assert get_written_partitions(folder, files_before) == {
        "12",
        "__HIVE_DEFAULT_PARTITION__",
    }
    rebuilt_df = RUN.stamp(
        star.daily_revenue(
            star.build_fact(existing_df.union(incoming_df), customers_df)
        )
    )
    assert_same_rows(read_table(spark, folder, schemas.AGG_DAILY_REVENUE), rebuilt_df)

    files_before = list_data_files(folder)
    assert jobs.refresh_revenue(
        incoming_df, existing_df, customers_df, folder, RUN
    ).isEmpty()
    assert list_data_files(folder) == files_before


def test_backfill_updates_only_unmatched_rows_and_is_idempotent(spark, folder):
    customers_df = changes(
        spark, make_customer(), make_customer("blank", name=None, segment=None)
    )
    order_rows = [
        *(make_order(key, customer_id=key) for key in ("C1", "blank", "late")),
        make_order(
            "unknown", customer_id="unknown", order_date=parse_timestamp("2023-12-05")
        ),
    ]
    fact_df = RUN.stamp(star.build_fact(orders(spark, *order_rows), customers_df))
    write_parquet(fact_df, folder, schemas.FACT_ORDERS.partition_by)
    late_customers_df = changes(
        spark, *(make_customer(key, segment="new") for key in ("C1", "blank", "late"))
    )

    for expected_partitions in ({"1"}, set()):
        files_before = list_data_files(folder)
        unmatched_df = jobs.backfill_late_customers(
            folder, customers_df, late_customers_df
        )
        assert_same_rows(
            unmatched_df.select("order_id", "repaired"),
            [("late", True), ("unknown", False)],
        )
        assert get_written_partitions(folder, files_before) == expected_partitions
    expected = [("C1", "plus"), ("blank", None), ("late", "new"), ("unknown", None)]
    assert_same_rows(
        spark.read.parquet(folder).select("order_id", "customer_segment"), expected
    )


def test_backfill_limits_large_partition_shuffle_and_writes_small_partition_as_one_file(
    spark, folder, monkeypatch
):
    fact_df = spark.range(260_000).selectExpr(
        "id AS order_id",
        "nullif(id % 1000, 999) AS customer_id",
        "IF(id < 1000, NULL, 1) AS order_month",
    )
    write_parquet(
        conform_to_schema(fact_df, schemas.FACT_ORDERS),
        folder,
        schemas.FACT_ORDERS.partition_by,
    )
    customers_df = changes(spark, *(make_customer(str(n)) for n in range(2, 999)))
    late_customers_df = changes(spark, make_customer("0"))
    shuffled_rows = track_shuffled_rows(monkeypatch, jobs, "replace_partitions")
    with default_settings(spark, LARGE_SCALE_CONF):
        unmatched_df = jobs.backfill_late_customers(
            folder, customers_df, late_customers_df
        )
        assert shuffled_rows[folder] < 5000 and count_shuffled_rows(unmatched_df) < 5000
    expected = [("0", True, 260), ("1", False, 260), (None, False, 260)]
    assert_same_rows(unmatched_df.groupBy("customer_id", "repaired").count(), expected)
    assert_same_rows(
        spark.read.parquet(folder).groupBy("customer_segment").count(),
        [("plus", 260), (None, 259_740)],
    )
    assert (
        sum(path.parent.name != "order_month=1" for path in list_data_files(folder))
        == 1
    )


def assert_matches_full_rebuild(spark, state, ingested_rows):
    latest_df = editorial.get_latest_articles(
        table(spark, schemas.RAW_ARTICLES, ingested_rows)
    )
    assert_same_rows(
        jobs.current_performance(state),
        star.article_performance(latest_df).drop("batch_date"),
    )


def test_view_count_update_rewrites_affected_and_following_month(spark, folder):
    state = SnapshotTable(spark, folder, jobs.ARTICLE_STATE)
    timestamps = [
        dt.datetime(2023, month, day_of_month)
        for month in range(1, 7)
        for day_of_month in range(1, 8)
    ]
    initial_rows = [
        make_article(str(timestamp), published_at=timestamp) for timestamp in timestamps
    ]
    updated_row = {**initial_rows[20], "views": 100, "batch_date": MARCH}
    jobs.refresh_articles(table(spark, schemas.RAW_ARTICLES, initial_rows), state)
    files_before = list_data_files(folder)
    jobs.refresh_articles(table(spark, schemas.RAW_ARTICLES, [updated_row]), state)
    assert get_written_partitions(folder, files_before) == {"2023-03-01", "2023-04-01"}
    assert_matches_full_rebuild(spark, state, [*initial_rows, updated_row])


@pytest.mark.parametrize("seed", [1, 2])
def test_sparse_articles_moving_between_partitions_match_full_rebuild(
    spark, folder, seed
):
    rng = random.Random(seed)
    timestamps = [
        None,
        *(
            dt.datetime(year, month, 1)
            for year in (1969, 2022, 2023)
            for month in range(1, 13)
        ),
    ]

    def make_random_version(article_number: int) -> dict:
        return make_article(
            f"A{article_number}",
            category=rng.choice([None, "sport", "sport"]),
            published_at=rng.choice(timestamps),
            views=rng.randrange(1000),
            batch_date=rng.choice([DECEMBER, FEBRUARY, MARCH]),
        )

    state = SnapshotTable(spark, folder, jobs.ARTICLE_STATE)
    ingested_rows = []
    for article_numbers in (range(70), [3], [5, 70], [8, 9]):
        batch = [make_random_version(number) for number in article_numbers]
        jobs.refresh_articles(table(spark, schemas.RAW_ARTICLES, batch), state)
        ingested_rows += batch
    assert_matches_full_rebuild(spark, state, ingested_rows)


def test_partition_is_cleared_when_last_article_moves_out(spark, folder):
    state = SnapshotTable(spark, folder, jobs.ARTICLE_STATE)
    versions = [make_article(published_at=None), make_article(batch_date=MARCH)]
    for version in versions:
        jobs.refresh_articles(table(spark, schemas.RAW_ARTICLES, [version]), state)
    assert_matches_full_rebuild(spark, state, versions)
