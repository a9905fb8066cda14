"""Physical plan tests that catch scalability regressions not visible in query results."""

import re

import pytest

from starloom.plans import csv_drop
from starloom.queries.catalog import discover_queries
from starloom.queries.inputs import Inputs
from starloom.session import default_settings
from starloom.sources.csv import accepted_files, parse_drop_files
from tests.plans import LARGE_SCALE_CONF, get_executed_plan

NON_SCALABLE_OPERATOR_PATTERN = "SinglePartition|Cartesian|NestedLoop|Python"


@pytest.fixture
def plan_of(spark, data_root):
    with default_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": 1000}
    ):
        yield lambda name: get_executed_plan(
            discover_queries()[name].run(spark, f"{data_root}/sf0.001")
        )


def find_file_scans(plan: str, table: str) -> list[str]:
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def test_revenue_query_pushes_down_filters_and_does_not_force_broadcast(plan_of):
    plan = plan_of("daily_revenue_by_segment")
    (orders_scan,), (customers_scan,) = find_file_scans(
        plan, "raw_orders"
    ), find_file_scans(plan, "source_customers")
    assert "GreaterThan(amount,0.0)" in orders_scan and "batch_date" not in orders_scan
    assert (
        "EqualTo(active,true)" in customers_scan and "updated_at" not in customers_scan
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("rolling_revenue_7_days", "raw_orders"),
        ("top_customers_by_segment", "raw_orders"),
        ("customer_order_summary", "raw_orders"),
        ("daily_revenue_forecast", "raw_orders"),
        ("column_profile", "raw_orders"),
        ("author_performance", "raw_articles"),
        ("article_views_7_days", "raw_articles"),
        ("top_articles_per_day", "raw_articles"),
    ],
)
def test_report_scans_large_table_once_and_avoids_non_scalable_operators(
    plan_of, name, table
):
    plan = plan_of(name)
    assert len(find_file_scans(plan, table)) == 1
    assert not re.search(NON_SCALABLE_OPERATOR_PATTERN, plan)


def test_ranking_scan_prunes_title_column(plan_of):
    plan = plan_of("daily_category_rank")
    assert sorted(
        "title" in scan for scan in find_file_scans(plan, "raw_articles")
    ) == [False, True]
    assert not re.search(NON_SCALABLE_OPERATOR_PATTERN, plan)


def test_top_customers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan_of("top_customers_by_segment")
    )


def test_explode_does_not_copy_file_contents_to_each_row(spark, data_root):
    accepted_df = accepted_files(
        parse_drop_files(Inputs(spark, f"{data_root}/sf0.001").csv_drop())
    )
    for transform in (
        csv_drop.order_cells,
        csv_drop.clean_orders,
        csv_drop.clean_orders_with_file,
    ):
        (passthrough_cols,) = re.findall(
            r"Generate explode\(.*\), \[(.*?)\], (?:true|false)",
            get_executed_plan(transform(accepted_df)),
        )
        assert not re.search("records|clean|content", passthrough_cols)


def test_api_response_is_parsed_once(plan_of):
    assert plan_of("api_retry_outcomes").count("from_json") == 1
