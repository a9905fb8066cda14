"""Test that approximate queries stay within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from starloom.operators.summaries import find_frequent_values
from starloom.plans.revenue import QUANTILES
from starloom.queries import audits, revenue
from starloom.queries import shared_sql as sql
from tests.background import resolve_data_dir
from tests.compare import connect


@pytest.fixture(scope="module", params=["sf0.1", "odd rows"])
def data_dir(request, data_root, tmp_path_factory):
    return resolve_data_dir(request.param, data_root, tmp_path_factory)


def query_exact_values(data_dir: str, query: str) -> dict:
    return {row[:-1]: row[-1] for row in connect(data_dir).sql(query).fetchall()}


def test_distinct_customer_counts_are_within_five_percent(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        f"""SELECT grain, date_trunc(grain, order_date)::DATE, channel, count(DISTINCT customer_id)
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {sql.SALES})
            WHERE order_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:-1]: row[-1]
        for row in revenue.approx_unique_customers(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts_by_group = query_exact_values(
        data_dir,
        f"SELECT {sql.ORDER_MONTH}, channel, list(amount ORDER BY amount) FROM {sql.SALES} GROUP BY ALL",
    )
    for row in revenue.approx_amount_quantiles(spark, data_dir).collect():
        sorted_amounts = amounts_by_group.pop((row.order_month, row.channel))
        assert row.order_count == len(sorted_amounts)
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_amounts)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(sorted_amounts)), len(sorted_amounts)
            )
            assert (
                sorted_amounts[min_rank - 1]
                <= row[name]
                <= sorted_amounts[max_rank - 1]
            )
    assert not amounts_by_group


@pytest.mark.parametrize("name", ["customer_id", "product_id"])
def test_finds_all_frequent_keys_and_excludes_rare_keys(spark, data_dir, name):
    exact_counts = query_exact_values(
        data_dir,
        f"SELECT {name}, count(*) FROM raw_orders WHERE {name} IS NOT NULL GROUP BY ALL",
    )
    total = sum(exact_counts.values())
    frequent_keys = (
        audits.approx_frequent_keys(spark, data_dir)
        .filter(F.col("column_name") == name)
        .collect()
    )
    assert {key for (key,), count in exact_counts.items() if count >= 0.01 * total} <= {
        row.key_value for row in frequent_keys
    }
    for row in frequent_keys:
        assert row.total_rows == total
        assert exact_counts[(row.key_value,)] >= 0.005 * total
        assert row.estimated_rows == pytest.approx(
            exact_counts[(row.key_value,)], abs=0.0025 * total
        )


def test_finds_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare' ELSE string(id) END AS key"
    (row,) = find_frequent_values(
        spark.range(300_000, numPartitions=24).selectExpr(key_expr), ["key"]
    ).collect()
    assert (row.key_value, row.estimated_rows) == (
        "one percent",
        pytest.approx(3000, abs=750),
    )
