"""Tests for latest-version selection, validity periods, as-of joins and connected components."""

import random

import pytest

from starloom.operators import versions
from starloom.operators.components import group_by_shared_values
from starloom.session import default_settings
from tests.compare import assert_same_rows
from tests.plans import LARGE_SCALE_CONF
from tests.rows import NAN, create_df


def test_latest_version_selects_whole_row_with_null_lowest_and_nan_highest(spark):
    rows = [
        ("a", 1, 9.0),
        ("a", 2, None),
        ("a", None, 9.0),
        ("b", 1, NAN),
        ("b", 1, 9.0),
        (None, 1, 1.0),
    ]
    latest_df = versions.get_latest_versions(
        create_df(spark, "id string, time int, value double", rows), "id", ["time"]
    )
    assert_same_rows(latest_df, [("a", 2, None), ("b", 1, NAN)])


def test_conflict_detection_ignores_duplicates_but_flags_null_vs_non_null(spark):
    rows = [
        ("a", NAN, "x"),
        ("a", NAN, "x"),
        ("b", NAN, "x"),
        ("b", NAN, None),
        (None, 1.0, "x"),
        (None, 2.0, "x"),
    ]
    conflicts_df = versions.find_conflicting_keys(
        create_df(spark, "id string, n double, s string", rows), "id"
    )
    assert_same_rows(conflicts_df, [("b", 2, "s")])


def test_compare_snapshots_uses_null_safe_equality(spark):
    old_df = create_df(
        spark,
        "id int, b string, a string",
        [(1, None, None), (2, None, None), (3, "x", None)],
    )
    new_df = create_df(
        spark,
        "id int, b string, a string",
        [(2, None, None), (3, "X", ""), (4, None, None)],
    )
    changes_df = versions.compare_snapshots(old_df, new_df, "id", ["b", "a"]).drop(
        "old", "new"
    )
    assert_same_rows(
        changes_df, [(1, "removed", None), (3, "changed", "a,b"), (4, "added", None)]
    )


def test_reverting_to_earlier_value_starts_new_validity_period(spark):
    rows = [
        ("a", time, value)
        for time, value in enumerate([None, None, "x", "x", "y", "x"])
    ]
    with default_settings(spark, LARGE_SCALE_CONF):
        periods_df = versions.build_validity_periods(
            create_df(spark, "id string, time int, v string", rows), "id", "time", "v"
        )
        expected = [
            (None, 0, 2, False),
            ("x", 2, 4, False),
            ("y", 4, 5, False),
            ("x", 5, None, True),
        ]
        assert_same_rows(periods_df.drop("id"), expected)


def test_as_of_join_matches_latest_state_at_or_before_event_time(spark):
    events_df = create_df(
        spark,
        "id string, time int",
        [("a", 1), ("a", 5), ("a", 5), ("a", 9), ("b", 1), ("c", 9)],
    )
    states_df = create_df(
        spark,
        "id string, since int, v string",
        [("a", None, "x"), ("a", 5, "y"), ("b", 2, "z")],
    )
    with default_settings(spark, LARGE_SCALE_CONF):
        expected = [
            ("a", 1, "x"),
            ("a", 5, "y"),
            ("a", 5, "y"),
            ("a", 9, "y"),
            ("b", 1, None),
            ("c", 9, None),
        ]
        assert_same_rows(
            versions.as_of_join(events_df, states_df, "id", "time", "since"), expected
        )


def _reference_connected_components(edges: list[tuple]) -> list[tuple]:
    groups = [({key}, {value} - {None}) for key, value in edges]
    components = []
    for keys, values in groups:
        linked = [group for group in components if group[0] & keys or group[1] & values]
        components = [group for group in components if group not in linked]
        components.append(
            (
                keys.union(*(group[0] for group in linked)),
                values.union(*(group[1] for group in linked)),
            )
        )
    return [(key, min(keys), len(keys)) for keys, _ in components for key in keys]


def _make_chain_graph(keys: list[int]) -> list[tuple]:
    return [(key, value) for i, key in enumerate(keys) for value in (i, i + 1)]


RNG = random.Random(3)
GRAPHS = {
    "ordered chain": _make_chain_graph(list(range(100))),
    "shuffled chain": _make_chain_graph(RNG.sample(range(100), 100)),
    "random": [
        (RNG.randrange(150), RNG.choice([None, *range(150)])) for _ in range(200)
    ],
    "hot value and hot key": [
        *((key, 0) for key in range(60)),
        *((99, value) for value in range(60)),
        (70, None),
    ],
    "no links": [(1, None), (1, None), (2, None), (3, 3)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_group_by_shared_values_finds_connected_components(spark, name):
    components_df = group_by_shared_values(
        create_df(spark, "key int, value int", GRAPHS[name]), "key", "value"
    )
    assert_same_rows(components_df, _reference_connected_components(GRAPHS[name]))
