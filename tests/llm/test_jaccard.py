"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from starloom.llm import jaccard
from starloom.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from starloom.session import default_settings
from tests.compare import assert_same_rows
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    mutate_text,
    generate_text,
)
from tests.plans import LARGE_SCALE_CONF


def make_number_sequence_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    texts = [
        *(
            make_number_sequence_text(0, 23),
            make_number_sequence_text(0, 20),
            make_number_sequence_text(100, 122),
            make_number_sequence_text(100, 119),
        ),
        *(
            make_number_sequence_text(200 + 3 * step, 260 + 3 * step)
            for step in range(25)
        ),
        *(
            "Two  WORDS",
            "two\x0bwords\n",
            "two\xa0words",
            "two words more",
            "Ä",
            "ä",
            "ha " * 4,
            "ha " * 50,
        ),
        *(
            mutate_text(generate_text(120, seed % 3), seed % 7, seed)
            for seed in range(90)
        ),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(random.Random(0).sample(range(10, 1000), len(texts)), texts),
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), JaccardJoin(4, 85, sketch_bits=16)
    )
    assert_same_rows(groups_df, cluster_by_jaccard(rows, 4, 85))


def test_finds_all_matches_with_frequent_poorly_ordered_shingles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_PAIRS", 0)
    rng = random.Random(1)
    rows = [
        (n, " ".join(map(str, rng.sample(range(18), rng.randint(1, 12)))))
        for n in range(250)
    ]
    with default_settings(spark, LARGE_SCALE_CONF):
        groups_df = near_duplicate_groups(
            create_documents_df(spark, rows),
            JaccardJoin(1, 70, fragments=3, sketch_bits=2),
        )
    assert_same_rows(groups_df, cluster_by_jaccard(rows, 1, 70))


def test_deduplicates_large_cluster_with_few_comparisons(spark, monkeypatch):
    pair_counts, original_linked = [], jaccard._linked
    monkeypatch.setattr(
        jaccard,
        "_linked",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_linked(pairs, *args),
    )
    near_duplicates = [
        (1000 - n, mutate_text(generate_text(200, 0), 1, n)) for n in range(600)
    ]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *near_duplicates]),
        JaccardJoin(sketch_bits=16),
    )
    expected = {*EDGE_CASE_ROWS, near_duplicates[-1]} - {(None, generate_text(90, 5))}
    assert_same_rows(
        deduped_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected]
    )
    assert sum(pair_counts) <= 2 * len(near_duplicates)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JaccardJoin(percent=0)
