"""Tests for suffix arrays and exact substring deduplication against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import anchors
from starloom.llm.repeats import remove_repeats
from starloom.llm.suffix_array import build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    mutate_text,
    generate_text,
)


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeats(
        create_documents_df(spark, rows), length, **options
    ).collect()
    expected = remove_repeated_spans([text for _, text in rows], length)
    assert_same_rows(
        [
            (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
            for row in actual
        ],
        [
            (doc_id, len((text or "").encode()), *values)
            for (doc_id, text), values in zip(rows, expected)
        ],
    )


@pytest.mark.parametrize("alphabet", [[1], [1, 2], [1, 2, 3, 250], [1, 2**40, 2**41]])
def test_suffix_array_is_lexicographically_sorted(alphabet):
    rng = random.Random(0)
    for size in [*range(40), *range(40), 1000]:
        symbols = rng.choices(alphabet, k=size)
        assert build_suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
            range(size), key=lambda i: symbols[i:]
        )


@pytest.mark.parametrize("length", [1, 2, 7, 30])
def test_equal_windows_share_anchor_and_runs_with_duplicates_are_flagged(
    monkeypatch, length
):
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", 50)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randint(1, 12))) * 30 + "xyz"[: n % 4]
        for n in range(100)
    ]
    anchor_by_window = {}
    for text, runs in zip(
        texts, anchors.split_anchored_runs(pa.array(texts), length).to_pylist()
    ):
        starts_by_run = [
            range(run["start"], run["start"] + run["windows"]) for run in runs
        ]
        assert [start for starts in starts_by_run for start in starts] == list(
            range(len(text) - length + 1)
        )
        for run, starts in zip(runs, starts_by_run):
            windows = {text[start : start + length] for start in starts}
            assert {
                anchor_by_window.setdefault(window, run["anchor"]) for window in windows
            } == {run["anchor"]}
            assert run["recurs"] or len(windows) == len(starts)


def test_handles_edge_cases_and_repeats_at_length_threshold(spark):
    at_threshold, below_threshold, split_passage = (
        generate_text(200, size, "ab cd ef gh")[:size] for size in (400, 399, 600)
    )
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        *(split_passage[:300], split_passage[300:], split_passage),
        *(
            "a" * 400,
            "b" * 401,
            "é" * 40_000,
            f"{generate_text(99, 20)} and again {generate_text(99, 20)}",
        ),
        *(f"{letter}{generate_text(99, 21)}" for letter in "äĤ"),
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, start=10)], 400
    )


def test_finds_repeats_of_frequent_passage_across_shards(spark):
    passage = generate_text(40, 0)
    texts = [
        f"{generate_text(n % 7, n)} {mutate_text(passage, n % 3, n)} {generate_text(n % 5, n // 2)}"
        for n in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, shard_bytes=1000)


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_handles_empty_input_and_text_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 400)
