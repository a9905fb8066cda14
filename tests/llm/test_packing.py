"""Tests for sequence packing against a sequential bin-packing reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import packing
from starloom.session import default_settings
from tests.compare import assert_same_rows
from tests.llm.brute_force import reference_token_ids
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.plans import LARGE_SCALE_CONF


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequences[-1].append(candidates[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if not any(sum(sequence) + length <= capacity for sequence in sequences):
            sequences.append([])
        max(
            (sequence for sequence in sequences if sum(sequence) + length <= capacity),
            key=sum,
        ).append(length)
    return sequences


@pytest.mark.parametrize("capacity", [1, 2, 9, 30, 100])
def test_plan_matches_sequential_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=8), k=rng.randrange(60)
        )
        sequence_lengths = Counter()
        for placement in packing.plan_packing(Counter(lengths), capacity):
            for idx in range(placement.pieces):
                sequence_lengths[
                    placement.first_sequence + idx // placement.each
                ] += placement.length
        assert sorted(sequence_lengths.values()) == sorted(
            map(sum, pack_sequentially(lengths, capacity))
        )


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(0)
    assert (
        len(
            packing.plan_packing(
                {length: rng.randrange(1, 10**10) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, *((10 + n, generate_text(n, n)) for n in range(60))], []]
)
def test_packs_every_token_once_without_gaps(spark, word_tokenizer, rows):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(
            create_documents_df(spark, rows), word_tokenizer, 128, end_id=0
        ),
        128,
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    expected = [
        (doc_id, start // 128, start, [*ids, 0][start : start + 128])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(word_tokenizer, [text for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 128)
    ]
    assert_same_rows(
        [(*piece[:3], np.frombuffer(piece.ids, "<u4").tolist()) for piece in pieces],
        expected,
    )

    pieces_by_sequence = defaultdict(list)
    for piece in pieces:
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert sorted(pieces_by_sequence) == list(
        range(len(pack_sequentially([piece.length for piece in pieces], 128)))
    )
    for sequence in packing.assemble_sequences(packed_df).collect():
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        assert [piece.offset + piece.length for piece in sequence_pieces] == list(
            accumulate(sequence.lengths)
        )
        assert (
            sequence.ids == b"".join(piece.ids for piece in sequence_pieces)
            and len(sequence.ids) <= 4 * 128
        )


def test_packs_skewed_lengths_tightly_with_conflicting_column_names(spark):
    conflicting_columns = {
        name: F.lit(7) for name in ("piece", "rank", "row", "each", "offset")
    }
    pieces_df = (
        spark.range(3000)
        .toDF("doc_id")
        .withColumns({"length": F.lit(3), **conflicting_columns})
    )
    with default_settings(spark, LARGE_SCALE_CONF):
        packed_rows = (
            packing.pack_pieces(pieces_df, 10)
            .select("sequence_id", "offset", "rank")
            .collect()
        )
    assert sorted(packed_rows) == [
        (sequence_id, offset, 7) for sequence_id in range(1000) for offset in (0, 3, 6)
    ]
