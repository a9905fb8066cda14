"""Test SimHash fingerprints against a Python reference, and neighbour search against an all-pairs comparison."""

import random
from itertools import permutations

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from starloom.llm import simhash
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    mutate_text,
    generate_text,
)
from tests.plans import get_executed_plan
from tests.rows import create_df


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    terms = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    weighted_hashes = [
        (
            xxhash.xxh64_intdigest(term.encode(), seed=42),
            min(len(term), simhash.MAX_WEIGHT),
        )
        for term in terms
    ]
    bit_sums = (
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (9, "tied vote"), (10, "Vote, TIED!")], []]
)
def test_fingerprints_match_reference_simhash(spark, rows):
    fingerprints_df = simhash.compute_fingerprints(create_documents_df(spark, rows))
    assert_same_rows(
        fingerprints_df, [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert not regex.search("Python|Pandas|InArrow", get_executed_plan(fingerprints_df))


def test_near_duplicates_have_similar_fingerprints(spark):
    rows = enumerate(
        [
            generate_text(900, 1),
            mutate_text(generate_text(900, 1), 8, 0),
            generate_text(900, 2),
        ]
    )
    counts_df = simhash.with_near_counts(
        simhash.compute_fingerprints(create_documents_df(spark, rows)),
        radius=8,
        blocks=9,
    )
    _, (original, near_duplicate, unrelated), near_counts = zip(
        *sorted(counts_df.collect())
    )
    assert (
        hamming_distance(original, near_duplicate)
        <= 8
        < hamming_distance(original, unrelated)
    )
    assert near_counts == (1, 1, 0)


@pytest.mark.parametrize(("radius", "blocks", "tile_size"), [(3, 6, 512), (4, 5, 7)])
def test_find_neighbours_returns_each_pair_within_radius_once(
    spark, radius, blocks, tile_size
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = [
        to_signed_int64(
            centres[n % 3] ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        )
        for n in range(200)
    ]
    neighbours_df = simhash.find_neighbours(
        create_df(spark, "fingerprint long", zip([*fingerprints, None])),
        radius,
        blocks,
        tile_size,
    )
    expected = [
        pair
        for pair in permutations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert_same_rows(neighbours_df.select("fingerprint", F.explode("near")), expected)
