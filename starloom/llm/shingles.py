"""Encode word shingles as 64-bit integers that sort by corpus frequency, rarest first."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from starloom.llm.batches import (
    Batches,
    expand_counts,
    map_batches,
    offsets,
    slice_batches,
    split_words,
)
from starloom.llm.workspace import SMALL_BATCH_CONF
from starloom.session import default_settings

LEVEL_BITS = 7
_SKETCH_PARTS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word shingle hashes and per-text offsets into them.

    A text with at least one word but fewer than shingle_size is hashed as a single shingle.
    """
    words, bounds = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ).take(words.indices)
    padded = np.insert(word_hashes, np.repeat(bounds[1:], shingle_size - 1), 0)
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + padded[shift:]
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    text_idx, position = expand_counts(shingle_counts)
    return hashes.take(
        offsets(word_counts + shingle_size - 1)[text_idx] + position
    ), offsets(shingle_counts)


@dataclass(frozen=True)
class ShingleOrder:
    """Global ordering of shingles by the frequency level of their sketch cell, then by hash.

    Each level contains an equal fraction of the corpus's shingles, so equal-width ranges are balanced.
    """

    words: int
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as ascending non-negative integers, and per-text offsets into them."""
        hashes, bounds = _hash_shingles(texts, self.words)
        levels = self.levels.take(hashes.view(np.int64) & len(self.levels) - 1).astype(
            np.int64
        )
        shingles = levels << 63 - LEVEL_BITS | (
            hashes >> np.uint64(LEVEL_BITS + 1)
        ).view(np.int64)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first = np.diff(shingles, prepend=-1, append=-1) != 0
        is_first[bounds] = True
        return shingles[is_first[:-1]], offsets(is_first)[bounds]


def build_frequency_order(
    texts: DataFrame, shingle_size: int, sketch_bits: int
) -> ShingleOrder:
    """Order shingles using a frequency sketch of 2 ** sketch_bits cells. Only the sketch is collected to the driver."""
    num_cells = 1 << sketch_bits

    def count_shingles(batches: Batches) -> Iterator[list]:
        counts = np.zeros(num_cells, np.float32)
        has_data = False
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                _hash_shingles(batch["text"], shingle_size)[0].view(np.int64)
                & num_cells - 1,
                np.float32(1),
            )
            has_data = True
        if has_data:
            yield [
                range(_SKETCH_PARTS),
                list(map(_compress_counts, np.array_split(counts, _SKETCH_PARTS))),
            ]

    def merge_sketches(batches: Batches) -> Iterator[list]:
        totals = defaultdict(int)
        for batch in batches:
            for part, packed in zip(*batch.columns):
                totals[part.as_py()] += _decompress_counts(packed)
        yield [list(totals), list(map(_compress_counts, totals.values()))]

    schema = "part int, counts binary"
    partial_sketches = map_batches(texts.select("text"), count_shingles, schema)
    with default_settings(texts.sparkSession, SMALL_BATCH_CONF):
        parts = (
            map_batches(partial_sketches.repartition("part"), merge_sketches, schema)
            .toArrow()
            .sort_by("part")["counts"]
        )
    return ShingleOrder(
        shingle_size,
        _compute_frequency_levels(
            list(map(_decompress_counts, parts)) or [np.zeros(1, np.float32)]
        ),
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.tobytes(), 1)


def _decompress_counts(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_py()), np.float32)


def _compute_frequency_levels(parts: list[np.ndarray]) -> np.ndarray:
    """Return each cell's frequency quantile over all shingles, breaking ties by sketch part index."""
    counts, cells_per_count = np.unique(np.concatenate(parts), return_counts=True)
    mass = counts * cells_per_count
    mass_below = np.cumsum(mass) - mass
    scale = (1 << LEVEL_BITS) / (mass.sum() + 1)
    return np.concatenate(
        [
            ((mass_below + mass * part_idx / len(parts)) * scale).astype(np.uint8)[
                np.searchsorted(counts, part)
            ]
            for part_idx, part in enumerate(parts)
        ]
    )
