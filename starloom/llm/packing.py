"""Pack documents into training sequences with little padding and no unnecessary splits.

A sequence fits at most two pieces longer than a third of its capacity, so those are paired by greedy matching. The
remaining pieces are placed with best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram whose size depends only
on the capacity. The result is as compact as packing the entire corpus on a single machine. Each piece's position
is then derived from its rank among pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    Batches,
    to_binary_array,
    expand_counts,
    map_batches,
    offsets,
    broadcast_model,
    slice_batches,
)
from starloom.llm.corpus import select_texts
from starloom.llm.token_ids import Encoder
from starloom.llm.workspace import Workspace
from starloom.operators.windows import with_row_number

# Tokenization needs many times the input size in working memory.
_SLICE_BYTES = 512 << 10
# Packing runs last in a pipeline, when executor heaps have grown and leave the least memory for Python workers.
_WORD_CACHE_SLOTS = 500_009


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at first_rank, to consecutive sequences.

    Every sequence receives `each` pieces, starting at first_offset.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    number: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._opened = 0
        self._by_gap: list[_SequenceRun] = []
        self.placements: list[Placement] = []

    def match_large(self) -> None:
        """Greedily pair the longest remaining large piece with the longest other large piece that fits."""
        large_lengths = sorted(
            length for length in self._left if 3 * length > self._capacity
        )
        while large_lengths := [
            length for length in large_lengths if self._left[length]
        ]:
            longest = large_lengths[-1]
            candidates = (
                large_lengths if self._left[longest] > 1 else large_lengths[:-1]
            )
            pair = [
                longest,
                *candidates[: bisect_right(candidates, self._capacity - longest)][-1:],
            ]
            sequences = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                sequences = self._put(sequences, length, 1)
            insort(self._by_gap, sequences)

    def best_fit_rest(self) -> None:
        for length in sorted(self._left, reverse=True):
            while remaining := self._left[length]:
                best_fit_idx = bisect_left(self._by_gap, (length,))
                if best_fit_idx < len(self._by_gap):
                    gap, first_sequence, num_sequences = self._by_gap.pop(best_fit_idx)
                else:
                    gap, first_sequence, num_sequences = self._open(
                        max(1, remaining // (self._capacity // length))
                    )
                # Adding a piece only shrinks the gap, so it remains the best fit as long as another piece fits.
                per_sequence = min(gap // length, remaining)
                num_used = min(num_sequences, remaining // per_sequence)
                insort(
                    self._by_gap,
                    self._put(
                        _SequenceRun(gap, first_sequence, num_used),
                        length,
                        per_sequence,
                    ),
                )
                if num_used < num_sequences:
                    insort(
                        self._by_gap,
                        _SequenceRun(
                            gap, first_sequence + num_used, num_sequences - num_used
                        ),
                    )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(
        self, sequences: _SequenceRun, length: int, per_sequence: int
    ) -> _SequenceRun:
        first_rank = self._histogram[length] - self._left[length]
        num_pieces = per_sequence * sequences.number
        self.placements.append(
            Placement(
                length,
                first_rank,
                num_pieces,
                sequences.first,
                per_sequence,
                self._capacity - sequences.gap,
            )
        )
        self._left[length] -= num_pieces
        return sequences._replace(gap=sequences.gap - per_sequence * length)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces in a {length: count} histogram.

    Each length opens only a few new sequence runs, and filling a run at least halves its remaining capacity. The
    plan therefore has O(capacity * log(capacity)) placements, regardless of the number of pieces.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    packer = _Packer(histogram, capacity)
    packer.match_large()
    packer.best_fit_rest()
    return packer.placements


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append end_id, and split the result only if it exceeds the capacity.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ids as little-endian
    32-bit integers. Null or empty text yields one piece containing only end_id. Every row is processed, regardless
    of its doc_id.
    """
    encoder = broadcast_model(
        docs.sparkSession, Encoder(tokenizer_path, end_id, _WORD_CACHE_SLOTS)
    )

    def split_documents(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            ids, bounds = encoder.value.encode(batch["text"])
            token_counts = np.diff(bounds)
            row_idx, piece_idx = expand_counts(-(-token_counts // capacity))
            lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
            yield [
                batch["doc_id"].take(row_idx),
                piece_idx,
                piece_idx * capacity,
                lengths,
                to_binary_array(ids, offsets(lengths)),
            ]

    return map_batches(
        select_texts(docs),
        split_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and length, overwriting them if they exist.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are ordered by doc_id and piece.
    Duplicate rows each get their own position.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    with Workspace(spark, "packing") as workspace:
        stored = workspace.store(
            pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
        )
        placements = plan_packing(
            dict(stored.groupBy("length").count().take(capacity + 1)), capacity
        )
        ranked = with_row_number(stored, ["length"], ["doc_id", "piece"], "rank")

    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))
    relative_rank = F.col("rank") - 1 - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("pieces")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", relative_rank, F.col("each"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + relative_rank % F.col("each") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by sequence_id into ordered doc_ids and lengths, and concatenated ids."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
