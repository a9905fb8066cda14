"""Canonical, length-limited Huffman coding for token ids."""

from functools import cached_property

import numpy as np

from starloom.llm.batches import offsets, find_run_starts
from starloom.llm.token_ids import ID_TYPE

# A code plus its offset within the first byte (up to 7 bits) must fit in a single 32-bit read.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most max_bits using package-merge (Larmore and Hirschberg, 1990)."""
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(counts)} ids"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    weights, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        weight_order = np.argsort(items, kind="stable")
        weights = items[weight_order]
        leaf_masks.append(weight_order < len(leaves))

    lengths = np.zeros(len(leaves), np.int64)
    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, written most significant bit first.

    Codes are assigned in (length, id) order, so the lengths fully determine them.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self._ids = ids[order].astype(ID_TYPE)
        self._lengths = lengths[order].astype(np.uint8)
        self._width = int(lengths.max(initial=1))
        self._table_rows = 1 << (self._width - self._lengths.astype(np.int64))

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables that map each id to its code (left-aligned in 64 bits) and code length."""
        size = int(self._ids.max(initial=0)) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.uint8)
        codes[self._ids] = offsets(self._table_rows)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        lengths[self._ids] = self._lengths
        return codes, lengths

    @cached_property
    def _by_bits(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables that map each lookahead bit pattern to the id and length of its leading code."""
        return np.repeat(self._ids, self._table_rows), np.repeat(
            self._lengths, self._table_rows
        )

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the packed bitstream and the starting bit offset of each block."""
        codes, lengths = (table.take(ids) for table in self._by_id)
        if not lengths.all():
            raise ValueError(
                "an id has no code; the documents changed after their ids were counted"
            )
        bounds = offsets(lengths)
        starts = bounds[:-1]
        # Every 32-bit word except possibly the last contains the start of a code, and a code spans at most two words.
        word_pairs = np.bitwise_or.reduceat(
            codes >> (starts & 31).view(np.uint64), find_run_starts(starts >> 5)
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (bounds[-1] + 7) // 8],
            starts[::block_tokens].copy(),
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode one row of ids per block offset.

        Blocks are independent, so decoding is vectorized across them with one table lookup per id. An incomplete
        block is padded with arbitrary ids.
        """
        ids, lengths = self._by_bits
        padded = bitstream + bytes(4)
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        positions = np.array(block_offsets, np.int64)
        mask = (1 << self._width) - 1
        decoded = np.empty((block_tokens, len(positions)), ID_TYPE)
        for step in range(block_tokens):
            lookahead = (
                words.take(positions >> 3, mode="clip")
                >> (32 - self._width - (positions & 7))
                & mask
            )
            decoded[step] = ids.take(lookahead, mode="clip")
            positions += lengths.take(lookahead, mode="clip")
        return decoded.T
