"""Memoize expensive per-word computations in a fixed-size cache."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.batches import to_binary_array, flatten_bytes, offsets

CACHE_SLOTS = 1_500_007
_MAX_WORD_BYTES = 23
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts that slot's previous entry.

    Keys are compared in full, so hash collisions never cause false hits. Oversized words and values are not cached
    and are recomputed on every lookup.
    """

    def __init__(self, value_bytes: int, num_slots: int = CACHE_SLOTS) -> None:
        self._value_bytes = value_bytes
        self._slots = num_slots

    @cached_property
    def _table(self) -> np.ndarray:
        return np.zeros(
            (self._slots, _MAX_WORD_BYTES + self._value_bytes + 2), np.uint8
        )

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's binary value, calling `compute` on cache misses. Words must be distinct and non-empty."""
        keys, word_fits = _to_padded_rows(words, _MAX_WORD_BYTES)
        slots = (
            keys.view(np.uint64) @ _HASH_MULTIPLIERS % np.uint64(self._slots)
        ).view(np.int64)
        cached_keys, cached_values = np.hsplit(
            self._table.take(slots, axis=0), [_MAX_WORD_BYTES + 1]
        )
        misses = np.flatnonzero(~word_fits | (cached_keys != keys).any(axis=1))
        computed = compute(words.take(misses))

        padded_values, value_fits = _to_padded_rows(computed, self._value_bytes)
        cacheable = np.flatnonzero(word_fits[misses] & value_fits)
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._table[target_slots] = np.hstack([keys[misses], padded_values])[
            cacheable[first_indices]
        ]

        result_indices = np.arange(len(words))
        result_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([_from_padded_rows(cached_values), computed]).take(
            result_indices
        )


def _to_padded_rows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of `width` zero-padded bytes plus a length byte, and a mask of the values that were not truncated."""
    data, bounds = flatten_bytes(values)
    lengths = np.minimum(np.diff(bounds), width + 1).astype(np.uint8)
    rows = sliding_window_view(np.pad(data, (0, width + 1)), width + 1)[bounds[:-1]]
    rows *= np.arange(width + 1, dtype=np.uint8) < lengths[:, None]
    rows[:, width] = lengths
    return rows, lengths <= width


def _from_padded_rows(rows: np.ndarray) -> pa.Array:
    data_mask = np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]
    return to_binary_array(rows[data_mask], offsets(rows[:, -1]))
