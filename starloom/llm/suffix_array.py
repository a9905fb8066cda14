"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.batches import expand_counts

_COMPARED_BYTES = 4 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a string of positive integers, in lexicographic suffix order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])

    # Sort the triples at the sample positions. The first half always ends in padding, which separates the halves.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _build_sort_keys(padded[sample], padded[sample + 1], padded[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty_like(order)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # A mod-0 and a mod-1 suffix both reach ranked positions after one symbol. A mod-0 and a mod-2 suffix need two.
    is_mod1 = sample % 3 == 1
    mod1 = sample[is_mod1]
    mod2 = sample[~is_mod1]
    mod0 = np.arange(0, size, 3)
    pair_keys = _build_sort_keys(padded[:-1], rank[1:])
    triple_keys = _build_sort_keys(padded[:-2], padded[1:-1], rank[2:])
    mod0 = mod0[np.argsort(pair_keys[mod0])]
    insert_idx = np.searchsorted(pair_keys[mod1], pair_keys[mod0]) + np.searchsorted(
        triple_keys[mod2], triple_keys[mod0]
    )
    return np.insert(sample, insert_idx, mod0)


def _build_sort_keys(keys: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Combine the columns into one integer key per row that preserves lexicographic order."""
    for column in columns:
        radix = int(column.max()) + 1
        if (int(keys.max()) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def assign_window_classes(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Assign an equivalence class ID to each window of `length` bytes in the concatenated strings.

    Two windows share an ID if and only if they are equal. Equal windows are adjacent in the suffix array. Each
    string must contain at least one window.
    """
    string_idx, position = expand_counts(np.diff(bounds) - length + 1)
    starts = bounds[string_idx] + position
    # A unique sentinel after each string stops matches at string boundaries, which also limits the recursion depth.
    symbols = np.insert(
        data.astype(np.int64) + 1, bounds[1:], 257 + np.arange(len(bounds) - 1)
    )
    position_to_window = np.full(len(symbols), -1)
    position_to_window[starts + string_idx] = np.arange(len(starts))
    sorted_windows = position_to_window[build_suffix_array(symbols)]
    sorted_windows = sorted_windows[sorted_windows >= 0]

    is_new_class = np.zeros(len(starts), bool)
    chunk_size = _COMPARED_BYTES // length + 1
    for chunk_start in range(0, len(starts) - 1, chunk_size):
        prefixes = sliding_window_view(data, length)[
            starts[sorted_windows[chunk_start : chunk_start + chunk_size + 1]]
        ]
        is_new_class[chunk_start + 1 : chunk_start + chunk_size + 1] = (
            prefixes[1:] != prefixes[:-1]
        ).any(axis=1)
    class_ids = np.empty_like(sorted_windows)
    class_ids[sorted_windows] = np.cumsum(is_new_class)
    return class_ids
