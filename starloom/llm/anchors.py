"""Key each sliding window of a text by its minimum hash (its anchor), so identical windows shuffle to the same task.

This is the minimizer of Roberts et al. (2004). Adjacent windows usually share an anchor and are shuffled as one run.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starloom.llm.batches import to_list_array, flatten_bytes, find_run_starts

RUNS = "array<struct<anchor: long, start: long, windows: long, recurs: boolean>>"
# Small enough for a block's hashes to fit in the CPU cache. Also the maximum run length.
_BLOCK_WINDOWS = 1 << 15
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def split_anchored_runs(texts: pa.Array, length: int) -> pa.Array:
    """Split each text's sliding windows into runs that share an anchor. Texts must be at least `length` bytes long.

    The `recurs` field is true for runs that may contain duplicate windows within the run.
    """
    data, text_offsets = flatten_bytes(texts)
    last_window_starts = text_offsets[1:] - length
    boundaries = np.union1d(text_offsets[:-1], last_window_starts + 1)
    blocks = []
    for offset in range(0, last_window_starts[-1] + 1, _BLOCK_WINDOWS):
        anchors, recurring_anchors = _compute_anchors(
            data[offset : offset + _BLOCK_WINDOWS + length - 1], length
        )
        splits = np.union1d(
            find_run_starts(anchors),
            boundaries[(boundaries >= offset) & (boundaries < offset + len(anchors))]
            - offset,
        )
        run_lengths = np.diff(splits, append=len(anchors))
        blocks.append(
            (
                anchors[splits],
                offset + splits,
                run_lengths,
                np.isin(anchors[splits], recurring_anchors),
            )
        )

    anchors, run_starts, run_lengths, recurs = map(np.concatenate, zip(*blocks))
    text_indices = np.searchsorted(text_offsets, run_starts, side="right") - 1
    in_bounds = run_starts <= last_window_starts[text_indices]
    columns = {
        "anchor": anchors,
        "start": run_starts - text_offsets[text_indices],
        "windows": run_lengths,
        "recurs": recurs,
    }
    runs = pa.StructArray.from_arrays(
        [values[in_bounds] for values in columns.values()], list(columns)
    )
    return to_list_array(
        runs, np.searchsorted(text_indices[in_bounds], np.arange(len(text_offsets)))
    )


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and the anchors that repeat at consecutive minimizer positions."""
    ngram_size = 1 << max(length // 3, 1).bit_length() - 1
    hashes = _hash_ngrams(data, ngram_size)
    span = length - ngram_size + 1
    anchors = _reduce_sliding_window(np.minimum, hashes, span)
    minimizers = hashes[
        hashes
        == _reduce_sliding_window(
            np.maximum, np.pad(anchors, span - 1, mode="edge"), span
        )
    ]
    return anchors, minimizers[1:][minimizers[1:] == minimizers[:-1]]


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram starting at each offset. `ngram_size` must be a power of two."""
    width = min(ngram_size, 8)
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1) * _MIXER
    hashes ^= hashes >> np.uint64(32)
    while width < ngram_size:
        hashes = hashes[:-width] * (_MIXER + np.uint64(width << 24)) + hashes[width:]
        width *= 2
    return hashes.view(np.int64)


def _reduce_sliding_window(
    reducer: Callable, values: np.ndarray, span: int
) -> np.ndarray:
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        values = reducer(values[:-step], values[step:])
        current_span += step
    return values
