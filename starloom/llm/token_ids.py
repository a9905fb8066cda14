"""Encode texts as token ids using a vocabulary file from the tokenizers library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.batches import to_binary_array, flatten_bytes, offsets, split_words
from starloom.llm.memo import CACHE_SLOTS, WordCache

ID_TYPE = np.dtype("<u4")
_MAX_CACHED_IDS = 10
_WORDS_PER_BATCH = 64
# A control character that encodes to a single token and rarely occurs in text.
_SEPARATOR = " \x01 "
_PROBE_TEXT = " It's  a\tb.\n\nThe Quiz, café., 1.2\x0b-\x0c),\rEnd. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as the tokenizers library without special tokens, appending end_id to each text.

    If the tokenizer drops whitespace, ignores case and splits letters from punctuation, texts are encoded word by
    word, and the library is only called for words missing from the worker's cache. remembered_words sets the cache
    size: a smaller cache uses less memory but is slower, and does not affect the output.
    """

    def __init__(
        self, path: str, end_id: int, remembered_words: int = CACHE_SLOTS
    ) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self.id_limit = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self._memo_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._memo = WordCache(
            _MAX_CACHED_IDS * self._memo_type.itemsize, remembered_words
        )
        self._separator = self._library_ids([_SEPARATOR])[0]
        per_word_ids = self._library_ids(
            _split_normalized_words(pa.array([_PROBE_TEXT]))[0].to_pylist()
        )[0]
        self._by_word = len(self._separator) == 1 and np.array_equal(
            per_word_ids, self._library_ids([_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        # Each task has one core, so the library's thread pool would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._by_word:
            words, word_bounds = _split_normalized_words(texts)
            data, bounds = flatten_bytes(
                self._memo.look_up(words.dictionary, self._encode_words).take(
                    words.indices
                )
            )
            ids = data.view(self._memo_type).astype(ID_TYPE)
            bounds = bounds[word_bounds] // self._memo_type.itemsize
        else:
            ids, bounds = self._library_ids(texts.to_pylist())
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _library_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets(
            list(map(len, ids))
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Encode words in joined batches for speed, falling back to one at a time if the separator is ambiguous."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(words), _WORDS_PER_BATCH)
        )
        ids, _ = self._library_ids(
            [_SEPARATOR.join(batch) + _SEPARATOR for batch in batches]
        )
        word_ends = np.flatnonzero(ids == self._separator)
        if len(word_ends) == len(words):
            ids = np.delete(ids, word_ends)
            bounds = np.append(0, word_ends - np.arange(len(word_ends)))
        else:
            ids, bounds = self._library_ids(words)
        return to_binary_array(ids.astype(self._memo_type), bounds)


def _split_normalized_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Like split_words, but "Word," becomes "word" and ",", which halves the number of distinct words.

    Only Latin-1 letters are affected, and only where the change cannot interfere with Unicode normalization.
    """
    data, bounds = flatten_bytes(texts)
    data = np.pad(data, 2)
    capitals = np.flatnonzero(_is_letter(data, "A"))
    data[
        capitals[(data[capitals - 1] <= ord(" ")) & _is_letter(data[capitals + 1], "a")]
    ] += ord("a") - ord("A")

    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_accented = (data[punct_indices - 2] == 0xC3) & ~np.isin(
        data[punct_indices - 1], list("×÷".encode())
    )
    punct_indices = (
        punct_indices[_is_letter(data[punct_indices - 1], "a") | is_accented] - 2
    )
    normalized = to_binary_array(
        np.insert(data[2:-2], punct_indices, ord(" ")),
        bounds + np.searchsorted(punct_indices, bounds),
    )
    return split_words(normalized.view(pa.large_string()))


def _is_letter(data: np.ndarray, alphabet_start: str) -> np.ndarray:
    return data - np.uint8(ord(alphabet_start)) < 26
