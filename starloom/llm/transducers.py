"""A byte-level BPE tokenizer, compiled into two deterministic transducers that count its tokens.

The first reads characters and marks where the tokenizer's split pattern cuts the text into pieces. The second reads
a piece's bytes, and each of its transitions carries the number of tokens that it adds.
"""

import json
import math
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.batches import to_binary_array, flatten_bytes, offsets
from starloom.llm.memo import WordCache

# Letters used in the contractions 's 't 'm 'd 're 've 'll have their own character classes.
Char = IntEnum(
    "Char", "LETTER STMD RV L E DIGIT APOSTROPHE SYMBOL SPACE BLANK END UNSEEN", start=0
)
State = IntEnum(
    "State",
    "START WORD NUMBER SYMBOLS SPACE BLANK SPACES BLANKS QUOTE QUOTE_RV QUOTE_L",
    start=0,
)
_NAMED_CHARS = {
    "stmd": Char.STMD,
    "rv": Char.RV,
    "l": Char.L,
    "e": Char.E,
    "'": Char.APOSTROPHE,
    " ": Char.SPACE,
}
_CUT_HERE, _CUT_BEFORE = 1, 2
# A worker clears its transition cache and recompiles on demand once the cache exceeds this size.
_MAX_TRANSITIONS = 500_000


def _split_step(state: State, char: Char) -> tuple[State, int]:
    """Return the next state and flags for whether a piece starts at this character or the previous one."""
    if char in (Char.SPACE, Char.BLANK) and state in (
        State.SPACE,
        State.BLANK,
        State.SPACES,
        State.BLANKS,
    ):
        return State.SPACES if char == Char.SPACE else State.BLANKS, 0
    if (state, char) in (
        (State.QUOTE, Char.STMD),
        (State.QUOTE_RV, Char.E),
        (State.QUOTE_L, Char.L),
    ):
        return State.START, 0
    if state == State.QUOTE and char in (Char.RV, Char.L):
        return State.QUOTE_RV if char == Char.RV else State.QUOTE_L, 0

    # Backtrack if the previous character starts a piece: a letter in a failed contraction, or the end of a whitespace run.
    backtrack_states = {State.QUOTE_RV: State.WORD, State.QUOTE_L: State.WORD}
    if char != Char.END:
        backtrack_states |= {State.SPACES: State.SPACE, State.BLANKS: State.BLANK}
    if state in backtrack_states:
        next_state, split_flags = _split_step(backtrack_states[state], char)
        return next_state, split_flags | _CUT_BEFORE

    if char >= Char.SPACE:
        return {Char.SPACE: State.SPACE, Char.BLANK: State.BLANK}.get(
            char, State.START
        ), _CUT_HERE
    run_state = (
        State.WORD
        if char <= Char.E
        else State.NUMBER if char == Char.DIGIT else State.SYMBOLS
    )
    if state in (run_state, State.SPACE) or (state, run_state) == (
        State.QUOTE,
        State.SYMBOLS,
    ):
        return run_state, 0
    return State.QUOTE if char == Char.APOSTROPHE else run_state, _CUT_HERE


class PreTokenizer:
    """Runs the pre-tokenization transducer, vectorized over all characters.

    A chunk of text maps each initial state to a final state. There are only about twenty such maps, so they are
    enumerated and composed with a single table lookup. A prefix scan then yields the state at every position.
    """

    def __init__(self) -> None:
        transitions = np.array(
            [[_split_step(state, char) for state in State] for char in Char], np.uint8
        )
        char_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        maps = list(dict.fromkeys(char_maps))
        for known_map in maps:
            maps.extend(
                {self._then(known_map, char_map) for char_map in char_maps}.difference(
                    maps
                )
            )
        map_ids = {state_map: index for index, state_map in enumerate(maps)}
        self._char_maps = np.array(
            [map_ids[char_map] for char_map in char_maps], np.uint16
        )
        self._composed = np.array(
            [[map_ids[self._then(first, second)] for second in maps] for first in maps],
            np.uint16,
        )
        self._cuts = transitions[
            :, [state_map[State.START] for state_map in maps], 1
        ].T.copy()
        self._classes = np.full(0x110000, Char.UNSEEN, np.uint8)
        for chars, char_class in _NAMED_CHARS.items():
            self._classes[list(map(ord, chars))] = char_class

    @staticmethod
    def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(second[state] for state in first)

    def piece_starts(
        self, code_points: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        """Return the start offset of every piece. Each text separator, located at `text_ends`, is its own piece."""
        classes = self._classify(code_points)
        classes[text_ends] = Char.END
        preceding_maps = np.roll(self._scan(self._char_maps.take(classes)), 1)
        split_flags = self._cuts.take(preceding_maps * len(Char) + classes)
        return np.flatnonzero(
            split_flags & _CUT_HERE | np.roll(split_flags, -1) & _CUT_BEFORE
        )

    def _scan(self, maps: np.ndarray) -> np.ndarray:
        """Return each prefix's state map: compose adjacent pairs, recurse, then fill in the rest (Blelloch, 1990)."""
        if len(maps) < 2:
            return maps
        width, prefixes = len(self._composed), maps.copy()
        prefixes[1::2] = self._scan(
            self._composed.take(maps[:-1:2] * width + maps[1::2])
        )
        prefixes[2::2] = self._composed.take(prefixes[1:-1:2] * width + maps[2::2])
        return prefixes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's class, probing the tokenizers library for unseen ones to match its Unicode version."""
        classes = self._classes.take(code_points)
        unseen = np.unique(code_points[classes == Char.UNSEEN])
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": Char.LETTER, "1": Char.DIGIT, "!": Char.SYMBOL}
        for code_point in unseen.tolist():
            matches = (
                char_class
                for probe, char_class in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, Char.BLANK)
        return self._classes.take(code_points) if len(unseen) else classes


class BpeMerger:
    """The BPE merge transducer, with transitions compiled lazily on first use.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023).
    The last token of an extended prefix is therefore the suffix that can validly follow the token before it. A state
    holds everything that choice can depend on: the recent bytes that are still a token prefix and, for each position
    in them, the last token and the token count relative to the current position. The number of states is finite.
    A transition adds at most one token, and can decrease the count if its byte causes earlier tokens to merge.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._made = {
            left + right: (rank, len(left)) for rank, (left, right) in enumerate(merges)
        }
        if len(self._made) < len(merges) or not all(
            self._stay_apart(*pair, rank) for rank, pair in enumerate(merges)
        ):
            raise ValueError(
                "every token must come from exactly one merge that can take place"
            )
        self._growing = {
            token[:size] for token in self._made for size in range(len(token))
        } | {b""}
        self._forget()

    def _forget(self) -> None:
        self._states = [(b"", (b"",), (0,))]
        self._numbers = {self._states[0]: 0}
        self._transitions: dict[int, tuple[int, int]] = {}

    def count(self, piece: bytes) -> int:
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()
        state = 0
        n_tokens = 0
        get_transition = self._transitions.get
        for byte in piece:
            state, delta = get_transition(state | byte) or self._compile(state, byte)
            n_tokens += delta
        return n_tokens

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Compile and cache a transition. State ids are multiples of 256, so a state and a byte pack into one key."""
        buffer, last_tokens, counts = self._states[state >> 8]
        buffer += bytes([byte])
        token_start = next(
            index
            for index, before in enumerate(last_tokens)
            if self._can_follow(before, buffer[index:])
        )
        delta = counts[token_start] + 1
        suffix_start = next(
            index for index in range(len(buffer) + 1) if buffer[index:] in self._growing
        )
        next_state = (
            buffer[suffix_start:],
            (*last_tokens[suffix_start:], buffer[token_start:]),
            (*(count - delta for count in counts[suffix_start:]), 0),
        )
        if next_state not in self._numbers:
            self._numbers[next_state] = len(self._states) << 8
            self._states.append(next_state)
        transition = self._transitions[state | byte] = self._numbers[next_state], delta
        return transition

    def _can_follow(self, before: bytes, token: bytes) -> bool:
        return (len(token) == 1 or token in self._made) and (
            not before or self._stay_apart(before, token)
        )

    def _stay_apart(
        self, left: bytes, right: bytes, rank_limit: float = math.inf
    ) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
        while True:
            rank, split = self._made.get(left + right, (math.inf, 0))
            if rank < rank_limit and split == len(left):
                return False
            if len(left) == len(right) == 1:
                return True
            (left_rank, left_split), (right_rank, right_split) = (
                self._made.get(token, (-1, 0)) for token in (left, right)
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left[left_split:]
            else:
                rank_limit, right = right_rank + 1, right[:right_split]


class TokenCounter:
    """Counts tokens with both transducers of a vocabulary file. Each special token counts as one, as in the library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_bpe(config)
        # Vocabulary files represent non-printable bytes as characters starting at U+0100.
        alphabet = sorted(map(ord, ByteLevel.alphabet()))
        to_byte = dict(
            zip(
                (code_point for code_point in alphabet if code_point > 255),
                sorted(set(range(256)).difference(alphabet)),
            )
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merger = BpeMerger(
            [
                tuple(part.translate(to_byte).encode("latin-1") for part in pair)
                for pair in merges
            ]
        )
        self._splitter = PreTokenizer()
        self._memo = WordCache(value_bytes=4)
        self._special = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )

    def count(self, texts: pa.Array, special_index: int = 0) -> np.ndarray:
        """Return the token count of each text. Requires at least one text."""
        if special_index == len(self._special):
            return self._count_ordinary(texts.to_pylist())
        parts = pc.split_pattern(texts, self._special[special_index])
        return (
            np.diff(
                offsets(self.count(parts.flatten(), special_index + 1) + 1)[
                    parts.offsets
                ]
            )
            - 1
        )

    def _count_ordinary(self, texts: list[str]) -> np.ndarray:
        joined = "\n".join(texts) + "\n"
        bounds = offsets([len(text) + 1 for text in texts])
        starts = self._splitter.piece_starts(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), bounds[1:] - 1
        )
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_starts = np.flatnonzero(data & 0xC0 != 0x80)[starts]
        pieces = to_binary_array(
            data, np.append(byte_starts, len(data))
        ).dictionary_encode()
        counts = flatten_bytes(
            self._memo.look_up(pieces.dictionary, self._count_pieces)
        )[0].view(np.uint32)
        # Subtract the separator after each text, which was counted as one token.
        return (
            np.diff(offsets(counts[pieces.indices])[np.searchsorted(starts, bounds)])
            - 1
        )

    def _count_pieces(self, pieces: pa.Array) -> pa.Array:
        counts = np.fromiter(
            map(self._merger.count, pieces.to_numpy(zero_copy_only=False)), np.uint32
        )
        return to_binary_array(counts, np.arange(len(pieces) + 1))


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(any(map(str.isspace, token["content"])) for token in config["added_tokens"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern and no normalizer can be compiled"
        )
