"""Normalize obfuscated spellings so that words can be matched against a word list."""

import re
import unicodedata

# Lowercase Cyrillic, Greek and other letters, keyed by the Latin letter that they or their uppercase forms resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сς",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "łӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_SYMBOLS = "@$!"
_SYMBOLS_TO_SPACES = str.maketrans(_LEET_SYMBOLS, " " * len(_LEET_SYMBOLS))
_LEET_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")


class _LazyFoldingTable(dict):
    """A str.translate table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._plain, unicodedata.normalize("NFKD", chr(code_point)).lower())
        )
        return self[code_point]

    @staticmethod
    def _plain(char: str) -> str:
        category = unicodedata.category(char)
        if category in ("Mn", "Me", "Cf"):
            return ""
        return (
            _HOMOGLYPH_TO_LATIN.get(char, char)
            if category[0] in "LNM" or char in _LEET_SYMBOLS
            else " "
        )


_FOLDING_TABLE = _LazyFoldingTable()


def _decode_leet(match: re.Match) -> str:
    """Decode leetspeak digits adjacent to a word, and symbols only if the word continues after them."""
    text, run = match.string, match[0]
    after_letter = text[match.start() - 1].isalpha()
    before_letter = text[match.end()].isalpha()
    if before_letter:
        return (run if after_letter else run.lstrip("!@")).translate(_LEET_TO_LETTERS)
    return (
        run.rstrip(_LEET_SYMBOLS).translate(_LEET_TO_LETTERS)
        if after_letter
        else run.translate(_SYMBOLS_TO_SPACES)
    )


def folded_words(text: str) -> list[str]:
    """Return lowercase words with accents and invisible characters removed, and homoglyphs and leetspeak decoded."""
    return _LEET_PATTERN.sub(
        _decode_leet, f" {text.translate(_FOLDING_TABLE)} "
    ).split()
