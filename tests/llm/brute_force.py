"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter
from itertools import combinations

from tokenizers import Tokenizer

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char in "0123456789"]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_standard_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if _is_valid(kind, match[0])
    ]


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + length])
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def cluster_by_jaccard(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, shingle count, minimum ID in its connected component) for each (doc_id, text) row."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    clusters = [{idx} for idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for idx in merged:
                clusters[idx] = merged
    member_ids = [{rows[idx][0] for idx in cluster} - {None} for cluster in clusters]
    return [
        (row[0], len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in zip(rows, shingle_sets, member_ids)
    ]
