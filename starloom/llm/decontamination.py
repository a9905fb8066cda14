"""Detect benchmark contamination in a corpus, including copies with substituted numbers, names or units.

Items and documents are converted to templates that replace these values with typed placeholders. Sliding windows
over the templates are joined by hash. Windows that match a document and an item at the same offset form an alignment
and are validated together: the item's names and units must map one-to-one to those in the document.

A bare window (placeholders only) would match any list of numbers or names. Its join key therefore uses the literal
names and units, and its template is compared only at the position implied by an existing alignment.

All processing runs in the JVM. Only matching windows leave the task that reads a document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import unique_column_name
from starloom.llm.corpus import text_key, select_texts, text_or_empty, join_text_results
from starloom.llm.workspace import Workspace
from starloom.operators.joins import look_up, salted_join

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, weight, volume, time, money and proportion. Matched only after a number, with an optional plural s.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft
    yard mile mph mg g kg milligram gram kilogram kilo ton tonne ounce oz pound lb ml l milliliter liter millilitre
    litre gallon pint cup second sec minute min hour hr h day week month year cent dollar euro percent degree
""".split()
# Above this estimated size, benchmark windows use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 64 << 20

_TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|(?<=\p{N})[%\p{Sc}]"
_MEASURES = ("matched_tokens", "coverage", "changed_slots")
_PAIR = ("text_key", "item_id", "form", "length")
_BLOCK_TOKENS = 256
_CELL_BYTES = 64


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent windows must cover at least enough_tokens of the item, or enough_share of a shorter item. An item with
    fewer than `window` tokens is treated as a single window. An alignment must contain min_words words from the item,
    including unchanged names and units. One word is sufficient if a full window's worth of tokens, including numbers,
    is unchanged. As a result, the only items that can never match are those with only numbers or with fewer than
    min_words tokens. An alignment is consistent if at least min_consistency of its names and units map one-to-one.
    """

    window: int = 8
    min_words: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_consistency: float = 0.75


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each document for overlap with a benchmark (item_id, text).

    Returns doc_id, contaminated, and these columns for the item with the highest coverage: item_id, matched_tokens,
    coverage (the fraction of the item matched) and changed_slots (0 for a verbatim copy). Ties are broken by the
    smallest item_id. Uncontaminated rows, including null and empty texts, have a null item_id and zero for each
    metric. Null and empty items never match.
    """
    match = F.col("leak")
    metrics = (F.coalesce(match[name], F.lit(0)).alias(name) for name in _MEASURES)
    joined = join_text_results(
        select_texts(docs), _find_contaminated_texts(docs, benchmark, config), "leak"
    )
    return joined.select(
        "doc_id", match.isNotNull().alias("contaminated"), "leak.item_id", *metrics
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    match_col = unique_column_name("leak", docs)
    return (
        join_text_results(
            docs, _find_contaminated_texts(docs, benchmark, config), match_col
        )
        .filter(F.isnull(match_col))
        .drop(match_col)
    )


def _with_template(df: DataFrame) -> DataFrame:
    """Replace text with two equal-length arrays: lowercase tokens, and a template of those tokens with placeholders.

    Any capitalized word is treated as a possible name, since capitalization is ambiguous at the start of a sentence.
    """
    tokenized = F.concat(
        F.lit(" "), F.array_join(F.regexp_extract_all("text", F.lit(_TOKEN), 0), " ")
    )
    template = _mask_numbers(F.col("text"))
    for pattern, replacement in (
        (
            rf"{NUMBER} (?:[%\p{{Sc}}]|{_build_token_pattern(UNIT_WORDS, 's?')})",
            f"{NUMBER} {UNIT}",
        ),
        (r" \p{Lu}\p{Ll}[^ ]*+", f" {NAME}"),
    ):
        template = F.regexp_replace(template, pattern, replacement)
    string_cols = {"tokens": F.col("text"), "template": template}
    array_cols = {
        name: F.split(F.lower(F.ltrim(column)), " ")
        for name, column in string_cols.items()
    }
    return df.withColumn("text", tokenized).withColumns(array_cols).drop("text")


def _mask_numbers(text: Column) -> Column:
    """Replace each number with its placeholder. Every token must be preceded by a space."""
    return F.regexp_replace(
        text, rf" (?:\p{{N}}[^ ]*+|{_build_token_pattern(NUMBER_WORDS)})", f" {NUMBER}"
    )


def _build_token_pattern(words: list[str], suffix: str = "") -> str:
    """Build a case-insensitive whole-token regex. A lookahead on the first two letters rejects most tokens early."""
    first, second = (
        "".join(sorted({f"{word} "[index] for word in words})) for index in (0, 1)
    )
    lookahead = f"(?=[{first}][{second}])" if " " not in second else ""
    return f"(?i:{lookahead}(?:{'|'.join(words)}){suffix})(?![^ ])"


def _slice_window(array: str) -> Column:
    return F.slice(array, F.col("place") + 1, F.col("size"))


def _window_keys() -> dict[str, Column]:
    """Return a window's placeholder-only flag (bare), template hash (shape) and join key (hash)."""
    precheck = F.get("template", F.col("place")).startswith("<")
    is_bare = precheck & (
        F.size(F.array_except(_slice_window("template"), F.lit([NUMBER, NAME, UNIT])))
        == 0
    )
    number_masked = F.split(
        F.ltrim(_mask_numbers(F.concat_ws(" ", F.lit(""), _slice_window("tokens")))),
        " ",
    )
    shape = F.xxhash64(_slice_window("template"))
    return {
        "bare": is_bare,
        "shape": shape,
        "hash": F.when(is_bare, F.xxhash64(number_masked)).otherwise(shape),
    }


def _word_count(template: Column) -> Column:
    return F.size(F.array_remove(F.array_remove(template, NUMBER), ""))


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build each item's windows in both original case and lowercase, since names are undetectable in a lowercase copy.

    Windows containing only numbers have a null hash because they can only extend an existing alignment.
    """
    variants = benchmark.select(
        "item_id",
        F.explode(F.array(text_or_empty(), F.lower(text_or_empty()))).alias("text"),
    )
    forms = (
        _with_template(variants)
        .groupBy("tokens", "template")
        .agg(F.min("item_id").alias("item_id"))
    )
    length = F.size("tokens")
    cells = F.arrays_zip(
        F.sequence(F.lit(1), length).alias("at"),
        F.col("template").alias("type"),
        "tokens",
    )
    return (
        forms.filter(
            (_word_count(F.col("template")) > 0) & (length >= config.min_words)
        )
        .withColumns(
            {"form": F.xxhash64("tokens", "template"), "cells": cells, "length": length}
        )
        .withColumn("size", F.least("length", F.lit(config.window)))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size")))
        )
        .withColumns(
            {
                **_window_keys(),
                "item_place": F.col("place"),
                "cells": _slice_window("cells"),
            }
        )
        .withColumn(
            "hash", F.when(_word_count(_slice_window("template")) > 0, F.col("hash"))
        )
        .select(
            "item_id",
            "form",
            "length",
            "size",
            "item_place",
            "cells",
            "bare",
            "shape",
            "hash",
        )
    )


def _build_document_windows(docs: DataFrame, window_sizes: list[int]) -> DataFrame:
    """Explode documents into sliding windows. Each row holds only the block of tokens that contains its window."""

    def slice_block(start: Column) -> Column:
        block_length = _BLOCK_TOKENS + max(window_sizes) - 1
        slices = (
            F.slice(name, start + 1, block_length).alias(name)
            for name in ("tokens", "template")
        )
        return F.struct(start.alias("first"), *slices)

    # Reference both arrays twice so the optimizer does not inline their computation into the per-block transform.
    block_starts = F.sequence(
        F.lit(0),
        F.least(F.size("tokens"), F.size("template")) - 1,
        F.lit(_BLOCK_TOKENS),
    )
    return (
        _with_template(
            docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
        )
        .select("text_key", F.inline(F.transform(block_starts, slice_block)))
        .withColumn("size", F.explode(F.lit(window_sizes)))
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(F.size("tokens"), F.lit(_BLOCK_TOKENS)) - 1
                )
            ),
        )
        .withColumns({**_window_keys(), "text_place": F.col("first") + F.col("place")})
        .drop("template", "size")
    )


def _drop_window_blocks(
    windows: DataFrame, key: str, config: OverlapConfig
) -> DataFrame:
    """Drop the token blocks from document windows to reduce shuffle size."""
    fillers = F.slice("tokens", F.col("place") + 1, config.window)
    return windows.select("text_key", "text_place", key, fillers.alias("fillers"))


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the text_key and best match for each contaminated text."""
    with Workspace(docs.sparkSession, "contamination") as workspace:
        items = workspace.store(_build_item_windows(benchmark, config))
        hashed = items.filter(F.col("hash").isNotNull()).drop("bare", "shape")
        bare = items.filter("bare")
        row_bytes = (
            2 * F.octet_length(F.array_join("cells.tokens", ""))
            + (F.col("size") + 2) * _CELL_BYTES
        )
        bytes_by_size = dict(hashed.groupBy("size").agg(F.sum(row_bytes)).collect())
        windows = _build_document_windows(
            docs, sorted(bytes_by_size) or [config.window]
        )
        if sum(bytes_by_size.values()) <= MAX_BROADCAST_BYTES:
            matches = windows.join(F.broadcast(hashed), "hash").withColumn(
                "fillers", _slice_window("tokens")
            )
        else:
            matches = salted_join(
                _drop_window_blocks(windows, "hash", config), hashed, ["hash"], "inner"
            )
        alignments = _merge_alignments(_matches_to_alignments(matches)).filter(
            _is_specific(F.col("aligned"), config)
        )
        if not bare.isEmpty():
            alignments = _extend_alignments(
                workspace.store(alignments), docs, bare, config
            )
        return workspace.result(_select_best_matches(alignments, config))


def _matches_to_alignments(matches: DataFrame) -> DataFrame:
    """Convert each matching window to a single-window alignment."""
    fields = (F.col("cells")[name].alias(name) for name in ("at", "type", "tokens"))
    aligned = F.arrays_zip(
        *fields, F.slice("fillers", 1, F.col("size")).alias("filler")
    )
    return matches.select(
        *_PAIR,
        (F.col("text_place") - F.col("item_place")).alias("shift"),
        aligned.alias("aligned"),
    )


def _merge_alignments(parts: DataFrame) -> DataFrame:
    """Merge partial alignments into distinct item/document token pairs. Each array is bounded by the item length."""
    return parts.groupBy(*_PAIR, "shift").agg(
        F.array_distinct(F.flatten(F.collect_set("aligned"))).alias("aligned")
    )


def _is_specific(cells: Column, config: OverlapConfig) -> Column:
    """Check whether enough tokens are unchanged to distinguish the item from other texts with the same template."""
    unchanged = F.filter(cells, lambda cell: cell["tokens"] == cell["filler"])
    num_words = _word_count(unchanged["type"])
    is_literal = F.size(unchanged) >= F.least("length", F.lit(config.window))
    return (num_words >= config.min_words) | ((num_words > 0) & is_literal)


def _extend_alignments(
    alignments: DataFrame, docs: DataFrame, bare: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Extend alignments with the item's bare windows whose template matches the document at the expected position."""
    expected = salted_join(
        alignments.select("text_key", "form", "shift"), bare, ["form"], "inner"
    )
    expected = expected.withColumn("text_place", F.col("shift") + F.col("item_place"))
    keyed_docs = docs.select(
        text_key().alias("text_key"), text_or_empty().alias("text")
    )
    candidates = look_up(
        keyed_docs, expected.select("text_key").distinct(), ["text_key"], "inner"
    ).distinct()
    windows = _drop_window_blocks(
        _build_document_windows(candidates, [config.window]).filter("bare"),
        "shape",
        config,
    )
    matches = windows.join(expected, ["text_key", "text_place", "shape"])
    return _merge_alignments(alignments.unionByName(_matches_to_alignments(matches)))


def _deduplicate_alignments(alignments: DataFrame) -> DataFrame:
    """Keep only the best alignment when a text span matches multiple positions in a repetitive item."""
    cells = F.col("aligned")
    positions = F.col("aligned.at")
    start, end = (
        F.col("shift") + bound_fn(positions) for bound_fn in (F.array_min, F.array_max)
    )
    window_spec = Window.partitionBy(*_PAIR).orderBy(
        start, -end, -F.size(cells), F.size(_filter_substitutions(cells)), "shift"
    )
    contiguous_end = F.when(end - start + 1 == F.size(cells), end)
    max_prev_end = F.max(contiguous_end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return alignments.withColumn(
        "echo", F.coalesce(max_prev_end >= end, F.lit(False))
    ).filter(~F.col("echo"))


def _filter_substitutions(cells: Column) -> Column:
    return F.filter(cells, lambda cell: cell["tokens"] != cell["filler"])


def _is_consistent(cells: Column, config: OverlapConfig) -> Column:
    """Check whether enough names and units map one-to-one.

    Numbers are unconstrained, since equal numbers within an item are often coincidental.
    """
    slots = F.filter(cells, lambda cell: cell["type"].isin(NAME, UNIT))

    def is_one_to_one(slot: Column) -> Column:
        return F.forall(
            slots,
            lambda other: (other["tokens"] == slot["tokens"])
            == (other["filler"] == slot["filler"]),
        )

    all_unchanged = F.forall(slots, lambda slot: slot["tokens"] == slot["filler"])
    return all_unchanged | (
        F.size(F.filter(slots, is_one_to_one)) >= config.min_consistency * F.size(slots)
    )


def _select_best_matches(alignments: DataFrame, config: OverlapConfig) -> DataFrame:
    def count_positions(cells: Column) -> Column:
        return F.size(
            F.array_distinct(F.flatten(F.collect_set(F.array_sort(cells["at"]))))
        )

    cells = F.col("aligned")
    matched_tokens = F.col("matched_tokens")
    match = F.struct("item_id", *_MEASURES)
    return (
        _deduplicate_alignments(alignments.filter(_is_consistent(cells, config)))
        .groupBy(*_PAIR)
        .agg(
            count_positions(cells).alias("matched_tokens"),
            count_positions(_filter_substitutions(cells)).alias("changed_slots"),
        )
        .withColumn("coverage", matched_tokens / F.col("length"))
        .filter(
            (matched_tokens >= config.enough_tokens)
            | (F.col("coverage") >= config.enough_share)
        )
        .groupBy("text_key")
        .agg(
            F.min_by(
                match, F.struct(-F.col("coverage"), "changed_slots", "item_id")
            ).alias("match")
        )
    )
