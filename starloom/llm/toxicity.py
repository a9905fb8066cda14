"""Score toxicity with a weighted lexicon.

Texts are normalized, then a single Aho-Corasick pass finds all lexicon entries and exception phrases. The weights of
matches outside exception phrases are summed and divided by the text's length. A lexicon can be written by hand or
learned from labelled documents.
"""

import math
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import unique_column_name
from starloom.llm.batches import (
    Batches,
    expand_counts,
    map_batches,
    map_texts,
    offsets,
    broadcast_model,
    slice_batches,
)
from starloom.llm.corpus import select_texts, text_or_empty
from starloom.llm.folding import folded_words
from starloom.llm.workspace import Workspace

# Smoothing term added to every word count, so that a single word cannot dominate the score of a short text.
PRIOR_WORDS = 20
STEM_LENGTHS = range(3, 9)
# Maximum occurrences of an entry counted per training document.
_MAX_USES = 3
# An entry must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_RATIO = 20
_MIN_EXCEPTION_DOCUMENTS = 3
_BUCKETS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases. A trailing * matches any suffix. A density equal to the threshold scores 0.5."""

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    threshold: float = 0.02


class _Matcher:
    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for entry, weight in [
            *lexicon.weights.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if words := folded_words(entry):
                key = " " + " ".join(words) + ("" if entry.endswith("*") else " ")
                self._automaton.add_word(key, (len(key), weight))

    def hits(self, padded_text: str) -> dict[int, float]:
        """Map the offset of each match's leading space to its maximum weight, skipping exception phrases.

        padded_text must consist of normalized words with a space on both sides of each.
        """
        weights, excluded_offsets = {}, set()
        for end, (length, weight) in (
            self._automaton.iter(padded_text) if self._ready() else ()
        ):
            start = end + 1 - length
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, weight))
        return {
            start: weight
            for start, weight in weights.items()
            if start not in excluded_offsets
        }

    def _ready(self) -> bool:
        if self._automaton.kind == ahocorasick.TRIE:
            self._automaton.make_automaton()
        return self._automaton.kind == ahocorasick.AHOCORASICK

    def measure(self, text: str) -> tuple[int, float]:
        """Return the hit count and density (total weight divided by the smoothed word count)."""
        words = folded_words(text)
        hits = self.hits(f" {' '.join(words)} ")
        return len(hits), sum(hits.values()) / (len(words) + PRIOR_WORDS)


def _measured(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    matcher = broadcast_model(df.sparkSession, _Matcher(lexicon))

    def match_lexicon(batch: pa.Array) -> list:
        return list(zip(*map(matcher.value.measure, batch.to_pylist())))

    return map_texts(df, match_lexicon, "n_hits long, density double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return doc_id, score and n_hits for every row. Scores are in [0, 1); a null or empty text scores 0."""
    score = F.col("density") / (F.col("density") + lexicon.threshold)
    return _measured(select_texts(docs), lexicon).select(
        "doc_id", score.alias("score"), "n_hits"
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep rows that score below 0.5, including those with null or empty text. Does not trigger a shuffle."""
    matcher = broadcast_model(docs.sparkSession, _Matcher(lexicon))
    density_column = unique_column_name("density", docs)

    @F.arrow_udf("double")
    def density(batch: pa.Array) -> pa.Array:
        return pa.array(
            (matcher.value.measure(text.as_py())[1] for text in batch), pa.float64()
        )

    return (
        docs.withColumn(density_column, density(text_or_empty()))
        .filter(F.col(density_column) < lexicon.threshold)
        .drop(density_column)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_examples: int = 50_000,
    max_entries: int = 100_000,
) -> Lexicon:
    """Extend a seed lexicon with entries learned from the labels (doc_id, toxic), and fit its threshold.

    Trains on at most max_examples labelled ids, sampled by hash. Adds at most max_entries entries and max_entries
    exceptions, ranked by strength of evidence. Null labels and ids are ignored, and an id with conflicting labels is
    treated as toxic. Returns the seed unchanged unless both classes have examples.
    """
    with Workspace(docs.sparkSession, "lexicon") as workspace:
        examples_df = workspace.store(
            _build_training_examples(docs, labels, max_examples)
        )
        if examples_df.select("toxic").distinct().count() < 2:
            return seed
        learned_weights = _learn_weights(
            workspace.store(_count_entries(examples_df)), max_entries
        )
        lexicon = replace(seed, weights={**seed.weights, **learned_weights})
        lexicon = replace(
            lexicon,
            exceptions=lexicon.exceptions
            | _learn_exceptions(examples_df, lexicon, max_entries),
        )
        return replace(lexicon, threshold=_fit_threshold(examples_df, lexicon))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and normalize labelled texts, removing most near-duplicates with MinHash.

    Without deduplication, every rare word in a heavily duplicated toxic text would be learned as toxic.
    """
    sampled_labels_df = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def normalize_and_hash(batch: pa.Array) -> list:
        word_lists = list(map(folded_words, batch.to_pylist()))
        return [list(map(_min_hash, word_lists)), list(map(" ".join, word_lists))]

    labelled_df = map_texts(
        select_texts(docs).join(F.broadcast(sampled_labels_df), "doc_id"),
        normalize_and_hash,
        "family long, text string",
    )
    duplicate_groups = labelled_df.filter(F.col("text") != "").groupBy(
        "toxic", "family"
    )
    return duplicate_groups.agg(F.min("text").alias("text")).drop("family")


def _min_hash(words: list[str]) -> int:
    shingles = zip(*(words[shift:] for shift in range(min(5, len(words)))))
    return min(map(zlib.crc32, map(str.encode, map(" ".join, shingles))), default=0)


def _count_entries(examples_df: DataFrame) -> DataFrame:
    """For each word and stem, count occurrences in toxic and clean examples, and the toxic examples containing it."""

    def count_entries(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            word_lists = pc.split_pattern(batch["text"], " ")
            words = word_lists.flatten().dictionary_encode()
            row_indices = expand_counts(word_lists.value_lengths().to_numpy())[0]
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for entries in _iter_words_and_stems(words.dictionary):
                entries = entries.dictionary_encode(null_encoding="encode")
                pairs, counts = np.unique(
                    row_indices << 32 | entries.indices.to_numpy()[words.indices],
                    return_counts=True,
                )
                toxic_mask, counts = is_toxic[pairs >> 32], np.minimum(
                    counts, _MAX_USES
                )
                sums = (
                    np.bincount(pairs & 0xFFFFFFFF, values)
                    for values in (
                        counts * toxic_mask,
                        counts * ~toxic_mask,
                        toxic_mask,
                    )
                )
                yield [entries.dictionary, *sums]

    count_columns = ("toxic", "clean", "documents")
    counts_df = map_batches(
        examples_df,
        count_entries,
        "entry string, toxic double, clean double, documents double",
    )
    return (
        counts_df.dropna()
        .groupBy("entry")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with null for words that are too short."""
    yield words
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 1 << 31, "*")
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _learn_weights(counts_df: DataFrame, max_entries: int) -> dict[str, float]:
    """Return log-ratio weights for entries significantly associated with toxicity, correcting for multiple testing."""
    n_entries, total_toxic, total_clean = counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    toxic_share = total_toxic / (total_toxic + total_clean)
    toxic, clean = F.col("toxic"), F.col("clean")
    weight = F.log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1))
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / expected_share)
        ).otherwise(0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    candidates_df = counts_df.filter(
        (F.col("documents") > 1)
        & (toxic / total_toxic >= _MIN_RATIO * clean / total_clean)
    )
    significant_df = candidates_df.filter(
        log_likelihood_ratio >= math.log(10 * n_entries)
    )
    return dict(
        significant_df.orderBy(log_likelihood_ratio.desc(), "entry")
        .select("entry", weight)
        .take(max_entries)
    )


def _learn_exceptions(
    examples_df: DataFrame, lexicon: Lexicon, max_entries: int
) -> frozenset[str]:
    """Return bigrams containing a lexicon hit that occur in several clean examples and no toxic ones."""
    matcher = broadcast_model(examples_df.sparkSession, _Matcher(lexicon))

    def extract_bigrams(text: str) -> list[str]:
        padded_text, phrases = f" {text} ", set()
        for start in matcher.value.hits(padded_text):
            end = padded_text.index(" ", start + 1)
            phrases |= {
                padded_text[padded_text.rfind(" ", 0, start) + 1 : end].strip(),
                padded_text[start : padded_text.find(" ", end + 1)].strip(),
            }
        return [phrase for phrase in phrases if " " in phrase]

    def find_phrases(batch: pa.Array) -> list:
        return [list(map(extract_bigrams, batch.to_pylist()))]

    exceptions_df = (
        map_texts(examples_df, find_phrases, "phrases array<string>")
        .select("toxic", F.explode("phrases").alias("phrase"))
        .groupBy("phrase")
        .agg(F.count("*").alias("documents"), F.max("toxic").alias("toxic"))
        .filter(~F.col("toxic") & (F.col("documents") >= _MIN_EXCEPTION_DOCUMENTS))
    )
    return frozenset(
        row.phrase
        for row in exceptions_df.orderBy(F.desc("documents"), "phrase").take(
            max_entries
        )
    )


def _fit_threshold(examples_df: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold that minimizes misclassifications, using a few hundred log-scale buckets."""
    buckets = (
        _measured(examples_df, lexicon)
        .filter(F.col("density") > 0)
        .groupBy(F.floor(F.log2("density") * _BUCKETS_PER_DOUBLING))
        .agg(
            F.min("density"),
            F.max("density"),
            F.sum(F.when(F.col("toxic"), 1).otherwise(-1)),
        )
        .collect()
    )
    if not buckets:
        return lexicon.threshold
    _, min_densities, max_densities, error_deltas = zip(*sorted(buckets))
    best_split = int(np.argmin(offsets(error_deltas)))
    return (
        [0, *max_densities][best_split]
        + [*min_densities, 2 * max_densities[-1]][best_split]
    ) / 2
