"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed character n-grams. Each
second-stage SVM is trained on just two related languages, so it learns the features that distinguish them. Every SVM
is trained on the cluster in bounded-size shards, and the per-shard weights are averaged.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import map_texts, broadcast_model
from starloom.llm.corpus import text_or_empty

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
FEATURE_BITS = 13
MAX_NGRAM_LENGTH = 4
_EXAMPLES_PER_SHARD = 500
_EPOCHS = 20
# Maps a margin of 1 (the SVM's margin boundary) to 95% confidence.
_CONFIDENCE_SLOPE = 3.0
_FAMILY_CLASSIFIER_ID = -1


@dataclass(frozen=True)
class LanguageModel:
    """The languages in each family, and a weight matrix per classifier with one row for each pair of classes.

    `machines` is keyed by classifier id: _FAMILY_CLASSIFIER_ID for the family classifier, or a family's index for the
    classifier within that family.
    """

    families: Sequence[Sequence[str]]
    machines: Mapping[int, np.ndarray]

    def predict(self, normalized_text: str) -> tuple[str, float]:
        if not normalized_text or not self.families:
            return UNDETERMINED, 0.0
        features = _extract_features(normalized_text)
        family, family_confidence = self._vote(
            _FAMILY_CLASSIFIER_ID, len(self.families), features
        )
        language, confidence = self._vote(family, len(self.families[family]), features)
        return self.families[family][language], family_confidence * confidence

    def _vote(
        self, classifier_id: int, num_classes: int, features: np.ndarray
    ) -> tuple[int, float]:
        """Return the class with the most votes and its confidence.

        A class's minimum margin breaks ties and determines the confidence.
        """
        if num_classes == 1:
            return 0, 1.0
        margins = [[] for _ in range(num_classes)]
        decision_values = self.machines[classifier_id] @ features
        for (positive, negative), margin in zip(
            combinations(range(num_classes), 2), decision_values.tolist()
        ):
            margins[positive].append(margin)
            margins[negative].append(-margin)
        scores = [
            (sum(margin > 0 for margin in class_margins), min(class_margins))
            for class_margins in margins
        ]
        best_score = max(scores)
        return (
            scores.index(best_score),
            (1 + math.tanh(_CONFIDENCE_SLOPE * best_score[1] / 2)) / 2,
        )


def _normalize_letters() -> Column:
    """Lowercase the text and collapse non-letters to single spaces. Text with no letters becomes an empty string."""
    normalized = F.regexp_replace(F.lower(text_or_empty()), r"[^\p{L}\p{M}]+", " ")
    return (
        F.when(text_or_empty().rlike(r"\p{L}"), F.trim(normalized))
        .otherwise("")
        .alias("text")
    )


def _extract_features(normalized_text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed n-grams, as a vector with unit L2 norm."""
    chars = np.frombuffer(f" {normalized_text} ".encode("utf-32-le"), "<u4")
    hashes = [chars * np.uint32(0x9E3779B1)]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ chars[length:]) * np.uint32(0x85EBCA6B))
    buckets = np.concatenate(hashes) >> np.uint32(32 - FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=1 << FEATURE_BITS).astype(np.float32)
        / len(buckets)
    )


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit weights that minimize the hinge loss using dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally regardless of their size.
    """
    kernel = features @ features.T * np.outer(labels, labels)
    upper_bounds = (
        cost
        * len(labels)
        / (2 * np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0)))
    )
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(labels)):
            duals[row] = min(
                max(duals[row] + (1 - kernel[row] @ duals) / kernel[row, row], 0),
                upper_bounds[row],
            )
    return (duals * labels).astype(np.float32) @ features


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_language: int = 4000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a language identifier on rows with a non-null lang and at least one letter in their text.

    Languages with more than examples_per_language rows are downsampled by hash to approximately that many.
    Duplicate texts are used once.
    """
    labeled = docs.filter(F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}"))
    row_counts = dict(labeled.groupBy("lang").count().collect())
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for language in sorted(row_counts):
        languages_by_family[family_by_language.get(language, (language,))].append(
            language
        )
    groups = list(languages_by_family.values())
    if len(row_counts) < 2:
        return LanguageModel(groups, {})

    lang_row_count = F.create_map(
        *(F.lit(part) for item in row_counts.items() for part in item)
    )[F.col("lang")]
    sampled = labeled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), lang_row_count) < examples_per_language
    )
    sample_sizes = {
        language: min(count, examples_per_language)
        for language, count in row_counts.items()
    }
    examples = sampled.select("lang", _normalize_letters()).distinct()
    return LanguageModel(
        groups, _fit_svms(examples, _plan_svm_training(groups, sample_sizes), cost)
    )


def _plan_svm_training(
    families: list[list[str]], sample_sizes: Mapping[str, int]
) -> list[dict]:
    """Return one record per SVM and training language, with the language's label and the SVM's shard count."""
    classes_by_family = {
        index: [[language] for language in family]
        for index, family in enumerate(families)
    }
    plan = []
    for classifier_id, classes in {
        _FAMILY_CLASSIFIER_ID: families,
        **classes_by_family,
    }.items():
        for pair_id, (positive, negative) in enumerate(combinations(classes, 2)):
            num_shards = math.ceil(
                sum(sample_sizes[lang] for lang in positive + negative)
                / _EXAMPLES_PER_SHARD
            )
            svm_spec = {"contest": classifier_id, "pair": pair_id, "shards": num_shards}
            plan += [
                {**svm_spec, "lang": lang, "sign": 1 if lang in positive else -1}
                for lang in positive + negative
            ]
    return plan


def _fit_svms(
    examples: DataFrame, plan: list[dict], cost: float
) -> dict[int, np.ndarray]:
    def fit_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("sign", "ascending")])
        labels = shard["sign"].to_numpy()
        weights = fit_svm(
            np.stack([_extract_features(text.as_py()) for text in shard["text"]]),
            labels,
            cost,
        )
        # Weight each shard by its minority class size, since a single-class shard learns almost nothing.
        shard_weight = float(min(np.sum(labels > 0), np.sum(labels < 0))) + 1e-6
        return pa.table(
            {
                "contest": [key[0].as_py()],
                "pair": [key[1].as_py()],
                "say": [shard_weight],
                "weights": [weights],
            }
        )

    # The sizes of the broadcast plan and the collected weights depend only on the number of languages.
    averaged = (
        examples.join(
            F.broadcast(
                examples.sparkSession.createDataFrame(pa.Table.from_pylist(plan))
            ),
            "lang",
        )
        .groupBy("contest", "pair", F.pmod(F.xxhash64("text"), F.col("shards")))
        .applyInArrow(
            fit_shard, "contest long, pair long, say double, weights array<float>"
        )
        .select(
            "contest", "pair", "say", F.posexplode("weights").alias("feature", "weight")
        )
        .groupBy("contest", "pair", "feature")
        .agg((F.sum(F.col("weight") * F.col("say")) / F.sum("say")).alias("weight"))
    )
    classifier_ids, pair_ids, feature_ids, avg_weights = (
        column.to_numpy() for column in averaged.toArrow().columns
    )
    classifiers = {}
    for clf_id, num_pairs in Counter(
        clf_id for clf_id, _ in {(row["contest"], row["pair"]) for row in plan}
    ).items():
        classifiers[clf_id], mask = (
            np.zeros((num_pairs, 1 << FEATURE_BITS), np.float32),
            classifier_ids == clf_id,
        )
        classifiers[clf_id][pair_ids[mask], feature_ids[mask]] = avg_weights[mask]
    return classifiers


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score (a confidence from 0 to 1) for each row.

    Texts that are null or contain no letters get "und" with a score of 0, as do all texts if the model has no
    languages. Exact ties go to the language that sorts first.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_languages(batch: pa.Array) -> list:
        return list(zip(*map(model_broadcast.value.predict, batch.to_pylist())))

    return map_texts(
        docs.select("doc_id", _normalize_letters()),
        predict_languages,
        "lang_pred string, score double",
    )
