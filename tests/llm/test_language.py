"""Tests for language identification on synthetic languages, where related languages share most syllables."""

import numpy as np
import pytest

from starloom.llm.language import fit_svm, identify_languages, train_language_model
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, generate_text

SYLLABLES = {
    "da": "sko ven hus ler gen øj af",
    "nb": "sko ven hus ler gen øy av",
    "sv": "sko ven hus ler gen öj ck",
    "es": "la mi co ra te ción ll",
    "pt": "la mi co ra te ção lh",
    "xx": "жи шу ко на",
}
COLUMNS = "doc_id long, text string, lang string"


def generate_labeled_rows(doc_ids: range) -> list[tuple]:
    return [
        (n, generate_text(25, n, syllables), lang)
        for n in doc_ids
        for lang, syllables in SYLLABLES.items()
    ]


def test_classifies_unseen_texts_by_family_then_language(spark):
    invalid_rows = [(1, None, "da"), (2, "123 !", "zz"), (3, "sko", None)]
    model = train_language_model(
        create_documents_df(
            spark, [*generate_labeled_rows(range(200)), *invalid_rows], COLUMNS
        ),
        examples_per_language=120,
    )
    assert model.families == [["da", "nb", "sv"], ["es", "pt"], ["xx"]]
    assert {
        classifier_id: len(svms) for classifier_id, svms in model.machines.items()
    } == {-1: 3, 0: 3, 1: 1}

    test_rows = [
        *generate_labeled_rows(range(500, 530)),
        (0, generate_text(30_000, 0, SYLLABLES["pt"]).upper(), "pt"),
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, test_rows, COLUMNS).drop("lang"), model
    )
    assert_same_rows(
        predictions_df.filter("score BETWEEN 0.25 AND 1").drop("score"),
        [row[::2] for row in test_rows],
    )


@pytest.mark.parametrize(
    ("taught", "answer"), [([], ("und", 0.0)), ([(1, "one", "en")], ("en", 1.0))]
)
def test_handles_edge_cases_with_zero_or_one_training_language(spark, taught, answer):
    model = train_language_model(create_documents_df(spark, taught, COLUMNS))
    rows = [*EDGE_CASE_ROWS, (9, "12 ² 😀 ́")]
    expected = [
        (doc_id, *(answer if any(map(str.isalpha, text or "")) else ("und", 0.0)))
        for doc_id, text in rows
    ]
    assert_same_rows(
        identify_languages(create_documents_df(spark, rows), model), expected
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_svm_maximizes_margin():
    points = np.array([[1, 1], [5, 2], [1, -1], [3, -4]], np.float32)
    assert fit_svm(points, np.array([1, 1, -1, -1]), cost=100) == pytest.approx(
        [0, 1], abs=0.01
    )
