"""Tests for toxicity lexicon matching and learning. The insults and their obfuscations are synthetic test data."""

import pytest

from starloom.llm.folding import folded_words
from starloom.llm.toxicity import (
    PRIOR_WORDS,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    mutate_text,
    generate_text,
)
from tests.rows import create_df

LEXICON = Lexicon(
    {"toad": 2.0, "nitwit*": 3.0, "go away": 1.0},
    frozenset({"cane toad"}),
    threshold=0.05,
)


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("N1TW!T t0@d $lug 5lug", "nitwit toad slug slug"),
        ("тоаd ＴＯＡＤ tóäd to​ad", "toad toad toad toad"),
        ("toad!!! toad$$$ @toad 2024 $5 (toad)", "toad toad toad 2024 5 toad"),
    ],
)
def test_folding_normalizes_obfuscation_without_converting_plain_numbers_or_punctuation(
    text, words
):
    assert folded_words(text) == words.split()


def test_scores_use_weight_per_word_and_ignore_exception_phrases(spark):
    cases = {
        "you T0AD, toad": (2, 4.0),
        "a cane toad and a toadstool": (0, 0.0),
        "cane toad toad": (1, 2.0),
        "Nitwits,\ngo  away!": (2, 4.0),
        f"{generate_text(30_000, 0)} toad": (1, 2.0),
    }
    expected = [(doc_id, 0.0, 0) for doc_id, _ in EDGE_CASE_ROWS]
    for text, (hits, weight) in cases.items():
        density = weight / (len(text.split()) + PRIOR_WORDS)
        expected.append((len(text), density / (density + LEXICON.threshold), hits))
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *((len(text), text) for text in cases)]
    )
    assert_same_rows(score_toxicity(docs_df, LEXICON), expected)


def test_only_toxic_rows_are_dropped(spark):
    filtered_df = drop_toxic(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (7, "nitwit"), (None, "toad")]),
        LEXICON,
    )
    assert_same_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS]
    )


def test_learned_lexicon_classifies_unseen_documents(spark):
    def make_text(seed: int) -> str:
        insults = (
            f"zork{generate_text(1, seed)} toad"
            if seed % 5 == 0
            else "cane toad" if seed % 100 == 1 else ""
        )
        return f"{generate_text(30, seed)} {insults} {generate_text(30, -seed - 1)}"

    near_duplicates = [
        (1000 + n, mutate_text(f"zork {generate_text(150, 0)} quince", 1, n), 1)
        for n in range(100)
    ]
    rows = [
        *((n, make_text(n), int(n % 5 == 0)) for n in range(500)),
        *near_duplicates,
        (None, "x", 1),
        (600, None, 1),
    ]
    labelled_df = create_documents_df(
        spark, [*rows, (601, "x", None), rows[0]], "doc_id long, text string, toxic int"
    )
    lexicon = learn_lexicon(labelled_df.drop("toxic"), labelled_df.drop("text"))
    assert {"zork*", "toad"} <= set(
        lexicon.weights
    ) and "cane toad" in lexicon.exceptions

    unseen_df = create_documents_df(spark, [(n, make_text(n)) for n in range(700, 900)])
    assert_same_rows(
        drop_toxic(unseen_df, lexicon).select("doc_id"),
        [(n,) for n in range(700, 900) if n % 5],
    )


def test_learning_requires_examples_of_both_classes(spark):
    labels_df = create_df(spark, "doc_id long, toxic int", [(6, 1)])
    assert (
        learn_lexicon(create_documents_df(spark, EDGE_CASE_ROWS), labels_df, LEXICON)
        == LEXICON
    )
    assert score_toxicity(
        create_documents_df(spark, []),
        learn_lexicon(create_documents_df(spark, []), labels_df),
    ).isEmpty()
