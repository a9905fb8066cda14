"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from starloom.llm import decontamination
from starloom.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)
from tests.rows import create_df

QUESTION_TEMPLATE = "{} rides {} to the old mill with {}, and then {} walks {} back to the river. How far does {} travel in all?"
QUESTION = QUESTION_TEMPLATE.format("Ana", "12 km", "Ben", "Ana", "3 km", "Ana")
PASSAGE = generate_text(60, 99)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, QUESTION),
    (3, PASSAGE),
    (4, "name the longest river on earth"),
    (5, None),
    (None, ""),
]

# Maps each text to (matching benchmark item ID, number of changed slots).
CONTAMINATED_TEXTS = {
    f"{generate_text(250, 1)} {QUESTION} {generate_text(30, 2)}": (1, 0),
    QUESTION.upper().replace(" ", "\n "): (1, 0),
    QUESTION_TEMPLATE.format(
        "Chidi", "7.5 miles", "Dana", "Chidi", "two miles", "Chidi"
    ): (1, 8),
    f"{QUESTION} {QUESTION_TEMPLATE.format('Eli', '12 km', 'Ben', 'Eli', '3 km', 'Eli')}": (
        1,
        3,
    ),
    " ".join(PASSAGE.split()[20:33]): (3, 0),
    "Quiz: name the longest river on earth, please.": (4, 0),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Chidi", "7 miles", "Dana", "Eli", "2 hours", "Fay"),
    " ".join(PASSAGE.split()[20:32]),
    "Ana rides 12 km to the old mill with a friend.",
    " ".join(map(str, range(100))),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(
        spark,
        "item_id long, text string",
        [*BENCHMARK_ITEMS, (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15")],
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_flags_only_copies_and_consistent_variants(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS], start=10),
        *[(None, next(iter(CONTAMINATED_TEXTS)))] * 2,
    ]
    result_df = find_contamination(create_documents_df(spark, rows), benchmark).drop(
        "matched_tokens", "coverage"
    )
    assert_same_rows(
        result_df,
        [
            (
                doc_id,
                text in CONTAMINATED_TEXTS,
                *CONTAMINATED_TEXTS.get(text, (None, 0)),
            )
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_fully_matches_questions_of_mostly_numbers_names_and_units(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    format_race = "{} runs {} km in 30 minutes, {} 8 km in 45 minutes and Carl 10 km in {} minutes. Who is fastest?".format
    format_capital = (
        "Which of {}, London, Rome, Berlin or {} is the capital of {}?".format
    )
    format_laps = "Rank {} 1 km in 5 min, Ben 2 km in 9 min, Carl 3 km in 14 min, Dana 4 km in 21 min.".format

    def format_numbers(start: int, count: int) -> str:
        return ", ".join(str(start + 3 * n) for n in range(count))

    # (question, token count, variant, number of slots changed in the variant)
    cases = [
        (format_race("Ana", 5, "Ben", 50), 23, format_race("Eli", 7, "Fay", 55), 4),
        (
            format_capital("Paris", "Madrid", "Spain"),
            13,
            format_capital("Oslo", "Lima", "Peru"),
            3,
        ),
        (
            f"What is the mean of {format_numbers(12, 9)} and 39?",
            16,
            f"What is the mean of {format_numbers(1, 9)} and 2?",
            10,
        ),
        (
            f"Find the largest value among {format_numbers(5, 40)}.",
            45,
            f"Find the largest value among {format_numbers(6, 40)}.",
            40,
        ),
        (
            "Order Paris 2, London 9, Rome 3, Berlin 4",
            9,
            "Order Paris 5, London 1, Rome 3, Berlin 8",
            3,
        ),
        (format_laps("Ana"), 25, format_laps("Eli"), 1),
    ]
    clean_texts = [
        format_numbers(0, 300),
        f"{format_numbers(12, 9)} and 39",
        f"Find the largest value among {format_numbers(1, 3)} {generate_text(60, 3)} {format_numbers(1, 60)}",
        "Visit Oslo 2, Lima 9, Cairo 3, Quito 4",
        "Tom 3 km in 20 min, Sue 4 km in all",
    ]
    expected = dict.fromkeys(clean_texts, (False, None, 0, 0.0, 0))
    for item_id, (question, num_tokens, variant, changed_slots) in enumerate(cases):
        expected |= {
            question: (True, item_id, num_tokens, 1.0, 0),
            variant: (True, item_id, num_tokens, 1.0, changed_slots),
        }
    items_df = create_df(
        spark,
        "item_id long, text string",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(245, n)} {text} {generate_text(9, n)}")
            for n, text in enumerate(expected)
        ],
    )
    assert_same_rows(
        find_contamination(docs_df, items_df),
        [(n, *values) for n, values in enumerate(expected.values())],
    )


def test_questions_with_few_words_require_exact_numbers(spark):
    def format_sum(start: int) -> str:
        return " + ".join(str(start + 7 * n) for n in range(14))

    questions = {
        "What is 348 times 927?": 5,
        f"What is {format_sum(12)}?": 16,
        f"{format_sum(500)} equals?": 15,
    }
    clean_texts = [
        "What is 6 times 927?",
        f"What is {format_sum(13)}?",
        format_sum(12),
        format_sum(500),
    ]
    items_df = create_df(spark, "item_id long, text string", [*enumerate(questions)])
    rows = [
        (n, f"{generate_text(250, n)} {text} {generate_text(9, n)}")
        for n, text in enumerate([*questions, *clean_texts])
    ]
    expected = [
        (n, True, n, num_tokens, 1.0, 0)
        for n, num_tokens in enumerate(questions.values())
    ]
    expected += [
        (n, False, None, 0, 0.0, 0)
        for n, _ in enumerate(clean_texts, start=len(questions))
    ]
    assert_same_rows(
        find_contamination(create_documents_df(spark, rows), items_df), expected
    )


def test_fully_matches_item_at_any_offset_in_long_text(spark, benchmark):
    rows = [
        (offset, f"{generate_text(offset, offset)} {PASSAGE}")
        for offset in [*range(190, 260), 30_000]
    ]
    result_df = find_contamination(create_documents_df(spark, rows), benchmark)
    assert_same_rows(
        result_df.select("matched_tokens", "coverage"), [(60, 1.0)] * len(rows)
    )


def test_drops_only_contaminated_rows(spark, benchmark):
    clean_df = drop_contaminated(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (7, QUESTION), (None, QUESTION)]),
        benchmark,
    )
    assert_same_rows(
        clean_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS]
    )


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )
