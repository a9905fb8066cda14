"""Tests for PII detection and redaction. All addresses, numbers and passwords are synthetic."""

import random

from starloom.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.compare import assert_same_rows
from tests.llm.brute_force import find_standard_pii_spans
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
)
from tests.rows import create_df

CARD_NUMBER = "4111 1111 1111 1111"


def extract_likely_pii(pii_df, rows) -> set[tuple[str, str]]:
    spans = (
        (dict(rows)[row.doc_id], span) for row in pii_df.collect() for span in row.spans
    )
    return {
        (span.kind, text[span.start : span.end])
        for text, span in spans
        if span.kind.startswith("likely_")
    }


def test_standard_pii_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"ab.@+- ()😀_\n",
        "a@b.c",
        "1",
        "25",
        "0256",
        "10.0.0.",
        "+49 30 ",
        "1234567",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, f"😀 {CARD_NUMBER}")] * 2,
        *enumerate(["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", *texts]),
    ]
    pii_rows = find_personal_data(
        create_documents_df(spark, rows), BootstrapConfig(iterations=1)
    ).collect()
    standard_spans = [
        (row.doc_id, [span[:3] for span in row.spans if "likely" not in span.kind])
        for row in pii_rows
    ]
    assert_same_rows(
        standard_spans,
        [(doc_id, find_standard_pii_spans(text)) for doc_id, text in rows],
    )


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " 1",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    pii_df = find_personal_data(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        pii_df.selectExpr("doc_id", "size(spans)"), enumerate([0, 0, 0, 1, 20_000])
    )


def test_bootstrapping_learns_new_patterns_from_earlier_matches(spark):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [
        *(f"Please ring +1 202 555 01{n:02}" for n in range(100)),
        *(
            f"{prefix} {number}"
            for prefix in ("Please ring", "Fax:")
            for number in local_numbers
        ),
        "Fax: 555-0199",
        *(f"Invoice 2024-00{n}" for n in range(9)),
        "Please ring SKU-12345",
    ]
    rows = list(enumerate(texts))
    initial_matches, final_matches = (
        extract_likely_pii(
            find_personal_data(create_documents_df(spark, rows), BootstrapConfig(n)),
            rows,
        )
        for n in (1, 3)
    )
    assert initial_matches == {("likely_phone", number) for number in local_numbers}
    assert final_matches == initial_matches | {("likely_phone", "555-0199")}


def test_detects_custom_pii_kind_from_seeds(spark):
    rows = [(n, f"Patient PX-{n:05} was seen") for n in range(10)]
    seeds_df = create_df(
        spark,
        "value string, kind string",
        [(f"PX-{n:05}", "patient") for n in range(8)],
    )
    pii_df = find_personal_data(create_documents_df(spark, rows), seeds=seeds_df)
    assert extract_likely_pii(pii_df, rows) == {
        ("likely_patient", f"PX-{n:05}") for n in range(10)
    }


def test_redacts_only_pii_and_preserves_all_rows(spark):
    redactions = {
        "😀 write to kim@mail.example or 10.0.0.1.": "😀 write to [EMAIL] or [IP].",
        f"{CARD_NUMBER}": "[CARD]",
        "root@10.0.0.1 and +1 10.20.30.40 55!": "[EMAIL] and [PHONE]!",
        "password=hunter22, version 3": "password=[LIKELY_SECRET], version 3",
    }
    rows = [
        *EDGE_CASE_ROWS,
        (9, "version 3"),
        *((doc_id, text) for text in redactions for doc_id in (None, 10, 10)),
    ]
    expected = [
        (doc_id, redactions.get(text, text), *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in rows
    ]
    assert_same_rows(redact(create_documents_df(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()
