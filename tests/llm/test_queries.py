"""Tests for the corpus queries and pipeline on generated documents."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.workspace import Workspace
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import reference_token_ids
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    mutate_text,
    generate_text,
)
from tests.rows import create_df

COLUMNS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            pd.read_parquet(f"{data_dir}/documents.parquet")[
                ["doc_id", "text"]
            ].values.tolist()
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_personal_data_spans(spark, data_dir, texts):
    def summarize_spans(spans: list[tuple]) -> tuple:
        counts = (
            sum(span[0] == kind for span in spans) for kind in brute_force.PII_PATTERNS
        )
        return (
            *counts,
            hashlib.sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest(),
        )

    expected = [
        (doc_id, *summarize_spans(brute_force.find_standard_pii_spans(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.personal_data_spans(spark, data_dir).drop("spans"), expected
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), brute_force.remove_repeated_spans([*texts.values()], 400)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_near_duplicate_groups(spark, data_dir, texts):
    expected = brute_force.cluster_by_jaccard([*texts.items()], 4, 85)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_benchmark_contamination(spark, data_dir, texts):
    items = pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_token_file_index(spark, data_dir, texts, word_tokenizer):
    token_ids = [
        [*ids, 1] for ids in reference_token_ids(word_tokenizer, [*texts.values()])
    ]
    offsets = np.cumsum([0, *map(len, token_ids)]).tolist()
    assert_same_rows(
        queries.token_file_index(spark, data_dir),
        zip(texts, offsets, map(len, token_ids), map(checksum, token_ids)),
    )


def test_token_counts(spark, data_dir, texts, byte_tokenizer):
    counts = map(len, reference_token_ids(byte_tokenizer, [*texts.values()]))
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


def test_packed_sequences(spark, data_dir, texts, word_tokenizer):
    pieces = queries.packed_sequences(spark, data_dir).collect()
    token_ids = {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            texts, reference_token_ids(word_tokenizer, [*texts.values()])
        )
    }
    assert all(
        piece.ids_crc32 == checksum(token_ids[piece.doc_id][piece.start :][:2048])
        for piece in pieces
    )
    assert (num_tokens := sum(piece.length for piece in pieces)) == sum(
        map(len, token_ids.values())
    )
    assert len({piece.sequence_id for piece in pieces}) <= 1.02 * num_tokens / 2048 + 1


@pytest.mark.parametrize(
    ("query", "table", "predicted", "truth", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "predicted", "toxic", 0.9),
        (queries.document_languages, "documents", "lang_pred", "lang", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold_for_every_class(
    spark, data_root, query, table, predicted, truth, accuracy
):
    result = query(spark, f"{data_root}/sf0.1").toPandas()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all()
    test_set = result[result.held_out].merge(
        pd.read_parquet(f"{data_root}/sf0.1/{table}.parquet")
    )
    assert (test_set[predicted] == test_set[truth]).groupby(
        test_set[truth]
    ).mean().min() >= accuracy


def test_each_stage_processes_previous_stage_output(spark, folder, word_tokenizer):
    toxic_rows = [(n, f"{generate_text(20, n)} zork zork") for n in range(100, 130)]
    clean_rows = [(n, generate_text(60, n)) for n in range(200, 290)]
    # The email address is synthetic.
    special_rows = [
        (10, mutate_text(generate_text(90, 6), 1, 0)),
        (11, f"Solve: {generate_text(30, 11)}"),
        (12, "mail kim@mail.example"),
    ]
    rows = [
        (*row, None, None, None)
        for row in [*EDGE_CASE_ROWS, *special_rows, *toxic_rows, *clean_rows]
    ]
    create_documents_df(spark, rows, COLUMNS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int("zork" in text)) for doc_id, text in toxic_rows + clean_rows]
    create_df(spark, COLUMNS["labels"], labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, COLUMNS["benchmark"], [(0, generate_text(30, 11))]).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    docs_df = queries.read(spark, folder)
    row_counts = [len(rows)]
    with Workspace(spark, "stages") as workspace:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = workspace.store(stage(spark, docs_df, folder))
            assert docs_df.dtypes == queries.read(spark, folder).dtypes
            row_counts.append(docs_df.count())
        assert (-np.diff(row_counts)).tolist() == [len(toxic_rows), 3, 1, 0]
        assert_same_rows(
            docs_df.where("doc_id = 12").select("text", "n_chars"),
            [("mail [EMAIL]", 12)],
        )
        packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
        assert_same_rows(
            packed_df.where("piece = 0").select("doc_id"), docs_df.select("doc_id")
        )


def test_pipeline_handles_empty_inputs(spark, folder, word_tokenizer):
    for name, schema in COLUMNS.items():
        create_df(spark, schema, []).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
