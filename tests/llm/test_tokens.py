"""Test token ids, counts and files against the tokenizers library."""

import heapq
import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import transducers
from starloom.llm.huffman import HuffmanCode, compute_code_lengths
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_files import read_tokens, write_tokens
from starloom.llm.token_ids import Encoder
from tests.compare import assert_same_rows
from tests.llm.brute_force import reference_token_ids
from tests.llm.samples import (
    EDGE_CASE_CHARACTERS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    parts = [
        *EDGE_CASE_CHARACTERS,
        "'re",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "-" * 30,
        "a" * 9,
        "ing",
    ]
    parts += [" The", " J", "\u030c", ",", "×", "<|Endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(count)]


@pytest.mark.parametrize("vocabulary", ["word_tokenizer", "byte_tokenizer"])
def test_token_ids_match_reference_under_cache_eviction(request, vocabulary):
    path = request.getfixturevalue(vocabulary)
    edge_case_texts = generate_edge_case_texts(3000)
    encoder = Encoder(path, end_id=1, remembered_words=101)
    for texts in (edge_case_texts, [*edge_case_texts, "the separator \x01 itself"]):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
            [*tokens, 1] for tokens in reference_token_ids(path, texts)
        ]


def test_transducer_token_counts_match_reference(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(transducers, "_MAX_TRANSITIONS", 20_000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    concatenated_tokens = [
        tokenizer.decode(rng.choices(range(50_000), k=4)).replace(" ", "")
        for _ in range(2000)
    ]
    unicode_texts = [
        f"a{chr(code_point)}1 {chr(code_point)}"
        for code_point in range(0, 0x32000, 29)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *generate_edge_case_texts(8000),
        *concatenated_tokens,
        *unicode_texts,
        "a" * 5000,
        " " * 999,
    ]
    counts = transducers.TokenCounter(byte_tokenizer).count(pa.array(texts))
    assert counts.tolist() == list(map(len, reference_token_ids(byte_tokenizer, texts)))


def test_token_counter_requires_byte_level_bpe(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level BPE"):
        transducers.TokenCounter(word_tokenizer)


@pytest.mark.parametrize(
    ("rows", "chunk_chars"),
    [(EDGE_CASE_ROWS, 1 << 16), ([], 1 << 16), (EDGE_CASE_ROWS[4:], 3)],
)
def test_token_counts_are_independent_of_chunk_boundaries(
    spark, byte_tokenizer, rows, chunk_chars
):
    rows = rows and [*rows, *enumerate(generate_edge_case_texts(200))]
    ids = reference_token_ids(byte_tokenizer, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, ids)
    ]
    assert_same_rows(
        count_tokens(create_documents_df(spark, rows), byte_tokenizer, chunk_chars),
        expected,
    )


@pytest.mark.parametrize(
    "counts", [[1, 1], [1, 2, 4, 8, 16, 32], [5, 5, 5, 5, 5], [9, 1, 1, 3, 200, 1, 40]]
)
def test_length_limited_code_is_optimal(counts):
    feasible = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(0.5**n for n in lengths) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits=3)
    assert lengths.max() <= 3 and np.sum(0.5**lengths) == 1
    assert lengths @ counts == min(np.dot(candidate, counts) for candidate in feasible)


def test_code_cost_matches_huffman_when_length_limit_is_not_binding():
    counts = np.random.default_rng(0).integers(1, 1000, 300)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, merged := heapq.heappop(heap) + heapq.heappop(heap))
        cost += merged
    assert compute_code_lengths(counts, 25) @ counts == cost
    with pytest.raises(ValueError):
        compute_code_lengths(counts, 8)


def test_blocks_decode_independently_from_checkpoints():
    symbols = np.arange(40) * 1000
    code = HuffmanCode(symbols, compute_code_lengths(2 ** np.arange(40), max_bits=18))
    ids = np.random.default_rng(0).choice(symbols, 700)
    stream, checkpoints = code.encode(ids, block_tokens=7)
    assert (
        code.decode(stream, checkpoints[[99, 0, 41]], 7).tolist()
        == ids.reshape(-1, 7)[[99, 0, 41]].tolist()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, *((99 - n, generate_text(9 * n, n)) for n in range(80))],
        [(1, "")],
        [],
    ],
)
def test_token_files_round_trip_in_doc_id_order(spark, folder, word_tokenizer, rows):
    multi_shard_session = spark.newSession()
    multi_shard_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    write_tokens(
        create_documents_df(multi_shard_session, rows),
        folder,
        word_tokenizer,
        end_id=1,
        block_tokens=50,
    )
    stored_rows = sorted(
        read_tokens(spark, folder).collect(), key=lambda row: row.start
    )

    ids = reference_token_ids(word_tokenizer, [text for _, text in rows])
    expected = [
        (doc_id, len(tokens) + 1, [*tokens, 1])
        for (doc_id, _), tokens in zip(rows, ids)
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
            for row in stored_rows
        ],
        expected,
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(row.n_tokens for row in stored_rows)
    )
    doc_ids = [-np.inf if row.doc_id is None else row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids)
