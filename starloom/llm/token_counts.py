"""Count tokens without materializing them, using transducers compiled from a tokenizer.

Long texts are split into chunks at arbitrary offsets and counted in parallel across the cluster. A chunk's initial
state is unknown, so each chunk yields a map from initial state to token count and final state. Whitespace after a
word or symbol resets both transducers from any state, so the map has a compact representation:

- head: the text up to the first reset, which continues from the initial state;
- settled: the token count between the first and last resets, which is independent of the initial state;
- tail: the text after the last reset, which determines the final state.

Maps are composed by concatenating each tail with the heads that follow it. A prefix scan matches heads to tails.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    broadcast_model,
    slice_batches,
)
from starloom.llm.corpus import text_key, select_texts
from starloom.llm.transducers import TokenCounter

_FIRST_RESET = re.compile(r"\S(?=[ \t\r\n])")
_LAST_RESET = re.compile(r".*\S(?=[ \t\r\n])", re.DOTALL)
_DOCUMENT_COLUMNS = ["doc_id", "n_bytes", "text_key", "copies"]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 1 << 16
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for every row.

    Counts match the tokenizers library with add_special_tokens=False. Null or empty texts have zero tokens, and
    duplicate rows are preserved. chunk_chars only controls how the work is distributed and never affects the result.
    """
    counter = broadcast_model(docs.sparkSession, TokenCounter(tokenizer_path))
    sized_df = select_texts(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text"
    )
    is_short = F.col("n_bytes") <= chunk_chars
    long_counts_df = _compose_state_maps(
        _compute_state_maps(
            _split_into_chunks(sized_df.filter(~is_short), chunk_chars), counter
        ),
        counter,
    )
    return _count_from_start(sized_df.filter(is_short), counter).unionByName(
        long_counts_df
    )


def _count_from_start(df: DataFrame, counter: Broadcast) -> DataFrame:
    def run_transducers(batch: pa.Array) -> list:
        return [counter.value.count(batch)]

    return map_texts(df, run_transducers, "n_tokens long")


def _split_into_chunks(docs: DataFrame, chunk_chars: int) -> DataFrame:
    def split_texts(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            chunk_records = [
                (row_index, start, text[start : start + chunk_chars])
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text), chunk_chars)
            ]
            row_indices, starts, chunks = map(list, zip(*chunk_records))
            yield [
                *batch.drop_columns("text").take(row_indices).columns,
                starts,
                chunks,
            ]

    schema = "doc_id long, n_bytes long, text_key binary, start long, text string"
    chunks_df = map_batches(
        docs.withColumn("text_key", text_key()), split_texts, schema
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(F.count("*").alias("copies"))


def _split_at_resets(chunk: str) -> tuple[str, str, str | None]:
    """Split a chunk into (head, middle, tail). If there is no reset, the head is the entire chunk."""
    if not (first_reset := _FIRST_RESET.search(chunk)):
        return chunk, "", None
    last_reset = _LAST_RESET.match(chunk)
    return (
        chunk[: first_reset.end()],
        chunk[first_reset.end() : last_reset.end()],
        chunk[last_reset.end() :],
    )


def _compute_state_maps(chunks_df: DataFrame, counter: Broadcast) -> DataFrame:
    def build_state_maps(batch: pa.Array) -> list:
        heads, middles, tails = zip(*map(_split_at_resets, batch.to_pylist()))
        return [heads, counter.value.count(pa.array(middles)), tails]

    return map_texts(
        chunks_df, build_state_maps, "head string, settled long, tail string"
    )


def _compose_state_maps(state_maps_df: DataFrame, counter: Broadcast) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fragments_df = state_maps_df.withColumn(
        "seam", F.count("tail").over(preceding_window)
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "start",
        "stack(2, seam, head, settled, seam + 1, tail, 0L) AS (seam, part, settled)",
    )
    boundary_texts_df = fragments_df.groupBy(*_DOCUMENT_COLUMNS, "seam").agg(
        F.sum("settled").alias("settled"),
        F.array_join(
            F.array_sort(F.collect_list(F.struct("start", "part")))["part"], ""
        ).alias("text"),
    )
    return (
        _count_from_start(boundary_texts_df, counter)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sum(F.col("settled") + F.col("n_tokens")).alias("n_tokens"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_bytes", "n_tokens")
    )
