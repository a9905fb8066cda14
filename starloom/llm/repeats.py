"""Remove long duplicate substrings from a corpus using suffix arrays.

A window is the first `length` bytes of a suffix. A repeat is a pair of equal windows, which are adjacent in suffix
order. A global suffix array would shuffle dozens of bytes per byte of text, so suffixes are instead partitioned by
their window's anchor, which co-locates equal windows:

1. Deduplicate the texts and split their windows into runs by anchor. An anchor that occurs once has no repeats.
2. Shuffle the remaining runs into shards of bounded size. Sort each shard with the difference-cover algorithm and
   compare adjacent suffixes byte by byte.
3. Salt skewed anchors whose text exceeds the shard size, such as those in a passage shared by many documents.
   Their shards then exchange a 128-bit hash of each distinct window to find cross-shard repeats.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import sum_or_zero
from starloom.llm.anchors import RUNS, split_anchored_runs
from starloom.llm.batches import (
    Batches,
    to_binary_array,
    expand_counts,
    flatten_bytes,
    map_batches,
    map_texts,
    offsets,
    find_run_starts,
    slice_batches,
)
from starloom.llm.corpus import (
    select_by_row_key,
    row_key,
    text_key,
    select_texts,
    join_text_results,
)
from starloom.llm.suffix_array import assign_window_classes
from starloom.llm.workspace import Workspace
from starloom.operators.joins import look_up
from starloom.session import get_parallelism

_SPAN_SCHEMA = "text_id long, start long, end long"
# Hash and location of a distinct window in a shard. start is -1 if the window is already known to repeat.
_HASHED_WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("text_id", "<i8"), ("start", "<i8")]
)


def remove_repeats(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs elsewhere, in any document.

    Returns doc_id, n_bytes, spans (maximal removed byte ranges, as start and exclusive end) and kept (the remaining
    bytes, which may end mid-character) for every row. All occurrences are removed, including the first, and
    duplicate rows count as repeats. Null, empty and short texts have nothing removed. shard_bytes affects only
    partitioning, never the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")

    def apply_removals(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            contents = batch["text"].cast(pa.large_binary()).to_pylist()
            spans = [
                _merge_spans(doc_spans or [])
                for doc_spans in batch["spans"].to_pylist()
            ]
            yield [
                batch["doc_id"],
                list(map(len, contents)),
                spans,
                list(map(_remove_spans, contents, spans)),
            ]

    docs_with_spans = join_text_results(
        select_texts(docs),
        _find_repeated_spans(select_texts(docs), length, shard_bytes),
        "spans",
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(docs_with_spans, apply_removals, schema)


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(content: bytes, spans: list[dict]) -> bytes:
    gaps = pairwise([{"end": 0}, *spans, {"start": len(content)}])
    return b"".join(
        content[prev_span["end"] : next_span["start"]] for prev_span, next_span in gaps
    )


def _find_repeated_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return text_key and the sorted, possibly overlapping repeated spans for each text that has any."""
    with Workspace(docs.sparkSession, "repeats") as workspace:
        distinct_texts = workspace.store(_deduplicate_texts(docs, length))
        runs = workspace.store(
            _find_candidate_runs(distinct_texts, length, shard_bytes)
        )
        total_bytes, num_salted_windows = runs.agg(
            sum_or_zero(F.col("windows") + length),
            sum_or_zero(F.when(F.col("split"), F.col("windows"))),
        ).first()
        num_shards = max(
            math.ceil(total_bytes / shard_bytes), 2 * get_parallelism(docs.sparkSession)
        )
        num_buckets = num_salted_windows * 8 // shard_bytes + 1

        def search_shard(shard: pa.Table) -> pa.Table:
            return _search_shard(
                shard.combine_chunks().to_batches()[0], length, num_buckets
            )

        def match_hashes(bucket: pa.Table) -> pa.Table:
            return _match_window_hashes(bucket, length)

        shard_results = workspace.store(
            _with_content(runs, distinct_texts, docs, length)
            .groupBy(F.pmod("tile", F.lit(num_shards)))
            .applyInArrow(search_shard, f"{_SPAN_SCHEMA}, bucket long, names binary")
        )
        window_hashes = shard_results.filter(F.col("bucket").isNotNull()).select(
            "bucket", "names"
        )
        cross_shard_spans = window_hashes.groupBy("bucket").applyInArrow(
            match_hashes, _SPAN_SCHEMA
        )
        local_spans = shard_results.filter(F.col("bucket").isNull()).select(
            *cross_shard_spans.columns
        )
        full_text_spans = distinct_texts.filter("copied").select(
            "text_id", F.lit(0), "n_bytes"
        )
        spans = F.array_sort(F.collect_list(F.struct("start", "end")))
        spans_by_text = (
            local_spans.union(cross_shard_spans)
            .union(full_text_spans)
            .groupBy("text_id")
            .agg(spans.alias("spans"))
        )
        return workspace.result(
            spans_by_text.join(distinct_texts, "text_id").select("text_key", "spans")
        )


def _deduplicate_texts(docs: DataFrame, length: int) -> DataFrame:
    """Return one row per distinct text of at least `length` bytes. text_id is stable only after materialization."""

    def find_anchors(texts: pa.Array) -> list:
        return [split_anchored_runs(texts, length)]

    keys = {
        "text_key": text_key(),
        "row_key": row_key(),
        "n_bytes": F.octet_length("text"),
    }
    eligible_docs = docs.withColumns(keys).filter(F.col("n_bytes") >= length)
    return (
        map_texts(eligible_docs, find_anchors, f"runs {RUNS}")
        .groupBy("text_key", "n_bytes")
        .agg(
            (F.count("*") > 1).alias("copied"),
            F.min("row_key").alias("row_key"),
            F.any_value("runs").alias("runs"),
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def _find_candidate_runs(
    distinct_texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return runs whose anchor occurs more than once. tile is the partition key: the anchor hash, salted if skewed."""
    runs = distinct_texts.select("text_id", "copied", F.inline("runs"))
    is_candidate = ((F.count("*") > 1) | F.bool_or("recurs")) & ~F.bool_and("copied")
    num_tiles = F.ceil(F.sum(F.col("windows") + length) / shard_bytes)
    anchors = (
        runs.groupBy("anchor")
        .agg(is_candidate.alias("is_open"), num_tiles.alias("tiles"))
        .filter("is_open")
    )
    salted_key = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("text_id", "start"), F.col("tiles"))
    )
    return look_up(runs, anchors, ["anchor"], "inner").select(
        "text_id",
        "start",
        "windows",
        salted_key.alias("tile"),
        (F.col("tiles") > 1).alias("split"),
    )


def _with_content(
    runs: DataFrame, distinct_texts: DataFrame, docs: DataFrame, length: int
) -> DataFrame:
    def extract_run_content(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            (data, bounds), row_idx = (
                flatten_bytes(batch["text"]),
                expand_counts(batch["runs"].value_lengths().to_numpy())[0],
            )
            start, window_counts, tile, is_salted = batch["runs"].flatten().flatten()
            byte_offsets = bounds[row_idx] + start.to_numpy()
            contents = [
                data[offset:end].tobytes()
                for offset, end in zip(
                    byte_offsets, byte_offsets + window_counts + length - 1
                )
            ]
            yield [
                batch["text_id"].take(row_idx),
                batch["copied"].take(row_idx),
                start,
                tile,
                is_salted,
                contents,
            ]

    runs_by_text = runs.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "windows", "tile", "split")).alias("runs")
    )
    keyed_runs = runs_by_text.join(
        distinct_texts.select("text_id", "row_key", "copied"), "text_id"
    )
    schema = "text_id long, copied boolean, start long, tile long, split boolean, content binary"
    return map_batches(select_by_row_key(docs, keyed_runs), extract_run_content, schema)


def _search_shard(runs: pa.RecordBatch, length: int, num_buckets: int) -> pa.Table:
    """Return the spans repeated within a shard, plus hashes of its distinct windows with salted anchors."""
    text_id, has_copies, start, is_salted = (
        np.asarray(runs[name]) for name in ("text_id", "copied", "start", "split")
    )
    contents = runs["content"].dictionary_encode()
    content_idx, (data, bounds) = contents.indices.to_numpy(), flatten_bytes(
        contents.dictionary
    )
    window_counts = np.diff(bounds) - length + 1
    run_idx, position = expand_counts(window_counts[content_idx])
    class_ids = assign_window_classes(data, bounds, length)[
        offsets(window_counts)[content_idx[run_idx]] + position
    ]
    is_repeat = (np.bincount(class_ids, 1 + has_copies[run_idx]) > 1)[class_ids]
    is_new_repeat = is_repeat & ~has_copies[run_idx]
    spans = _windows_to_spans(
        text_id[run_idx[is_new_repeat]],
        start[run_idx[is_new_repeat]] + position[is_new_repeat],
        length,
    )

    salted_idx = np.flatnonzero(is_salted[run_idx])
    salted_idx = salted_idx[np.unique(class_ids[salted_idx], return_index=True)[1]]
    view = memoryview(data)
    byte_offsets = (
        bounds[content_idx[run_idx[salted_idx]]] + position[salted_idx]
    ).tolist()
    digests = b"".join(
        xxhash.xxh3_128_digest(view[offset : offset + length])
        for offset in byte_offsets
    )
    hashes = np.empty(len(salted_idx), _HASHED_WINDOW_DTYPE)
    hashes["high"], hashes["low"] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    hashes["text_id"] = text_id[run_idx[salted_idx]]
    hashes["start"] = np.where(
        is_repeat[salted_idx], -1, start[run_idx[salted_idx]] + position[salted_idx]
    )
    return pa.concat_tables(
        [spans, _bucket_window_hashes(hashes, num_buckets)], promote_options="default"
    )


def _bucket_window_hashes(hashes: np.ndarray, num_buckets: int) -> pa.Table:
    bucket_ids = (hashes["low"] % num_buckets).astype(np.int64)
    order = np.argsort(bucket_ids)
    bucket_starts = find_run_starts(bucket_ids[order])
    packed = to_binary_array(hashes[order], np.append(bucket_starts, len(hashes)))
    return pa.table(
        {"bucket": bucket_ids[order][bucket_starts], "names": packed.cast(pa.binary())}
    )


def _match_window_hashes(bucket: pa.Table, length: int) -> pa.Table:
    hashes = flatten_bytes(bucket["names"].combine_chunks())[0].view(
        _HASHED_WINDOW_DTYPE
    )
    hashes = hashes[np.lexsort((hashes["low"], hashes["high"]))]
    equals_next = (np.diff(hashes["high"]) == 0) & (np.diff(hashes["low"]) == 0)
    new_repeats = hashes[
        (np.append(equals_next, False) | np.append(False, equals_next))
        & (hashes["start"] >= 0)
    ]
    new_repeats = new_repeats[
        np.lexsort((new_repeats["start"], new_repeats["text_id"]))
    ]
    return _windows_to_spans(new_repeats["text_id"], new_repeats["start"], length)


def _windows_to_spans(text_id: np.ndarray, start: np.ndarray, length: int) -> pa.Table:
    """Merge windows at consecutive byte offsets into spans."""
    run_starts = np.union1d(
        find_run_starts(text_id), find_run_starts(start - np.arange(len(start)))
    )
    ends = start[run_starts] + np.diff(run_starts, append=len(start)) + length - 1
    return pa.table(
        {"text_id": text_id[run_starts], "start": start[run_starts], "end": ends}
    )
