"""Read and write token ids, Huffman-coded using corpus-wide token frequencies.

A directory holds three tables. Parquet is only a container, used for its atomic task commits on any file system.

- code: token_id and bits (the code length). The Huffman code is canonical, so the lengths fully define it.
- segments: the bitstreams, partitioned by shard and sorted by ascending doc_id. Each row holds consecutive documents:
  their doc_ids and lengths, the stream, and the bit offset of every block of ids, so blocks decode independently.
- shards: for each shard, the number of ids in all preceding shards. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    expand_counts,
    flatten_bytes,
    map_batches,
    offsets,
    find_run_starts,
    broadcast_model,
    slice_batches,
)
from starloom.llm.corpus import select_texts
from starloom.llm.huffman import HuffmanCode, compute_code_lengths
from starloom.llm.token_ids import Encoder
from starloom.llm.workspace import Workspace

_CODE_SCHEMA = "token_id long, bits long"
_SEGMENT_BASE_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>"
)
_ENCODED_SEGMENT_SCHEMA = (
    f"{_SEGMENT_BASE_SCHEMA}, block_tokens int, checkpoints array<long>, stream binary"
)
_SHARD_SCHEMA = "shard int, shard_start long"
# Approximate bytes of text per segment. Kept small because Spark reads thousands of rows per batch.
_SEGMENT_BYTES = 16 << 10


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 20,
    block_tokens: int = 256,
) -> None:
    """Encode all documents and write them to output_dir, which must not already contain the output tables.

    A null or empty text is stored as just end_id. Rows with a null doc_id sort first. Rows with a duplicate doc_id
    are all stored, ordered by text hash. The decoding table has at most 2 ** max_bits entries.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path, end_id)
    id_type = np.min_scalar_type(encoder.id_limit - 1)
    with Workspace(spark, "tokens") as workspace:
        segments_df = workspace.store(
            _tokenize_into_segments(select_texts(docs), encoder, id_type)
        )
        ids, counts = _count_ids(segments_df, encoder.id_limit, id_type)
        code_lengths = compute_code_lengths(counts, max_bits)
        code_df = spark.createDataFrame(
            pa.table({"token_id": ids, "bits": code_lengths}), _CODE_SCHEMA
        )
        code_df.coalesce(1).write.parquet(f"{output_dir}/code")
        compressed_df = _compress_segments(
            segments_df, HuffmanCode(ids, code_lengths), id_type, block_tokens
        )
        compressed_df.sortWithinPartitions("shard", "offset").write.partitionBy(
            "shard"
        ).parquet(f"{output_dir}/segments")

    shard_sizes_df = (
        _read_segments(spark, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{output_dir}/shards"
    )


def _tokenize_into_segments(
    docs: DataFrame, encoder: Encoder, id_type: np.dtype
) -> DataFrame:
    """Range-partition and tokenize the documents. The offset column is a segment's token offset within its shard."""
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize_shard(batches: Batches) -> Iterator[list]:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in slice_batches(batches):
            ids, bounds = broadcast_encoder.value.encode(batch["text"])
            byte_offsets = flatten_bytes(batch["text"])[1][:-1] + np.arange(
                batch.num_rows
            )
            splits = np.append(
                find_run_starts(byte_offsets // _SEGMENT_BYTES), batch.num_rows
            )
            position_columns = [
                np.full(len(splits) - 1, shard),
                offset + bounds[splits[:-1]],
                np.diff(bounds[splits]),
            ]
            doc_columns = [
                to_list_array(batch["doc_id"], splits),
                to_list_array(np.diff(bounds), splits),
            ]
            yield [
                *position_columns,
                *doc_columns,
                to_binary_array(ids.astype(id_type), bounds[splits]),
            ]
            offset += len(ids)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(sorted_df, tokenize_shard, f"{_SEGMENT_BASE_SCHEMA}, ids binary")


def _count_ids(
    segments_df: DataFrame, id_limit: int, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids and their counts. Per-task and final row counts are bounded by vocabulary size."""

    def count_ids(batches: Batches) -> Iterator[list]:
        counts = np.zeros(id_limit, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=id_limit
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals_df = (
        map_batches(segments_df.select("ids"), count_ids, "token_id long, n long")
        .groupBy("token_id")
        .sum("n")
    )
    ids, counts = totals_df.toArrow().sort_by("token_id").columns
    return ids.to_numpy(), counts.to_numpy()


def _compress_segments(
    segments_df: DataFrame, code: HuffmanCode, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    broadcast_code = broadcast_model(segments_df.sparkSession, code)

    def encode_segments(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "ids"):
            segments = (np.frombuffer(ids.as_py(), id_type) for ids in batch["ids"])
            streams, checkpoints = zip(
                *(broadcast_code.value.encode(ids, block_tokens) for ids in segments)
            )
            yield [
                *batch.drop_columns("ids").columns,
                [block_tokens] * len(streams),
                checkpoints,
                streams,
            ]

    return map_batches(segments_df, encode_segments, _ENCODED_SEGMENT_SCHEMA)


def _read_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_ENCODED_SEGMENT_SCHEMA).parquet(f"{input_dir}/segments")


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode input_dir into doc_id, start (global token offset), n_tokens and ids (little-endian 32-bit integers)."""
    code_table = spark.read.schema(_CODE_SCHEMA).parquet(f"{input_dir}/code").toArrow()
    broadcast_code = broadcast_model(
        spark,
        HuffmanCode(code_table["token_id"].to_numpy(), code_table["bits"].to_numpy()),
    )

    def decode_segments(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "stream", 1 << 19):
            yield _decode_segments(batch, broadcast_code.value)

    # Safe to broadcast: one row per partition directory is smaller than the file listing Spark already holds.
    shards_df = F.broadcast(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{input_dir}/shards")
    )
    segments_df = (
        _read_segments(spark, input_dir)
        .join(shards_df, "shard")
        .withColumn("start", F.col("shard_start") + F.col("offset"))
    )
    return map_batches(
        segments_df,
        decode_segments,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _decode_segments(segments: pa.RecordBatch, code: HuffmanCode) -> list:
    """Decode a batch of segments into document columns, vectorized across all blocks."""
    (streams, stream_bounds), block_tokens = (
        flatten_bytes(segments["stream"]),
        segments["block_tokens"][0].as_py(),
    )
    segment_sizes = segments["n_tokens"].to_numpy()
    doc_lengths = segments["lengths"].flatten()
    segment_indices, block_indices = expand_counts(
        segments["checkpoints"].value_lengths().to_numpy()
    )
    checkpoints = 8 * stream_bounds[segment_indices] + segments["checkpoints"].flatten()
    blocks = code.decode(streams.tobytes(), checkpoints, block_tokens)
    ids = blocks[
        np.arange(block_tokens)
        < (segment_sizes[segment_indices] - block_indices * block_tokens)[:, None]
    ]

    bounds = offsets(doc_lengths)
    shifts = segments["start"].to_numpy() - offsets(segment_sizes)[:-1]
    starts = bounds[:-1] + np.repeat(shifts, segments["lengths"].value_lengths())
    return [
        segments["doc_ids"].flatten(),
        starts,
        doc_lengths,
        to_binary_array(ids, bounds),
    ]
