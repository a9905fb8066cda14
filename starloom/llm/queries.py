"""Run the operators with production parameters on a directory containing the documents, labels and benchmark tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.files import create_scratch_dir
from starloom.llm import (
    decontamination,
    jaccard,
    language,
    packing,
    personal_data,
    repeats,
    token_files,
    toxicity,
)
from starloom.llm.corpus import is_held_out
from starloom.llm.token_counts import count_tokens
from starloom.llm.token_ids import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 1024


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labels in data_dir, excluding the held-out split."""
    return toxicity.learn_lexicon(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~is_held_out())
    )


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token IDs replaced by a checksum."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS, end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a checksum of the standard-format matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return personal_data.find_personal_data(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*personal_data.PII_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes and return per-document removal statistics."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return repeats.remove_repeats(read(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    return jaccard.near_duplicate_groups(
        read(spark, data_dir), jaccard.JaccardJoin(words=4, percent=85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible, returning one row per piece."""
    return compute_packing_layout(read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon trained on 80% of the labels."""
    scores = toxicity.score_toxicity(
        read(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_hits",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of the documents."""
    docs = read(spark, data_dir)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files and read them back, replacing the token IDs with a checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    token_files.write_tokens(
        read(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    return (
        token_files.read_tokens(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context length."""
    counts = count_tokens(read(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
