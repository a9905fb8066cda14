"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir contains the documents, labels and benchmark tables, and
processes the full output of the previous stage. Every stage except the last preserves its input columns, regardless
of their names. Null and empty texts pass every filter, nulls in other columns are passed through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, jaccard, personal_data, queries, toxicity
from starloom.llm.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels table. Duplicates are kept or dropped together."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row with the smallest id per group."""
    return jaccard.drop_near_duplicates(docs, jaccard.JaccardJoin(words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Duplicates are kept or dropped together."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL] and recompute n_chars if present. No rows are dropped."""
    redacted = personal_data.redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document's chunks into 2048-token sequences. Null or empty text yields only the EOS token."""
    return queries.compute_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, materializing each stage's output as Parquet for the next."""
    docs = queries.read(spark, sf_dir)
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.result(STAGES[-1][1](spark, docs, sf_dir))
