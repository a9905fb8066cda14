"""Input columns shared by all operators, and helpers for joining operator results back to the documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import unique_column_name
from starloom.operators.joins import look_up


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def text_key() -> Column:
    """Return a 128-bit hash of the text, so that duplicate texts need to be processed only once."""
    return _digest(text_or_empty())


def row_key() -> Column:
    """Return a 128-bit hash of doc_id and text. Unlike text_key, it spreads duplicate texts across partitions."""
    return _digest(
        F.concat_ws(
            "", F.col("doc_id").cast("long").cast("string"), F.lit(":"), text_or_empty()
        )
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def join_text_results(
    docs: DataFrame, results: DataFrame, output_column: str
) -> DataFrame:
    """Add a column from a (text_key, value) table with at most one row per text. Unmatched documents get null."""
    join_key = unique_column_name("text_key", docs)
    return look_up(
        docs.withColumn(join_key, text_key()),
        results.toDF(join_key, output_column),
        [join_key],
    ).drop(join_key)


def select_by_row_key(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one document per row of `selected`, with that table's other columns. Its row_key must be unique."""
    join_key = unique_column_name("row_key", docs)
    rank_column = unique_column_name("copy", docs)
    # Spark drops duplicates within each task before the shuffle, and the join needs no second shuffle.
    row_number = F.row_number().over(Window.partitionBy(join_key).orderBy(join_key))
    ranked = docs.withColumn(join_key, row_key()).withColumn(rank_column, row_number)
    return (
        ranked.filter(F.col(rank_column) == 1)
        .join(selected.withColumnRenamed("row_key", join_key), join_key)
        .drop(join_key, rank_column)
    )


def is_held_out() -> Column:
    """Return a predicate for rows held out from all model training: a deterministic 20% of ids, plus null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
