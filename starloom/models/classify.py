"""Multinomial naive Bayes classification, shared by the segment and category models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.operators.joins import look_up, salted_join


def is_held_out(key: str) -> Column:
    """Flag a deterministic 20% of ids as the holdout set, which is excluded from training to measure accuracy."""
    return F.substring(key, -1, 1).isin("0", "5")


def make_feature(name: Column, count: Column) -> Column:
    return F.struct(name.alias("feature"), count.alias("uses"))


def predict_labels(
    df: DataFrame, key: str, label_col: str, prediction_col: str
) -> DataFrame:
    """Replace `features`, an array of make_feature structs, with the label predicted by naive Bayes.

    Trains on labelled rows that aren't held_out. The model is a table of observed (label, feature) pairs and is
    applied with a join, so the number of labels and features is unbounded. Each row gets the highest-scoring of all
    labels, using only features seen in training. Rows with no such features get the most frequent label. The
    prediction is null if there is no training data.
    """
    label = F.when(~F.col("held_out"), F.col(label_col)).alias("label")
    exploded = df.select(key, label, F.inline("features"))
    counts = materialize(
        exploded.dropna().groupBy("label", "feature").agg(F.sum("uses").alias("count")),
        "weights",
    )
    row_total = F.aggregate(
        "features.uses", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    labels = materialize(
        df.groupBy(label)
        .agg(F.count("*").alias("rows"), F.sum(row_total).alias("total"))
        .dropna()
    )
    vocab = materialize(counts.select("feature").distinct(), "features")
    vocab_size = vocab.agg(F.count("*")).scalar()
    majority_label = labels.agg(
        F.min_by("label", F.struct(-F.col("rows"), "label"))
    ).scalar()

    score = (
        F.log("rows")
        + F.col("evidence")
        - F.col("all_uses") * F.log(F.col("total") + vocab_size)
    )
    # Round so that floating-point summation order cannot break a tie.
    loss = -F.round(score, 9)
    best_label = F.min_by("label", F.struct("loss", "label"))

    # Ignore out-of-vocabulary features, which would bias the score towards the smallest class.
    known_features = look_up(exploded.drop("label"), vocab, ["feature"], "inner")
    lengths = materialize(
        known_features.groupBy(key).agg(F.sum("uses").alias("all_uses")), "lengths"
    )
    evidence = (
        salted_join(exploded.drop("label"), counts, ["feature"], "inner")
        .groupBy(key, "label")
        .agg(F.sum(F.col("uses") * F.log1p("count")).alias("evidence"))
        .join(lengths, key)
    )
    # Evidence only raises a score, so a label with no matching features can win only with the best baseline score.
    baselines = (
        lengths.select("all_uses", F.lit(0.0).alias("evidence"))
        .distinct()
        .crossJoin(labels)
    )
    top_baselines = (
        baselines.withColumn("loss", loss)
        .groupBy("all_uses", "evidence")
        .agg(best_label.alias("label"))
    )
    candidates = evidence.unionByName(
        look_up(lengths, materialize(top_baselines, "leaders"), ["all_uses"], "inner")
    )
    scored = look_up(candidates, labels, ["label"], "inner").withColumn("loss", loss)
    predictions = scored.groupBy(key).agg(best_label.alias(prediction_col))
    return (
        df.drop("features")
        .join(predictions, key, "left")
        .withColumn(prediction_col, F.coalesce(prediction_col, majority_label))
    )
