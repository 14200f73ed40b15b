"""Evaluation of scored rows: accuracy, confusion counts, per-class metrics,
weighted F1, log loss and calibration bins.

Every metric is a grouped aggregation over scored rows (partial aggregation on
the map side, a tiny shuffle of per-model partial counts), joined at the end to
the table of models or model labels so that models or labels without rows
still get their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.linear import class_probability


def judged(label: Column | None = None, labels: Column | None = None) -> Column:
    """Rows a model can judge: the true label is one of the model's labels (exact text)."""
    label = F.col("species") if label is None else label
    labels = F.col("labels") if labels is None else labels
    return F.coalesce(F.array_contains(labels, label), F.lit(False))


def correct(label: Column | None = None) -> Column:
    label = F.col("species") if label is None else label
    return F.coalesce(F.col("predicted_label") == label, F.lit(False))


def accuracy_counts(scored: DataFrame, label: str = "species") -> DataFrame:
    """model_id, n, n_correct over judged rows."""
    return (
        scored.where(judged(F.col(label)))
        .groupBy("model_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(correct(F.col(label)).cast("bigint")).alias("n_correct"),
        )
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.when(denominator > 0, numerator.cast("double") / denominator)


def accuracy_per_model(scored: DataFrame, models: DataFrame) -> DataFrame:
    counts = accuracy_counts(scored)
    return (
        models.select("model_id")
        .join(counts, "model_id", "left")
        .select(
            "model_id",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
            ratio(F.col("n_correct"), F.col("n")).alias("accuracy"),
        )
    )


def passes_gate(accuracy: Column, n: Column, minimum: float) -> Column:
    """A number at least ``minimum`` on a non-empty evaluation; null and NaN fail."""
    return F.coalesce((n > 0) & ~F.isnan(accuracy) & (accuracy >= F.lit(minimum)), F.lit(False))


def confusion_counts(scored: DataFrame) -> DataFrame:
    return (
        scored.where(judged())
        .groupBy("model_id", "species", "predicted_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def per_class(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Support, predictions, true positives, precision, recall and F1 per model label.

    Each judged row adds to two labels at once (its true and its predicted one),
    so a single aggregation gives all three counts.
    """
    hit = correct().cast("bigint")
    contributions = F.array(
        F.struct(F.col("species").alias("label"), F.lit(1).cast("bigint").alias("s"), F.lit(0).cast("bigint").alias("p"), hit.alias("tp")),
        F.struct(F.col("predicted_label").alias("label"), F.lit(0).cast("bigint").alias("s"), F.lit(1).cast("bigint").alias("p"), F.lit(0).cast("bigint").alias("tp")),
    )
    sums = (
        scored.where(judged())
        .select("model_id", F.inline(contributions))
        .groupBy("model_id", "label")
        .agg(F.sum("s").alias("support"), F.sum("p").alias("n_predicted"), F.sum("tp").alias("true_pos"))
    )
    joined = models.select("model_id", F.explode("labels").alias("label")).join(sums, ["model_id", "label"], "left")
    support = F.coalesce("support", F.lit(0)).cast("bigint")
    n_pred = F.coalesce("n_predicted", F.lit(0)).cast("bigint")
    tp = F.coalesce("true_pos", F.lit(0)).cast("bigint")
    precision = F.coalesce(ratio(tp, n_pred), F.lit(0.0))
    recall = F.coalesce(ratio(tp, support), F.lit(0.0))
    out = joined.select(
        "model_id",
        "label",
        support.alias("support"),
        n_pred.alias("n_predicted"),
        tp.alias("true_pos"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def weighted_f1(per_class_df: DataFrame) -> DataFrame:
    return per_class_df.groupBy("model_id").agg(
        F.sum("support").cast("bigint").alias("n_test"),
        ratio(F.sum(F.col("support") * F.col("f1")), F.sum("support")).alias("weighted_f1"),
        ratio(F.sum("true_pos"), F.sum("support")).alias("accuracy"),
    )


def log_loss(scored: DataFrame, models: DataFrame, max_classes: int) -> DataFrame:
    true_index = F.array_position(F.col("labels"), F.col("species")).cast("int") - 1
    p = class_probability(F.col("margins"), true_index, max_classes)
    clipped = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    losses = (
        scored.where(judged())
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("n_test"), F.avg(-F.log(clipped)).alias("log_loss"))
    )
    return models.select("model_id").join(losses, "model_id", "left").select(
        "model_id", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "log_loss"
    )


def calibration(scored: DataFrame) -> DataFrame:
    bin_ = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return (
        scored.where(judged())
        .groupBy("model_id", bin_.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("probability").alias("mean_probability"),
            F.avg(correct().cast("double")).alias("accuracy"),
        )
    )
