"""Scoring tables with registry classifiers.

Every model is tried on every row it can take, so the registry's parameters are joined
to the rows: by broadcast if an exact bound on their size allows it, and then the table
is neither shuffled nor sorted. The plan is the same however many models there are.
Requests, which name their model, are scored in ``tabclass.operators.requests``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.linear import LinearClassifier, outcome, padded_margins, padded_parameters
from tabclass.functions.numeric import all_of, is_finite
from tabclass.operators.registry import fits_broadcast, lookup_bound, sound_models
from tabclass.schemas import FEATURES


def column_inputs(names: Sequence[str] = FEATURES) -> dict[str, Column]:
    return {n: F.col(n) for n in names}


def model_parameters(models: DataFrame, max_classes: int, prefix: str = "_", keep: Sequence[str] = ("model_id",)) -> DataFrame:
    """Padded parameters of sound registry rows, and which features each model uses."""
    uses = [F.array_contains("feature_order", f).alias(f"{prefix}uses_{f}") for f in FEATURES]
    padded = models.select(*keep, *uses, *padded_parameters(FEATURES, max_classes))
    return padded.withColumnsRenamed({name: f"{prefix}{name[1:]}" for name in ("_w", "_b", "_k", "_labels")})


def can_take(prefix: str = "_") -> Column:
    """Whether all measurements that the joined model uses are finite."""
    return all_of(~F.col(f"{prefix}uses_{f}") | is_finite(F.col(f)) for f in FEATURES)


def with_every_model(df: DataFrame, parameters: DataFrame, takes: Column, max_bytes: int) -> DataFrame:
    """Join every row with the models that take it.

    Parameters beyond the broadcast limit are copied to as many parts as there are
    shuffle partitions, and the rows are dealt over these parts.
    """
    spark = df.sparkSession
    if fits_broadcast(spark, max_bytes):
        return df.join(F.broadcast(parameters), takes)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    copies = parameters.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, "_part").where(takes).drop("_part")


def score_models(df: DataFrame, models: DataFrame, keep: Sequence[str], about: Sequence[str] = ()) -> DataFrame:
    """One row per sound model of the registry and row that it can score.

    Output: ``keep`` columns of the row, model_id and the ``about`` columns of the model,
    margins, labels, prediction, predicted_label, probability and gap.
    """
    bound = lookup_bound(models)
    parameters = model_parameters(sound_models(models), bound.max_classes, keep=("model_id", *about))
    rows = df.select(*dict.fromkeys([*keep, *FEATURES]))
    paired = with_every_model(rows, parameters, can_take(), bound.max_bytes)
    margins = padded_margins(column_inputs(), FEATURES, bound.max_classes)
    scored = paired.select(*keep, "model_id", *about, margins.alias("margins"), F.col("_labels").alias("labels"))
    return with_outcome(scored, bound.max_classes)


def score_with(df: DataFrame, model: LinearClassifier, keep: Sequence[str]) -> DataFrame:
    """Score the rows that one classifier can take."""
    inputs = column_inputs()
    usable = df.where(model.usable(inputs))
    return with_outcome(usable.select(*keep, model.margins(inputs).alias("margins"), model.label_array().alias("labels")), model.n_classes)


def with_outcome(df: DataFrame, max_classes: int) -> DataFrame:
    """Add prediction, predicted_label, probability and gap from margins and labels."""
    o = outcome(F.col("margins"), F.col("labels"), max_classes)
    return df.withColumn("_o", o).select(
        *[c for c in df.columns],
        F.col("_o.prediction").alias("prediction"),
        F.col("_o.predicted_label").alias("predicted_label"),
        F.col("_o.probability").alias("probability"),
        F.col("_o.gap").alias("gap"),
    )
