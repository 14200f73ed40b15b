"""Clean training rows: one current row per specimen, its label a known class or a reason why not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.labels import CLASSES, known_class
from tabclass.operators.curation import latest_per_specimen
from tabclass.operators.profiling import row_problems
from tabclass.schemas import FEATURES

UNKNOWN_LABEL = "unknown_label"
FITTING_SCORE = 3.5  # a value fits a label if its robust score is at most this far from 0
NORMAL_SCALE = 0.6745  # the median absolute deviation of a normal distribution, in standard deviations


def clean_specimens(measurements: DataFrame, classes: Sequence[str] = CLASSES, keep: Sequence[str] = ()) -> DataFrame:
    """The latest version of every specimen with ``label`` and ``reason``.

    ``reason`` is null for usable rows. An unusable row stays as it is: no older
    version of its specimen takes its place.
    """
    rows = latest_per_specimen(measurements).withColumn("label", known_class(F.col("species"), classes))
    unknown = F.when(F.col("species").isNotNull() & F.col("label").isNull(), F.lit(UNKNOWN_LABEL))
    reason = F.coalesce(F.get(row_problems(), F.lit(0)), unknown)
    return rows.select("sample_id", *keep, "recorded_at", *FEATURES, "label", reason.alias("reason"))


def _values(specimens: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    long = specimens.select("sample_id", F.col(label).alias("label"), *features)
    return long.unpivot(["sample_id", "label"], list(features), "feature", "value")


def typical_values(specimens: DataFrame, label: str = "label", features: Sequence[str] = FEATURES) -> DataFrame:
    """Median of every feature by label, and the median distance from it: (label, feature, median, spread)."""
    long = _values(specimens, label, features)
    middle = long.groupBy("label", "feature").agg(F.percentile("value", 0.5).alias("median"))
    return long.join(F.broadcast(middle), ["label", "feature"]).groupBy("label", "feature", "median").agg(
        F.percentile(F.abs(F.col("value") - F.col("median")), 0.5).alias("spread"))


def robust_score(value: Column, known: Column) -> Column:
    """How far a value is from the median, in units of a normal distribution's standard deviation; null without spread."""
    return F.try_divide(NORMAL_SCALE * (value - known["median"]), known["spread"])


def misfit_values(specimens: DataFrame, label: str = "label", features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per value that lies far from its label's median, measured by the median absolute deviation.

    ``tenth_fits`` tells that a tenth of the value would fit the label (millimetres
    entered as centimetres), ``fits_other_label`` that the value fits another one. A
    label whose values mostly agree has no spread: it has no outliers and nothing fits it.

    Medians are exact: they are merged from counts of distinct values, so a label with
    most of the rows is reduced in every task before the shuffle.
    """
    long = _values(specimens, label, features)
    spread = typical_values(specimens, label, features)
    # One row per feature, with an entry for each label.
    labels = spread.groupBy("feature").agg(F.collect_list(F.struct("label", "median", "spread")).alias("labels"))

    def fits(value: Column, known: Column) -> Column:
        return F.coalesce(F.abs(robust_score(value, known)) <= FITTING_SCORE, F.lit(False))

    value, own = F.col("value"), F.filter("labels", lambda known: known["label"] == F.col("label"))[0]
    rows = long.join(F.broadcast(labels), "feature").withColumn("own", own).withColumn("score", robust_score(value, F.col("own")))
    other = F.exists("labels", lambda known: (known["label"] != F.col("label")) & fits(value, known))
    return rows.where(F.abs("score") > FITTING_SCORE).select(
        "sample_id", "feature", "label", "value", F.col("own.median").alias("median"), "score",
        fits(value / 10, F.col("own")).alias("tenth_fits"), other.alias("fits_other_label"))
