"""Profiles of a labelled table: per-class statistics, quantiles, class balance,
exact duplicates and unusable rows. All are single-pass grouped aggregations
with map-side partial aggregation, so a dominant class or site is reduced on
every partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.numeric import any_of, is_finite
from tabclass.schemas import FEATURES

QUANTILE_ACCURACY = 10_000  # rank error about 1/10000 of the group size

PROBLEM_CODES = (
    "null_label",
    "null_measurement",
    "nan_measurement",
    "infinite_measurement",
    "nonpositive_measurement",
)


def _long_finite(df: DataFrame, label_col: str, features: Sequence[str]) -> DataFrame:
    long = df.select(label_col, *features).unpivot([label_col], list(features), "feature", "value")
    return long.where(is_finite(F.col("value")))


def summary_by_class(df: DataFrame, label_col: str = "species", features: Sequence[str] = FEATURES) -> DataFrame:
    """n, mean, sample std, min and max of each feature's finite values per label
    (null label is its own group); every (label, feature) of the table gets a row."""
    stats = _long_finite(df, label_col, features).groupBy(label_col, "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    labels = df.groupBy(label_col).agg(F.lit(1).alias("_one")).select(
        label_col, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")
    )
    # Null labels form their own group, so the label is matched null-safely.
    cond = labels[label_col].eqNullSafe(stats[label_col]) & (labels["feature"] == stats["feature"])
    out = labels.join(stats, cond, "left")
    return out.select(
        labels[label_col],
        labels["feature"],
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        "max",
    )


def quartiles_by_class(df: DataFrame, label_col: str = "species", features: Sequence[str] = FEATURES) -> DataFrame:
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        _long_finite(df, label_col, features)
        .groupBy(label_col, "feature")
        .agg(F.count("value").alias("n"), q.alias("q"))
        .select(label_col, "feature", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def balance_by_site(df: DataFrame, site_col: str = "site", label_col: str = "species") -> DataFrame:
    counts = df.groupBy(site_col, label_col).agg(F.count(F.lit(1)).alias("n"))
    # Windows over the aggregate: one row per site and label.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(site_col)))


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows occurring more than once (nulls equal nulls, NaN equals NaN) and their count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def row_problems(label: str = "species", features: Sequence[str] = FEATURES):
    cols = [F.col(f) for f in features]
    checks = [
        F.col(label).isNull(),
        any_of(c.isNull() for c in cols),
        any_of(F.coalesce(F.isnan(c), F.lit(False)) for c in cols),
        any_of(F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False)) for c in cols),
        any_of(F.coalesce(is_finite(c) & (c <= 0), F.lit(False)) for c in cols),
    ]
    return F.array_compact(F.array(*[F.when(ok, F.lit(code)) for ok, code in zip(checks, PROBLEM_CODES)]))


def invalid_rows(df: DataFrame, keep: Sequence[str] = ("sample_id", "recorded_at")) -> DataFrame:
    return df.select(*keep, row_problems().alias("problems")).where(F.size("problems") > 0)
