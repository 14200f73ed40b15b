"""Curated measurement tables: one current row per specimen.

The current row of a specimen is the greatest of its rows by (recorded_at,
species with nulls lowest, then every other column). Taking a maximum is
associative and commutative, so the reduction runs as a hash aggregation with
map-side partial aggregation: a specimen with millions of resends is reduced
on every partition before anything is shuffled, and merging batches in any
order, or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURATED_COLUMNS = (
    "sample_id",
    "site",
    "recorded_at",
    "sepal_length",
    "sepal_width",
    "petal_length",
    "petal_width",
    "species",
    "source_file",
)

_ORDER = ("recorded_at", "species", "site", "sepal_length", "sepal_width", "petal_length", "petal_width", "source_file")


def latest_per_specimen(measurements: DataFrame) -> DataFrame:
    """One row per sample_id: its latest recorded version, values unchanged."""
    best = F.max(F.struct(*[F.col(c) for c in _ORDER])).alias("best")
    return measurements.groupBy("sample_id").agg(best).select(
        "sample_id", *[F.col(f"best.{c}").alias(c) for c in CURATED_COLUMNS if c != "sample_id"]
    ).select(*CURATED_COLUMNS)


def merge_latest(curated: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new rows into a curated table: new specimens are inserted, older
    versions replaced, and re-merging the same rows changes nothing."""
    return latest_per_specimen(
        curated.select(*CURATED_COLUMNS).unionByName(updates.select(*CURATED_COLUMNS))
    )
