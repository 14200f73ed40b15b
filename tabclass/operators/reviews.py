"""What experts found the requested specimens to be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions.labels import known_class
from tabclass.functions.payload import request_error, value_col, with_request_inputs
from tabclass.operators.cleaning import FITTING_SCORE, robust_score, typical_values
from tabclass.schemas import FEATURES


def reviewed_classes(reviews: DataFrame) -> DataFrame:
    """(request_id, truth): the class that each request's latest review names.

    Requests whose latest review names no class are left out; an older review doesn't
    step in.
    """
    latest = F.max(F.struct("reviewed_at", "review_id", "species")).alias("latest")
    classes = reviews.groupBy("request_id").agg(latest).select("request_id", known_class(F.col("latest.species")).alias("truth"))
    return classes.where("truth IS NOT NULL")


def reviewed_measurements(requests: DataFrame, reviews: DataFrame, specimens: DataFrame) -> DataFrame:
    """Measurements of reviewed requests as training rows: (request_id, features, label).

    Retries with the same measurements count once. Rows with a measurement that isn't
    positive, or far from what ``specimens`` of its label have, are left out.
    """
    sound = with_request_inputs(requests).where(request_error(FEATURES).isNull())
    rows = sound.select("request_id", *[value_col(f).alias(f) for f in FEATURES]).distinct()
    labelled = rows.join(reviewed_classes(reviews).withColumnRenamed("truth", "label"), "request_id")
    known = F.map_from_entries(F.collect_list(F.struct("feature", F.struct("median", "spread")))).alias("known")
    typical = typical_values(specimens).groupBy("label").agg(known)  # one row per class
    far = [F.coalesce(F.abs(robust_score(F.col(f), F.col("known")[f])) > FITTING_SCORE, F.lit(False)) for f in FEATURES]
    joined = labelled.join(F.broadcast(typical), "label", "left")
    for feature, is_far in zip(FEATURES, far):
        joined = joined.where((F.col(feature) > 0) & ~is_far)
    return joined.select("request_id", *FEATURES, "label")
