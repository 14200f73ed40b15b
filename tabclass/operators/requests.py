"""Scoring the request log: every row is answered with a prediction or a named
error, so one bad request never stops the rest.

Model resolution, validation and scoring are one projection over the log. The
registry is compiled into the plan (literal maps for resolution, a CASE over
model ids for margins), so the log is never joined or shuffled to be scored,
and a stream uses exactly the same expressions as a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.linear import ModelTable, outcome, padded_margins
from tabclass.functions.payload import (
    payload_error,
    request_error,
    value_col,
    value_inputs,
    with_request_inputs,
)
from tabclass.operators.registry import (
    Registry,
    fits_broadcast,
    lookup_bound,
    model_lookup,
)
from tabclass.schemas import FEATURES

RESULT_COLUMNS = (
    "request_id",
    "received_at",
    "model_name",
    "served_version",
    "prediction",
    "predicted_label",
    "probability",
    "error",
)
_SEP = "\u0000"


def _literal_map(pairs) -> Column | None:
    flat = [x for k, v in pairs for x in (F.lit(k), F.lit(v))]
    return F.create_map(*flat) if flat else None


def resolved_model(registry: Registry, name: Column, version: Column) -> Column:
    """model_id of the version a request asks for, or of the served version when it
    names none; null for an unknown name or version."""
    by_version = _literal_map(
        (f"{e.model_name}{_SEP}{e.version}", e.model_id)
        for e in registry.entries
        if e.model_name is not None and e.version is not None
    )
    served = _literal_map(registry.served.items())
    pinned = (
        F.try_element_at(by_version, F.concat(name, F.lit(_SEP), version.cast("string")))
        if by_version is not None
        else F.lit(None).cast("bigint")
    )
    latest = F.try_element_at(served, name) if served is not None else F.lit(None).cast("bigint")
    return F.when(version.isNull(), latest).otherwise(pinned)


def answer_requests(requests: DataFrame, registry: Registry, keep: Sequence[str] = ()) -> DataFrame:
    """Add model_id, served_version, error, prediction, predicted_label, probability and gap.

    error is the first of unknown_model, invalid_model, then the input faults
    of the request for the features its model uses. Each step is its own
    projection over named columns, so no expression is repeated in the
    generated code.
    """
    df = with_request_inputs(requests).withColumn(
        "model_id", resolved_model(registry, F.col("model_name"), F.col("model_version"))
    )
    valid = registry.valid
    invalid_ids = [e.model_id for e in registry.entries if e.classifier is None]
    versions = _literal_map((e.model_id, e.version) for e in registry.entries)

    # Input checks depend only on the set of features a model uses.
    groups: dict[tuple[str, ...], list[int]] = {}
    for m in valid:
        groups.setdefault(tuple(m.feature_order), []).append(m.model_id)
    input_error = None
    for features, ids in groups.items():
        cond = F.col("model_id").isin(*ids)
        err = request_error(features)
        input_error = F.when(cond, err) if input_error is None else input_error.when(cond, err)
    input_error = input_error if input_error is not None else F.lit(None).cast("string")

    model = F.col("model_id")
    error = F.when(model.isNull(), F.lit("unknown_model"))
    if invalid_ids:
        error = error.when(model.isin(*invalid_ids), F.lit("invalid_model"))
    error = error.otherwise(input_error)
    df = df.select(
        "*",
        error.alias("error"),
        (versions[model] if versions is not None else F.lit(None).cast("int")).alias("served_version"),
    )

    table = ModelTable(valid, FEATURES)
    scorable = F.when(F.col("error").isNull(), model)
    df = df.select("*", *table.parameters(scorable))
    df = df.select("*", F.when(F.col("error").isNull(), table.margins(value_inputs())).alias("_margins"))
    df = df.select("*", F.when(F.col("error").isNull(), outcome(F.col("_margins"), F.col("_labels"), table.max_classes)).alias("_o"))
    return _answered_rows(df, keep)


def _answered_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    columns = [
        *keep,
        *[c for c in ("request_id", "received_at", "model_name") if c not in keep],
        "model_id",
        "served_version",
        F.col("_o.prediction").alias("prediction"),
        F.col("_o.predicted_label").alias("predicted_label"),
        F.col("_o.probability").alias("probability"),
        F.col("_o.gap").alias("gap"),
        "error",
    ]
    # The answered row leaves through a one-element generator, so a caller's
    # filter on error or prediction stays above it instead of being rewritten
    # into copies of the whole judging expression.
    return df.select(F.inline(F.array(F.struct(*columns))))


def answer_requests_by_join(requests: DataFrame, model_versions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``answer_requests`` for a registry of any size: the same answers, with the
    registry joined to the requests as a table rather than compiled into the plan.

    The lookup is broadcast when an exact upper bound on its size (from one
    aggregate row of the registry) is within ``spark.sql.autoBroadcastJoinThreshold``,
    so the log is neither shuffled nor sorted; beyond it the join is left to
    Spark, which shuffles both sides (AQE splits a model that takes most of
    the traffic).
    """
    bound = lookup_bound(model_versions)
    max_classes = bound.max_classes
    lookup = model_lookup(model_versions, max_classes)
    if fits_broadcast(requests.sparkSession, bound.max_bytes):
        lookup = F.broadcast(lookup)
    df = with_request_inputs(requests).select(
        "*",
        F.col("model_name").alias("_name"),
        F.coalesce(F.col("model_version"), F.lit(0)).cast("int").alias("_version"),
        F.col("model_version").isNull().alias("_latest"),
    )
    df = df.join(lookup, ["_name", "_version", "_latest"], "left")
    uses = {f: F.coalesce(F.col(f"_uses_{f}"), F.lit(False)) for f in FEATURES}
    model = F.col("model_id")
    error = (
        F.when(model.isNull(), F.lit("unknown_model"))
        .when(F.col("_problem").isNotNull(), F.lit("invalid_model"))
        .otherwise(request_error(FEATURES, uses=uses))
    )
    df = df.select("*", error.alias("error"))
    df = df.select("*", F.when(F.col("error").isNull(), padded_margins(value_inputs(), FEATURES, max_classes)).alias("_margins"))
    df = df.select("*", F.when(F.col("error").isNull(), outcome(F.col("_margins"), F.col("_labels"), max_classes)).alias("_o"))
    return _answered_rows(df, keep)


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Measurements and the first fault of every JSON body (all four features)."""
    df = with_request_inputs(requests.where(F.col("payload").isNotNull()))
    df = df.select("*", payload_error(FEATURES).alias("error"))
    return df.select(
        "request_id",
        "received_at",
        *[F.when(F.col("error").isNull(), value_col(f)).alias(f) for f in FEATURES],
        "error",
    )


def first_logged(requests: DataFrame) -> DataFrame:
    """One row per request_id: smallest logged_at, then received_at, then payload
    (nulls first), then the remaining columns, so the choice is deterministic.

    A minimum is associative, so the choice is a hash aggregation with map-side
    partial aggregation: a request id written a million times is reduced on
    every partition before the shuffle.
    """
    order = ("logged_at", "received_at", "payload", "caller", "model_name", "model_version", "features")
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("best")
    return requests.groupBy("request_id").agg(best).select(
        "request_id",
        F.col("best.received_at").alias("received_at"),
        F.col("best.logged_at").alias("logged_at"),
        F.col("best.caller").alias("caller"),
        F.col("best.model_name").alias("model_name"),
        F.col("best.model_version").alias("model_version"),
        F.col("best.payload").alias("payload"),
        F.col("best.features").alias("features"),
    )


def response_text(df: DataFrame) -> Column:
    """The service's JSON answer: class and label, or the error code."""
    ok = F.to_json(F.struct(F.col("prediction").alias("prediction"), F.col("predicted_label").alias("species")))
    bad = F.to_json(F.struct(F.col("error").alias("error")))
    return F.when(F.col("error").isNull(), ok).otherwise(bad)
