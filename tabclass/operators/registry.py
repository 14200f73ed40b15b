"""The model registry: validating saved classifiers and choosing served versions.

The registry is a dimension table (one row per saved version). Its
validation runs as a DataFrame job. Requests are scored by joining the validated
parameters (``model_lookup``); evaluation of every model over the same rows turns
them into scoring expressions (see ``tabclass.functions.linear``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.linear import LinearClassifier, padded_parameters
from tabclass.schemas import FEATURES, MODEL_VERSIONS

FAMILIES = ("multinomial", "binomial")
PUBLISHED = "published"
CANDIDATE = "candidate"


def _not_finite(x: Column) -> Column:
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def registry_problem(df: DataFrame) -> Column:
    """First problem of a registry row, or null when the artifact is sound."""
    k = F.size("labels")
    d = F.size("feature_order")
    n_coef = F.size("coefficients")
    n_icpt = F.size("intercepts")
    family = F.col("family")
    binomial = family == F.lit("binomial")
    known = F.array(*[F.lit(f) for f in FEATURES])
    bad_family = ~F.coalesce(family.isin(*FAMILIES), F.lit(False))
    bad_labels = (
        F.col("labels").isNull()
        | (k == 0)
        | (F.size(F.array_distinct("labels")) != k)
        | (binomial & (k != 2))
    )
    bad_features = (
        F.col("feature_order").isNull()
        | (d == 0)
        | (F.size(F.array_distinct("feature_order")) != d)
        | F.exists("feature_order", lambda f: ~F.coalesce(F.array_contains(known, f), F.lit(False)))
    )
    bad_shape = (
        F.col("coefficients").isNull()
        | F.col("intercepts").isNull()
        | F.when(binomial, (n_coef != d) | (n_icpt != 1)).otherwise((n_coef != k * d) | (n_icpt != k))
    )
    non_finite = F.exists("coefficients", _not_finite) | F.exists("intercepts", _not_finite)
    return (
        F.when(bad_family, "bad_family")
        .when(bad_labels, "bad_labels")
        .when(bad_features, "bad_features")
        .when(bad_shape, "bad_shape")
        .when(non_finite, "non_finite")
    )


def check_registry(model_versions: DataFrame) -> DataFrame:
    """One row per registry row: model_id, model_name, version, ok, problem."""
    problem = registry_problem(model_versions)
    return model_versions.select(
        "model_id",
        "model_name",
        "version",
        problem.isNull().alias("ok"),
        problem.alias("problem"),
    )


def sound_models(model_versions: DataFrame) -> DataFrame:
    """The registry rows that can be used for scoring."""
    return model_versions.where(registry_problem(model_versions).isNull())


def registry_row(spark: SparkSession, model: LinearClassifier, status: str) -> DataFrame:
    """A fitted classifier as one row of the registry, created now."""
    row = (model.model_id, model.model_name, model.version, dt.datetime.now(), status, model.family,
           list(model.feature_order), list(model.labels), list(model.coefficients), list(model.intercepts))
    return spark.createDataFrame([row], MODEL_VERSIONS)


def serving_versions(model_versions: DataFrame) -> DataFrame:
    """Highest published version per model name: model_name, served_version, model_id.

    Broken artifacts are still chosen; scoring then reports them as invalid.
    """
    best = F.max(F.struct(F.col("version"), F.col("model_id"))).alias("best")
    return (
        model_versions.where(F.col("status") == F.lit(PUBLISHED))
        .groupBy("model_name")
        .agg(best)
        .select(
            "model_name",
            F.col("best.version").alias("served_version"),
            F.col("best.model_id").alias("model_id"),
        )
    )


@dataclass(frozen=True)
class RegistryEntry:
    model_id: int
    model_name: str
    version: int
    status: str
    problem: str | None
    classifier: LinearClassifier | None


@dataclass
class Registry:
    """The registry on the driver: every entry, with parameters for valid ones."""

    entries: list[RegistryEntry]
    served: dict[str, int] = field(default_factory=dict)

    @property
    def valid(self) -> list[LinearClassifier]:
        return [e.classifier for e in self.entries if e.classifier is not None]

    @property
    def max_classes(self) -> int:
        return max([c.n_classes for c in self.valid], default=1)

    def by_id(self, model_id: int) -> RegistryEntry:
        return next(e for e in self.entries if e.model_id == model_id)

    def served_entries(self) -> list[RegistryEntry]:
        return [self.by_id(i) for i in self.served.values()]

    def valid_served(self) -> list[LinearClassifier]:
        return [e.classifier for e in self.served_entries() if e.classifier is not None]

    def with_classifiers(self, classifiers: list[LinearClassifier]) -> Registry:
        """The same registry whose valid entries take their parameters from ``classifiers``
        (for example, artifacts loaded back from storage)."""
        loaded = {c.model_id: c for c in classifiers}
        entries = [
            RegistryEntry(e.model_id, e.model_name, e.version, e.status, e.problem, loaded.get(e.model_id))
            if e.classifier is not None
            else e
            for e in self.entries
        ]
        return Registry(entries, dict(self.served))


def _classifier(row) -> LinearClassifier:
    return LinearClassifier(
        family=row.family,
        feature_order=tuple(row.feature_order),
        labels=tuple(row.labels),
        coefficients=tuple(float(v) for v in row.coefficients),
        intercepts=tuple(float(v) for v in row.intercepts),
        model_id=row.model_id,
        model_name=row.model_name,
        version=row.version,
    )


def load_registry(model_versions: DataFrame) -> Registry:
    """Validate the registry and bring its parameters to the driver: one small row per saved model."""
    checked = model_versions.select(
        "model_id",
        "model_name",
        "version",
        "status",
        "family",
        "feature_order",
        "labels",
        "coefficients",
        "intercepts",
        registry_problem(model_versions).alias("problem"),
    )
    rows = checked.collect()
    entries = [
        RegistryEntry(
            r.model_id,
            r.model_name,
            r.version,
            r.status,
            r.problem,
            _classifier(r) if r.problem is None else None,
        )
        for r in rows
    ]
    served: dict[str, tuple[int, int]] = {}
    for e in entries:
        if e.status == PUBLISHED and e.model_name is not None and e.version is not None:
            best = served.get(e.model_name)
            if best is None or (e.version, e.model_id) > best:
                served[e.model_name] = (e.version, e.model_id)
    return Registry(entries, {name: mid for name, (_, mid) in served.items()})


@dataclass(frozen=True)
class LookupBound:
    """What a scoring plan needs to know of a registry before building it."""

    max_classes: int  # margin slots: largest class count of a sound row, at least 1
    max_bytes: int  # upper bound on the in-memory size of ``model_lookup``


def lookup_bound(model_versions: DataFrame, n_features: int = len(FEATURES)) -> LookupBound:
    """Class bound and lookup size bound from one aggregate row of the registry.

    A lookup row holds at most two keys' worth of a model: its name, id,
    version, problem text, padded parameters (max_classes x (features + 1)
    doubles) and labels, so rows x the widest of these bounds the table.
    """
    problem = registry_problem(model_versions)
    label_bytes = F.aggregate("labels", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)) + 16)
    row = model_versions.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(problem.isNull(), F.size("labels"))).alias("k"),
        F.max(F.coalesce(F.octet_length("model_name"), F.lit(0))).alias("name_bytes"),
        F.max(F.coalesce(label_bytes, F.lit(0))).alias("label_bytes"),
    ).first()
    max_classes = max(int(row.k or 1), 1)
    per_row = 128 + int(row.name_bytes or 0) + int(row.label_bytes or 0) + 8 * max_classes * (n_features + 1) + 8 * n_features
    return LookupBound(max_classes, 2 * int(row.n) * per_row)


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Whether a table of at most ``size`` bytes is within the session's limit for broadcasts."""
    value = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix) and value[: -len(suffix)].lstrip("-").isdigit():
            return 0 <= size <= int(value[: -len(suffix)]) * units[suffix]
    return 0 <= size <= int(value)


def model_lookup(model_versions: DataFrame, max_classes: int) -> DataFrame:
    """Registry as a join table for scoring, one row per way a request can name a model.

    Key ``_name``, ``_version``, ``_latest``: a pinned request matches
    (model_name, version, false); a request without a version matches
    (model_name, 0, true), the served version. Each key carries model_id,
    served_version, ``_problem``, the padded parameters ``_w``, ``_b``, ``_k``,
    ``_labels`` (null for broken artifacts) and ``_uses_<feature>`` flags.
    Every step is a small aggregation or join of the registry, so the table
    costs one pass over the registry however many models it holds.
    """
    named = model_versions.where(F.col("model_name").isNotNull() & F.col("version").isNotNull())
    pinned = named.select(
        F.col("model_name").alias("_name"),
        F.col("version").alias("_version"),
        F.lit(False).alias("_latest"),
        "model_id",
    )
    served = serving_versions(named).select(
        F.col("model_name").alias("_name"),
        F.lit(0).cast("int").alias("_version"),
        F.lit(True).alias("_latest"),
        "model_id",
    )
    keys = pinned.unionByName(served).groupBy("_name", "_version", "_latest").agg(F.max("model_id").alias("model_id"))
    problem = registry_problem(model_versions)
    sound = problem.isNull()
    params = model_versions.select(
        "model_id",
        F.col("version").alias("served_version"),
        problem.alias("_problem"),
        *[
            F.when(sound, F.coalesce(F.array_contains("feature_order", F.lit(f)), F.lit(False)))
            .otherwise(F.lit(False))
            .alias(f"_uses_{f}")
            for f in FEATURES
        ],
        "family",
        "feature_order",
        "labels",
        "coefficients",
        "intercepts",
    )
    padded = params.select(
        "model_id",
        "served_version",
        "_problem",
        *[f"_uses_{f}" for f in FEATURES],
        *padded_parameters(FEATURES, max_classes),
    ).select(
        "model_id",
        "served_version",
        "_problem",
        *[f"_uses_{f}" for f in FEATURES],
        *[F.when(F.col("_problem").isNull(), F.col(c)).alias(c) for c in ("_w", "_b", "_k", "_labels")],
    )
    return keys.join(padded, "model_id", "left")
