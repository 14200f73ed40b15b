"""Jobs over the model registry: validation, serving choice, artifacts, batch
scoring and held-out evaluation of every saved classifier.

The registry stays a table throughout: models are joined to the rows they judge, saved
by one write and loaded by one read, however many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions.hashing import is_test_bucket, split_bucket
from tabclass.functions.linear import outcome, padded_margins
from tabclass.operators import evaluation as ev
from tabclass.operators.curation import latest_per_specimen
from tabclass.operators.registry import (
    CANDIDATE,
    check_registry,
    lookup_bound,
    registry_problem,
    serving_versions,
    sound_models,
)
from tabclass.operators.scoring import can_take, column_inputs, model_parameters, score_models, with_every_model
from tabclass.schemas import FEATURES
from tabclass.sources.artifacts import load_models, save_models
from tabclass.sources.tables import read_table, spread
from tabclass.sources.workspace import fresh_dir

GATE_MINIMUM = 0.9  # held-out accuracy a model must reach before it is published
UNCERTAIN_K = 20


def _measurements(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "measurements"))


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_versions")


def _served(registry: DataFrame) -> DataFrame:
    """The registry rows that answer requests without a version; some may be broken."""
    return registry.join(serving_versions(registry).select("model_id"), "model_id", "left_semi")


def model_registry_check(spark: SparkSession, root: str) -> DataFrame:
    return check_registry(_registry(spark, root))


def resolve_serving_versions(spark: SparkSession, root: str) -> DataFrame:
    return serving_versions(_registry(spark, root))


def held_out(measurements: DataFrame) -> DataFrame:
    """Test rows of the keyed 80/20 split on sample_id."""
    return measurements.where(is_test_bucket(split_bucket(F.col("sample_id"))))


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    scored = score_models(_measurements(spark, root), _registry(spark, root), keep=["sample_id", "recorded_at"])
    return scored.select("model_id", "sample_id", "recorded_at", "prediction", "predicted_label", "probability")


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    registry = _registry(spark, root)
    return ev.accuracy_per_model(score_models(_measurements(spark, root), registry, keep=["species"]), sound_models(registry))


def _held_out_scored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The sound models, and their answers on held-out rows."""
    registry = _registry(spark, root)
    return sound_models(registry), score_models(held_out(_measurements(spark, root)), registry, keep=["species"])


def accuracy_gate(spark: SparkSession, root: str, publish_root: str | None = None) -> DataFrame:
    """Gate every registry row on held-out accuracy; publish the passing artifacts.

    Artifacts are written only for models that pass, so a failing model never
    replaces what is already published at its path. The decisions are written first:
    what is published is what is returned.
    """
    models, scored = _held_out_scored(spark, root)
    counts = ev.accuracy_per_model(scored, models)
    gate = _registry(spark, root).select("model_id").join(counts, "model_id", "left").select(
        "model_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_test"),
        "accuracy",
    )
    gate = gate.withColumn("passed", ev.passes_gate(F.col("accuracy"), F.col("n_test"), GATE_MINIMUM))
    decisions = fresh_dir(spark, "gate")
    gate.write.parquet(decisions)
    decided = spark.read.schema(gate.schema).parquet(decisions)
    save_models(models.join(decided.where("passed"), "model_id", "left_semi"), publish_root or fresh_dir(spark, "published"))
    return decided


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    _, scored = _held_out_scored(spark, root)
    return ev.confusion_counts(scored)


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    models, scored = _held_out_scored(spark, root)
    return ev.per_class(scored, models)


def weighted_f1(spark: SparkSession, root: str) -> DataFrame:
    return ev.weighted_f1(per_class_metrics(spark, root))


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    models, scored = _held_out_scored(spark, root)
    return ev.log_loss(scored, models, lookup_bound(models).max_classes)


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    _, scored = _held_out_scored(spark, root)
    return ev.calibration(scored)


def champion_challenger(spark: SparkSession, root: str) -> DataFrame:
    """Candidate against served version on the same held-out rows, in one scan.

    Each pair is one row with the parameters of both models; every pair gets its result,
    also when no held-out row suits both.
    """
    registry = _registry(spark, root)
    bound = lookup_bound(registry)
    candidates = sound_models(registry).where(F.col("status") == CANDIDATE)
    served = sound_models(_served(registry))
    pairs = model_parameters(candidates, bound.max_classes, "_c_", ["model_name", F.col("model_id").alias("candidate_id")]).join(
        model_parameters(served, bound.max_classes, "_s_", ["model_name", F.col("model_id").alias("served_id")]), "model_name").drop("model_name")
    species = F.col("species")
    takes = can_take("_c_") & can_take("_s_") & ev.judged(species, F.col("_c_labels")) & ev.judged(species, F.col("_s_labels"))
    rows = with_every_model(held_out(_measurements(spark, root)).select("species", *FEATURES), pairs, takes, 2 * bound.max_bytes)

    def answer(prefix: str):
        margins = padded_margins(column_inputs(), FEATURES, bound.max_classes, prefix)
        return outcome(margins, F.col(f"{prefix}labels"), bound.max_classes)["predicted_label"]

    answers = rows.select("candidate_id", "served_id", "species", answer("_c_").alias("cand_label"), answer("_s_").alias("served_label"))
    compared = answers.groupBy("candidate_id", "served_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("served_label") == species).cast("double")).alias("accuracy_served"),
        F.avg((F.col("cand_label") == species).cast("double")).alias("accuracy_candidate"),
        F.sum((F.col("cand_label") != F.col("served_label")).cast("bigint")).alias("n_disagree"),
    )
    return pairs.select("candidate_id", "served_id").join(compared, ["candidate_id", "served_id"], "left").select(
        "candidate_id",
        "served_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "accuracy_served",
        "accuracy_candidate",
        F.coalesce("n_disagree", F.lit(0)).cast("bigint").alias("n_disagree"),
    )


def uncertain_predictions_top_k(spark: SparkSession, root: str, k: int = UNCERTAIN_K) -> DataFrame:
    """The k smallest probability gaps per served model over current specimens.

    Spark applies the limit on the rank in every partition before the shuffle, so no
    task ever holds a whole model's rows.
    """
    latest = latest_per_specimen(_measurements(spark, root))
    scored = score_models(latest, _served(_registry(spark, root)), keep=["sample_id"])
    least = Window.partitionBy("model_id").orderBy(F.col("gap").asc(), F.col("sample_id").asc())
    return scored.withColumn("rank", F.row_number().over(least)).where(F.col("rank") <= k).select(
        "model_id", "rank", "sample_id", "predicted_label", "gap")


def score_latest_specimens(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Score the current row of every specimen with every valid served model and
    write the predictions table, replacing the previous backfill."""
    latest = latest_per_specimen(_measurements(spark, root))
    served = _served(_registry(spark, root))
    scored = score_models(latest, served, keep=["sample_id", "species"], about=["model_name", "version"])
    out = scored.select(
        "sample_id",
        "model_name",
        F.col("version").alias("served_version"),
        "prediction",
        "predicted_label",
        "probability",
        F.coalesce(F.col("predicted_label") == F.col("species"), F.lit(False)).alias("agrees"),
    )
    target = output or fresh_dir(spark, "latest_predictions")
    out.write.mode("overwrite").parquet(target)
    return spark.read.schema(out.schema).parquet(target)


def known_answer_check(spark: SparkSession, root: str) -> DataFrame:
    """Score the check rows with each name's served model, loaded back from its artifact."""
    registry = _registry(spark, root)
    store = fresh_dir(spark, "artifacts")
    save_models(sound_models(_served(registry)), store)
    loaded = load_models(spark, store)
    max_classes = lookup_bound(loaded).max_classes
    served = serving_versions(registry).select("model_name", "model_id")
    checks = read_table(spark, root, "known_answers").join(served, "model_name", "left")
    rows = checks.join(model_parameters(loaded, max_classes), "model_id", "left")
    answer = outcome(padded_margins(column_inputs(), FEATURES, max_classes), F.col("_labels"), max_classes)["predicted_label"]
    predicted = (
        F.when(F.col("model_id").isNull(), F.lit("unknown_model"))
        .when(F.col("_labels").isNull(), F.lit("invalid_model"))
        .when(~can_take(), F.lit("unusable_input"))
        .otherwise(answer)
    )
    counts = rows.groupBy("model_name", "expected_species", predicted.alias("predicted_label")).agg(F.count(F.lit(1)).alias("n"))
    wrong = F.coalesce(F.col("predicted_label") != F.col("expected_species"), F.lit(True))
    mismatches = counts.groupBy("model_name").agg(F.sum(F.when(wrong, F.col("n")).otherwise(0)).alias("n")).select(
        "model_name", F.lit("*").alias("expected_species"), F.lit("*").alias("predicted_label"), "n")
    return counts.unionByName(mismatches)


def model_save(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write every valid registry row as an artifact of its name and version."""
    target = store or fresh_dir(spark, "artifacts")
    models = sound_models(_registry(spark, root))
    save_models(models, target)
    return models.select("model_id", "model_name", "version", F.size("labels").alias("n_classes"), F.size("feature_order").alias("n_features"))


def model_load(spark: SparkSession, root: str) -> DataFrame:
    """Save every valid model, load the artifacts back and list their parameters."""
    store = fresh_dir(spark, "artifacts")
    save_models(sound_models(_registry(spark, root)), store)
    binomial = F.col("family") == F.lit("binomial")
    classes = load_models(spark, store).select("*", F.posexplode("labels").alias("class_index", "label")).where(~binomial | (F.col("class_index") == 1))
    cells = classes.select("*", F.posexplode("feature_order").alias("position", "feature"))
    row = F.when(binomial, F.lit(0)).otherwise(F.col("class_index"))
    return cells.select(
        "model_id", "class_index", "label", "feature",
        F.col("coefficients")[row * F.size("feature_order") + F.col("position")].alias("coefficient"),
        F.col("intercepts")[row].alias("intercept"),
    )


def coefficient_table(model_versions: DataFrame) -> DataFrame:
    """One row per valid registry row, class label and feature: its coefficient.

    Binomial models state class 1's coefficients; class 0 gets their negation,
    so that versions whose label order differs line up by label.
    """
    d = F.size("feature_order")
    valid = model_versions.where(registry_problem(model_versions).isNull())
    classes = valid.select(
        "model_id", "model_name", "version", "status", "family", "feature_order", "coefficients",
        F.posexplode("labels").alias("k", "label"),
    )
    cells = classes.select("*", F.posexplode("feature_order").alias("j", "feature"))
    binomial = F.col("family") == F.lit("binomial")
    coefficient = F.when(binomial & (F.col("k") == 1), F.col("coefficients")[F.col("j")]).when(
        binomial, -F.col("coefficients")[F.col("j")]
    ).otherwise(F.col("coefficients")[F.col("k") * d + F.col("j")])
    return cells.select("model_id", "model_name", "version", "status", "label", "feature", coefficient.alias("coefficient"))


def model_coefficient_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each coefficient moved between consecutive published versions of a model
    name, after aligning feature and label orders, to see what a new version changed."""
    table = coefficient_table(read_table(spark, root, "model_versions")).where(F.col("status") == F.lit("published"))
    # One row per registry cell: the window sees model parameters, not data rows.
    w = Window.partitionBy("model_name", "label", "feature").orderBy("version")
    moved = table.select(
        "model_name", "label", "feature",
        F.lag("version").over(w).alias("from_version"),
        F.col("version").alias("to_version"),
        F.lag("coefficient").over(w).alias("coefficient_before"),
        F.col("coefficient").alias("coefficient_after"),
    )
    return moved.where(F.col("from_version").isNotNull()).withColumn(
        "change", F.col("coefficient_after") - F.col("coefficient_before")
    )


# Reference SQL (DuckDB) for the registry jobs: validation, serving choice, and
# scoring every measurement with every valid model by the closed-form softmax.

REGISTRY_CHECK_SQL = """
SELECT model_id, model_name, version, problem IS NULL AS ok, problem FROM (
  SELECT *, CASE
    WHEN family IS NULL OR family NOT IN ('multinomial', 'binomial') THEN 'bad_family'
    WHEN len(labels) = 0 OR len(list_distinct(labels)) <> len(labels)
         OR (family = 'binomial' AND len(labels) <> 2) THEN 'bad_labels'
    WHEN len(feature_order) = 0 OR len(list_distinct(feature_order)) <> len(feature_order)
         OR len(list_filter(feature_order, lambda f: f NOT IN ('sepal_length', 'sepal_width', 'petal_length', 'petal_width'))) > 0
         THEN 'bad_features'
    WHEN (family = 'multinomial' AND (len(coefficients) <> len(labels) * len(feature_order) OR len(intercepts) <> len(labels)))
      OR (family = 'binomial' AND (len(coefficients) <> len(feature_order) OR len(intercepts) <> 1)) THEN 'bad_shape'
    WHEN len(list_filter(coefficients || intercepts, lambda x: x IS NULL OR NOT isfinite(x))) > 0 THEN 'non_finite'
  END AS problem
  FROM model_versions)
"""

RESOLVE_SERVING_VERSIONS_SQL = """
SELECT model_name, CAST(max(version) AS INTEGER) AS served_version, arg_max(model_id, version) AS model_id
FROM model_versions WHERE status = 'published' GROUP BY model_name
"""

_SCORES_SQL = f"""
WITH valid AS (
  SELECT m.*, len(m.labels) AS k, len(m.feature_order) AS d
  FROM model_versions m JOIN ({REGISTRY_CHECK_SQL}) c USING (model_id) WHERE c.ok AND {{model_filter}}
), rows_x AS (
  SELECT sample_id, recorded_at, species, [sepal_length, sepal_width, petal_length, petal_width] AS xs
  FROM {{source}} WHERE {{row_filter}}
), pairs AS (
  SELECT v.model_id, v.model_name, v.version, v.family, v.labels, v.coefficients, v.intercepts, v.k, v.d,
         r.sample_id, r.recorded_at, r.species,
         list_transform(v.feature_order,
           lambda f: r.xs[list_position(['sepal_length', 'sepal_width', 'petal_length', 'petal_width'], f)]) AS fx
  FROM rows_x r CROSS JOIN valid v
), usable AS (
  SELECT * FROM pairs WHERE len(list_filter(fx, lambda t: t IS NULL OR NOT isfinite(t))) = 0
), margins AS (
  SELECT *, CASE WHEN family = 'binomial'
      THEN [0.0, list_sum(list_transform(range(d), lambda j: coefficients[j + 1] * fx[j + 1])) + intercepts[1]]
      ELSE list_transform(range(k), lambda c: list_sum(list_transform(range(d), lambda j: coefficients[c * d + j + 1] * fx[j + 1])) + intercepts[c + 1])
    END AS mg
  FROM usable
), scored AS (
  SELECT *, CAST(list_position(mg, list_max(mg)) - 1 AS INTEGER) AS prediction,
         labels[list_position(mg, list_max(mg))] AS predicted_label,
         1.0 / list_sum(list_transform(mg, lambda z: exp(z - list_max(mg)))) AS probability,
         exp(mg[list_position(labels, species)] - list_max(mg)) / list_sum(list_transform(mg, lambda z: exp(z - list_max(mg)))) AS p_true
  FROM margins
), judged AS (
  SELECT * FROM scored WHERE list_contains(labels, species)
)
"""

HELD_OUT_FILTER_SQL = "('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT % 10000 >= 8000"

ALL_SCORES_SQL = _SCORES_SQL.format(source="measurements", row_filter="TRUE", model_filter="TRUE")
HELD_OUT_SCORES_SQL = _SCORES_SQL.format(source="measurements", row_filter=HELD_OUT_FILTER_SQL, model_filter="TRUE")

BATCH_SCORE_SQL = ALL_SCORES_SQL + """
SELECT model_id, sample_id, recorded_at, prediction, predicted_label, probability FROM scored
"""

_PER_MODEL_ACCURACY_SQL = """
SELECT v.model_id, coalesce(a.n, 0) AS n, coalesce(a.n_correct, 0) AS n_correct, a.n_correct / a.n AS accuracy
FROM valid v LEFT JOIN (
  SELECT model_id, count(*) AS n, count(*) FILTER (WHERE predicted_label = species) AS n_correct
  FROM judged GROUP BY model_id) a USING (model_id)
"""

ACCURACY_SQL = ALL_SCORES_SQL + _PER_MODEL_ACCURACY_SQL

ACCURACY_GATE_SQL = HELD_OUT_SCORES_SQL + f"""
, acc AS ({_PER_MODEL_ACCURACY_SQL})
SELECT m.model_id, coalesce(acc.n, 0) AS n_test, acc.accuracy,
       coalesce(acc.n > 0 AND acc.accuracy >= 0.9, false) AS passed
FROM model_versions m LEFT JOIN acc USING (model_id)
"""

CONFUSION_MATRIX_SQL = HELD_OUT_SCORES_SQL + """
SELECT model_id, species, predicted_label, count(*) AS n FROM judged GROUP BY ALL
"""

PER_CLASS_METRICS_SQL = HELD_OUT_SCORES_SQL + """
, model_labels AS (SELECT model_id, unnest(labels) AS label FROM valid),
counts AS (
  SELECT l.model_id, l.label,
         count(*) FILTER (WHERE j.species = l.label) AS support,
         count(*) FILTER (WHERE j.predicted_label = l.label) AS n_predicted,
         count(*) FILTER (WHERE j.species = l.label AND j.predicted_label = l.label) AS true_pos
  FROM model_labels l LEFT JOIN judged j ON j.model_id = l.model_id AND (j.species = l.label OR j.predicted_label = l.label)
  GROUP BY l.model_id, l.label
), ratios AS (
  SELECT *, CASE WHEN n_predicted > 0 THEN true_pos / n_predicted ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN true_pos / support ELSE 0.0 END AS recall
  FROM counts
)
SELECT model_id, label, support, n_predicted, true_pos, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM ratios
"""

WEIGHTED_F1_SQL = f"""
SELECT model_id, CAST(sum(support) AS BIGINT) AS n_test,
       CASE WHEN sum(support) > 0 THEN sum(support * f1) / sum(support) END AS weighted_f1,
       CASE WHEN sum(support) > 0 THEN sum(true_pos) / sum(support) END AS accuracy
FROM ({PER_CLASS_METRICS_SQL}) GROUP BY model_id
"""

LOG_LOSS_SQL = HELD_OUT_SCORES_SQL + """
SELECT v.model_id, coalesce(l.n_test, 0) AS n_test, l.log_loss
FROM valid v LEFT JOIN (
  SELECT model_id, count(*) AS n_test, avg(-ln(least(greatest(p_true, 1e-15), 1 - 1e-15))) AS log_loss
  FROM judged GROUP BY model_id) l USING (model_id)
"""

CALIBRATION_BINS_SQL = HELD_OUT_SCORES_SQL + """
SELECT model_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(CASE WHEN predicted_label = species THEN 1.0 ELSE 0.0 END) AS accuracy
FROM judged GROUP BY ALL
"""

MODEL_SAVE_SQL = f"""
SELECT model_id, model_name, version, CAST(len(labels) AS INTEGER) AS n_classes,
       CAST(len(feature_order) AS INTEGER) AS n_features
FROM model_versions JOIN ({REGISTRY_CHECK_SQL}) c USING (model_id, model_name, version) WHERE c.ok
"""

MODEL_LOAD_SQL = f"""
WITH valid AS (
  SELECT m.* FROM model_versions m JOIN ({REGISTRY_CHECK_SQL}) c USING (model_id) WHERE c.ok
), classes AS (
  SELECT *, unnest(range(len(labels))) AS k FROM valid
), cells AS (
  SELECT *, unnest(range(len(feature_order))) AS j FROM classes WHERE family <> 'binomial' OR k = 1
)
SELECT model_id, CAST(k AS INTEGER) AS class_index, labels[k + 1] AS label, feature_order[j + 1] AS feature,
       CASE WHEN family = 'binomial' THEN coefficients[j + 1] ELSE coefficients[k * len(feature_order) + j + 1] END AS coefficient,
       CASE WHEN family = 'binomial' THEN intercepts[1] ELSE intercepts[k + 1] END AS intercept
FROM cells
"""

_SERVED_FILTER_SQL = f"m.model_id IN (SELECT model_id FROM ({RESOLVE_SERVING_VERSIONS_SQL}))"

SCORE_LATEST_SPECIMENS_SQL = _SCORES_SQL.format(
    source="(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY recorded_at DESC, "
    "species DESC NULLS LAST, site DESC NULLS LAST, sepal_length DESC NULLS LAST, sepal_width DESC NULLS LAST, "
    "petal_length DESC NULLS LAST, petal_width DESC NULLS LAST, source_file DESC NULLS LAST) AS rn "
    "FROM measurements) WHERE rn = 1)",
    row_filter="TRUE",
    model_filter=_SERVED_FILTER_SQL,
) + """
SELECT sample_id, model_name, version AS served_version, prediction, predicted_label, probability,
       coalesce(predicted_label = species, false) AS agrees
FROM scored
"""

KNOWN_ANSWER_CHECK_SQL = f"""
WITH served AS ({RESOLVE_SERVING_VERSIONS_SQL}),
checked AS (SELECT m.*, c.ok FROM model_versions m JOIN ({REGISTRY_CHECK_SQL}) c USING (model_id)),
ka AS (SELECT k.*, s.model_id AS mid FROM known_answers k LEFT JOIN served s USING (model_name)),
m AS (
  SELECT ka.model_name, ka.expected_species, ka.mid, c.ok, c.family, c.labels, c.coefficients, c.intercepts,
         len(c.labels) AS k, len(c.feature_order) AS d,
         list_transform(c.feature_order, lambda f:
           [ka.sepal_length, ka.sepal_width, ka.petal_length, ka.petal_width][
             list_position(['sepal_length', 'sepal_width', 'petal_length', 'petal_width'], f)]) AS fx
  FROM ka LEFT JOIN checked c ON c.model_id = ka.mid
), scored AS (
  SELECT *, CASE WHEN mid IS NULL OR NOT ok THEN NULL
    WHEN family = 'binomial'
      THEN [0.0, list_sum(list_transform(range(d), lambda j: coefficients[j + 1] * fx[j + 1])) + intercepts[1]]
    ELSE list_transform(range(k), lambda c: list_sum(list_transform(range(d), lambda j: coefficients[c * d + j + 1] * fx[j + 1])) + intercepts[c + 1])
    END AS mg
  FROM m
), labelled AS (
  SELECT model_name, expected_species,
         CASE WHEN mid IS NULL THEN 'unknown_model' WHEN NOT ok THEN 'invalid_model'
              WHEN len(list_filter(fx, lambda t: t IS NULL OR NOT isfinite(t))) > 0 THEN 'unusable_input'
              ELSE labels[list_position(mg, list_max(mg))] END AS predicted_label
  FROM scored
)
SELECT model_name, expected_species, predicted_label, count(*) AS n FROM labelled GROUP BY ALL
UNION ALL
SELECT model_name, '*', '*', count(*) FILTER (WHERE predicted_label IS DISTINCT FROM expected_species)
FROM labelled GROUP BY model_name
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH valid AS (
  SELECT m.*, len(m.labels) AS k, len(m.feature_order) AS d
  FROM model_versions m JOIN ({REGISTRY_CHECK_SQL}) c USING (model_id) WHERE c.ok
), served AS ({RESOLVE_SERVING_VERSIONS_SQL}),
pairs AS (
  SELECT c.model_id AS candidate_id, s.model_id AS served_id
  FROM valid c JOIN served s ON s.model_name = c.model_name JOIN valid v ON v.model_id = s.model_id
  WHERE c.status = 'candidate'
), cells AS (
  SELECT species, [sepal_length, sepal_width, petal_length, petal_width] AS xs, count(*) AS w
  FROM measurements WHERE {HELD_OUT_FILTER_SQL} GROUP BY ALL
), fx AS (
  SELECT v.model_id, v.family, v.labels, v.coefficients, v.intercepts, v.k, v.d, c.species, c.xs, c.w,
         list_transform(v.feature_order,
           lambda f: c.xs[list_position(['sepal_length', 'sepal_width', 'petal_length', 'petal_width'], f)]) AS x
  FROM cells c CROSS JOIN valid v
), ok AS (
  SELECT * FROM fx WHERE len(list_filter(x, lambda t: t IS NULL OR NOT isfinite(t))) = 0 AND list_contains(labels, species)
), mg AS (
  SELECT *, CASE WHEN family = 'binomial'
      THEN [0.0, list_sum(list_transform(range(d), lambda j: coefficients[j + 1] * x[j + 1])) + intercepts[1]]
      ELSE list_transform(range(k), lambda c: list_sum(list_transform(range(d), lambda j: coefficients[c * d + j + 1] * x[j + 1])) + intercepts[c + 1])
    END AS m FROM ok
), predicted AS (
  SELECT model_id, species, xs, w, labels[list_position(m, list_max(m))] AS label FROM mg
), compared AS (
  SELECT p.candidate_id, p.served_id, sum(c.w) AS n,
         sum(s.w * CASE WHEN s.label = s.species THEN 1 ELSE 0 END) / sum(s.w) AS accuracy_served,
         sum(c.w * CASE WHEN c.label = c.species THEN 1 ELSE 0 END) / sum(c.w) AS accuracy_candidate,
         CAST(sum(CASE WHEN c.label <> s.label THEN c.w ELSE 0 END) AS BIGINT) AS n_disagree
  FROM pairs p
  JOIN predicted c ON c.model_id = p.candidate_id
  JOIN predicted s ON s.model_id = p.served_id AND s.species = c.species AND s.xs = c.xs
  GROUP BY ALL
)
SELECT p.candidate_id, p.served_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n, c.accuracy_served, c.accuracy_candidate,
       coalesce(c.n_disagree, 0) AS n_disagree
FROM pairs p LEFT JOIN compared c USING (candidate_id, served_id)
"""

UNCERTAIN_PREDICTIONS_TOP_K_SQL = _SCORES_SQL.format(
    source="(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY recorded_at DESC, "
    "species DESC NULLS LAST, site DESC NULLS LAST, sepal_length DESC NULLS LAST, sepal_width DESC NULLS LAST, "
    "petal_length DESC NULLS LAST, petal_width DESC NULLS LAST, source_file DESC NULLS LAST) AS rn "
    "FROM measurements) WHERE rn = 1)",
    row_filter="TRUE",
    model_filter=_SERVED_FILTER_SQL,
) + """
, gaps AS (
  SELECT model_id, sample_id, predicted_label,
         (1.0 - exp(list_sort(mg, 'DESC')[2] - list_max(mg))) / list_sum(list_transform(mg, lambda z: exp(z - list_max(mg)))) AS gap
  FROM scored
)
SELECT model_id, CAST(rank AS INTEGER) AS rank, sample_id, predicted_label, gap FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY gap, sample_id) AS rank FROM gaps)
WHERE rank <= 20
"""

MODEL_COEFFICIENT_DRIFT_SQL = f"""
WITH valid AS (
  SELECT m.* FROM model_versions m JOIN ({REGISTRY_CHECK_SQL}) c USING (model_id)
  WHERE c.ok AND m.status = 'published'
), classes AS (
  SELECT *, unnest(range(len(labels))) AS k FROM valid
), cells AS (
  SELECT *, unnest(range(len(feature_order))) AS j FROM classes
), coef AS (
  SELECT model_name, version, labels[k + 1] AS label, feature_order[j + 1] AS feature,
         CASE WHEN family = 'binomial' AND k = 1 THEN coefficients[j + 1]
              WHEN family = 'binomial' THEN -coefficients[j + 1]
              ELSE coefficients[k * len(feature_order) + j + 1] END AS coefficient
  FROM cells
), moved AS (
  SELECT model_name, label, feature,
         lag(version) OVER w AS from_version, version AS to_version,
         lag(coefficient) OVER w AS coefficient_before, coefficient AS coefficient_after
  FROM coef WINDOW w AS (PARTITION BY model_name, label, feature ORDER BY version)
)
SELECT *, coefficient_after - coefficient_before AS change FROM moved WHERE from_version IS NOT NULL
"""
