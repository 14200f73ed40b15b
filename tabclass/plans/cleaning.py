"""Jobs on clean training rows: cleaning, choosing settings, releasing a new model, and finding wrong labels."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.hashing import TRAIN_BUCKETS, split_bucket
from tabclass.functions.linear import LinearClassifier
from tabclass.operators.cleaning import clean_specimens, misfit_values
from tabclass.operators.folds import PreparedRows, prepare_rows, share_right, side_by_side
from tabclass.operators.registry import PUBLISHED, registry_row
from tabclass.operators.scoring import score_with
from tabclass.operators.training import FitSettings, to_classifier
from tabclass.schemas import FEATURES
from tabclass.sources.tables import read_table
from tabclass.sources.versions import newest_version
from tabclass.sources.workspace import fresh_dir

N_FOLDS = 5
ITERATIONS = (10, 100)
PENALTIES = (0.0, 0.01, 0.1)
MULTINOMIAL = FitSettings(max_iter=100, family="multinomial")
RELEASED_NAME = "petal-lr"
GATE_MINIMUM = 0.9
FAILED_GATE = "failed_gate"
CLEAN_COLUMNS = ("sample_id", "recorded_at", *FEATURES, "label", "reason")


def clean_training_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One current row per specimen with its class, or the reason why it can't be used.

    One pass writes both tables: usable rows under ``kind=training``, the others under
    ``kind=quarantine``. A rerun replaces them.
    """
    target = output or fresh_dir(spark, "clean-measurements")
    rows = clean_specimens(read_table(spark, root, "measurements"))
    kind = F.when(F.col("reason").isNull(), "training").otherwise("quarantine")
    rows.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*CLEAN_COLUMNS)


def in_training() -> Column:
    return F.col("bucket") < TRAIN_BUCKETS


def usable_specimens(spark: SparkSession, root: str, fitted: Column) -> PreparedRows:
    """Clean rows ready for fitting, with their split ``bucket`` and ``fold``; ``fitted`` chooses those that models learn from."""
    rows = clean_specimens(read_table(spark, root, "measurements")).where("reason IS NULL")
    bucket = split_bucket(F.col("sample_id"))
    return prepare_rows(rows.withColumn("bucket", bucket).withColumn("fold", (F.col("bucket") % N_FOLDS).cast("int")), fitted)


def _settings_table(specimens: PreparedRows) -> list[tuple[FitSettings, int, int]]:
    """Every setting with the number of training rows and how many of them the other folds' models predict right."""
    settings = [replace(MULTINOMIAL, max_iter=iterations, reg_param=penalty) for iterations, penalty in product(ITERATIONS, PENALTIES)]

    def judge(part: tuple[FitSettings, int]) -> tuple[int, int]:
        setting, fold = part
        held_out = F.col("fold") == fold
        return share_right(specimens.predict(in_training() & held_out, specimens.fit(in_training() & ~held_out, setting)))

    counts = side_by_side(judge, list(product(settings, range(N_FOLDS))))
    folds = [counts[first : first + N_FOLDS] for first in range(0, len(counts), N_FOLDS)]
    return [(setting, sum(n for n, _ in fold), sum(right for _, right in fold)) for setting, fold in zip(settings, folds)]


def _best(table: list[tuple[FitSettings, int, int]]) -> FitSettings:
    """The setting with most rows right; ties go to fewer iterations, then to the smaller penalty."""
    return min(table, key=lambda row: (-row[2], row[0].max_iter, row[0].reg_param))[0]


def tune_training_settings(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold accuracy of every pair of iteration limit and penalty on the training specimens.

    All fits read one table, written once with its folds.
    """
    table = _settings_table(usable_specimens(spark, root, in_training()))
    best = _best(table)
    return spark.createDataFrame(
        [(s.max_iter, s.reg_param, n, right / n if n else None, s == best) for s, n, right in table],
        "max_iterations int, penalty double, n bigint, accuracy double, best boolean")


def retrain_and_release(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """Fit with the best settings, test on held-out specimens, and add the model to the registry.

    The registry at ``registry`` keeps its versions in folders of their own, the first
    of them copied from the ``model_versions`` table. The newest and the new model
    become the next version, so readers never see half a registry and earlier entries
    stay as they are. The model is published only if it passes the accuracy gate.
    Without a usable training row that is an error, and the registry stays as it is.
    """
    specimens = usable_specimens(spark, root, in_training())
    model = specimens.fit(in_training(), _best(_settings_table(specimens)))
    if model is None:
        raise ValueError("there are no usable training rows")
    registry = registry or fresh_dir(spark, "registry")
    current, number = newest_version(spark, registry)
    current = read_table(spark, root, "model_versions") if current is None else current
    named = F.col("model_name") == RELEASED_NAME
    last = current.agg(F.max("model_id").alias("id"), F.max(F.when(named, F.col("version"))).alias("version")).first()
    fitted = to_classifier(model, specimens.labels, FEATURES)
    classifier = replace(fitted, model_id=(last.id or 0) + 1, model_name=RELEASED_NAME, version=(last.version or 0) + 1)
    n, right = share_right(score_with(specimens.rows.where(~in_training()), classifier, ["label"]))
    accuracy = right / n if n else None
    status = PUBLISHED if accuracy is not None and accuracy >= GATE_MINIMUM else FAILED_GATE
    current.unionByName(registry_row(spark, classifier, status)).write.parquet(f"{registry}/version={number + 1}")
    stated = F.when(F.col("model_id") == classifier.model_id, F.lit(accuracy).cast("double"))
    return newest_version(spark, registry)[0].select(
        "model_id", "model_name", "version", "status", "family", "feature_order", "labels", "coefficients", "intercepts", stated.alias("accuracy"))


def measurement_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of usable specimens that don't fit their class, and what may have gone wrong."""
    path = fresh_dir(spark, "specimens")
    clean_specimens(read_table(spark, root, "measurements")).where("reason IS NULL").write.parquet(path)
    return misfit_values(spark.read.parquet(path))


def suspected_mislabels(spark: SparkSession, root: str) -> DataFrame:
    """Judge every specimen's label by a model fitted without its fold."""
    specimens = usable_specimens(spark, root, F.lit(True))
    models = side_by_side(lambda fold: specimens.fit(F.col("fold") != fold, replace(MULTINOMIAL, tol=1e-9)), range(N_FOLDS))
    judged = None
    for fold, model in enumerate(models):
        part = specimens.predict(F.col("fold") == fold, model)
        judged = part if judged is None else judged.unionByName(part)
    suspect = F.coalesce(F.col("predicted_label") != F.col("label"), F.lit(False))
    return judged.select("sample_id", "fold", "label", "predicted_label", F.col("label_probability").alias("probability"), suspect.alias("suspect"))
