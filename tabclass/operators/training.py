"""Fitting and evaluating logistic regression with MLlib.

MLlib's solver is distributed: each iteration broadcasts the coefficients and
tree-aggregates gradients, so only K x d numbers ever sit on the driver. It caches
the blocks of rows that it passes over for the duration of a fit.

Every iteration compares every row with every class. Where labels are free text, their
number grows with the table, so equal rows are first counted (``tally``) and then
fitted and judged as one row of that weight, which has the same optimum.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.functions.linear import LinearClassifier
from tabclass.schemas import FEATURES

log = logging.getLogger(__name__)

MAX_ITER = 10  # the training job's iteration budget
CONVERGED_ITER = 300  # "to convergence": enough iterations to reach a 1e-12 tolerance
CONVERGED_TOL = 1e-12
WEIGHT = "weight"
MANY_CLASSES = 256  # from here on a pass over few rows takes long enough to be worth more tasks
TASKS_PER_CORE = 4
BLOCK_MARGINS = 1 << 18  # margins of a block of rows, one for each row and class: 2 MB, which a core's cache holds


@dataclass(frozen=True)
class FitSettings:
    max_iter: int = MAX_ITER
    tol: float = 1e-6
    family: str = "auto"
    reg_param: float = 0.0
    aggregation_depth: int = 2


CONVERGED = FitSettings(max_iter=CONVERGED_ITER, tol=CONVERGED_TOL, family="multinomial")


def logistic_regression(settings: FitSettings = FitSettings(), features_col: str = "features", label_col: str = "indexed_label") -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        maxIter=settings.max_iter,
        tol=settings.tol,
        family=settings.family,
        regParam=settings.reg_param,
        elasticNetParam=0.0,
        aggregationDepth=settings.aggregation_depth,
    )


def tally(rows: DataFrame, *keys: str, features_col: str = "features", label_col: str = "indexed_label") -> DataFrame:
    """Equal rows as one, with their number in ``weight``; rows that differ in ``keys`` stay apart."""
    return rows.groupBy(*keys, features_col, label_col).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT))


def block_megabytes(n_classes: int, n_features: int) -> float:
    """The size of blocks whose rows have ``BLOCK_MARGINS`` margins in all.

    MLlib holds the margins of a whole block, so blocks of a fixed size would need memory in
    proportion to the number of classes.
    """
    rows = max(BLOCK_MARGINS // max(n_classes, 1), 1)
    return min(rows * 8 * (n_features + 2) / (1 << 20), 1.0)


def fitting_tasks(cores: int, n_classes: int) -> int:
    """How many tasks a pass of the solver needs at least to keep all cores busy.

    With many classes a task takes long however few bytes it reads, so one task more than
    there are cores would double the time of every pass. Several for each core even that out.
    """
    return cores * (TASKS_PER_CORE if n_classes >= MANY_CLASSES else 1)


def fit(
    train: DataFrame,
    settings: FitSettings = FitSettings(),
    features_col: str = "features",
    label_col: str = "indexed_label",
    n_classes: int = 1,
    n_features: int = len(FEATURES),
) -> LogisticRegressionModel:
    """Fit on features and label, and on the weight of rows that have been counted by ``tally``.

    The solver passes over the input once per iteration, so an input read as
    fewer partitions than ``fitting_tasks`` (a file with one row group, a small
    filtered table, counted rows) is spread over the cores once.
    """
    weighted = WEIGHT in train.columns
    narrow = train.select(features_col, label_col, *([WEIGHT] if weighted else []))
    tasks = fitting_tasks(train.sparkSession.sparkContext.defaultParallelism, n_classes)
    if narrow.rdd.getNumPartitions() < tasks:
        narrow = narrow.repartition(tasks)
    solver = logistic_regression(settings, features_col, label_col).setMaxBlockSizeInMB(block_megabytes(n_classes, n_features))
    return (solver.setWeightCol(WEIGHT) if weighted else solver).fit(narrow)


def to_classifier(model: LogisticRegressionModel, labels: Sequence[str], feature_order: Sequence[str]) -> LinearClassifier:
    """The fitted parameters as a ``LinearClassifier`` (labels by class index)."""
    if model.numClasses == 2 and not _is_multinomial(model):
        return LinearClassifier(
            family="binomial",
            feature_order=tuple(feature_order),
            labels=tuple(labels[:2]),
            coefficients=tuple(float(v) for v in model.coefficients.toArray()),
            intercepts=(float(model.intercept),),
        )
    matrix = model.coefficientMatrix.toArray()
    # A model of one class has an infinite intercept; any finite one gives the same answers.
    intercepts = model.interceptVector.toArray() if model.numClasses > 1 else [0.0]
    return LinearClassifier(
        family="multinomial",
        feature_order=tuple(feature_order),
        labels=tuple(labels[: model.numClasses]),
        coefficients=tuple(float(v) for row in matrix for v in row),
        intercepts=tuple(float(v) for v in intercepts),
    )


def _is_multinomial(model: LogisticRegressionModel) -> bool:
    return model.coefficientMatrix.numRows > 1


def prediction_accuracy(scored: DataFrame, label_col: str = "indexed_label", prediction_col: str = "prediction") -> float | None:
    """Share of rows whose predicted index equals the label; None on no rows."""
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(prediction_col) == F.col(label_col)).cast("double")).alias("accuracy"),
    ).first()
    return row.accuracy if row.n else None


def judged_accuracy(model: LogisticRegressionModel, tallied: DataFrame, label_col: str = "indexed_label") -> float | None:
    """Share of the counted rows (``tally``) that a model predicts right; None on no rows."""
    plain = model.copy().setRawPredictionCol("").setProbabilityCol("")  # no row has to carry a number for every class
    right = F.col(plain.getPredictionCol()) == F.col(label_col)
    row = plain.transform(tallied).agg(F.sum(WEIGHT).alias("n"), F.sum(F.when(right, F.col(WEIGHT)).otherwise(0.0)).alias("right")).first()
    return row.right / row.n if row.n else None


def report_accuracy(name: str, value: float | None) -> str:
    text = "n/a" if value is None else f"{value:.4f}"
    log.info("%s held-out accuracy: %s", name, text)
    return text


def save_pipeline(stages: list, path: str) -> PipelineModel:
    """Save indexer, assembler and classifier as one artifact, replacing the target."""
    model = PipelineModel(stages=stages)
    model.write().overwrite().save(path)
    return model
