"""Fits on several parts of one prepared table, run side by side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.operators.features import decode, label_indexer, vocabulary_list
from tabclass.operators.training import WEIGHT, FitSettings, logistic_regression, tally
from tabclass.schemas import FEATURES
from tabclass.sources.workspace import fresh_dir

SIDE_BY_SIDE = 8  # fits submitted at once; their jobs share the cluster
Part = TypeVar("Part")
Result = TypeVar("Result")


@dataclass(frozen=True)
class PreparedRows:
    """Labelled rows with ``features``, written once for many fits, and the classes of the rows that are fitted."""

    rows: DataFrame
    labels: list[str]

    def fit(self, where: Column, settings: FitSettings) -> LogisticRegressionModel | None:
        """Fit on the chosen rows, equal ones as one with their number as weight; None if there are none.

        MLlib caches what it reads for its own passes.
        """
        chosen = tally(label_indexer(self.labels, "label").transform(self.rows.where(where)))
        return None if chosen.isEmpty() else logistic_regression(settings).setWeightCol(WEIGHT).fit(chosen)

    def predict(self, where: Column, model: LogisticRegressionModel | None) -> DataFrame:
        """The chosen rows with ``predicted_label`` and ``label_probability``, the probability of their own label.

        Without a model both are null; a label the model has not seen has probability 0.
        """
        chosen = self.rows.where(where)
        if model is None:
            return chosen.withColumns({"predicted_label": F.lit(None).cast("string"), "label_probability": F.lit(None).cast("double")})
        classes = F.array(*[F.lit(label) for label in self.labels])
        own = F.get(vector_to_array("probability"), F.array_position(classes, F.col("label")).cast("int") - 1)
        scored = model.transform(chosen)
        return scored.select(
            *chosen.columns, decode(F.col("prediction"), self.labels).alias("predicted_label"), F.coalesce(own, F.lit(0.0)).alias("label_probability"))


def prepare_rows(df: DataFrame, fitted: Column, features: Sequence[str] = FEATURES) -> PreparedRows:
    """Write usable rows to the shared work folder and learn the classes of those that models are fitted on."""
    path = fresh_dir(df.sparkSession, "prepared")
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return PreparedRows(assembler.transform(rows), vocabulary_list(rows.where(fitted), "label"))


def side_by_side(task: Callable[[Part], Result], parts: Sequence[Part]) -> list[Result]:
    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        return list(pool.map(task, parts))


def share_right(predicted: DataFrame) -> tuple[int, int]:
    """How many rows there are, and how many are predicted right."""
    right = F.coalesce(F.col("predicted_label") == F.col("label"), F.lit(False))
    row = predicted.agg(F.count("*").alias("n"), F.count_if(right).alias("right")).first()
    return row.n, row.right
