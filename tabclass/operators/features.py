"""Feature preparation: column renaming, the label vocabulary, label indexing,
feature assembly and decoding, built on MLlib's StringIndexer and VectorAssembler.

The vocabulary is learned with one grouped count (partial aggregation per
partition, then a shuffle of one row per distinct label and partition), ranked by
count descending with ties in code-point order. Only the ranked labels reach the
driver, where they become a ``StringIndexerModel``; the model ships with the
plan, so indexing is a map-side lookup with no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.numeric import all_finite
from tabclass.schemas import FEATURES
from tabclass.sources.workspace import fresh_dir

CANONICAL_NAMES = {"species": "label"}
MAX_CLASSES = 100_000  # a vocabulary larger than this is not a set of classes


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = CANONICAL_NAMES) -> DataFrame:
    """Rename source columns to canonical names in one projection.

    A missing source column is ignored, and a source is left alone when its
    target already exists, so renaming never yields two columns of one name.
    """
    present = set(df.columns)
    effective = {s: t for s, t in mapping.items() if s in present and t not in present and s != t}
    return df.withColumnsRenamed(effective) if effective else df


def label_vocabulary(df: DataFrame, label_col: str) -> DataFrame:
    """label, n, indexed_label: non-null labels ranked by count, ties by code point."""
    counts = df.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per distinct label: the ranking window sees only the vocabulary.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("label").asc())) - 1
    return counts.select("label", "n", rank.cast("int").alias("indexed_label"))


def index_labels(df: DataFrame, label_col: str, vocabulary: DataFrame) -> DataFrame:
    """Add ``indexed_label`` by a join with the vocabulary; rows with a null or unseen label are skipped.

    The vocabulary may have any number of labels. It is written first, so that Spark knows
    its size and broadcasts it only if it is small.
    """
    path = fresh_dir(df.sparkSession, "vocabulary")
    vocabulary.select("label", "indexed_label").write.parquet(path)
    known = df.sparkSession.read.parquet(path).select(F.col("label").alias("_known"), F.col("indexed_label").cast("double").alias("indexed_label"))
    return df.join(known, df[label_col] == known["_known"]).drop("_known")


def vocabulary_list(df: DataFrame, label_col: str) -> list[str]:
    """The ranked labels on the driver, refusing a vocabulary that is not a class list."""
    rows = (
        label_vocabulary(df, label_col)
        .orderBy("indexed_label")
        .select("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels in {label_col!r}")
    return [r.label for r in rows]


def label_indexer(labels: Sequence[str], input_col: str, output_col: str = "indexed_label") -> StringIndexerModel:
    """Index labels by vocabulary position; rows with null or unseen labels are skipped."""
    return StringIndexerModel.from_labels(
        list(labels), inputCol=input_col, outputCol=output_col, handleInvalid="skip"
    )


def feature_assembler(
    feature_cols: Sequence[str] = FEATURES, output_col: str = "features", handle_invalid: str = "skip"
) -> VectorAssembler:
    """Pack numeric columns into one vector in list order; ``skip`` drops rows with a
    null or NaN input (infinite values pass, as MLlib defines it)."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=output_col, handleInvalid=handle_invalid)


def fit_preprocessor(
    df: DataFrame, label_col: str, feature_cols: Sequence[str] = FEATURES
) -> tuple[PipelineModel, list[str]]:
    """Learn the vocabulary on the table and compose indexer and assembler."""
    labels = vocabulary_list(df, label_col)
    model = PipelineModel(stages=[label_indexer(labels, label_col), feature_assembler(feature_cols)])
    return model, labels


def features_array(col: str = "features") -> Column:
    return vector_to_array(F.col(col), "float64")


def usable_rows(label: Column, feature_cols: Sequence[str] = FEATURES) -> Column:
    """A row a training job can use: a label and finite measurements."""
    return label.isNotNull() & all_finite(F.col(c) for c in feature_cols)


def decode(index: Column, labels: Sequence[str]) -> Column:
    """Label text at a 0-based class index; null for an index outside the vocabulary."""
    if not labels:
        return F.lit(None).cast("string")
    vocab = F.array(*[F.lit(v) for v in labels])
    return F.try_element_at(vocab, index.cast("int") + 1)
