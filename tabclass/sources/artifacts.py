"""Classifier artifacts: one folder per model version holding its parameters.

Artifacts are Parquet files under ``root/model_name=<name>/version=<version>``, written
and read for all models at once, so doubles survive bit for bit and a registry of any
size takes one job. Writing replaces whatever was in a version's folder and leaves the
other versions alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTIFACT_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("feature_order", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercepts", T.ArrayType(T.DoubleType())),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
    ]
)


def save_models(models: DataFrame, root: str) -> None:
    """Write every registry row as the artifact of its version."""
    rows = models.select(*ARTIFACT_SCHEMA.fieldNames())
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("model_name", "version").parquet(root)


def load_models(spark: SparkSession, root: str) -> DataFrame:
    """The parameters of all artifacts under ``root``."""
    return spark.read.schema(ARTIFACT_SCHEMA).parquet(root)
