"""Read the named Parquet tables of a data folder with their declared schemas.

Reading with a declared schema skips inference, binds columns by name and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.schemas import DECLARED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet``; tables with a declared schema are read with it."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch table read as fewer partitions than the cluster has cores.

    A file with a single row group is read by one task; before CPU-heavy work
    (JSON parsing, scoring, text features) its rows are spread over all cores.
    Tables read as many partitions, as large ones are, pass through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
