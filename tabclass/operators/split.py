"""Train/test splits.

The keyed split puts a row in test when bucket(key) >= 8000 (see
``tabclass.functions.hashing``): a pure function of the key, so it needs no
sort, no shuffle and no state, survives repartitioning and recomputation, and
keeps every row of one key on one side. The keyless split is MLlib's
``randomSplit``: seeded, approximate, and tied to the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.functions.hashing import TRAIN_BUCKETS, split_bucket

SEED = 42
WEIGHTS = (0.8, 0.2)


def with_keyed_split(df: DataFrame, key: Column, bucket_col: str = "bucket", part_col: str = "part") -> DataFrame:
    bucket = split_bucket(key)
    return df.withColumn(bucket_col, bucket).withColumn(
        part_col, F.when(F.col(bucket_col) < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(df: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> list[DataFrame]:
    return df.randomSplit(list(weights), seed=seed)


def labelled_random_split(df: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Every row once, with part 'train' or 'test' from a seeded random split."""
    train, test = random_split(df, weights, seed)
    return train.withColumn("part", F.lit("train")).unionByName(test.withColumn("part", F.lit("test")))
