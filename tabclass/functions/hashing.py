"""Reproducible split buckets.

bucket(k) = first 8 hex digits of md5('42:' || k) read as an unsigned integer,
modulo 10000. Rows with the same key share a bucket whatever the partitioning,
so a keyed split needs no sort or shuffle and is stable across reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = "42"
TRAIN_BUCKETS = 8000  # buckets [0, 8000) train, [8000, 10000) test: the 80/20 split
N_BUCKETS = 10000


def bucket_of_text(key_text: Column, seed: str = SPLIT_SEED) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % N_BUCKETS).cast("int")


def split_bucket(key: Column, seed: str = SPLIT_SEED) -> Column:
    """Bucket of an integer key written in decimal."""
    return bucket_of_text(key.cast("string"), seed)


def is_test_bucket(bucket: Column) -> Column:
    return bucket >= F.lit(TRAIN_BUCKETS)
