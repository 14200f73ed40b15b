"""Shared work folders for checkpoints, written tables and model artifacts.

Jobs that cut lineage, keep streaming state or write intermediate tables must do
so on storage every executor sees. The cluster names that storage in
``spark.checkpoint.dir``. Only a local-mode session (one machine, as in tests)
without that setting gets a fresh folder of its own, created once per session
and registered as the checkpoint directory; a cluster session without it is
refused, since a machine-local folder is not visible to the other executors
and would not survive losing one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Makes Spark delete a query's shuffle files as soon as it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_passing: ContextVar[list[str] | None] = ContextVar("passing_folders", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder all work files of this session go under."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage every executor shares")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabclass-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, unique to this call."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    return path


@contextmanager
def passing_folders(spark: SparkSession) -> Iterator[None]:
    """Delete what is written to new work folders inside this block when it ends.

    For steps whose result is written elsewhere before the block ends: a DataFrame made
    inside can't be read afterwards.
    """
    paths: list[str] = []
    before = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def written_alone(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make`` returns to a work folder and read it back, leaving nothing else on disk.

    Work tables that ``make`` wrote and the shuffle files of its queries are deleted, so a
    job of many steps needs no more disk afterwards than its result takes.
    """
    path = fresh_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with passing_folders(spark):
            make().write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
