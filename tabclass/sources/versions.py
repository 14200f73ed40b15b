"""Tables whose versions lie in folders ``version=1``, ``version=2`` and so on."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

VERSION = re.compile(r"/version=(\d+)/")


def newest_version(spark: SparkSession, path: str, below: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest version of a table, older than ``below`` if given, and its number; (None, 0) where there is none yet."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None, 0
        raise
    numbers = {int(found[1]) for found in map(VERSION.search, files) if found}
    newest = max((number for number in numbers if below is None or number < below), default=0)
    return (spark.read.parquet(f"{path}/version={newest}"), newest) if newest else (None, 0)
