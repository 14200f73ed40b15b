"""CSV uploads landing in a folder, ingested as a stream of whole files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabclass.sources.uploads import INGESTED_COLUMNS, parse_whole_files

LANDING_SCHEMA = "value string, upload_id bigint"
FILES_PER_TRIGGER = 10_000  # uploads are small files, and a micro-batch takes seconds however few it has

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders while a stream of uploads is read.

    Every upload has a folder of its own, and Spark lists up to 10,000 folders by one task
    each, which costs far more than the listing. The session's setting is put back afterwards.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def upload_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """One row per landed file (its whole text); files sit in ``upload_id=<id>`` folders."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(folder)
    )


def ingest_upload_stream(files: DataFrame, typed: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Typed rows to ``typed``, rejected lines with reason and raw text to
    ``quarantine``; each micro-batch writes its own folder in both, with
    overwrite, so a replayed batch never duplicates lines."""
    parsed = parse_whole_files(files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("error").isNull()).drop("raw_line").write.mode("overwrite").parquet(f"{typed}/batch_id={batch_id}")
            batch.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, typed: str, quarantine: str) -> DataFrame:
    cols = list(INGESTED_COLUMNS)
    return spark.read.parquet(typed).select(*cols).unionByName(spark.read.parquet(quarantine).select(*cols))
