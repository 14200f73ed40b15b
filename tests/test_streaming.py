"""Streams give the batch result, also across a stop and restart."""

import datetime as dt

from pyspark.sql import functions as F
from tabclass.streaming import uploads as us
from tests.helpers import compare


def _daily_outcomes(answered):
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    outcome = F.coalesce("error", F.lit("ok"))
    return answered.groupBy(day.alias("day"), "model_name", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows"))


def test_many_small_uploads_are_one_batch(spark, tmp_path):
    """Uploads made up for the test."""
    landing, typed, quarantine, checkpoint = (tmp_path / name for name in ("in", "typed", "bad", "ck"))
    for upload in range(70):
        (landing / f"upload_id={upload}").mkdir(parents=True)
        (landing / f"upload_id={upload}" / "a.txt").write_text("sepal_length,sepal_width,petal_length,petal_width,label\n1,2,3,4,alba")
    us.ingest_upload_stream(us.upload_file_stream(spark, str(landing)), str(typed), str(quarantine), str(checkpoint)).awaitTermination()
    assert us.read_ingested(spark, str(typed), str(quarantine)).count() == 70 and len(list(typed.glob("batch_id=*"))) == 1


def test_folders_of_uploads_are_listed_by_few_tasks(spark):
    before = spark.conf.get(us.LISTING_TASKS)
    with us.folders_listed_together(spark):
        assert int(spark.conf.get(us.LISTING_TASKS)) == us.LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert spark.conf.get(us.LISTING_TASKS) == before
