"""Work folders."""

from pathlib import Path

from tabclass.sources.workspace import fresh_dir, passing_folders


def test_only_folders_made_inside_the_block_are_deleted(spark):
    kept = fresh_dir(spark, "kept")
    with passing_folders(spark):
        passing = fresh_dir(spark, "passing")
        fresh_dir(spark, "never-written")
        spark.range(3).write.parquet(passing)
        spark.read.parquet(passing).write.parquet(kept)
    later = fresh_dir(spark, "later")
    spark.range(2).write.parquet(later)
    assert not Path(passing).exists()
    assert spark.read.parquet(kept).count() == 3 and spark.read.parquet(later).count() == 2
