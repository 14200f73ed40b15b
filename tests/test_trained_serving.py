"""Serving a model that was just trained, replaying traffic, and the review queue."""

import random

import pytest
from pyspark.sql import functions as F
from tabclass.operators.requests import answer_requests_by_join
from tabclass.plans import serving
from tabclass.sources.tables import read_table


def land(df, folder, parts, seed):
    """Write rows in random order as so many files."""
    dealt = df.withColumn("_part", F.floor(F.rand(seed) * parts)).cache()
    for part in range(parts):
        dealt.where(F.col("_part") == part).drop("_part").write.parquet(f"{folder}/part={part}")
        yield
    dealt.unpersist()


def test_replayed_rows_add_up(spark, odd):
    registry, log = read_table(spark, odd, "model_versions"), read_table(spark, odd, "requests")
    rows = serving.replay_candidates_on_traffic(spark, odd).collect()
    candidates = registry.where("status = 'candidate'").select("model_id", "model_name", "version").collect()
    assert {row.candidate_id for row in rows} <= {c.model_id for c in candidates}
    for candidate in candidates:
        traffic = log.where((F.col("model_name") == candidate.model_name) & F.col("model_version").isNull())
        pinned = answer_requests_by_join(traffic.withColumn("model_version", F.lit(candidate.version)), registry)
        outcome = F.coalesce("error", "predicted_label")
        want = {row.o: row.n for row in pinned.groupBy(outcome.alias("o")).agg(F.count("*").alias("n")).collect()}
        got = {}
        for row in rows:
            if row.candidate_id == candidate.model_id:
                got[row.candidate_outcome] = got.get(row.candidate_outcome, 0) + row.n_rows
        assert got == want
