"""Registry validation, serving choice and the split rules."""

import datetime as dt

from pyspark.sql import functions as F

from tabclass.functions.hashing import split_bucket
from tabclass.operators.registry import check_registry, serving_versions
from tabclass.operators.split import labelled_random_split, with_keyed_split
from tabclass.schemas import MODEL_VERSIONS

T0 = dt.datetime(2026, 1, 1)
F4 = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def test_registry_problems_in_order(spark):
    rows = [
        (1, "m", 1, T0, "published", "multinomial", F4, ["a", "b"], [0.0] * 8, [0.0, 0.0]),
        (2, "m", 2, T0, "published", "Multinomial", F4, ["a", "b"], [0.0] * 8, [0.0, 0.0]),
        (3, "m", 3, T0, "retired", "multinomial", F4, ["a", "a"], [0.0] * 8, [0.0, 0.0]),
        (4, "m", 4, T0, "retired", "binomial", F4, ["a", "b", "c"], [0.0] * 4, [0.0]),
        (5, "m", 5, T0, "retired", "multinomial", ["sepal_length", "stem"], ["a", "b"], [0.0] * 4, [0.0, 0.0]),
        (6, "m", 6, T0, "retired", "multinomial", F4, ["a", "b"], [0.0] * 7, [0.0, 0.0]),
        (7, "m", 7, T0, "retired", "binomial", F4, ["a", "b"], [0.0, float("nan"), 0.0, 0.0], [0.0]),
        (8, "m", 8, T0, "retired", "binomial", F4, ["a", "b"], [0.0] * 4, [float("inf")]),
        (9, "m", 9, T0, "published", "binomial", F4, [], [0.0] * 4, [0.0]),
        (10, "n", 3, T0, "candidate", "binomial", F4, ["a", "b"], [0.0] * 4, [0.0]),
    ]
    df = spark.createDataFrame(rows, MODEL_VERSIONS)
    got = {r.model_id: r.problem for r in check_registry(df).collect()}
    assert got == {1: None, 2: "bad_family", 3: "bad_labels", 4: "bad_labels", 5: "bad_features",
                   6: "bad_shape", 7: "non_finite", 8: "non_finite", 9: "bad_labels", 10: None}
    served = {r.model_name: (r.served_version, r.model_id) for r in serving_versions(df).collect()}
    assert served == {"m": (9, 9)}  # highest published, even when broken; n has none


def test_bucket_matches_md5_rule(spark):
    import hashlib

    keys = [0, 1, 42, 72057595037930526, -5]
    got = [r.b for r in spark.createDataFrame([(k,) for k in keys], "k bigint").select(split_bucket(F.col("k")).alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 10000 for k in keys]
    assert got == want


def test_keyed_split_ignores_partitioning(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/measurements.parquet").select("sample_id", "recorded_at")
    a = sorted(tuple(r) for r in with_keyed_split(df, F.col("sample_id")).collect())
    b = sorted(tuple(r) for r in with_keyed_split(df.repartition(7), F.col("sample_id")).collect())
    assert a == b
    parts = with_keyed_split(df, F.col("sample_id")).groupBy("sample_id").agg(F.countDistinct("part").alias("p"))
    assert parts.where("p > 1").count() == 0


def test_random_split_is_disjoint_complete_and_repeatable(spark, sf001):
    df = spark.read.parquet(f"{sf001}/measurements.parquet").select("sample_id", "recorded_at")
    out = labelled_random_split(df)
    rows = sorted(tuple(r) for r in out.collect())
    assert sorted((s, t) for s, t, _ in rows) == sorted(tuple(r) for r in df.collect())
    n = len(rows)
    share = sum(1 for r in rows if r[2] == "test") / n
    assert abs(share - 0.2) <= 4 * (0.16 / n) ** 0.5
    assert rows == sorted(tuple(r) for r in labelled_random_split(df).collect())


def test_coefficient_drift_aligns_labels_and_features(spark, tmp_path):
    import os

    from tabclass.plans.models import model_coefficient_drift

    rows = [
        (1, "m", 1, T0, "published", "multinomial", ["petal_length", "sepal_length"], ["a", "b"],
         [1.0, 2.0, 3.0, 4.0], [0.0, 0.0]),
        # same model with features and labels in another order, coefficients moved by +0.5
        (2, "m", 2, T0, "published", "multinomial", ["sepal_length", "petal_length"], ["b", "a"],
         [4.5, 3.5, 2.5, 1.5], [0.0, 0.0]),
        (3, "m", 3, T0, "candidate", "multinomial", ["sepal_length", "petal_length"], ["b", "a"],
         [9.0, 9.0, 9.0, 9.0], [0.0, 0.0]),
        (4, "k", 1, T0, "published", "binomial", F4, ["x", "y"], [1.0, 0.0, 0.0, 0.0], [0.0]),
        (5, "k", 2, T0, "published", "binomial", F4, ["y", "x"], [-2.0, 0.0, 0.0, 0.0], [0.0]),
    ]
    root = str(tmp_path)
    spark.createDataFrame(rows, MODEL_VERSIONS).write.parquet(os.path.join(root, "model_versions.parquet"))
    got = {(r.model_name, r.label, r.feature): r for r in model_coefficient_drift(spark, root).collect()}
    assert len(got) == 4 + 8
    assert got[("m", "a", "petal_length")].change == 0.5 and got[("m", "b", "sepal_length")].change == 0.5
    assert (got[("m", "a", "petal_length")].from_version, got[("m", "a", "petal_length")].to_version) == (1, 2)
    assert got[("k", "y", "sepal_length")].coefficient_before == 1.0
    assert got[("k", "y", "sepal_length")].coefficient_after == 2.0
