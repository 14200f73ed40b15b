"""Physical plans: scoring is one scan with no shuffle and no Python, and scans
read only the columns a job needs."""

from tabclass.operators.registry import load_registry
from tabclass.operators.requests import answer_requests
from tabclass.operators.scoring import score_models
from tabclass.plans import profiling, serving
from tabclass.sources.tables import read_table
from tabclass.sources.versions import newest_version


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_scoring_has_no_shuffle_or_python(spark, sf0001):
    scored = score_models(read_table(spark, sf0001, "measurements"), read_table(spark, sf0001, "model_versions"), keep=["sample_id"])
    scored.collect()  # adaptive plans are final once they have run
    plan = _plan(scored)
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
    # only the key and the four measurements are read
    read = next(line for line in plan.split("\n") if "measurements.parquet" in line)
    read = read[read.index("ReadSchema"):]
    assert "species" not in read and "site" not in read and "sepal_length" in read


def test_request_scoring_has_no_shuffle_or_python(spark, sf0001):
    reg = load_registry(read_table(spark, sf0001, "model_versions"))
    plan = _plan(answer_requests(read_table(spark, sf0001, "requests"), reg))
    assert "Exchange" not in plan and "BroadcastHashJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_one_row_per_key_reductions_combine_before_the_shuffle(spark, sf0001):
    from tabclass.operators.curation import latest_per_specimen
    from tabclass.operators.requests import first_logged

    for df, partial in (
        (first_logged(read_table(spark, sf0001, "requests")), "partial_min"),
        (latest_per_specimen(read_table(spark, sf0001, "measurements")), "partial_max"),
    ):
        plan = _plan(df)
        # the partial aggregate sits below (is printed after) the shuffle
        assert partial in plan and plan.index("Exchange hashpartitioning") < plan.index(partial)


def test_hot_key_holding_a_third_of_the_rows(spark, sf0001):
    """A request id repeated for a third of the log still yields one correct row."""
    from pyspark.sql import functions as F

    from tabclass.operators.requests import first_logged

    reqs = read_table(spark, sf0001, "requests")
    n = reqs.count()
    hot_id = reqs.agg(F.min("request_id")).first()[0]
    # every third row is rewritten to the same request id, made up for the test
    ranked = reqs.withColumn("_i", F.monotonically_increasing_id())
    skewed = ranked.withColumn(
        "request_id", F.when(F.col("_i") % 3 == 0, F.lit(hot_id)).otherwise(F.col("request_id"))
    ).drop("_i").cache()
    out = first_logged(skewed.repartition(8))
    hot = out.where(F.col("request_id") == hot_id).collect()
    assert len(hot) == 1
    expected = skewed.where(F.col("request_id") == hot_id).orderBy("logged_at", "received_at").first()
    assert (hot[0].logged_at, hot[0].received_at) == (expected.logged_at, expected.received_at)
    assert out.count() == skewed.select("request_id").distinct().count()
    assert skewed.where(F.col("request_id") == hot_id).count() >= n // 3
    skewed.unpersist()


def test_upsert_updates_the_given_table_and_repeats_without_change(spark, odd, tmp_path):
    table = str(tmp_path / "curated")
    first = profiling.upsert_latest_measurements(spark, odd, table).collect()
    again = profiling.upsert_latest_measurements(spark, odd, table).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(newest_version(spark, table)[0].collect()) == len(first) and newest_version(spark, table)[1] == 2


def test_shares_of_a_model_without_traffic_are_null(spark, odd, tmp_path):
    for name in ("model_versions", "measurements", "requests"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        (rows.limit(0) if name == "requests" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    shares = serving.prediction_vs_training_shares(spark, str(tmp_path)).collect()
    assert shares and all(row.served_share is None and row.served_n == 0 for row in shares)
