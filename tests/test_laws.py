"""Properties the jobs promise, checked on the sf0.01 tables: accuracy floors,
converged fits against their closed form, approximation error bounds and the
publication gate."""

import math

import duckdb
from pyspark.sql import functions as F

from tabclass.plans import models, profiling, serving
from tests.helpers import duckdb_rows


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {
        r[0]: (r[1], r[2])
        for r in duckdb_rows(
            sf001,
            "SELECT CAST(timezone('UTC', received_at) AS DATE), count(DISTINCT caller), count(DISTINCT request_id) "
            "FROM requests GROUP BY 1",
        )
    }
    for r in serving.approx_distinct_callers_daily(spark, sf001).collect():
        for est, true in ((r.approx_callers, exact[r.day][0]), (r.approx_requests, exact[r.day][1])):
            if true < 100:
                assert abs(est - true) <= 2
            else:
                assert abs(est - true) <= 0.05 * true


def test_approximate_quartiles_within_rank_error(spark, sf001):
    con = duckdb.connect()
    values = {}
    path = f"{sf001}/measurements.parquet"
    for f in ("sepal_length", "sepal_width", "petal_length", "petal_width"):
        for species, v in con.execute(
            f"SELECT species, {f} FROM '{path}' WHERE isfinite({f})"
        ).fetchall():
            values.setdefault((species, f), []).append(v)
    for r in profiling.approx_feature_quantiles(spark, sf001).collect():
        vs = sorted(values[(r.species, r.feature)])
        n = len(vs)
        assert r.n == n
        for p, a in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == a]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_responses_follow_the_log(spark, sf001):
    log = serving.score_request_log(spark, sf001).select("request_id", "received_at", "prediction", "predicted_label", "error")
    answers = serving.score_requests(spark, sf001)
    joined = log.join(answers, ["request_id", "received_at"])
    parsed = joined.select(
        "prediction", "predicted_label", "error",
        F.get_json_object("response", "$.prediction").cast("int").alias("p"),
        F.get_json_object("response", "$.species").alias("s"),
        F.get_json_object("response", "$.error").alias("e"),
    )
    bad = parsed.where(
        ~(F.col("prediction").eqNullSafe(F.col("p")) & F.col("predicted_label").eqNullSafe(F.col("s")) & F.col("error").eqNullSafe(F.col("e")))
    )
    assert bad.count() == 0
