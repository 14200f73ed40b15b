"""Request parsing, model resolution and scoring of the request log."""

import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from tabclass.operators.registry import load_registry
from tabclass.operators.requests import (
    answer_requests,
    answer_requests_by_join,
    first_logged,
    parse_request_bodies,
    response_text,
)
from tabclass.plans import serving
from tabclass.sources.tables import read_table
from tabclass.schemas import MODEL_VERSIONS, REQUESTS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

# Payloads made up for the test, one per behaviour.
WHOLE = '{"sepal_length":4.6,"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}'
PAYLOADS = [
    ('{"sepal_length":4.6,"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', None),
    ('{"petal_width":"0.2", "sepal_length":5, "sepal_width":"2.8", "petal_length":1.9, "extra":7}', None),
    ('\n  {"sepal_length":1e0,\n "sepal_width":-1.5, "petal_length":0, "petal_width":"2E-1"}\n', None),
    ('{"sepal\\u005flength":4.6,"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', None),
    ('{"sepal_length":4.6,"sepal_width":2.8,"petal_length":1.9}', "missing_feature"),
    ('{"sepal_length":4.6,"sepal_width":null,"petal_length":1.9,"petal_width":0.2}', "missing_feature"),
    ('{"SEPAL_LENGTH":4.6,"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "missing_feature"),
    ('{"features":{"sepal_length":4.6,"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}}', "missing_feature"),
    ('{"sepal_length":"abc","petal_length":1.9,"petal_width":0.2}', "missing_feature"),
    ('{"sepal_length":"abc","sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":true,"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":"NaN","sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":"-Infinity","sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":"","sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":"4.6cm","sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":1e400,"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":{"v":1},"sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('{"sepal_length":4.6,"sepal_wi', "malformed_json"),
    ("[4.6, 2.8, 1.9, 0.2]", "malformed_json"),
    ("{'sepal_length':4.6,'sepal_width':2.8,'petal_length':1.9,'petal_width':0.2}", "malformed_json"),
    (WHOLE + " xyz", "malformed_json"),
    (WHOLE + WHOLE, "malformed_json"),
    (WHOLE + "}", "malformed_json"),
    (WHOLE + "," + WHOLE, "malformed_json"),
    ('{"sepal_length":"4.6\\n","sepal_width":2.8,"petal_length":1.9,"petal_width":0.2}', "invalid_number"),
    ('"just text"', "malformed_json"),
    ("", "malformed_json"),
]


def _requests(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(request_id=i, received_at=T0, logged_at=T0, caller="c", model_name="m",
                    model_version=None, payload=None, features=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in REQUESTS.fields))
    return spark.createDataFrame(full, REQUESTS)


def test_parse_requests_names_every_fault(spark):
    df = _requests(spark, [{"payload": p} for p, _ in PAYLOADS] + [{"features": [1.0, 2.0, 3.0, 4.0]}])
    out = {r.request_id: r for r in parse_request_bodies(df).collect()}
    assert len(out) == len(PAYLOADS)  # rows without a JSON body are not parsed
    for i, (_, expected) in enumerate(PAYLOADS):
        assert out[i].error == expected, (PAYLOADS[i][0], out[i].error)
        values = [out[i].sepal_length, out[i].sepal_width, out[i].petal_length, out[i].petal_width]
        assert all(v is None for v in values) == (expected is not None)
    assert [out[1].sepal_length, out[1].sepal_width] == [5.0, 2.8]
    assert [out[2].sepal_length, out[2].sepal_width, out[2].petal_length, out[2].petal_width] == [1.0, -1.5, 0.0, 0.2]


def _registry_frame(spark):
    rows = [
        # two-feature multinomial, published
        (1, "two", 1, T0, "published", "multinomial", ["petal_width", "petal_length"], ["a", "b", "c"],
         [1.0, 0.0, 0.0, 1.0, -1.0, -1.0], [0.0, 0.5, 0.0]),
        # newer published version with a coefficient missing: chosen, then invalid
        (2, "two", 2, T0, "published", "multinomial", ["petal_width", "petal_length"], ["a", "b", "c"],
         [1.0, 0.0, 0.0, 1.0, -1.0], [0.0, 0.5, 0.0]),
        (3, "bin", 1, T0, "published", "binomial", ["sepal_length", "sepal_width", "petal_length", "petal_width"],
         ["x", "y"], [1.0, -1.0, 0.5, 0.0], [-2.0]),
        (4, "bin", 5, T0, "candidate", "binomial", ["sepal_length", "sepal_width", "petal_length", "petal_width"],
         ["y", "x"], [-1.0, 1.0, -0.5, 0.0], [2.0]),
    ]
    return spark.createDataFrame(rows, MODEL_VERSIONS)


def _softmax_prediction(margins):
    top = max(margins)
    exps = [math.exp(m - top) for m in margins]
    k = margins.index(top)
    return k, exps[k] / sum(exps)


def test_score_request_log_resolves_models_and_isolates_faults(spark):
    registry = load_registry(_registry_frame(spark))
    ok_body = '{"sepal_length":5.0,"sepal_width":3.0,"petal_length":1.5,"petal_width":0.2}'
    rows = [
        {"model_name": "bin", "payload": ok_body},                      # 0 served version 1
        {"model_name": "Bin", "payload": ok_body},                      # 1 case matters
        {"model_name": "bin", "model_version": 99, "payload": ok_body}, # 2 no such version
        {"model_name": "two", "payload": ok_body},                      # 3 served v2 is broken
        {"model_name": "two", "model_version": 1, "payload": '{"petal_width":0.2,"petal_length":1.5}'},  # 4
        {"model_name": "two", "model_version": 1, "features": [None, 3.0, 1.5, 0.2]},  # 5 unused null
        {"model_name": "bin", "features": [5.0, 3.0, 1.5]},             # 6 wrong length
        {"model_name": "bin", "features": None},                        # 7 missing input
        {"model_name": "bin", "features": [5.0, None, 1.5, 0.2]},       # 8 missing feature
        {"model_name": "bin", "features": [5.0, float("nan"), 1.5, 0.2]},  # 9 invalid number
        {"model_name": "bin", "model_version": 5, "features": [5.0, 3.0, 1.5, 0.2]},  # 10 pinned candidate
        {"model_name": "bin", "payload": "{oops"},                      # 11 malformed
        {"model_name": "nope", "payload": "{oops"},                     # 12 model errors come first
    ]
    out = {r.request_id: r for r in answer_requests(_requests(spark, rows), registry).collect()}
    errors = [out[i].error for i in range(len(rows))]
    assert errors == [None, "unknown_model", "unknown_model", "invalid_model", None, None, "wrong_length",
                      "missing_input", "missing_feature", "invalid_number", None, "malformed_json", "unknown_model"]
    assert [out[i].served_version for i in (0, 1, 3, 4, 10)] == [1, None, 2, 1, 5]
    # binomial: m = 5 - 3 + 0.75 - 2 = 0.75 > 0, so class 1 ('y')
    p1 = 1 / (1 + math.exp(-0.75))
    assert (out[0].prediction, out[0].predicted_label) == (1, "y")
    assert out[0].probability == pytest.approx(p1, rel=1e-12)
    # candidate has reversed labels and negated parameters: same label, index 0
    assert (out[10].prediction, out[10].predicted_label) == (0, "y")
    # two-feature model reads petal_width then petal_length
    k, p = _softmax_prediction([0.2, 1.5 + 0.5, -0.2 - 1.5])
    assert (out[4].prediction, out[4].probability) == (k, pytest.approx(p, rel=1e-12))
    assert out[5].prediction == k
    for i in (1, 2, 3, 6, 7, 8, 9, 11, 12):
        assert out[i].prediction is None and out[i].predicted_label is None and out[i].probability is None


def test_responses_are_compact_json(spark):
    registry = load_registry(_registry_frame(spark))
    ok_body = '{"sepal_length":5.0,"sepal_width":3.0,"petal_length":1.5,"petal_width":0.2}'
    df = answer_requests(_requests(spark, [{"model_name": "bin", "payload": ok_body}, {"model_name": "zz"}]), registry)
    texts = [r.t for r in df.select(response_text(df).alias("t")).orderBy("request_id").collect()]
    assert texts == ['{"prediction":1,"species":"y"}', '{"error":"unknown_model"}']
    assert json.loads(texts[0]) == {"prediction": 1, "species": "y"}


def test_first_logged_keeps_one_deterministic_row(spark):
    later = T0 + dt.timedelta(minutes=1)
    rows = [
        {"request_id": 7, "logged_at": later, "payload": "a"},
        {"request_id": 7, "logged_at": T0, "received_at": later, "payload": "b"},
        {"request_id": 7, "logged_at": T0, "received_at": T0, "payload": "c"},
        {"request_id": 7, "logged_at": T0, "received_at": T0, "payload": None, "features": [1.0]},
        {"request_id": 7, "logged_at": T0, "received_at": T0, "payload": None, "features": [1.0]},
        {"request_id": 8, "logged_at": later, "payload": "z"},
    ]
    out = {r.request_id: r for r in first_logged(_requests(spark, rows).repartition(3)).collect()}
    assert sorted(out) == [7, 8]
    assert (out[7].logged_at, out[7].received_at, out[7].payload, out[7].features) == (T0, T0, None, [1.0])
    assert out[8].payload == "z"


def _same_rows(left, right):
    """Equal as multisets of rows (repeated request ids included)."""
    assert left.columns == right.columns
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    return True


def test_joined_registry_gives_the_compiled_answers(spark):
    ok_body = '{"sepal_length":5.0,"sepal_width":3.0,"petal_length":1.5,"petal_width":0.2}'
    rows = [
        {"model_name": "bin", "payload": ok_body},
        {"model_name": "Bin", "payload": ok_body},
        {"model_name": "bin", "model_version": 99, "payload": ok_body},
        {"model_name": "bin", "model_version": 0, "payload": ok_body},
        {"model_name": "two", "payload": ok_body},
        {"model_name": "two", "model_version": 1, "payload": '{"petal_width":0.2,"petal_length":1.5}'},
        {"model_name": "two", "model_version": 1, "features": [None, 3.0, 1.5, 0.2]},
        {"model_name": "two", "model_version": 1, "features": [float("inf"), 3.0, 1.5, 0.2]},
        {"model_name": "bin", "features": [5.0, 3.0, 1.5]},
        {"model_name": "bin", "features": None},
        {"model_name": "bin", "features": [5.0, float("nan"), 1.5, 0.2]},
        {"model_name": "bin", "model_version": 5, "features": [5.0, 3.0, 1.5, 0.2]},
        {"model_name": "bin", "payload": "{oops"},
        {"model_name": None, "payload": ok_body},
    ]
    registry_frame = _registry_frame(spark)
    reqs = _requests(spark, rows)
    compiled = answer_requests(reqs, load_registry(registry_frame))
    joined = answer_requests_by_join(reqs, registry_frame)
    assert _same_rows(joined, compiled)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_joined_registry_matches_on_the_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    registry_frame = read_table(spark, root, "model_versions")
    reqs = read_table(spark, root, "requests")
    compiled = answer_requests(reqs, load_registry(registry_frame))
    assert _same_rows(answer_requests_by_join(reqs, registry_frame), compiled)


def test_joined_registry_is_broadcast_when_its_bound_fits(spark, sf0001):
    registry_frame = read_table(spark, sf0001, "model_versions")
    plan = answer_requests_by_join(read_table(spark, sf0001, "requests"), registry_frame)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_joined_registry_past_the_broadcast_bound_shuffles_and_agrees(spark, odd):
    registry_frame = read_table(spark, odd, "model_versions")
    reqs = read_table(spark, odd, "requests")
    compiled = answer_requests(reqs, load_registry(registry_frame))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = answer_requests_by_join(reqs, registry_frame)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert _same_rows(joined, compiled)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_arrays_are_checked_whole_whatever_the_model_uses(spark, tmp_path):
    _registry_frame(spark).write.parquet(str(tmp_path / "model_versions.parquet"))
    arrays = [[4.6, 2.8, 1.9, 0.2], [None, 2.8, 1.9, 0.2], [4.6, float("nan"), 1.9, 0.2], [4.6, 2.8, 1.9], None]
    rows = [{"model_name": "two", "model_version": 1, "features": a} for a in arrays]
    _requests(spark, rows).write.parquet(str(tmp_path / "requests.parquet"))
    errors = {r.request_id: r.error for r in serving.score_arrays(spark, str(tmp_path)).collect()}
    assert errors == {0: None, 1: "missing_feature", 2: "invalid_number", 3: "wrong_length", 4: "missing_input"}


def test_repeated_and_many_registry_rows_fail_nothing(spark):
    versions = _registry_frame(spark)
    many = versions.where("model_id = 3").crossJoin(spark.range(3000)).withColumns({
        "model_id": F.col("id") + 100, "version": F.col("id").cast("int") + 10}).drop("id")
    registry = versions.union(many).union(versions.where("model_id = 3").withColumn("model_id", F.lit(9).cast("long")))
    out = answer_requests_by_join(_requests(spark, [{"model_name": "bin", "model_version": v, "payload": WHOLE} for v in (1, 2500)]), registry).collect()
    assert sorted((r.request_id, r.error) for r in out) == [(0, None), (1, None)]


def test_text_behind_a_json_object_is_malformed(spark):
    """Bodies made up to look like the parser's own frame."""
    body = '{"sepal_length": 1, "sepal_width": 2, "petal_length": 3, "petal_width": 4}'
    bodies = [body, f" {body}\n", f'{body},"end"] junk', f"{body}]", f"{body},{body}", f'{body},{{"_end":"x"}}] junk', f"{body}],[{body}", f"[{body}]", "null", "5", '"x"', "", body[:-1]]
    rows = _requests(spark, [{"request_id": i, "payload": text} for i, text in enumerate(bodies)])
    errors = {row.request_id: row.error for row in parse_request_bodies(rows).collect()}
    assert [errors[i] for i in range(len(bodies))] == [None, None] + ["malformed_json"] * (len(bodies) - 2)


def test_a_null_element_is_named_before_an_invalid_one(spark, tmp_path):
    from tabclass.plans.serving import score_arrays

    _registry_frame(spark).write.parquet(f"{tmp_path}/model_versions.parquet")
    inputs = [[float("nan"), None, 1.0, 1.0], [1.0, 1.0, None, float("inf")], [None], None, [1.0, 2.0, 3.0, float("nan")]]
    rows = [{"request_id": i, "model_name": "bin", "features": values} for i, values in enumerate(inputs)]
    _requests(spark, rows).write.parquet(f"{tmp_path}/requests.parquet")
    errors = {row.request_id: row.error for row in score_arrays(spark, str(tmp_path)).collect()}
    assert [errors[i] for i in range(len(inputs))] == ["missing_feature", "missing_feature", "wrong_length", "missing_input", "invalid_number"]


def test_scoring_code_is_short_enough_to_be_compiled(spark, sf0001, capsys):
    answers = answer_requests_by_join(read_table(spark, sf0001, "requests"), read_table(spark, sf0001, "model_versions"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows no generated code
    try:
        answers.select("*").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8_000  # the JVM only interprets longer methods
