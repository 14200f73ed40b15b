"""Serving jobs over the request log: parsing, scoring, responses, deduplication
and the traffic reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.functions.dates import utc_date, utc_week
from tabclass.functions.numeric import all_finite, is_finite
from tabclass.functions.payload import request_error, value_col, with_request_inputs
from tabclass.operators.registry import CANDIDATE, PUBLISHED, registry_problem, serving_versions, sound_models
from tabclass.operators.requests import (
    RESULT_COLUMNS,
    first_logged,
    answer_requests_by_join,
    parse_request_bodies,
    response_text,
)
from tabclass.operators.reviews import reviewed_classes
from tabclass.schemas import FEATURES
from tabclass.sources.tables import read_table, spread
from tabclass.sources.workspace import fresh_dir

TOP_CALLERS = 10
LATE_SECONDS = 600  # rows logged more than ten minutes after receipt are late
APPROX_RSD = 0.01


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "requests"))


def _answered(spark: SparkSession, root: str, requests: DataFrame, keep=()) -> DataFrame:
    return answer_requests_by_join(requests, read_table(spark, root, "model_versions"), keep=keep)


def answered_log(spark: SparkSession, root: str, keep=()) -> DataFrame:
    return _answered(spark, root, _requests(spark, root), keep=keep)


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    return parse_request_bodies(_requests(spark, root))


def score_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Score positional arrays; all four elements must be finite numbers, whatever the model uses."""
    reqs = _requests(spark, root).where(F.col("payload").isNull())
    values = F.col("features")
    faulty = (
        F.when(values.isNull(), F.lit("missing_input"))
        .when(F.size(values) != len(FEATURES), F.lit("wrong_length"))
        .when(F.exists(values, lambda v: v.isNull()), F.lit("missing_feature"))
        .when(F.exists(values, lambda v: ~is_finite(v)), F.lit("invalid_number"))
    )
    error = F.when(F.col("error").isin("unknown_model", "invalid_model"), F.col("error")).otherwise(faulty)
    return _answered(spark, root, reqs, keep=("features",)).select(
        "request_id", "received_at", F.when(error.isNull(), F.col("prediction")).alias("prediction"), error.alias("error")
    )


def score_request_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Score every logged request; scored rows and quarantined errors (with the raw
    input) are written in one pass, replacing any earlier run's output."""
    target = output or fresh_dir(spark, "request-scores")
    answered = answered_log(spark, root, keep=("payload", "features"))
    kind = F.when(F.col("error").isNull(), F.lit("scored")).otherwise(F.lit("quarantine"))
    answered.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(target)
    return spark.read.parquet(target).select(*RESULT_COLUMNS)


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    answered = answered_log(spark, root)
    return answered.select("request_id", "received_at", response_text(answered).alias("response"))


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    return first_logged(_requests(spark, root))


def _day(col: str = "received_at"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return utc_date(F.col(col)).alias("day")


def request_error_summary(spark: SparkSession, root: str) -> DataFrame:
    answered = answered_log(spark, root)
    return answered.groupBy(_day(), "model_name", F.coalesce("error", F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("request_id").alias("n_requests")
    )


def _distinct_scored(spark: SparkSession, root: str) -> DataFrame:
    return _answered(spark, root, first_logged(_requests(spark, root))).where(F.col("error").isNull())


def prediction_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    counts = _distinct_scored(spark, root).groupBy(_day(), "model_name", "served_version", "predicted_label").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("day", "model_name", "served_version"))
    return counts.withColumn("share", F.col("n") / total)


def caller_top_k(spark: SparkSession, root: str, k: int = TOP_CALLERS) -> DataFrame:
    per_caller = _requests(spark, root).groupBy(_day(), "caller").agg(
        F.countDistinct("request_id").alias("n_requests"), F.count(F.lit(1)).alias("n_rows")
    )
    # One row per day and caller: the ranking window sees the aggregate only.
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("n_requests").desc(), F.col("caller").asc()))
    return per_caller.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "caller", "n_requests", "n_rows"
    )


def retry_rate_by_caller(spark: SparkSession, root: str) -> DataFrame:
    reqs = _requests(spark, root)
    distinct_rows = reqs.groupBy(*reqs.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_request = distinct_rows.groupBy("caller", "request_id").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum("copies").alias("n_rows")
    )
    return per_request.groupBy("caller").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.sum((F.col("n_distinct") > 1).cast("bigint")).alias("n_retried"),
        (F.sum("n_rows") - F.sum("n_distinct")).cast("bigint").alias("n_double_writes"),
    )


def approx_distinct_callers_daily(spark: SparkSession, root: str) -> DataFrame:
    return _requests(spark, root).groupBy(_day()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("caller", APPROX_RSD).alias("approx_callers"),
        F.approx_count_distinct("request_id", APPROX_RSD).alias("approx_requests"),
    )


def log_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    delay = (F.unix_micros("logged_at") - F.unix_micros("received_at")) / F.lit(1e6)
    return _requests(spark, root).withColumn("delay", delay).groupBy(_day()).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("delay") > LATE_SECONDS).cast("bigint")).alias("n_late"),
        F.sum((F.col("delay") < 0).cast("bigint")).alias("n_negative"),
        F.max("delay").alias("max_delay_seconds"),
    )


def model_version_usage(spark: SparkSession, root: str) -> DataFrame:
    answered = answered_log(spark, root, keep=("model_version",))
    return answered.groupBy("model_name", "served_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("request_id").alias("n_requests"),
        F.sum(F.col("model_version").isNotNull().cast("bigint")).alias("n_pinned"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def _feature_stats(df: DataFrame, prefix: str, group=()) -> DataFrame:
    long = df.unpivot([*group], list(FEATURES), "feature", "value")
    return long.groupBy(*group, "feature").agg(
        F.count("value").alias(f"{prefix}_n"),
        F.avg("value").alias(f"{prefix}_mean"),
        F.stddev_samp("value").alias(f"{prefix}_std"),
    )


def serving_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Request measurement distributions per model name beside the training table's."""
    reqs = with_request_inputs(_requests(spark, root))
    serving = reqs.where(request_error(FEATURES).isNull()).select(
        "model_name", *[value_col(f).alias(f) for f in FEATURES]
    )
    serve = _feature_stats(serving, "serve", ("model_name",))
    meas = read_table(spark, root, "measurements")
    train = _feature_stats(meas.where(all_finite(F.col(f) for f in FEATURES)).select(*FEATURES), "train")
    # One row per feature on the training side.
    out = serve.join(F.broadcast(train), "feature")
    return out.select(
        "model_name", "feature", "serve_n", "serve_mean", "serve_std", "train_n", "train_mean", "train_std",
        F.try_divide(F.col("serve_mean") - F.col("train_mean"), F.col("train_std")).alias("shift"),
    )


def prediction_vs_training_shares(spark: SparkSession, root: str) -> DataFrame:
    """Class shares a served model predicts on distinct requests against the label
    shares of the training rows it could judge."""
    versions = read_table(spark, root, "model_versions")
    sound = versions.where(registry_problem(versions).isNull()).select("model_id", "labels")
    named = versions.where(F.col("model_name").isNotNull() & F.col("version").isNotNull())
    served_pairs = serving_versions(named).join(sound, "model_id").select(
        "model_name", "served_version", F.explode("labels").alias("label")
    )
    predicted = (
        _distinct_scored(spark, root)
        .groupBy("model_name", "served_version", F.col("predicted_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("served_n"))
    )
    meas = read_table(spark, root, "measurements")
    label_counts = (
        meas.where(all_finite(F.col(f) for f in FEATURES) & F.col("species").isNotNull())
        .groupBy(F.col("species").alias("label"))
        .agg(F.count(F.lit(1)).alias("train_n"))
    )
    out = served_pairs.join(predicted, ["model_name", "served_version", "label"], "left").join(
        label_counts, "label", "left"
    )
    out = out.select(
        "model_name",
        "label",
        F.coalesce("served_n", F.lit(0)).cast("bigint").alias("served_n"),
        F.coalesce("train_n", F.lit(0)).cast("bigint").alias("train_n"),
    )
    per_model = Window.partitionBy("model_name")
    return out.select(
        "model_name",
        "label",
        "served_n",
        F.try_divide("served_n", F.sum("served_n").over(per_model)).alias("served_share"),
        "train_n",
        F.try_divide("train_n", F.sum("train_n").over(per_model)).alias("train_share"),
    )


def replay_candidates_on_traffic(spark: SparkSession, root: str) -> DataFrame:
    """What every candidate would answer to the requests it would take over, beside what is answered now.

    These are the requests that name the candidate's family but no version. The answers
    of now are found once; then each request is joined with all candidates of its name
    and scored again by a registry that holds the candidates only, each under its own id.
    """
    registry = read_table(spark, root, "model_versions")
    own_name = F.col("model_id").cast("string")
    candidates = registry.where(F.col("status") == CANDIDATE)
    takers = candidates.select("model_name", F.col("model_id").alias("candidate_id"))
    moved = _requests(spark, root).where(F.col("model_version").isNull()).join(takers.select("model_name").distinct(), "model_name", "left_semi")
    result = F.coalesce("error", "predicted_label")
    now = answer_requests_by_join(moved, registry, keep=("payload", "features")).select(
        "request_id", "received_at", "model_name", "payload", "features", result.alias("served_outcome"))
    replayed = now.join(takers, "model_name").withColumns({"model_name": F.col("candidate_id").cast("string"), "model_version": F.lit(0)})
    renamed = candidates.withColumns({"model_name": own_name, "version": F.lit(0)})
    answers = answer_requests_by_join(replayed, renamed, keep=("candidate_id", "served_outcome"))
    return answers.groupBy("candidate_id", "served_outcome", result.alias("candidate_outcome")).agg(F.count("*").alias("n_rows"))


def served_accuracy_weekly(spark: SparkSession, root: str) -> DataFrame:
    """How often each served model was right each week, as far as experts have reviewed the requests."""
    answer = ("request_id", "model_name", "served_version", "predicted_label")
    answers = answered_log(spark, root).where(F.col("error").isNull()).groupBy(*answer).agg(F.min("received_at").alias("received_at"))
    judged = answers.join(reviewed_classes(read_table(spark, root, "request_reviews")), "request_id", "left")
    counts = judged.groupBy("model_name", "served_version", utc_week(F.col("received_at")).alias("week")).agg(
        F.count("*").alias("n_answers"), F.count("truth").alias("n_reviewed"), F.count_if(F.col("predicted_label") == F.col("truth")).alias("n_right"))
    return counts.withColumn("accuracy", F.try_divide("n_right", "n_reviewed"))


def reanswer_after_bad_release(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Answer requests that failed on a broken model again, with the newest sound published version of its name.

    ``output`` is the table that ``score_request_log`` wrote; without it, the log is scored
    first. New answers go under ``kind=reanswered``, and the failed rows leave the
    quarantine. Both are replaced whole and follow from the log and the registry, so a
    rerun changes nothing and mends a run that broke off. Scored rows are never touched.
    """
    if output is None:
        output = fresh_dir(spark, "request-scores")
        score_request_log(spark, root, output)
    invalid = F.col("error") == "invalid_model"
    failed = answered_log(spark, root, keep=("payload", "features")).where(invalid).select(
        "request_id", "received_at", "model_name", "payload", "features", F.col("served_version").alias("failed_version"), F.lit(None).cast("int").alias("model_version"))
    fallbacks = sound_models(read_table(spark, root, "model_versions")).where(F.col("status") == PUBLISHED)
    again = answer_requests_by_join(failed, fallbacks, keep=("payload", "features", "failed_version"))
    error = F.when(F.col("error") == "unknown_model", "invalid_model").otherwise(F.col("error"))
    answers_path, rest_path = fresh_dir(spark, "new-answers"), fresh_dir(spark, "other-errors")
    again.withColumn("error", error).write.parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    stored = spark.read.parquet(output)
    stored.where((F.col("kind") == "quarantine") & ~invalid).write.parquet(rest_path)
    replaced = spark.read.parquet(rest_path).unionByName(answers.drop("failed_version").withColumn("kind", F.lit("reanswered")))
    replaced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind").parquet(output)
    return answers.select("request_id", "received_at", "model_name", "failed_version", "served_version", "prediction", "predicted_label", "probability", "error")


# Reference SQL (DuckDB) stating what the request-log jobs return.

_DAY_SQL = "CAST(timezone('UTC', received_at) AS DATE)"

DEDUPE_REQUESTS_SQL = """
SELECT request_id, received_at, logged_at, caller, model_name, model_version, payload, features
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
        ORDER BY logged_at, received_at, payload NULLS FIRST, caller NULLS FIRST, model_name NULLS FIRST,
                 model_version NULLS FIRST, features NULLS FIRST) AS rn
      FROM requests)
WHERE rn = 1
"""

CALLER_TOP_K_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, caller, n_requests, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, caller) AS rank FROM (
    SELECT {_DAY_SQL} AS day, caller, count(DISTINCT request_id) AS n_requests, count(*) AS n_rows
    FROM requests GROUP BY ALL))
WHERE rank <= 10
"""

RETRY_RATE_BY_CALLER_SQL = """
WITH d AS (SELECT request_id, received_at, logged_at, caller, model_name, model_version, payload, features,
                  count(*) AS copies FROM requests GROUP BY ALL),
r AS (SELECT caller, request_id, count(*) AS n_distinct, sum(copies) AS n_rows FROM d GROUP BY ALL)
SELECT caller, CAST(sum(n_rows) AS BIGINT) AS n_rows, count(*) AS n_requests,
       count(*) FILTER (WHERE n_distinct > 1) AS n_retried,
       CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_double_writes
FROM r GROUP BY caller
"""

LOG_DELAY_SUMMARY_SQL = f"""
SELECT {_DAY_SQL} AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 600) AS n_late, count(*) FILTER (WHERE delay < 0) AS n_negative,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(logged_at) - epoch_us(received_at)) / 1e6 AS delay FROM requests)
GROUP BY ALL
"""

_FEATURE_LIST_SQL = "['sepal_length', 'sepal_width', 'petal_length', 'petal_width']"
_DECIMAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _field_text(f: str) -> str:
    return (
        f"CASE WHEN coalesce(json_type(body, '$.{f}'), 'NULL') = 'NULL' THEN NULL "
        f"ELSE json_extract_string(body, '$.{f}') END"
    )


def _field_value(i: int) -> str:
    return (
        f"CASE WHEN payload IS NOT NULL THEN "
        f"(CASE WHEN regexp_full_match(texts[{i}], {_DECIMAL_SQL}) THEN TRY_CAST(texts[{i}] AS DOUBLE) END) "
        f"ELSE features[{i}] END"
    )


_ANSWERED_SQL = f"""
WITH checked AS (
  SELECT m.*, c.ok FROM model_versions m JOIN ({{registry_check}}) c USING (model_id)
), served AS ({{serving_versions}}),
req AS (
  SELECT r.*, CASE WHEN r.model_version IS NULL THEN s.model_id ELSE p.model_id END AS mid
  FROM ({{source}}) r
  LEFT JOIN served s ON r.model_version IS NULL AND s.model_name = r.model_name
  LEFT JOIN model_versions p ON r.model_version IS NOT NULL AND p.model_name = r.model_name AND p.version = r.model_version
), shaped AS (
  SELECT *, payload IS NOT NULL
            AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') <> 'OBJECT' AS malformed
  FROM req
), bodies AS (
  SELECT *, CASE WHEN NOT malformed THEN payload END AS body FROM shaped
), texts AS (
  SELECT *, [{_field_text('sepal_length')}, {_field_text('sepal_width')},
             {_field_text('petal_length')}, {_field_text('petal_width')}] AS texts
  FROM bodies
), valued AS (
  SELECT *, [{_field_value(1)}, {_field_value(2)}, {_field_value(3)}, {_field_value(4)}] AS vals FROM texts
), modeled AS (
  SELECT v.*, c.ok, c.version AS used_version, c.family, c.labels, c.coefficients, c.intercepts,
         len(c.labels) AS k, len(c.feature_order) AS d,
         list_transform(c.feature_order, lambda f: list_position({_FEATURE_LIST_SQL}, f)) AS pos
  FROM valued v LEFT JOIN checked c ON c.model_id = v.mid
), checked_input AS (
  SELECT *,
    CASE WHEN mid IS NULL THEN 'unknown_model'
         WHEN NOT ok THEN 'invalid_model'
         WHEN payload IS NOT NULL THEN CASE
           WHEN malformed THEN 'malformed_json'
           WHEN len(list_filter(pos, lambda p: texts[p] IS NULL)) > 0 THEN 'missing_feature'
           WHEN len(list_filter(pos, lambda p: NOT coalesce(isfinite(vals[p]), false))) > 0 THEN 'invalid_number' END
         ELSE CASE
           WHEN features IS NULL THEN 'missing_input'
           WHEN len(features) <> 4 THEN 'wrong_length'
           WHEN len(list_filter(pos, lambda p: vals[p] IS NULL)) > 0 THEN 'missing_feature'
           WHEN len(list_filter(pos, lambda p: NOT coalesce(isfinite(vals[p]), false))) > 0 THEN 'invalid_number' END
    END AS error
  FROM modeled
), margins AS (
  SELECT *, CASE WHEN error IS NOT NULL THEN NULL
    WHEN family = 'binomial'
      THEN [0.0, list_sum(list_transform(range(d), lambda j: coefficients[j + 1] * vals[pos[j + 1]])) + intercepts[1]]
    ELSE list_transform(range(k), lambda c: list_sum(list_transform(range(d), lambda j: coefficients[c * d + j + 1] * vals[pos[j + 1]])) + intercepts[c + 1])
    END AS mg
  FROM checked_input
), answered AS (
  SELECT *, CAST(used_version AS INTEGER) AS served_version,
         CAST(list_position(mg, list_max(mg)) - 1 AS INTEGER) AS prediction,
         labels[list_position(mg, list_max(mg))] AS predicted_label,
         1.0 / list_sum(list_transform(mg, lambda z: exp(z - list_max(mg)))) AS probability
  FROM margins
)
"""


def _answered_sql(source: str) -> str:
    from tabclass.plans.models import REGISTRY_CHECK_SQL, RESOLVE_SERVING_VERSIONS_SQL

    return _ANSWERED_SQL.format(
        registry_check=REGISTRY_CHECK_SQL, serving_versions=RESOLVE_SERVING_VERSIONS_SQL, source=source
    )


SCORE_REQUEST_LOG_SQL = _answered_sql("SELECT * FROM requests") + """
SELECT request_id, received_at, model_name, served_version, prediction, predicted_label, probability, error FROM answered
"""

SCORE_ARRAYS_SQL = _answered_sql("SELECT * FROM requests WHERE payload IS NULL") + """
SELECT request_id, received_at, CASE WHEN fault IS NULL THEN prediction END AS prediction, fault AS error
FROM (SELECT *, CASE WHEN error IN ('unknown_model', 'invalid_model', 'missing_input', 'wrong_length') THEN error
                     WHEN len(list_filter(features, lambda v: v IS NULL)) > 0 THEN 'missing_feature'
                     WHEN len(list_filter(features, lambda v: NOT isfinite(v))) > 0 THEN 'invalid_number' END AS fault
      FROM answered)
"""

SCORE_REQUESTS_SQL = _answered_sql("SELECT * FROM requests") + """
SELECT request_id, received_at,
       CASE WHEN error IS NULL
            THEN '{"prediction":' || prediction || ',"species":' || to_json(predicted_label) || '}'
            ELSE '{"error":"' || error || '"}' END AS response
FROM answered
"""

PARSE_REQUESTS_SQL = _answered_sql("SELECT * FROM requests WHERE payload IS NOT NULL") + """
, parsed AS (
  SELECT *, CASE WHEN malformed THEN 'malformed_json'
                 WHEN len(list_filter(texts, lambda t: t IS NULL)) > 0 THEN 'missing_feature'
                 WHEN len(list_filter(vals, lambda v: NOT coalesce(isfinite(v), false))) > 0 THEN 'invalid_number'
            END AS parse_error
  FROM valued)
SELECT request_id, received_at,
       CASE WHEN parse_error IS NULL THEN vals[1] END AS sepal_length,
       CASE WHEN parse_error IS NULL THEN vals[2] END AS sepal_width,
       CASE WHEN parse_error IS NULL THEN vals[3] END AS petal_length,
       CASE WHEN parse_error IS NULL THEN vals[4] END AS petal_width,
       parse_error AS error
FROM parsed
"""

REQUEST_ERROR_SUMMARY_SQL = _answered_sql("SELECT * FROM requests") + f"""
SELECT {_DAY_SQL} AS day, model_name, coalesce(error, 'ok') AS outcome, count(*) AS n_rows,
       count(DISTINCT request_id) AS n_requests
FROM answered GROUP BY ALL
"""

MODEL_VERSION_USAGE_SQL = _answered_sql("SELECT * FROM requests") + """
SELECT model_name, served_version, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
       count(model_version) AS n_pinned, min(received_at) AS first_received, max(received_at) AS last_received
FROM answered GROUP BY ALL
"""

PREDICTION_MIX_DAILY_SQL = _answered_sql(DEDUPE_REQUESTS_SQL) + f"""
SELECT day, model_name, served_version, predicted_label, n,
       n / sum(n) OVER (PARTITION BY day, model_name, served_version) AS share
FROM (SELECT {_DAY_SQL} AS day, model_name, served_version, predicted_label, count(*) AS n
      FROM answered WHERE error IS NULL GROUP BY ALL)
"""

SERVING_FEATURE_DRIFT_SQL = _answered_sql("SELECT * FROM requests") + f"""
, usable AS (
  SELECT model_name, vals FROM valued
  WHERE CASE WHEN payload IS NOT NULL THEN NOT malformed AND len(list_filter(texts, lambda t: t IS NULL)) = 0
             ELSE features IS NOT NULL AND len(features) = 4 END
    AND len(list_filter(vals, lambda v: NOT coalesce(isfinite(v), false))) = 0
), serve AS (
  SELECT model_name, feature, count(v) AS serve_n, avg(v) AS serve_mean, stddev_samp(v) AS serve_std
  FROM (SELECT model_name, unnest({_FEATURE_LIST_SQL}) AS feature, unnest(vals) AS v FROM usable)
  GROUP BY ALL
), train AS (
  SELECT feature, count(v) AS train_n, avg(v) AS train_mean, stddev_samp(v) AS train_std
  FROM (SELECT unnest({_FEATURE_LIST_SQL}) AS feature,
               unnest([sepal_length, sepal_width, petal_length, petal_width]) AS v
        FROM measurements
        WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width))
  GROUP BY ALL
)
SELECT s.model_name, s.feature, serve_n, serve_mean, serve_std, train_n, train_mean, train_std,
       (serve_mean - train_mean) / train_std AS shift
FROM serve s JOIN train USING (feature)
"""

PREDICTION_VS_TRAINING_SHARES_SQL = _answered_sql(DEDUPE_REQUESTS_SQL) + """
, served_labels AS (
  SELECT c.model_name, c.version AS served_version, unnest(c.labels) AS label
  FROM checked c JOIN served s ON s.model_id = c.model_id WHERE c.ok
), predicted AS (
  SELECT model_name, served_version, predicted_label AS label, count(*) AS served_n
  FROM answered WHERE error IS NULL GROUP BY ALL
), label_counts AS (
  SELECT species AS label, count(*) AS train_n FROM measurements
  WHERE species IS NOT NULL AND isfinite(sepal_length) AND isfinite(sepal_width)
    AND isfinite(petal_length) AND isfinite(petal_width)
  GROUP BY species
), joined AS (
  SELECT l.model_name, l.label, coalesce(p.served_n, 0) AS served_n, coalesce(t.train_n, 0) AS train_n
  FROM served_labels l
  LEFT JOIN predicted p ON p.model_name = l.model_name AND p.served_version = l.served_version AND p.label = l.label
  LEFT JOIN label_counts t ON t.label = l.label
)
SELECT model_name, label, served_n, served_n / sum(served_n) OVER (PARTITION BY model_name) AS served_share,
       train_n, train_n / sum(train_n) OVER (PARTITION BY model_name) AS train_share
FROM joined
"""
