"""Declared schemas of the tables the jobs read, and the canonical feature order."""

from pyspark.sql import types as T

# Measurement columns in the order every positional input and every training job uses.
FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

MEASUREMENTS = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

UPLOAD_LINES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("caller", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("feature_order", T.ArrayType(T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercepts", T.ArrayType(T.DoubleType())),
    ]
)

KNOWN_ANSWERS = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("expected_species", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

ORDERS_KEYS = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

DECLARED = {
    "measurements": MEASUREMENTS,
    "upload_lines": UPLOAD_LINES,
    "requests": REQUESTS,
    "model_versions": MODEL_VERSIONS,
    "known_answers": KNOWN_ANSWERS,
    "documents": DOCUMENTS,
    "orders": ORDERS_KEYS,
    "embeddings": EMBEDDINGS,
}
