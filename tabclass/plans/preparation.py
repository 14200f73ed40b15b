"""Preparation jobs over the measurements table: renaming, vocabulary, indexing,
assembly, the training projection, splits, decoding, table checks and the CSV
round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.operators.features import (
    feature_assembler,
    features_array,
    index_labels,
    label_vocabulary as vocabulary_frame,
    rename_columns as rename,
)
from tabclass.operators.split import labelled_random_split, with_keyed_split
from tabclass.schemas import FEATURES, MEASUREMENTS
from tabclass.sources.csv_files import read_csv, write_csv
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import fresh_dir

RAW_REQUIRED = ("sample_id", *FEATURES, "species")
PREPARED_REQUIRED = ("features", "indexed_label")


def measurements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurements")


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return rename(measurements(spark, root))


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_frame(measurements(spark, root), "species")


def label_index(spark: SparkSession, root: str) -> DataFrame:
    df = measurements(spark, root).select("sample_id", "recorded_at", "species")
    return index_labels(df, "species", vocabulary_frame(df, "species"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    df = measurements(spark, root).select("sample_id", "recorded_at", *FEATURES)
    return feature_assembler().transform(df).select("sample_id", "recorded_at", features_array().alias("features"))


def prepared(df: DataFrame) -> DataFrame:
    """Rows with a label and four non-null, non-NaN measurements, indexed and assembled."""
    rows = df.select("sample_id", "recorded_at", "species", *FEATURES)
    return feature_assembler().transform(index_labels(rows, "species", vocabulary_frame(df, "species"))).select(
        "sample_id",
        "recorded_at",
        F.col("species").alias("label"),
        "indexed_label",
        features_array().alias("features"),
    )


def preprocess_fit_apply(spark: SparkSession, root: str) -> DataFrame:
    return prepared(measurements(spark, root))


def training_projection(spark: SparkSession, root: str) -> DataFrame:
    return prepared(measurements(spark, root)).select("features", "indexed_label")


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Index labels, then find each index's label by a join with the vocabulary."""
    df = measurements(spark, root).select("sample_id", "recorded_at", "species")
    vocabulary = vocabulary_frame(df, "species")
    names = vocabulary.select(F.col("indexed_label").cast("double").alias("indexed_label"), F.col("label").alias("decoded_label"))
    return index_labels(df, "species", vocabulary).join(names, "indexed_label").select("sample_id", "recorded_at", "indexed_label", "decoded_label")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    df = measurements(spark, root).select("sample_id", "recorded_at")
    return with_keyed_split(df, F.col("sample_id")).select("sample_id", "recorded_at", "bucket", "part")


def random_split(spark: SparkSession, root: str) -> DataFrame:
    return labelled_random_split(measurements(spark, root).select("sample_id", "recorded_at"))


def _stage_checks(spark: SparkSession, stage: str, df: DataFrame, required) -> list[tuple]:
    present = [c for c in required if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in present:
        aggs.append(F.sum(F.col(c).isNull().cast("bigint")).alias(f"null_{c}"))
        dtype = df.schema[c].dataType.typeName()
        if dtype in ("double", "float"):
            nan = F.isnan(F.col(c))
        elif dtype == "array":
            nan = F.exists(F.col(c), lambda x: F.isnan(x))
        else:
            nan = F.lit(False)
        aggs.append(F.sum(F.coalesce(nan, F.lit(False)).cast("bigint")).alias(f"nan_{c}"))
    row = df.agg(*aggs).first().asDict()
    n_rows = row["n_rows"]
    out = []
    for c in required:
        is_present = c in present
        out.append(
            (
                stage,
                c,
                is_present,
                n_rows,
                (row[f"null_{c}"] or 0) if is_present else 0,
                (row[f"nan_{c}"] or 0) if is_present else 0,
                is_present and n_rows > 0,
            )
        )
    return out


def table_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns, row counts, nulls and NaNs before and after preparation."""
    raw = measurements(spark, root)
    rows = _stage_checks(spark, "raw", raw, RAW_REQUIRED)
    prep = prepared(raw).select("features", "indexed_label")
    rows += _stage_checks(spark, "prepared", prep, PREPARED_REQUIRED)
    return spark.createDataFrame(
        rows,
        "stage string, column_name string, present boolean, n_rows bigint, n_null bigint, n_nan bigint, passed boolean",
    )


def csv_scan(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write measurements as CSV with a header to a fresh folder and read them back."""
    target = folder or fresh_dir(spark, "measurements-csv")
    write_csv(measurements(spark, root), target)
    return read_csv(spark, target, MEASUREMENTS)


# Reference SQL (DuckDB) stating what the preparation jobs return, over the
# tables registered under their names.

SPLIT_BUCKET_SQL = "CAST(('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 10000 AS INTEGER)"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT sample_id, recorded_at, bucket, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS part
FROM (SELECT sample_id, recorded_at, {SPLIT_BUCKET_SQL.format(key='sample_id')} AS bucket FROM measurements)
"""

LABEL_VOCABULARY_SQL = """
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS indexed_label
FROM (SELECT species AS label, count(*) AS n FROM measurements WHERE species IS NOT NULL GROUP BY species)
"""

LABEL_INDEX_SQL = f"""
SELECT m.sample_id, m.recorded_at, m.species, CAST(v.indexed_label AS DOUBLE) AS indexed_label
FROM measurements m JOIN ({LABEL_VOCABULARY_SQL}) v ON m.species = v.label
"""

DECODE_LABELS_SQL = f"""
SELECT m.sample_id, m.recorded_at, CAST(v.indexed_label AS DOUBLE) AS indexed_label, v.label AS decoded_label
FROM measurements m JOIN ({LABEL_VOCABULARY_SQL}) v ON m.species = v.label
"""

RENAME_COLUMNS_SQL = """
SELECT sample_id, site, recorded_at, sepal_length, sepal_width, petal_length, petal_width,
       species AS label, source_file
FROM measurements
"""

ASSEMBLED_ROWS_SQL = """
SELECT *, [sepal_length, sepal_width, petal_length, petal_width] AS features
FROM measurements
WHERE sepal_length IS NOT NULL AND NOT isnan(sepal_length)
  AND sepal_width IS NOT NULL AND NOT isnan(sepal_width)
  AND petal_length IS NOT NULL AND NOT isnan(petal_length)
  AND petal_width IS NOT NULL AND NOT isnan(petal_width)
"""

ASSEMBLE_FEATURES_SQL = f"SELECT sample_id, recorded_at, features FROM ({ASSEMBLED_ROWS_SQL})"

PREPROCESS_FIT_APPLY_SQL = f"""
SELECT a.sample_id, a.recorded_at, a.species AS label, CAST(v.indexed_label AS DOUBLE) AS indexed_label, a.features
FROM ({ASSEMBLED_ROWS_SQL}) a JOIN ({LABEL_VOCABULARY_SQL}) v ON a.species = v.label
"""

TRAINING_PROJECTION_SQL = f"SELECT features, indexed_label FROM ({PREPROCESS_FIT_APPLY_SQL})"

CSV_SCAN_SQL = "SELECT * FROM measurements"


def _raw_check_sql(column: str, numeric: bool) -> str:
    nan = f"count(*) FILTER (WHERE isnan({column}))" if numeric else "CAST(0 AS BIGINT)"
    return (
        f"SELECT 'raw' AS stage, '{column}' AS column_name, true AS present, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS n_null, {nan} AS n_nan, count(*) > 0 AS passed "
        f"FROM measurements"
    )


TABLE_CHECK_SQL = "\nUNION ALL\n".join(
    [_raw_check_sql("sample_id", False)]
    + [_raw_check_sql(f, True) for f in FEATURES]
    + [_raw_check_sql("species", False)]
    + [
        f"""SELECT 'prepared', 'features', true, count(*), count(*) FILTER (WHERE features IS NULL),
       count(*) FILTER (WHERE len(list_filter(features, lambda x: isnan(x))) > 0), count(*) > 0
FROM ({PREPROCESS_FIT_APPLY_SQL})""",
        f"""SELECT 'prepared', 'indexed_label', true, count(*), count(*) FILTER (WHERE indexed_label IS NULL),
       count(*) FILTER (WHERE isnan(indexed_label)), count(*) > 0
FROM ({PREPROCESS_FIT_APPLY_SQL})""",
    ]
)
