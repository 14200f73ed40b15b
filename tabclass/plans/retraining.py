"""When and on what to train again: with reviewed requests, month by month, and for every site."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions.dates import utc_date, utc_month
from tabclass.functions.hashing import split_bucket
from tabclass.operators.cleaning import clean_specimens
from tabclass.operators.folds import PreparedRows, prepare_rows, side_by_side
from tabclass.operators.registry import CANDIDATE, registry_row
from tabclass.operators.reviews import reviewed_measurements
from tabclass.operators.training import FitSettings, to_classifier
from tabclass.plans.cleaning import in_training
from tabclass.schemas import FEATURES
from tabclass.sources.artifacts import save_models
from tabclass.sources.tables import read_table
from tabclass.sources.workspace import fresh_dir

SETTINGS = FitSettings(max_iter=100, tol=1e-9, family="multinomial")


def _n_right() -> Column:
    return F.count_if(F.col("predicted_label") == F.col("label")).alias("right")


def _save(spark: SparkSession, models: dict[str, LogisticRegressionModel | None], labels: list[str], path: str) -> None:
    """Save fitted models under their names, with their labels and feature order."""
    fitted = [(name, to_classifier(model, labels, FEATURES)) for name, model in models.items() if model is not None]
    rows = [registry_row(spark, replace(one, model_id=at, model_name=name, version=1), CANDIDATE) for at, (name, one) in enumerate(fitted, 1)]
    if rows:
        save_models(reduce(DataFrame.union, rows), path)


def retrain_with_reviews(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Accuracy with and without reviewed requests among the training rows, on specimens and on reviews."""
    clean = fresh_dir(spark, "specimens")
    clean_specimens(read_table(spark, root, "measurements")).where("reason IS NULL").write.parquet(clean)
    specimens = spark.read.parquet(clean)
    reviewed = reviewed_measurements(read_table(spark, root, "requests"), read_table(spark, root, "request_reviews"), specimens)
    part = lambda df, key, name: df.select(*FEATURES, "label", split_bucket(F.col(key)).alias("bucket"), F.lit(name).alias("test_set"))
    rows = prepare_rows(part(specimens, "sample_id", "specimens").unionByName(part(reviewed, "request_id", "reviews")), in_training())
    of_specimens = F.col("test_set") == "specimens"
    chosen = {"specimens": in_training() & of_specimens, "both": in_training()}
    models = dict(zip(chosen, side_by_side(lambda where: rows.fit(where, SETTINGS), list(chosen.values()))))
    _save(spark, models, rows.labels, output or fresh_dir(spark, "models"))
    table = []
    for name, model in models.items():
        n_train = rows.rows.where(chosen[name]).count()
        tested = {row.test_set: row for row in rows.predict(~in_training(), model).groupBy("test_set").agg(F.count("*").alias("n"), _n_right()).collect()}
        for test_set in ("specimens", "reviews"):
            n, right = (tested[test_set].n, tested[test_set].right) if test_set in tested else (0, 0)
            table.append((name, test_set, n_train, n, right / n if n else None))
    return spark.createDataFrame(table, "training_set string, test_set string, n_train bigint, n_test bigint, accuracy double")


def monthly_retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on every month's specimens of models trained on what was known when each month began.

    A specimen belongs to the month of its first record. Later corrections count in tests only.
    """
    measurements = read_table(spark, root, "measurements")
    first = measurements.groupBy("sample_id").agg(utc_month(F.min("recorded_at")).alias("month"))
    tested = prepare_rows(clean_specimens(measurements).where("reason IS NULL").join(first, "sample_id"), F.lit(True)).rows
    months = [row.month for row in first.select("month").distinct().orderBy("month").collect()]

    def judge(month: dt.date) -> list[tuple[dt.date, dt.date, int, int, float]]:
        known = clean_specimens(measurements.where(utc_date(F.col("recorded_at")) < F.lit(month))).where("reason IS NULL")
        training = prepare_rows(known, F.lit(True))
        model = training.fit(F.lit(True), SETTINGS)
        if model is None:
            return []
        n_train = training.rows.count()
        answers = PreparedRows(tested, training.labels).predict(F.col("month") >= F.lit(month), model)
        counts = answers.groupBy("month").agg(F.count("*").alias("n"), _n_right()).collect()
        return [(month, row.month, n_train, row.n, row.right / row.n) for row in counts]

    table = [row for rows in side_by_side(judge, months) for row in rows]
    return spark.createDataFrame(table, "trained_month date, tested_month date, n_train bigint, n_test bigint, accuracy double")


def train_site_models(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whether each site's own model serves it better than the common one.

    Rows are written sorted by site, so that a site's fit only reads its own part.
    """
    rows = clean_specimens(read_table(spark, root, "measurements"), keep=("site",)).where("reason IS NULL").withColumn("bucket", split_bucket(F.col("sample_id")))
    by_site = rows.repartitionByRange("site", "sample_id").sortWithinPartitions("site")
    specimens = prepare_rows(by_site, in_training())
    common = specimens.fit(in_training(), SETTINGS)
    counts = specimens.predict(F.lit(True), common).groupBy("site").agg(
        F.count_if(in_training()).alias("n_train"), F.count_if(~in_training()).alias("n_test"),
        F.count_if(~in_training() & (F.col("predicted_label") == F.col("label"))).alias("right")).collect()

    def fit_site(site: str) -> tuple[LogisticRegressionModel | None, int]:
        own = F.col("site").eqNullSafe(F.lit(site))
        model = specimens.fit(in_training() & own, SETTINGS)
        return model, specimens.predict(~in_training() & own, model).agg(_n_right()).first().right

    fitted = side_by_side(fit_site, [row.site for row in counts])
    output = output or fresh_dir(spark, "models")
    _save(spark, {"common": common}, specimens.labels, f"{output}/common")
    _save(spark, {row.site: model for row, (model, _) in zip(counts, fitted)}, specimens.labels, f"{output}/sites")
    table = []
    for row, (_, right) in zip(counts, fitted):
        of_site = right / row.n_test if row.n_test and row.n_train else None
        of_common = row.right / row.n_test if row.n_test else None
        table.append((row.site, row.n_train, row.n_test, of_site, of_common, of_site is not None and of_site > of_common))
    return spark.createDataFrame(table, "site string, n_train bigint, n_test bigint, accuracy_site double, accuracy_common double, use_site_model boolean")
