"""Clean training rows and the jobs built on them."""

import math
import unicodedata
from statistics import median

from pyspark.sql import functions as F

from tabclass.functions.hashing import split_bucket
from tabclass.functions.labels import CLASSES, known_class
from tabclass.plans import cleaning, profiling
from tabclass.schemas import FEATURES, MODEL_VERSIONS
from tabclass.sources.versions import newest_version

WHITE_SPACE = " \t\n\r\x0b\x0c\x85\xa0     　"


def plain_class(text):
    """The class a label names, by taking the text apart in plain Python."""
    if text is None:
        return None
    bare = "".join(c for c in unicodedata.normalize("NFD", text.strip(WHITE_SPACE)) if not unicodedata.category(c).startswith("M"))
    return bare.lower() if bare.lower() in CLASSES else None


def test_labels_match_without_case_accents_and_white_space(spark):
    labels = [None, "", "alba", "ALBA ", "álba", "álb̂a", "\xa0Rubra　", "LÚTEA\x85", "\tcaërulea\n", "ǟlba", "caerulȩá",
              "alba/rubra", "al ba", "alb", "albaa", "ａlba", "​alba", "alba.", "x" * 5000, "alba\nrubra", "ælba"]
    table = spark.createDataFrame(list(enumerate(labels)), "i int, label string")
    got = {row.i: row.known for row in table.select("i", known_class(F.col("label")).alias("known")).collect()}
    assert [got[i] for i in range(len(labels))] == [plain_class(label) for label in labels]


def test_every_specimen_has_a_label_or_a_reason(spark, odd, tmp_path):
    target = str(tmp_path / "clean")
    got = {row.sample_id: row for row in cleaning.clean_training_table(spark, odd, target).collect()}
    latest = profiling.upsert_latest_measurements(spark, odd).collect()
    assert len(got) == len(latest)
    for row in latest:
        values = [row[f] for f in FEATURES]
        reasons = [
            ("null_label", row.species is None), ("null_measurement", None in values),
            ("nan_measurement", any(v is not None and math.isnan(v) for v in values)), ("infinite_measurement", any(v is not None and math.isinf(v) for v in values)),
            ("nonpositive_measurement", any(v is not None and v <= 0 and math.isfinite(v) for v in values)), ("unknown_label", plain_class(row.species) is None)]
        one = got[row.sample_id]
        assert (one.label, one.reason) == (plain_class(row.species), next((name for name, holds in reasons if holds), None))
    assert spark.read.parquet(f"{target}/kind=training").where("reason IS NOT NULL").isEmpty()
    assert spark.read.parquet(f"{target}/kind=quarantine").where("reason IS NULL").isEmpty()


def clean_rows(spark, root):
    rows = cleaning.clean_training_table(spark, root).where("reason IS NULL")
    return rows.withColumn("bucket", split_bucket(F.col("sample_id"))).collect()


def test_outliers_match_plain_medians(spark, odd):
    specimens = clean_rows(spark, odd)
    values = {}
    for row in specimens:
        for feature in FEATURES:
            values.setdefault((row.label, feature), []).append(row[feature])
    medians = {key: median(found) for key, found in values.items()}
    spreads = {key: median(abs(value - medians[key]) for value in found) for key, found in values.items()}

    def fits(value, label, feature):
        spread = spreads[label, feature]
        return spread > 0 and abs(0.6745 * (value - medians[label, feature]) / spread) <= 3.5

    want = {
        (row.sample_id, feature): (row.label, row[feature], fits(row[feature] / 10, row.label, feature),
                                   any(fits(row[feature], other, feature) for other in CLASSES if other != row.label))
        for row in specimens for feature in FEATURES if spreads[row.label, feature] > 0 and not fits(row[feature], row.label, feature)}
    rows = cleaning.measurement_outliers(spark, odd).collect()
    assert {(row.sample_id, row.feature): (row.label, row.value, row.tenth_fits, row.fits_other_label) for row in rows} == want and len(rows) == len(want)
    assert all(math.isclose(row.score, 0.6745 * (row.value - row.median) / spreads[row.label, row.feature]) for row in rows)


def test_settings_have_one_best(spark, sf0001):
    rows = cleaning.tune_training_settings(spark, sf0001).collect()
    n = sum(row.bucket < 8000 for row in clean_rows(spark, sf0001))
    assert {(row.max_iterations, row.penalty) for row in rows} == {(i, p) for i in (10, 100) for p in (0.0, 0.01, 0.1)}
    assert all(row.n == n for row in rows)
    best = min(rows, key=lambda row: (-row.accuracy, row.max_iterations, row.penalty))
    assert [row for row in rows if row.best] == [best]
    assert next(row.accuracy for row in rows if (row.max_iterations, row.penalty) == (100, 0.0)) >= 0.9


def test_released_model_has_the_accuracy_it_states(spark, sf0001, tmp_path):
    registry = str(tmp_path / "registry")
    rows = cleaning.retrain_and_release(spark, sf0001, registry).collect()
    before = {row.model_id: row for row in spark.read.schema(MODEL_VERSIONS).parquet(f"{sf0001}/model_versions.parquet").collect()}
    new = [row for row in rows if row.model_id not in before]
    assert len(new) == 1 and len(rows) == len(before) + 1
    for row in rows:
        if row.model_id in before:
            assert row.accuracy is None and str([row[c] for c in row.__fields__[:-1]]) == str([before[row.model_id][c] for c in row.__fields__[:-1]])
    model = new[0]
    assert model.model_name == "petal-lr" and model.version == 1 + max(row.version for row in before.values() if row.model_name == "petal-lr")
    held_out = [row for row in clean_rows(spark, sf0001) if row.bucket >= 8000]

    def answer(row):
        x = [row[f] for f in model.feature_order]
        margins = [b + sum(w * v for w, v in zip(model.coefficients[4 * k : 4 * k + 4], x)) for k, b in enumerate(model.intercepts)]
        return model.labels[margins.index(max(margins))]

    assert math.isclose(model.accuracy, sum(answer(row) == row.label for row in held_out) / len(held_out))
    assert model.accuracy >= 0.85 and model.status == ("published" if model.accuracy >= 0.9 else "failed_gate")
    assert newest_version(spark, registry)[1] == 1


def test_wrong_labels_are_suspected(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/measurements.parquet").where("species IN ('alba', 'caerulea')")
    wrong = F.pmod(F.xxhash64("sample_id"), F.lit(50)) == 0  # labels exchanged for the test
    other = F.when(F.col("species") == "alba", "caerulea").otherwise("alba")
    table.withColumn("species", F.when(wrong, other).otherwise(F.col("species"))).write.parquet(f"{tmp_path}/measurements.parquet")
    judged = cleaning.suspected_mislabels(spark, str(tmp_path))
    assert judged.count() == len(clean_rows(spark, str(tmp_path)))
    assert judged.where("suspect AND probability > 0.5").isEmpty()
    assert judged.where(F.col("fold") != split_bucket(F.col("sample_id")) % 5).isEmpty()
    counts = judged.groupBy(wrong.alias("wrong")).agg(F.avg(F.col("suspect").cast("int")).alias("share")).collect()
    share = {row.wrong: row.share for row in counts}
    assert share[True] > 0.8 and share[False] < 0.05


def test_versions_of_empty_tables_count(spark, tmp_path):
    table = str(tmp_path / "table")
    assert newest_version(spark, table) == (None, 0)
    for number in (1, 2, 10):
        spark.range(0).write.parquet(f"{table}/version={number}")
    assert newest_version(spark, table)[1] == 10 and newest_version(spark, table, below=10)[1] == 2
