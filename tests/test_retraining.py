"""Training again with reviews, by month and by site, and judging what was served."""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from tabclass.functions.labels import known_class
from tabclass.plans import cleaning, retraining, serving
from tabclass.sources.artifacts import load_models
from tabclass.sources.tables import read_table


def test_served_accuracy_matches_plain_counts(spark, odd):
    reviews = defaultdict(list)
    labelled = read_table(spark, odd, "request_reviews").withColumn("truth", known_class(F.col("species")))
    for row in labelled.collect():
        reviews[row.request_id].append((row.reviewed_at, row.review_id, row.truth))
    answers = {}
    for row in serving.answered_log(spark, odd).where("error IS NULL").collect():
        key = (row.request_id, row.model_name, row.served_version, row.predicted_label)
        answers[key] = min(answers.get(key, row.received_at), row.received_at)
    n, reviewed, right = Counter(), Counter(), Counter()
    for (request, name, version, label), received in answers.items():
        day = received.date()
        cell = (name, version, day - timedelta(days=day.weekday()))
        truth = max(reviews[request], key=lambda review: review[:2])[2] if reviews[request] else None
        n[cell] += 1
        reviewed[cell] += truth is not None
        right[cell] += truth == label
    got = {(row.model_name, row.served_version, row.week): row[3:] for row in serving.served_accuracy_weekly(spark, odd).collect()}
    assert got == {cell: (n[cell], reviewed[cell], right[cell], right[cell] / reviewed[cell] if reviewed[cell] else None) for cell in n}
    assert sum(reviewed.values()) > 0


def test_failed_requests_are_answered_by_the_newest_sound_version(spark, sf0001, tmp_path):
    output = str(tmp_path / "scores")
    before = serving.score_request_log(spark, sf0001, output).collect()
    failed = Counter((row.request_id, row.received_at, row.model_name, row.served_version) for row in before if row.error == "invalid_model")
    stored = lambda: sorted(map(str, spark.read.parquet(output).collect()))
    answers = serving.reanswer_after_bad_release(spark, sf0001, output).collect()
    once = stored()
    assert failed and Counter(tuple(row[:4]) for row in answers) == failed
    assert any(row.error is None for row in answers)
    assert all((row.error is None) == (row.predicted_label is not None) for row in answers)
    assert len(once) == len(before)
    kept = spark.read.parquet(output).where("kind != 'reanswered'").select(*before[0].__fields__).collect()
    assert Counter(map(str, kept)) == Counter(str(row) for row in before if row.error != "invalid_model")
    again = serving.reanswer_after_bad_release(spark, sf0001, output).collect()
    assert sorted(map(str, again)) == sorted(map(str, answers)) and stored() == once


def test_reviews_join_the_training_rows(spark, sf001, tmp_path):
    rows = {(row.training_set, row.test_set): row for row in retraining.retrain_with_reviews(spark, sf001, str(tmp_path / "models")).collect()}
    assert set(rows) == {(a, b) for a in ("specimens", "both") for b in ("specimens", "reviews")}
    assert rows["both", "reviews"].n_train > rows["specimens", "reviews"].n_train == rows["specimens", "specimens"].n_train
    assert all(row.accuracy >= 0.9 for row in rows.values() if row.n_test >= 1000)
    saved = load_models(spark, str(tmp_path / "models")).collect()
    assert {row.model_name for row in saved} == {"specimens", "both"} and all(len(row.labels) == 4 for row in saved)


def test_backtest_only_tests_specimens_of_later_months(spark, sf001):
    rows = retraining.monthly_retraining_backtest(spark, sf001).collect()
    sizes = {row.tested_month: row.n_test for row in rows}
    assert rows and all(row.trained_month <= row.tested_month and row.n_test == sizes[row.tested_month] for row in rows)
    assert all(row.accuracy >= 0.9 for row in rows if min(row.n_train, row.n_test) >= 1000)


def test_every_site_gets_a_model_of_its_own(spark, sf0001, tmp_path):
    rows = retraining.train_site_models(spark, sf0001, str(tmp_path)).collect()
    usable = cleaning.clean_training_table(spark, sf0001).where("reason IS NULL").count()
    assert sum(row.n_train + row.n_test for row in rows) == usable
    assert all(row.use_site_model == (row.accuracy_site is not None and row.accuracy_site > row.accuracy_common) for row in rows)
    common = sum(row.accuracy_common * row.n_test for row in rows if row.n_test) / sum(row.n_test for row in rows)
    assert common > 0.85
    saved = {row.model_name for row in load_models(spark, str(tmp_path / "sites")).collect()}
    assert saved == {row.site for row in rows if row.n_train}
