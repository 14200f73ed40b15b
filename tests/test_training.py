"""Fitting, saving and reloading classifiers, and what happens to rows that cannot be used."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabclass.operators.features import decode, fit_preprocessor, rename_columns, vocabulary_list
from tabclass.operators.training import BLOCK_MARGINS, CONVERGED, block_megabytes, fit, fitting_tasks, judged_accuracy, prediction_accuracy, tally, to_classifier
from tabclass.functions.linear import outcome
from tabclass.operators.scoring import column_inputs
from tabclass.schemas import FEATURES
from tabclass.sources.csv_files import read_csv, write_csv

# Made-up classes: how many rows, and the centre of their measurements.
GARDEN = {"caerulea": (90, (3.0, 6.1, 2.2, 4.0)), "alba": (64, (7.5, 1.8, 6.4, 0.9)), "rubra": (31, (9.2, 7.7, 0.8, 2.6)), "lutea": (12, (1.1, 1.4, 9.0, 8.3))}
COLUMNS = "row_key long, " + ", ".join(f"{f} double" for f in FEATURES) + ", species string"


@pytest.fixture(scope="module")
def garden(spark):
    noise = np.random.default_rng(8)
    rows = [(*(np.round(np.array(centre) + noise.uniform(-0.9, 0.9, 4), 2)).tolist(), label) for label, (count, centre) in GARDEN.items() for _ in range(count)]
    return spark.createDataFrame([(key, *row) for key, row in enumerate(rows)], COLUMNS).cache()


def test_written_csv_reads_back_unchanged(spark, garden, tmp_path):
    odd = spark.createDataFrame([(900, None, float("nan"), float("inf"), 0.5, ""), (901, 1.0, 2.0, 3.0, 4.0, None), (902, 1.0, 2.0, 3.0, 4.0, ' a,"b"\n')], COLUMNS)
    rows = garden.union(odd)
    back = read_csv(spark, write_csv(rows, str(tmp_path / "csv")), rows.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


def test_indexes_follow_class_sizes_and_decode_to_labels(garden):
    model, labels = fit_preprocessor(rename_columns(garden), "label")
    assert labels == sorted(GARDEN, key=lambda label: -GARDEN[label][0])
    prepared = model.transform(rename_columns(garden))
    assert prepared.where(decode(F.col("indexed_label"), labels) != F.col("label")).isEmpty()


def test_literal_scoring_matches_mllib(garden):
    df = rename_columns(garden)
    model, labels = fit_preprocessor(df, "label")
    prepared = model.transform(df)
    lr = fit(prepared, CONVERGED)
    clf = to_classifier(lr, labels, FEATURES)
    ours = prepared.select(outcome(clf.margins(column_inputs()), clf.label_array(), clf.n_classes).alias("o"))
    theirs = lr.transform(prepared).select("prediction", vector_to_array("probability").alias("p"))
    for o, t in zip(ours.collect(), theirs.collect()):
        assert o.o.prediction == int(t.prediction)
        assert o.o.probability == pytest.approx(max(t.p), rel=1e-9)


def test_vocabulary_ranks_by_count_then_code_point(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "Z", "a", "b", "Z", "c", None, None, None]], "species string")
    assert vocabulary_list(df, "species") == ["Z", "a", "b", "c"]


def test_work_files_stay_under_the_shared_folder(spark):
    from tabclass.sources.workspace import fresh_dir, shared_root

    root = shared_root(spark)
    assert fresh_dir(spark, "x").startswith(root) and fresh_dir(spark, "x") != fresh_dir(spark, "x")
    assert os.environ.get("TEST_DATA_DIR") not in root


def test_counted_rows_give_the_same_fit_and_accuracy(garden):
    model, _ = fit_preprocessor(rename_columns(garden), "label")
    rows = model.transform(rename_columns(garden.where("row_key % 3 = 0").union(garden).union(garden)))
    plain = replace(CONVERGED, reg_param=0.01)
    counted = tally(rows)
    assert counted.count() < rows.count()
    one, other = fit(rows, plain), fit(counted, plain)
    assert other.coefficientMatrix.toArray() == pytest.approx(one.coefficientMatrix.toArray(), rel=1e-2, abs=1e-2)
    assert judged_accuracy(other, counted) == prediction_accuracy(other.transform(rows)) and judged_accuracy(other, counted.limit(0)) is None


def test_blocks_shrink_as_classes_grow():
    for classes in (2, 600, 30_000):
        rows = block_megabytes(classes, 4) * (1 << 20) / (8 * 6)
        assert 1 <= round(rows) and rows * classes <= BLOCK_MARGINS


def test_a_fit_with_many_classes_keeps_all_cores_busy():
    assert fitting_tasks(8, len(GARDEN)) == 8
    assert fitting_tasks(8, 6_000) >= 3 * 8  # one task more than cores would leave seven idle half of the time
