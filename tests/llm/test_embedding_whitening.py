"""Eigenvectors and whitening against numpy's own decomposition."""

import math

import numpy as np
import pytest

from tabclass.llm import queries
from tabclass.llm.embedding_whitening import Grid, fit_whitening, identity_error, whiten
from tabclass.llm.symmetric_eigen import leading_eigenvectors

noise = np.random.default_rng(7).standard_normal((30, 400))


@pytest.mark.parametrize("matrix", [
    np.cov(noise), np.cov(noise[:, :10]), np.eye(12), np.zeros((4, 4)), np.ones((9, 9)), np.diag([3.0, 1, 3, 3, 2]),
    np.kron(np.eye(3), np.cov(noise[:6])), np.array([[2.5]]), np.cov(noise) * 1e-200, np.cov(noise) * 1e200,
], ids=["covariance", "low rank", "identity", "zero", "ones", "repeated", "blocks", "single", "tiny", "huge"])
def test_eigenvectors_match_numpy(matrix):
    values, vectors = leading_eigenvectors(matrix, 8)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:8] / scale, atol=1e-13)
    assert np.allclose(matrix / scale @ vectors, vectors * (values / scale), atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    vectors = (noise[:6].T @ np.diag([5, 4, 3, 2, 1, 0.5])).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    table = spark.createDataFrame([(i, v, "clash") for i, v in enumerate([*vectors, *odd, vectors[0]])], "id int, v array<double>, deviation string").repartition(7)
    whitening = fit_whitening(table, "v", 4, Grid(64.0, 1000))
    got = {row.id: row for row in whiten(table, whitening, "v").collect()}
    assert len(got) == 405 and all(got[400 + i].whitened is None and got[400 + i].deviation is None for i in range(4))
    used = [*range(400), 404]
    x = np.floor(64 * np.array([*vectors, vectors[0]])).astype(int) + 1000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i].whitened for i in used]), np.abs(want), atol=1e-9)
    assert [got[i].deviation for i in used] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(whitening.explained, values[::-1][:4] / values.sum())
    assert identity_error(table, whitening, "v") < 1e-10


def test_directions_without_variance_have_no_component(spark):
    table = spark.createDataFrame([(i, [float(i % 3), 1.0, float(-(i % 3))]) for i in range(30)], "id int, v array<double>")
    whitening = fit_whitening(table, "v", grid=Grid(1.0))
    assert whitening.components.shape == (3, 1)
    alike = fit_whitening(table.where("id % 3 = 0"), "v")
    assert {tuple(row.whitened) for row in whiten(table, alike, "v").collect()} == {()}


def test_sums_beyond_64_bits_are_marked(spark):
    table = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 1.0])], "id int, v array<double>")
    rows = whiten(table, fit_whitening(table, "v"), "v").collect()
    assert all(np.isfinite(row.whitened).all() for row in rows) and {row.deviation for row in rows if row.id < 3} == {None}


def test_different_lengths_are_an_error(spark):
    table = spark.createDataFrame([([1.0],), ([1.0, 2.0],)], "v array<double>")
    with pytest.raises(Exception, match="different lengths"):
        fit_whitening(table, "v")


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).count() == 0
