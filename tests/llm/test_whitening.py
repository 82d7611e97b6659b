"""Whitening, compared with the covariance matrix and its eigenvectors."""

import numpy as np
import pytest

from tessera.llm.bidiagonal import principal_directions
from tessera.llm.whitening import whitening_report

RNG = np.random.default_rng(3)
MATRICES = {
    "random": RNG.normal(size=(40, 40)),
    "one entry": np.array([[3.0]]),
    "equal values": np.diag([5.0] * 6 + [1.0] * 14) @ np.linalg.qr(RNG.normal(size=(20, 20)))[0],
    "zero": np.zeros((4, 4)),
    "of rank 3": RNG.normal(size=(30, 3)) @ RNG.normal(size=(3, 30)),
    "graded": RNG.normal(size=(20, 20)) * 10.0 ** -np.arange(20),
}


@pytest.mark.parametrize("name", MATRICES)
def test_directions_are_eigenvectors(name):
    matrix = MATRICES[name]
    values, directions = principal_directions(matrix, 8)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values, want, rtol=1e-10, atol=1e-13 * want.max())
    kept = directions.shape[1]
    assert kept == min(8, np.linalg.matrix_rank(matrix))
    assert np.allclose(directions.T @ directions, np.eye(kept), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values[:kept], atol=1e-11 * max(want.max(), 1e-300))


def write(spark, path, rows):
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], schema).repartition(3).write.parquet(str(path / "embeddings.parquet"))


def test_report_agrees_with_the_covariance_matrix(spark, tmp_path):
    good = (RNG.normal(size=(200, 12)) * np.arange(1, 13)).astype(np.float32).tolist()
    bad = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5]
    write(spark, tmp_path, good + good[:3] + bad)
    rows = sorted(whitening_report(spark, str(tmp_path)).collect())
    x = np.floor(1024 * np.array(good + good[:3], float)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors[:, :8] / np.sqrt(values[:8])
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c) for i in range(n) for c in range(1, 9)]
    assert np.allclose(np.abs([r["whitened"] for r in rows]), np.abs(want).reshape(-1), atol=1e-9)
    assert [r["deviation"] for r in rows[::8]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r["n"] for r in rows} == {n}
    assert np.allclose([r["explained"] for r in rows[:8]], values[:8] / values.sum())
    assert max(r["identity_error"] for r in rows) < 1e-9


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 4], ids=["no rows", "no vector", "equal vectors"])
def test_tables_without_variance_give_no_rows(spark, tmp_path, rows):
    write(spark, tmp_path, rows)
    assert whitening_report(spark, str(tmp_path)).collect() == []
