"""Whitened embeddings against NumPy's own decomposition and exact whole numbers."""

import math

import numpy as np
import pytest

from basketcast.llm import whitening


@pytest.mark.parametrize("matrix", [
    np.zeros((3, 3)), np.eye(6) * 3, np.ones((7, 7)), np.diag([5.0, 5, 5 - 1e-12, 1, 0]), np.array([[2.0]]),
    *[(lambda a: a @ a.T)(np.random.default_rng(n).standard_normal((n, n))) for n in (2, 3, 17, 64)]])
def test_components_are_orthogonal_eigenvectors(matrix):
    count = min(4, len(matrix))
    values, vectors = whitening.leading_components(matrix, count)
    scale = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-13 * scale * len(matrix))
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def rows_of(result):
    return {(r["id"], r["component"]): r for r in result.collect()}


def test_projection_of_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in row] for row in rng.standard_normal((60, 6)) * [9, 5, 3, 2, 1, 0.5]]
    odd = [None, [None] * 6, [1.0] * 5 + [float("nan")], [float("-inf")] + [1.0] * 5, vectors[0], vectors[0], [-0.0] * 6]
    table = [(i, v, i, "a") for i, v in enumerate(vectors + odd)]
    rows = spark.createDataFrame(table, "vec_id long, embedding array<float>, n long, x string").repartition(3)
    got = rows_of(whitening.whiten(rows))
    kept = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v, *_ in table
            if v and None not in v and all(map(math.isfinite, v))}
    assert {i for i, _ in got} == set(kept) and len(got) == 4 * len(kept)
    fit = np.unique(list(kept.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    for (i, component), r in got.items():
        assert r["n"] == n and r["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(kept[i], total))
        white = (kept[i] - total / n) @ basis[:, -component] / math.sqrt(values[-component])
        assert abs(r["whitened"]) == pytest.approx(abs(white), abs=1e-9)
        assert r["explained"] == pytest.approx(values[-component] / values.sum()) and r["identity_error"] < 1e-9
    first, again = (got[i, 1]["whitened"] for i in (0, 64))
    assert first == again


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    got = rows_of(whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)))
    assert len(got) == 4 and all(r["whitened"] is None and r["deviation"] == 0 and r["n"] == 1 for r in got.values())
    with pytest.raises(ValueError, match="one width"):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


def test_sums_beyond_a_long_give_null(spark):
    rows = spark.createDataFrame([(1, [3e15]), (2, [-3e15])], "vec_id long, embedding array<double>")
    assert {r["deviation"] for r in whitening.whiten(rows).collect()} == {None}
