"""Whitened coordinates against a full eigendecomposition."""

import math

import numpy as np
import pytest

from meltline.llm.whitening import whiten


def check(rows, vectors, count=8):
    """``rows``: the result; ``vectors``: (id, usable vector) pairs."""
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in vectors])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    real = int((values[:count] > 1e-9 * values.sum()).sum())
    got = {}
    for r in rows:
        got.setdefault((r["component"], r["deviation"]), []).append(r)
    assert len(rows) == n * real
    for k in range(real):
        mine = sorted((r for r in rows if r["component"] == k + 1), key=lambda r: (r["vec_id"], r["whitened"]))
        assert {r["n"] for r in mine} == {n} and max(r["identity_error"] for r in mine) < 1e-9
        assert mine[0]["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        deviations = {(i, int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True))))
                      for (i, _), row in zip(vectors, x, strict=True)}
        assert {(r["vec_id"], int(r["deviation"])) for r in mine} == deviations
        apart = np.abs(np.delete(values, k) - values[k]).min() / values[0]
        if apart > 1e-3:
            wanted = centred @ basis[:, k] / np.sqrt(values[k])
            ids = np.array([i for i, _ in vectors])
            order = np.lexsort((wanted, ids))
            if np.dot([r["whitened"] for r in sorted(mine, key=lambda r: r["vec_id"])][:1], wanted[order][:1]) < 0:
                wanted = -wanted
            order = np.lexsort((wanted, ids))
            mine = sorted(mine, key=lambda r: (r["vec_id"], r["whitened"]))
            np.testing.assert_allclose([r["whitened"] for r in mine], wanted[order], atol=1e-8)


def frame(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<float>").selectExpr("*", "1 AS n", "2 AS place").repartition(3)


def test_equal_to_eigenvectors(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12) + 4
    vectors = [(i, np.float32(v).tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [1.0] * 11 + [float("nan")]), (903, [float("-inf")] * 12),
           (904, []), (905, [1.0, 2.0]), (906, [3e30] * 12)]
    check(whiten(frame(spark, vectors + odd)).collect(), vectors)
    again = [*vectors, vectors[0], vectors[0]]
    check(whiten(frame(spark, again), count=3).collect(), again, 3)


def test_dependent_dimensions_and_equal_variances(spark):
    rng = np.random.default_rng(6)
    flat = rng.standard_normal((200, 3)) @ rng.standard_normal((3, 6)) * 100
    check(whiten(frame(spark, v := [(i, np.float32(np.round(x)).tolist()) for i, x in enumerate(flat)])).collect(), v)
    crossed = [(2 * k + s, [float((1 - 2 * s) * (k == j)) for j in range(5)]) for k in range(5) for s in (0, 1)]
    check(whiten(frame(spark, crossed)).collect(), crossed)


def test_no_spread(spark):
    assert whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whiten(frame(spark, [(1, None)])).collect() == []
