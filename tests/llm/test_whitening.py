"""Whitened vectors and their small decomposition against numpy."""

import math

import numpy as np
import pytest

from linkrank.llm import queries
from linkrank.llm.bidiagonal import right_singular
from linkrank.llm.whitening import fit_whitening, whiten

RNG = np.random.default_rng(11)


@pytest.mark.parametrize(
    "matrix",
    [
        np.linalg.qr(RNG.standard_normal((900, 40)))[1],
        np.linalg.qr(RNG.standard_normal((200, 40)) * 10.0 ** -np.arange(0, 10, 0.25))[1],
        np.diag([3.0, 3, 3, 1, 1, 2]),
        np.diag(1 + 1e-7 * np.arange(12)) @ np.linalg.qr(RNG.standard_normal((12, 12)))[0],
        np.linalg.qr(np.repeat(RNG.standard_normal((60, 7)), 2, axis=1))[1],
        np.zeros((3, 3)),
        np.array([[-2.0]]),
    ],
    ids=["plain", "graded", "multiple", "close", "doubled columns", "zero", "single"],
)
def test_singular_values_and_vectors(matrix):
    values, vectors = right_singular(matrix)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    clear = want > 1e-22 * want[0]
    assert np.allclose(values[clear], want[clear], rtol=1e-9, atol=1e-26)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-12 * max(want[0], 1))


def test_whitened_vectors(spark):
    whole = (RNG.standard_normal((300, 5)) @ RNG.standard_normal((5, 5)) * 50).astype(int) + 1_000_000
    odd = [(None, None), (900, [1, None, 2, 3, 4]), (901, [1, 2]), (902, []), (None, whole[3].tolist()), (7, whole[7].tolist())]
    rows = [*((i, v.tolist()) for i, v in enumerate(whole)), *odd]
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id BIGINT, vector ARRAY<BIGINT>, whitened DOUBLE").repartition(6)
    got = queries.whitened_vectors(table).collect()
    used = np.array([v for _, v in rows if v and len(v) == 5 and None not in v])
    n, sums = len(used), used.sum(axis=0)
    assert len(got) == 5 * n
    centred = (n * used - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    directions = vectors[:, ::-1] / np.sqrt(values[::-1])
    of_row = {i: v for i, v in enumerate(whole)}
    sign = {}
    for r in got:
        assert r.n == n and r.identity_error < 1e-10
        assert r.explained == pytest.approx(values[5 - r.component] / values.sum(), rel=1e-9)
        if r.vec_id is not None:
            x = of_row[r.vec_id]
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
            want = (n * x - sums) / n @ directions[:, r.component - 1]
            sign.setdefault(r.component, math.copysign(1, want * r.whitened) if abs(want) > 1e-3 else None)
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)


def test_vectors_without_variance(spark):
    """Made-up rows: a table without usable vectors, and one of equal vectors."""
    ddl = "vec_id BIGINT, vector ARRAY<DOUBLE>"
    none = spark.createDataFrame([(1, [math.nan, 1.0]), (2, [math.inf, 2.0]), (3, None)], ddl)
    assert fit_whitening(none, 2) is None and whiten(none, None, "vec_id").count() == 0
    same = spark.createDataFrame([(i, [1.5, 2.5]) for i in range(4)], ddl)
    fitted = fit_whitening(same, 2)
    assert fitted.n == 4 and [r.whitened for r in whiten(same, fitted, "vec_id").collect()] == [[]] * 4
