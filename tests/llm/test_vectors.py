"""Whitening and hard negatives against plain numpy versions, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import hard_negatives as hard
from playmart.llm import whitening

# Extra columns with names that the jobs use themselves.
SCHEMA = "vec_id bigint, label int, vector array<bigint>, n int, score int, anchor int, component int"


def frame(spark, rows):
    return spark.createDataFrame([(i, label, None if v is None else [None if c is None else int(c) for c in v], 1, 2, 3, 4)
                                  for i, label, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Vectors far from zero with uneven variance, copies of one of them, and rows that can't be used."""
    r = np.random.default_rng(4)
    x = (r.standard_normal((300, 20)) * np.linspace(1, 60, 20) + 1_000_000).astype(int)
    x[:90] = x[0]
    rows = [(i, int(r.integers(4)), v) for i, v in enumerate(x)]
    return [*rows, (900, 1, None), (901, 1, [1, None]), (902, None, x[5]), (903, 1, [7, 8]), (5, rows[5][1], x[5])]


@pytest.mark.parametrize("k", [5, 30])
def test_whitening(spark, vectors, k):
    used = [(i, v) for i, _, v in vectors if v is not None and len(v) == 20]
    fit = np.unique(np.array([v for _, v in used]), axis=0)
    centred = (len(fit) * fit - fit.sum(axis=0)) / len(fit)
    values, turn = np.linalg.eigh(centred.T @ centred / len(fit))
    values, turn = values[::-1][:k], turn[:, ::-1][:, :k]
    rows = whitening.whitened(frame(spark, vectors), k).orderBy("vec_id", "component").collect()
    used.sort(key=lambda u: u[0])
    assert len(rows) == len(used) * len(values)
    got = np.array([[r.whitened for r in rows if r.component == c + 1] for c in range(len(values))]).T
    want = (np.array([v for _, v in used]) - fit.sum(axis=0) / len(fit)) @ turn / np.sqrt(values)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-7
    assert np.allclose([r.explained for r in rows[:1]], values[0] / np.trace(centred.T @ centred / len(fit)), rtol=1e-12)
    assert {r.n for r in rows} == {len(fit)} and rows[0].identity_error < 1e-10
    exact = {i: sum((len(fit) * int(c) - int(s)) ** 2 for c, s in zip(v, fit.sum(axis=0))) for i, v in used}
    assert all(int(r.deviation) == exact[r.vec_id] for r in rows)


def test_whitening_without_variance_gives_no_rows(spark):
    assert whitening.whitened(frame(spark, [])).count() == 0
    assert whitening.whitened(frame(spark, [(1, 1, [5, 6]), (2, 1, [5, 6]), (3, 1, None)])).count() == 0


def test_eigenvectors_of_close_eigenvalues():
    r = np.random.default_rng(2)
    turn = np.linalg.qr(r.standard_normal((200, 200)))[0]
    values = 1 / np.arange(1, 201.0) ** 0.3
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.main_eigenvectors(lambda q: matrix @ q, 200, 6)
    assert np.allclose(found, values[:6], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-13


def plain_negatives(rows, every, positives, negatives, least):
    used = {}
    for i, label, v in rows:
        if label is not None and v is not None and len(v) == 20:
            used[i] = min(used.get(i, (label, tuple(v))), (label, tuple(v)))
    out = set()
    for a in (i for i in used if i % every == 0):
        scored = sorted((-sum(int(p) * int(q) for p, q in zip(used[a][1], v)), i, label) for i, (label, v) in used.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == used[a][0]][:positives]:
            fits = [x for x in scored if x[2] != used[a][0] and 100 * -x[0] >= least * -s and -x[0] <= -s][:negatives]
            out |= {(a, p, n + 1, x[1], -s, -x[0]) for n, x in enumerate(fits)}
    return out


@pytest.mark.parametrize("centre", [0, 1_000_000])
def test_hard_negatives(spark, vectors, monkeypatch, centre):
    monkeypatch.setattr(hard, "BLOCK_BYTES", 3000)  # several blocks of anchors
    monkeypatch.setattr(hard, "ROWS", 16)
    rows = [(i, label, v if v is None or len(v) < 20 else np.array(v) - 1_000_000 + centre) for i, label, v in vectors]
    found = hard.hard_negatives(frame(spark, rows), F.col("vec_id") % 9 == 0, 3, 4, 70).collect()
    assert len(found) > 100
    assert sorted(map(tuple, found)) == sorted(plain_negatives(rows, 9, 3, 4, 70))


def test_hard_negatives_of_nothing(spark):
    assert hard.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert hard.hard_negatives(frame(spark, [(1, 1, [3, 4])]), F.lit(False)).count() == 0
