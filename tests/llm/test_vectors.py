"""Near copies and whitening of embeddings, against brute force over vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from tallyho.llm import near_vectors
from tallyho.llm.near_vectors import group_near, tiles
from tallyho.llm.whitening import deviations, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, cell string, node string, x string"


def table(spark, vectors, first_id=0):
    """Rows with columns that share names with columns the operators use."""
    rows = [(first_id + k, None if v is None else [None if c is None else float(c) for c in v], 1, "c", "n", "x") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def unusable(length):
    zero = [0.0] * length
    return [None, [], zero, [None] + zero[1:], [float("nan")] + zero[1:], [float("inf")] + zero[1:], zero + [1.0]]


def brute_groups(vectors, least):
    """Expected rows for vectors with ids 0, 1, ..."""
    length = 8
    good = [v is not None and len(v) == length and all(c is not None and np.isfinite(c) for c in v) and any(v) for v in vectors]
    x = np.array([v if g else [0] * length for v, g in zip(vectors, good)], np.float32).astype(float)
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    x = x / np.where(norms > 0, norms, 1)
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    lowest = np.arange(len(x))
    while True:
        new = np.minimum(lowest, np.where(near, lowest, len(x)).min(axis=1))
        if (new == lowest).all():
            return [(k, int(near[k].sum()), int(low), k == low) for k, low in enumerate(lowest)]
        lowest = new


@pytest.mark.parametrize("dense,block", [(256, 4096), (5, 16)])
def test_groups_equal_brute_force(spark, monkeypatch, dense, block):
    """With few vectors to a ball and a block, balls meet each other and cells are cut."""
    monkeypatch.setattr(near_vectors, "DENSE", dense)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    r = np.random.default_rng(3)
    centre = r.normal(size=(6, 8))
    centre[1] = centre[0] + 0.25 * r.normal(size=8)
    vectors = [*r.normal(size=(150, 8))]
    for k, spread in enumerate([0.02, 0.1, 0.2, 0.3, 0.1, 0.4]):
        vectors += [*(centre[k] + spread * r.normal(size=(40, 8)))]
    vectors += [vectors[7]] * 30 + [3 * vectors[8], -vectors[8]] + unusable(8)
    got = sorted(tuple(row) for row in group_near(table(spark, vectors), 0.95).collect())
    assert got == brute_groups(vectors, 0.95)


def test_dense_group_is_counted_without_comparing_it(spark, monkeypatch):
    """Vectors of a ball without neighbours reach no tile, and yet link with each other."""
    seen = []
    monkeypatch.setattr(near_vectors, "tiles", lambda places: seen.append(tiles(places)) or seen[-1])
    r = np.random.default_rng(5)
    vectors = [*(np.eye(8)[0] + 0.005 * r.normal(size=(600, 8))), np.eye(8)[3]]
    got = {tuple(row) for row in group_near(table(spark, vectors)).collect()}
    assert got == {(k, 599, 0, k == 0) for k in range(600)} | {(600, 0, 600, True)}
    assert seen[0].count() == 1


def test_clusters_become_cells(spark):
    """Clustered vectors are compared within several cells only, and no link at a border is lost."""
    r = np.random.default_rng(7)
    middles = r.normal(size=(12, 64))
    x = near_vectors.unit(np.repeat(middles, 100, axis=0) + 0.5 * r.normal(size=(1200, 64)))
    cells = near_vectors.fewest_pairs(x[::3], near_vectors.unit(middles), 0.95)
    own, visits = near_vectors.visited(x, cells, 0.95)
    assert len(cells) > 4 and (visits.sum(axis=0) ** 2).sum() < len(x) ** 2 / 4
    near = near_vectors.unit(x + 0.035 * r.normal(size=x.shape))
    linked = (near * x).sum(axis=1) >= 0.95
    assert linked.sum() > 100 and visits[linked, near_vectors.visited(near, cells, 0.95)[0][linked]].all()


def test_no_vectors(spark):
    assert group_near(table(spark, [])).collect() == []
    assert whiten(table(spark, [])).collect() == []
    assert group_near(table(spark, [None, [], [0.0, 0.0]])).count() == 3
    assert whiten(table(spark, [None, []])).collect() == []


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_dense_calculation(spark, weigh_copies):
    r = np.random.default_rng(1)
    vectors = [*r.normal(size=(80, 5)) * [3, 1, 2, 0.5, 0.1]]
    vectors += [vectors[3]] * 20
    rows = whiten(table(spark, vectors + unusable(5)[:2] + unusable(5)[3:]), 3, weigh_copies).collect()
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    fitted = x if weigh_copies else np.unique(x, axis=0)
    covariance = np.cov(fitted.T, bias=True)
    e, axes = np.linalg.eigh(covariance)
    assert len(rows) == 3 * len(vectors)
    for row in rows:
        own, k = x[row.vec_id], row.component
        expected = (own - fitted.mean(axis=0)) @ axes[:, -k] / np.sqrt(e[-k])
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert row.n == len(fitted)
        assert row.deviation == ((len(fitted) * own - fitted.sum(axis=0)) ** 2).sum()
        assert row.explained == pytest.approx(e[-k] / np.trace(covariance))
        assert row.identity_error < 1e-9


def test_direction_without_variance(spark):
    rows = whiten(table(spark, [[1, 2], [2, 2], [4, 2]])).collect()
    assert {(row.component, row.whitened is None) for row in rows} == {(1, False), (2, True)}
    assert all(row.whitened is None and row.explained == 0 for row in whiten(table(spark, [[1, 2]] * 3)).collect())


def test_deviations_beyond_a_long():
    x = np.array([[2**40, 0], [3, 4]])
    sums = x.sum(axis=0)
    assert deviations(x, 2, sums) == [None, None]
    assert deviations(x // 2**20, 2, sums // 2**20) == [2**40, 2**40]
