"""Whitening against exact integer sums over made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyframe.llm.whitening import _fit, whiten

SCHEMA = "vec_id long, embedding array<double>, x string, whitened int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA)


def _vectors():
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1 + d) + (rng.gauss(0, 1) if d else 0) for d in range(6)]) for i in range(300)]
    rows += [(500 + i, rows[0][1]) for i in range(200)] + [(None, rows[1][1]), (0, rows[0][1])]
    return rows, [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0, 2.0])]


def test_equals_exact_sums_and_gives_unit_covariance(spark):
    good, left_out = _vectors()
    table, model = whiten(_table(spark, good + left_out))
    points = [tuple(math.floor(256 * c) for c in v) for _, v in good]
    fit = sorted(set(points))
    sums = [sum(column) for column in zip(*fit, strict=True)]
    assert (model.n, model.sums) == (len(fit), sums)
    values, vectors = np.linalg.eigh(np.cov(np.array(fit).T, bias=True))
    got = table.collect()
    assert sorted(str((r.vec_id, r.deviation)) for r in got) == sorted(
        str((i, sum((len(fit) * c - s) ** 2 for c, s in zip(x, sums, strict=True)))) for (i, _), x in zip(good, points, strict=True))
    at = {i: x for (i, _), x in zip(good, points, strict=True)}
    expected = (np.array([at[r.vec_id] for r in got]) - np.array(sums) / len(fit)) @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    found = np.array([r.whitened for r in got])
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-9
    assert model.explained == pytest.approx(values[:1:-1] / values.sum())
    of_fit = np.array(list({at[r.vec_id]: r.whitened for r in got}.values()))
    assert np.abs(np.cov(of_fit.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9


def test_cross_products_of_very_large_numbers_are_exact(spark):
    rng = random.Random(3)
    fit = [[rng.randrange(-(2**62), 2**62), rng.randrange(-5, 5), 2**61] for _ in range(70)]
    model = _fit(spark.createDataFrame([(x,) for x in fit], "x array<long>").repartition(3), 4)
    assert (model.n, model.sums) == (70, [sum(column) for column in zip(*fit, strict=True)])
    mean = model.sums[0] / 70
    assert model.eigenvalues[0] == pytest.approx(sum((x[0] - mean) ** 2 for x in fit) / 70)
    assert model.eigenvalues[1:].tolist() == [0, 0]


def test_vectors_without_variance_and_empty_tables(spark):
    table, model = whiten(_table(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]))
    assert [(r.vec_id, r.deviation, r.whitened) for r in table.orderBy("vec_id").collect()] == [(1, 0, [None, None]), (2, 0, [None, None])]
    assert model.n == 1
    table, model = whiten(_table(spark, []))
    assert table.count() == 0 and model is None
