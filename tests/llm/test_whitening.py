"""Whitening against a dense eigendecomposition, with odd vectors and equal deviations."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int"


def fitted_rows(spark, vectors):
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    grid = whitening.grid_vectors(table)
    fitted = whitening.fit_whitening(grid)
    return fitted, {r.vec_id: r for r in whitening.whiten(grid, fitted).collect()}


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(6)
    own = (rng.normal(size=(300, 12)) * np.linspace(0.2, 2, 12) + 3).astype(np.float32)
    own = np.concatenate([own, np.repeat(own[:1], 50, axis=0), np.zeros((1, 12), np.float32)])
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    fitted, found = fitted_rows(spark, own.tolist() + odd)
    grid = np.floor(own.astype(float) * 256)
    once = np.unique(grid, axis=0)
    values, directions = np.linalg.eigh(np.cov(once.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    white = (grid - once.mean(axis=0)) @ directions / np.sqrt(values)
    assert sorted(found) == list(range(len(own))) and fitted.n == len(once)
    got = np.array([found[i].whitened for i in range(len(own))])
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert [found[i].deviation for i in range(len(own))] == [int(x) for x in ((len(once) * grid - once.sum(axis=0)) ** 2).sum(axis=1)]
    assert np.allclose(fitted.explained, values / np.trace(np.cov(once.T, bias=True)))
    assert fitted.identity_error < 1e-9


@pytest.mark.parametrize("dims", [6, 40])
def test_directions_of_equal_deviation_are_all_found(dims):
    rng = np.random.default_rng(7)
    turned = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    deviations = np.array([5.0, 5, 5, 4, 4] + [1.0] * (dims - 5))
    x = (turned * deviations) @ turned.T
    directions, values = whitening.leading_directions(lambda z: (x.T @ (x @ z), float((x @ z) @ (x @ z))), dims, 4)
    assert np.allclose(values, [5, 5, 5, 4])
    assert np.allclose(x @ (x @ directions), directions * values**2)
    assert np.allclose(directions.T @ directions, np.eye(4))


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0, 0.0, 1.0], [1.0, 0.0, 1.0]], 1)])
def test_few_directions(spark, vectors, components):
    fitted, found = fitted_rows(spark, vectors)
    assert len(found) == len(vectors) and all(len(r.whitened) == components for r in found.values())
    assert fitted.identity_error < 1e-9
