"""Whitened vectors agree with an eigendecomposition of the whole covariance matrix."""
import numpy as np
import pytest

from stockyard.llm.whitening import strongest, whiten


def vectors(spark, x, odd=()):
    rows = [(i, [int(c) for c in v], 0.5) for i, v in enumerate(x)] + list(odd)
    return spark.createDataFrame(rows, "id long, v array<long>, whitened double").repartition(3)


@pytest.mark.parametrize("size,components", [(6, 32), (70, 10)])
def test_against_the_whole_matrix(spark, size, components):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(0, np.linspace(90, 30, size), (900, size))).astype(int) + 10 ** 6
    odd = [(7000, None, 0.0), (7001, [], 0.0), (7002, [1] * (size - 1), 0.0), (7003, [None] * size, 0.0)]
    white, fit = whiten(vectors(spark, x, odd), components)
    rows = {r.id: r for r in white.collect()}
    k, centred = min(size, components), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1][:, :k]
    expected = centred @ axes / np.sqrt(values[:k])
    got = np.array([rows[i].whitened for i in range(len(x))])
    assert len(rows) == len(x) and got.shape == expected.shape
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-8
    assert np.allclose(fit.explained, values[:k] / values.sum(), rtol=1e-12) and fit.identity_error < 1e-12
    exact = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert [int(rows[i].deviation) for i in range(len(x))] == exact.tolist()


@pytest.mark.parametrize("last", [1.001, 3.0, 100.0])
def test_filter_reaches_components_behind_a_flat_spectrum(last):
    rng, passes = np.random.default_rng(1), []
    axes = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.linspace(last, 1.0, 300)
    values[0] = 1e3
    matrix = axes * values @ axes.T
    found, block = strongest(lambda q: passes.append(1) or matrix @ q, 300, values.sum(), 20, 20)
    assert np.allclose(found, values[:20], rtol=1e-8) and np.abs(np.abs((block * axes[:, :20]).sum(0)) - 1).max() < 1e-6
    assert 1 < len(passes) < 200


def test_ties_repeated_rows_and_missing_ids(spark):
    rows = [(None, [0, 0, 5], 0.0), (None, [0, 0, 5], 0.0), (2 ** 60 + 1, [4, 0, 5], 0.0), (3, [4, 0, 5], 0.0)]
    white, fit = whiten(vectors(spark, [], rows))
    got = white.collect()
    assert sorted(str(r.id) for r in got) == ["1152921504606846977", "3", "None", "None"]
    assert [len(r.whitened) for r in got] == [1] * 4 and {round(abs(r.whitened[0]), 12) for r in got} == {1.0}
    assert fit.n == 4 and {int(r.deviation) for r in got} == {64}


def test_deviations_beyond_64_bits(spark):
    white, _ = whiten(vectors(spark, [[3 * 10 ** 9, 0], [-3 * 10 ** 9, 0], [0, 1]]))
    assert {r.id: int(r.deviation) for r in white.collect()} == {0: 81 * 10 ** 18 + 1, 1: 81 * 10 ** 18 + 1, 2: 4}


def test_single_vectors_and_none(spark):
    white, fit = whiten(vectors(spark, [[1, 2, 3]]))
    assert [(r.deviation, r.whitened) for r in white.collect()] == [(0, [])] and fit.identity_error == 0
    assert whiten(vectors(spark, [], [(1, None, 0.0)]))[0].count() == 0
