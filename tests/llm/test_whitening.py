"""Incremental whitening against numpy's own eigendecomposition and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.llm.whitening import Spectrum, secular_roots, whitened

SCHEMA = "vec_id long, embedding array<float>, n int"


def test_secular_roots_are_the_eigenvalues():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5, 40):
        d, z = np.sort(rng.exponential(1, n)), rng.normal(size=n) * rng.choice([1e-4, 1, 30], n)
        values, vectors = secular_roots(d, z)
        whole = np.diag(d) + np.outer(z, z)
        assert np.allclose(values, np.linalg.eigvalsh(whole), rtol=1e-10)
        assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-12
        assert np.abs(vectors @ np.diag(values) @ vectors.T - whole).max() < 1e-11 * values.max()


@pytest.mark.parametrize("parts", [1, 3])
def test_spectrum_of_all_vectors(parts):
    """Also with repeated values, directions that never change and vectors seen twice."""
    rng = np.random.default_rng(parts)
    x = (rng.normal(size=(400, 12)) * np.arange(12) * 20).astype(np.int64)
    x[:, 5] = x[:, 4]
    x[30:60] = x[30]
    whole = Spectrum(12)
    for rows in np.array_split(x, parts):
        one = Spectrum(12)
        for row in rows:
            one.add(row)
        whole.merge(one) if whole.n else whole.__dict__.update(one.__dict__)
    scattering = np.cov(x.T, bias=True) * len(x)
    assert whole.n == 400 and (whole.sums == x.sum(axis=0)).all()
    assert np.abs(whole.vectors @ np.diag(whole.values) @ whole.vectors.T - scattering).max() < 1e-10 * scattering.max()


def test_whitened_table(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 8)) * [3, 2.5, 2, 1.2, 1, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [float("nan")] * 8, 0), (902, [None] + [1.0] * 7, 0), (903, [float("inf")] * 8, 0), (904, [], 0), (905, [1.0] * 3, 0)]
    repeated = [(k + 1000, rows[7][1], 0) for k in range(150)]
    table = spark.createDataFrame(rows + odd + repeated + [(None, rows[0][1], 0)], SCHEMA).repartition(5)
    got = whitened(table).collect()
    assert len(got) == 451 and {r.id for r in got}.isdisjoint(range(900, 906))

    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    by_id = {r.id: r for r in got}
    have = np.array([by_id[k].whitened for k in range(300)])
    have *= np.sign((have * want).sum(axis=0))
    assert np.abs(have - want).max() < 1e-9
    n = len(fit)
    assert by_id[3].n == n and by_id[3].deviation == int(((n * x[3] - fit.sum(axis=0)) ** 2).sum())
    assert np.allclose(by_id[3].explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert by_id[3].identity_error < 1e-10
    assert by_id[1000].whitened == by_id[7].whitened


def test_vectors_without_variance(spark):
    same = whitened(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).collect()
    assert [(r.id, r.n, r.deviation, r.whitened) for r in sorted(same)] == [(1, 1, 0, []), (2, 1, 0, [])]
    line = whitened(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0)], SCHEMA)).collect()
    assert all(len(r.whitened) == 1 and abs(abs(r.whitened[0]) - 1) < 1e-12 for r in line)
    assert whitened(spark.createDataFrame([(1, None, 0)], SCHEMA)).count() == 0
