"""Whitened embeddings against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from ferry.llm.whitening import Spectrum, fit_whitening, on_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, grid int"


@pytest.mark.parametrize(("size", "rows"), [(1, 5), (3, 2), (6, 40), (20, 300)])
def test_rank_one_updates_keep_the_spectrum(size, rows):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(0, 8, (rows, size))) + 1e6
    x = np.vstack([x, x[:2], x[:1]])
    one, two = Spectrum.empty(size), Spectrum.empty(size)
    for i, vector in enumerate(x):
        (one if i % 3 else two).add(vector)
    one.join(two)
    off = x - x.mean(0)
    want = off.T @ off
    assert np.allclose(one.vectors * one.values @ one.vectors.T, want, atol=1e-8 * np.abs(want).max())
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(size), atol=1e-12)


def whitened(spark, rows, most=16):
    grid = on_grid(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return whiten(grid, fit_whitening(spark, grid, most)).collect()


def test_matches_a_dense_decomposition(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 1, (60, 5)) @ np.diag([4, 2, 1, 0.5, 0.3])
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)]
    odd = [(100, None, None, None), (101, [1.0, None, 1.0, 1.0, 1.0], None, None), (102, [float("nan")] * 5, None, None),
           (103, [float("inf")] * 5, None, None), (104, [], None, None), (105, [1.0, 2.0], None, None)]
    got = whitened(spark, rows + rows[:20] * 3 + odd, most=4)
    assert len(got) == 120 * 4 and {r["vec_id"] for r in got} == set(range(60))
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    off = fit - sums / n
    values, basis = np.linalg.eigh(off.T @ off / n)
    for k in range(4):
        want = (x - sums / n) @ basis[:, -1 - k] / np.sqrt(values[-1 - k])
        mine = {r["vec_id"]: r for r in got if r["component"] == k + 1}
        found = np.array([mine[i]["whitened"] for i in range(60)])
        assert np.allclose(found * np.sign(found @ want), want, atol=1e-9)
        assert np.isclose(mine[0]["explained"], values[-1 - k] / values.sum())
    assert all(r["n"] == n and r["identity_error"] < 1e-9 for r in got)
    assert all(r["deviation"] == int(((n * x[r["vec_id"]] - sums) ** 2).sum()) for r in got)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [0.5, 0.5], None, None)] * 3])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitened(spark, rows) == []


def test_huge_entries(spark):
    """Values beyond the grid's limit are cut to it; a deviation beyond 64 bits is null."""
    got = whitened(spark, [(1, [3e38, 0.0], None, None), (2, [0.0, 1.0], None, None), (3, [1.0, 5.0], None, None)])
    assert len(got) == 3 and got[0]["deviation"] is None and all(np.isfinite(r["whitened"]) for r in got)
