"""The wide route and least squares on made-up designs, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfit.plans import wide
from keyfit.plans.design import Design
from keyfit.plans.factors import ols
from keyfit.plans.fitting import PathSpec

from . import bruteforce as BF

N, P = 60, 700


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(N, P)) * rng.choice([1e-8, 1.0, 1e3], P)
    X[:, 5], X[:, 6] = 0.1, np.where(np.arange(N) == 3, 1.0, 0.0)  # constant everywhere; in one fold's complement
    Y = np.column_stack([X[:, :4] / X[:, :4].std(0) @ [3.0, -2.0, 1.0, 1.0] + rng.normal(size=N), rng.normal(size=N)])
    Y[::7, 1] = np.nan
    return np.arange(N) * 11 + 3, X, Y


def frame(spark, data, parts=3):
    ids, X, Y = data
    rows = [(int(i), int(i) % 10, [None if np.isnan(v) else float(v) for v in y], [float(v) for v in x], 0) for i, x, y in zip(ids, X, Y)]
    return spark.createDataFrame(rows, "id long, fold int, scores array<double>, features array<double>, n_null int").repartition(parts)


@pytest.mark.parametrize("chunk_rows", [4096, 13])
def test_wide_lasso_is_exact(spark, data, monkeypatch, chunk_rows):
    """One chunk of rows, and several whose products are added up."""
    monkeypatch.setattr(wide, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(wide, "MOST_NEW", 120)  # so that candidates must be added
    ids, X, Y = data
    lambdas = (1.0, 0.5, 0.2)
    res = wide.wide_fit(Design("made up", None, [f"x{i}" for i in range(P)]), PathSpec(lambdas=lambdas), ["a", "b"], ["a", "b"], rows=frame(spark, data))
    fits = {(r.outcome, r.step): r for r in res.path().collect()}
    curve = {(r.outcome, r.step): r.cvm for r in res.curve().collect()}
    assert len(fits) == len(curve) == 6
    for k, name in enumerate("ab"):
        have = ~np.isnan(Y[:, k])
        cvm, _ = BF.cv_curve(ids[have], scaled(X[have]), Y[have, k], lambdas)
        for step, lam in enumerate(lambdas, 1):
            fit = fits[name, step]
            b = np.zeros(P)
            b[fit.idx] = fit.val
            ref0, ref = BF.lasso_cd(scaled(X[have]), Y[have, k], lam)
            assert np.allclose(fit.intercept + X[have] @ b, ref0 + scaled(X[have]) @ ref, atol=1e-5)
            assert curve[name, step] == pytest.approx(cvm[step - 1], rel=1e-4)
            assert 5 not in fit.idx


def scaled(X):
    """The same predictors in units near one, for the plain solver."""
    return X / np.where(np.abs(X).max(0) > 0, np.abs(X).max(0), 1.0)


def test_no_rows(spark, data):
    design = Design("made up", None, [f"x{i}" for i in range(P)])
    res = wide.wide_fit(design, PathSpec(), ["a"], ["a", "b"], rows=frame(spark, data).filter("false"))
    assert res.curve().count() == 0


@pytest.mark.parametrize("parts", [1, 23])
def test_least_squares_in_any_unit(spark, data, parts):
    ids, X, Y = data
    X = X[:, :12].copy()
    X[:, 8] = X[:, 0] / np.std(X[:, 0]) + X[:, 1] / np.std(X[:, 1])
    names = [f"x{i}" for i in range(12)]
    found = {r.term: r.coef for r in ols(frame(spark, (ids, X, Y), parts), names, 1).collect()}
    assert [t for t in names if found[t] is None] == ["x5", "x8"]
    have, kept = ~np.isnan(Y[:, 1]), [i for i in range(12) if i not in (5, 8)]
    size = np.abs(X[:, kept]).max(0)
    want = np.linalg.lstsq(np.column_stack([np.ones(have.sum()), X[have][:, kept] / size]), Y[have, 1], rcond=None)[0]
    assert np.allclose([found[f"x{i}"] for i in kept], want[1:] / size, rtol=1e-6)
    assert found["(Intercept)"] == pytest.approx(want[0], rel=1e-6)


@pytest.mark.parametrize("chunk_rows", [4096, 31])
def test_small_tiles_and_parts_change_nothing(spark, data, monkeypatch, chunk_rows):
    """Many tiles a block and several parts of candidates give the fit of a single tile."""
    monkeypatch.setattr(wide, "MOST_NEW", 120)
    design, names = Design("made up", None, [f"x{i}" for i in range(P)]), ["a", "b"]
    fits = lambda: wide.wide_fit(design, PathSpec(lambdas=(0.5, 0.2), n_folds=2), ["a"], names, rows=frame(spark, data).withColumn("fold", F.col("fold") % 2)).raw.orderBy("fold", "step").collect()
    whole = fits()
    for name, value in (("TILE_VALUES", 64), ("PART_ROWS", 13), ("CHUNK_ROWS", chunk_rows)):
        monkeypatch.setattr(wide, name, value)
    small = fits()
    assert len(whole) == len(small) == 6
    for a, b in zip(whole, small):
        assert a.idx == b.idx and (a.fold, a.step) == (b.fold, b.step)
        assert (a.sse or a.train_mse) == pytest.approx(b.sse or b.train_mse, rel=1e-7)


def test_candidates_are_held_in_parts(spark, data, monkeypatch):
    monkeypatch.setattr(wide, "PART_ROWS", 13)
    tiles = wide.make_tiles(frame(spark, data), P, 1, 350)
    parts = wide.gather(tiles, {0: np.array([2, 400])}, 350).orderBy("part").collect()
    assert [len(r.fold) // 8 for r in parts] == [13, 13, 13, 13, 8]
    assert np.array_equal(np.vstack([np.frombuffer(r.x).reshape(-1, 2) for r in parts]), data[1][:, [2, 400]])
