"""Executor-side solvers on made-up data: optimality, agreement and odd cases."""

from __future__ import annotations

import numpy as np
import pytest

from keyfit.plans import solvers
from keyfit.plans.factors import least_squares


def _problem(n, p, seed=0, collinear=False):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 4))
    X = np.hstack([base @ rng.normal(size=(4, p // 2)) + 0.3 * rng.normal(size=(n, p // 2)), rng.normal(size=(n, p - p // 2))])
    if collinear:
        X[:, 3] = X[:, 1] + X[:, 2]  # an exact linear combination
        X[:, 5] = X[:, 4]  # a duplicate column
        X[:, 6] = 2.5  # a constant column
    y = X[:, :3] @ np.array([3.0, -2.0, 1.0]) + rng.normal(size=n)
    mu, ym = X.mean(0), y.mean()
    mom = solvers.Moments(n, mu, [ym], (X - mu).T @ (X - mu) / n, ((X - mu).T @ (y - ym) / n)[:, None], np.array([[y.var()]]), (X * X).mean(0))
    return X, y, mom


@pytest.mark.parametrize("n,p,collinear", [(300, 40, False), (300, 40, True), (30, 60, False), (30, 60, True)])
def test_lasso_path_meets_kkt(n, p, collinear):
    X, y, mom = _problem(n, p, collinear=collinear)
    R, c, sd, usable, _ = solvers.standardize(mom)
    lams = solvers.log_grid(solvers.lasso_lambda_max(c, usable), 1e-3)
    B, conv = solvers.lasso_path(R, c, usable, lams)
    assert conv.all()
    for lam, b in zip(lams, B):
        assert solvers.kkt_violation(R, c, b, lam, usable) < 1e-8 * max(1.0, lam)
    assert np.all(B[0] == 0)  # nothing enters at the largest penalty
    assert np.all(B[:, ~usable] == 0)


def test_lasso_path_any_order_of_penalties():
    X, y, mom = _problem(200, 30, seed=3)
    R, c, sd, usable, _ = solvers.standardize(mom)
    lams = solvers.fixed_grid()
    B, _ = solvers.lasso_path(R, c, usable, lams)
    perm = np.random.default_rng(1).permutation(len(lams))
    B2, _ = solvers.lasso_path(R, c, usable, lams[perm])
    assert np.allclose(B2, B[perm], atol=1e-10)


def test_ridge_matches_closed_form():
    X, y, mom = _problem(100, 20, seed=5)
    R, c, sd, usable, var_y = solvers.standardize(mom)
    lams = [10.0, 1.0, 0.01]
    B = solvers.ridge_path(R, c, usable, lams, np.sqrt(var_y))
    for lam, b in zip(lams, B):
        direct = np.linalg.solve(R + lam / np.sqrt(var_y) * np.eye(len(c)), c)
        assert np.allclose(b, direct, atol=1e-10)


def test_ols_pivoting_drops_dependent_columns():
    X, y, mom = _problem(200, 12, seed=7, collinear=True)
    b = least_squares(np.column_stack([np.ones(len(y)), X, y]))[1:]
    assert np.isnan(b[3]) and np.isnan(b[5]) and np.isnan(b[6])
    keep = ~np.isnan(b)
    A = np.hstack([np.ones((len(y), 1)), X[:, keep]])
    direct = np.linalg.lstsq(A, y, rcond=None)[0][1:]
    assert np.allclose(b[keep], direct, atol=1e-8)


@pytest.mark.parametrize("unit", [1e-8, 1e8])
def test_units_make_no_difference(unit):
    X, y, mom = _problem(200, 30, seed=9)
    scaled = X.copy()
    scaled[:, 1] = X[:, 1] * unit
    z = np.column_stack([scaled, y])
    other = solvers.Moments.from_sums(len(y), z.sum(0), z.T @ z, 30, np.zeros(31))
    lams = solvers.log_grid(1.0, 1e-3)
    fits = []
    for m in (mom, other):
        R, c, sd, usable, _ = solvers.standardize(m)
        assert usable.all()
        fits.append(solvers.lasso_path(R, c, usable, lams)[0])
    assert np.allclose(*fits, atol=1e-9)


def test_constant_in_a_difference_of_sums():
    """A predictor that varies only in the rows taken away is constant in the rest."""
    rng = np.random.default_rng(0)
    z = np.column_stack([np.r_[np.zeros(900), rng.normal(size=100)], rng.normal(size=(1000, 2))]) - 0.37
    whole, rest = z.T @ z, z[900:].T @ z[900:]
    mom = solvers.Moments.from_sums(900, z.sum(0) - z[900:].sum(0), whole - rest, 2, np.zeros(3), np.diag(whole)[:2] / 1000)
    assert solvers.standardize(mom)[3].tolist() == [False, True]


def test_group_lasso_meets_block_kkt():
    rng = np.random.default_rng(2)
    n, p, q = 200, 15, 4
    X = rng.normal(size=(n, p))
    Y = X[:, :3] @ rng.normal(size=(3, q)) + rng.normal(size=(n, q))
    Xs = (X - X.mean(0)) / X.std(0)
    R, C = Xs.T @ Xs / n, Xs.T @ (Y - Y.mean(0)) / n
    usable = np.ones(p, dtype=bool)
    lams = solvers.log_grid(np.linalg.norm(C, axis=1).max(), 1e-3, 30)
    B, conv = solvers.group_lasso_path(R, C, usable, lams)
    assert conv.all()
    for lam, b in zip(lams, B):
        assert solvers.group_kkt_violation(R, C, b, lam, usable) < 1e-8
    assert np.all(B[0] == 0)
