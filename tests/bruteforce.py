"""Plain NumPy versions of the study design and the lasso, written for checking only.

They rebuild everything from the raw tables with DuckDB and NumPy, with none of the
library's code: levels, dummy terms, cohorts, folds, standardization, coordinate
descent run to a tight tolerance, cross-validation and selection.
"""

from __future__ import annotations

import numpy as np

from .conftest import duck

OUTCOMES = [f"o{i}" for i in range(1, 19)]
MEASURES = [f"v{i}" for i in range(1, 106)]


def base_design(root: str):
    """(ids, X with NaN for nulls, Y with NaN, cohort flags, term names) of demo join pred."""
    con = duck(root)
    g_levels = [r[0] for r in con.execute("SELECT DISTINCT gender FROM demo WHERE gender IS NOT NULL").fetchall()]
    a_levels = [r[0] for r in con.execute("SELECT DISTINCT age FROM demo WHERE age IS NOT NULL").fetchall()]
    g_levels.sort()  # Python sorts str by code point
    a_levels.sort()
    rows = con.execute(
        f"SELECT d.id, d.gender, d.age, {', '.join('p.' + m for m in MEASURES)}, o.id IS NOT NULL, {', '.join('o.' + o for o in OUTCOMES)} "
        "FROM demo d JOIN pred p ON p.id = d.id LEFT JOIN outcome o ON o.id = d.id ORDER BY d.id"
    ).fetchall()
    terms = [f"gender{lv}" for lv in g_levels[1:]] + [f"age{lv}" for lv in a_levels[1:]] + MEASURES
    ids, X, Y, train = [], [], [], []
    for r in rows:
        g, a = r[1], r[2]
        dummies = [np.nan if g is None else float(g == lv) for lv in g_levels[1:]]
        dummies += [np.nan if a is None else float(a == lv) for lv in a_levels[1:]]
        meas = [np.nan if v is None else v for v in r[3 : 3 + len(MEASURES)]]
        ids.append(r[0])
        X.append(dummies + meas)
        train.append(bool(r[3 + len(MEASURES)]))
        Y.append([np.nan if v is None else v for v in r[4 + len(MEASURES) :]])
    return np.array(ids), np.array(X, dtype=float), np.array(Y, dtype=float), np.array(train), terms


def lasso_cd(X, y, lam, sweeps=200000, tol=1e-15):
    """Lasso on population-standardized X: returns (intercept, slopes on the original scale)."""
    n, p = X.shape
    mu, sd = X.mean(axis=0), X.std(axis=0)
    use = sd > 1e-12
    Z = np.where(use, (X - mu) / np.where(use, sd, 1.0), 0.0)
    yc = y - y.mean()
    b = np.zeros(p)
    r = yc.copy()
    for _ in range(sweeps):
        biggest = 0.0
        for j in np.where(use)[0]:
            zj = Z[:, j]
            old = b[j]
            rho = zj @ r / n + old
            new = np.sign(rho) * max(abs(rho) - lam, 0.0)
            if new != old:
                r -= zj * (new - old)
                b[j] = new
                biggest = max(biggest, (new - old) ** 2)
        if biggest < tol:
            break
    slopes = np.where(use, b / np.where(use, sd, 1.0), 0.0)
    return float(y.mean() - mu @ slopes), slopes


def lasso_objective(X, y, lam, intercept, slopes):
    sd = X.std(axis=0)
    resid = y - intercept - X @ slopes
    return float(resid @ resid / (2 * len(y)) + lam * np.sum(sd * np.abs(slopes)))


def fixed_grid():
    return 10.0 ** (3 - 6 * np.arange(100) / 99)


def cv_curve(ids, X, y, lambdas, k=10):
    """Fold-size weighted CV error and its spread, folds = id mod k."""
    folds = ids % k
    mses, sizes = [], []
    for f in range(k):
        test = folds == f
        if not test.any():
            continue
        errs = []
        for lam in lambdas:
            b0, b = lasso_cd(X[~test], y[~test], lam)
            e = y[test] - b0 - X[test] @ b
            errs.append(e @ e / test.sum())
        mses.append(errs)
        sizes.append(test.sum())
    mses, sizes = np.array(mses), np.array(sizes, dtype=float)
    cvm = (sizes[:, None] * mses).sum(0) / sizes.sum()
    cvsd = np.sqrt((sizes[:, None] * (mses - cvm) ** 2).sum(0) / sizes.sum() / (len(sizes) - 1))
    return cvm, cvsd


def group_lasso_pg(X, Y, lam, iters=30000):
    """Multi-response lasso by plain proximal gradient: (intercepts, B on the original scale)."""
    n, p = X.shape
    mu, sd = X.mean(axis=0), X.std(axis=0)
    use = sd > 1e-12
    Z = np.where(use, (X - mu) / np.where(use, sd, 1.0), 0.0)
    Yc = Y - Y.mean(axis=0)
    R, C = Z.T @ Z / n, Z.T @ Yc / n
    step = 1.0 / np.linalg.eigvalsh(R).max()
    B = np.zeros((p, Y.shape[1]))
    for _ in range(iters):
        V = B - step * (R @ B - C)
        norms = np.linalg.norm(V, axis=1)
        B = V * np.maximum(0.0, 1.0 - step * lam / np.maximum(norms, 1e-300))[:, None]
    slopes = np.where(use[:, None], B / np.where(use, sd, 1.0)[:, None], 0.0)
    return Y.mean(axis=0) - mu @ slopes, slopes
