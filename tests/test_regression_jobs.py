"""Regression jobs against the plain NumPy versions of ``bruteforce``."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfit.plans import multiresponse as MR
from keyfit.plans import prediction as P
from keyfit.plans.design import Study
from keyfit.plans.fitting import PathSpec, fit

from . import bruteforce as BF


@pytest.fixture(scope="module")
def design(medium_root):
    return BF.base_design(medium_root)


def _rows(design, k=0, cohort=True):
    ids, X, Y, train, terms = design
    keep = (train == cohort) & ~np.isnan(X).any(axis=1)
    if cohort:
        keep &= ~np.isnan(Y[:, k])
    return ids[keep], X[keep], Y[keep, k]


def test_lasso_fit_is_optimal(spark, medium_root, design):
    ids, X, y = _rows(design)
    got = {r["term"]: r["coef"] for r in P.lasso_fit(spark, medium_root).collect()}
    terms = design[4]
    b = np.array([got[t] for t in terms])
    b0 = got["(Intercept)"]
    ref0, ref = BF.lasso_cd(X, y, 1.0)
    assert BF.lasso_objective(X, y, 1.0, b0, b) <= BF.lasso_objective(X, y, 1.0, ref0, ref) * (1 + 1e-9)
    assert np.allclose(b0 + X @ b, ref0 + X @ ref, rtol=1e-6, atol=1e-6)


def test_lasso_cv_matches_bruteforce(spark, medium_root, design):
    ids, X, y = _rows(design)
    grid = BF.fixed_grid()
    steps = [1, 40, 55, 60, 70, 100]
    cvm, cvsd = BF.cv_curve(ids, X, y, grid[np.array(steps) - 1])
    got = {r["step"]: r for r in P.lasso_cv(spark, medium_root).filter("outcome = 'o1'").collect()}
    for i, s in enumerate(steps):
        assert got[s]["lambda"] == pytest.approx(grid[s - 1], rel=1e-12)
        assert got[s]["cvm"] == pytest.approx(cvm[i], rel=1e-6)
        assert got[s]["cvsd"] == pytest.approx(cvsd[i], rel=1e-5)


def test_selection_rule(spark, medium_root):
    st = Study(spark, medium_root)
    res = fit(st.design("base"), PathSpec(), ["o1", "o2"], st.outcomes)
    curve = {(r["outcome"], r["step"]): r for r in res.curve().collect()}
    for s in res.selection().collect():
        rows = [curve[(s["outcome"], k)] for k in range(1, 101)]
        low = min(r["cvm"] for r in rows)
        step_min = min(r["step"] for r in rows if r["cvm"] == low)
        thr = low + curve[(s["outcome"], step_min)]["cvsd"]
        assert s["step_min"] == step_min
        assert s["step_1se"] == min(r["step"] for r in rows if r["cvm"] <= thr)
        assert s["lambda_1se"] >= s["lambda_min"]


def test_first_outcome_predictions(spark, medium_root, design):
    ids, X, y = _rows(design)
    grid = BF.fixed_grid()
    sel = {r["outcome"]: r for r in P.select_lambda_job(spark, medium_root).collect()}["o1"]
    b0, b = BF.lasso_cd(X, y, grid[sel["step_min"] - 1])
    s_ids, s_X, _ = _rows(design, cohort=False)
    want = dict(zip(s_ids.tolist(), (b0 + s_X @ b).tolist()))
    got = {r["id"]: r["o1"] for r in P.predict_first_outcome(spark, medium_root).collect()}
    all_scoring = design[0][~design[3]]
    assert set(got) == set(all_scoring.tolist())
    for i, v in got.items():
        if i in want:
            assert v == pytest.approx(want[i], rel=1e-6, abs=1e-6)
        else:
            assert v is None  # a null predictor gives a null prediction


def test_ols_matches_least_squares(spark, medium_root, design):
    ids, X, y = _rows(design)
    got = {r["term"]: r["coef"] for r in P.ols_fit(spark, medium_root).collect()}
    terms = design[4]
    keep = [t for t in terms if got[t] is not None]
    A = np.hstack([np.ones((len(y), 1)), X[:, [terms.index(t) for t in keep]]])
    sol = np.linalg.lstsq(A, y, rcond=None)[0]
    assert got["(Intercept)"] == pytest.approx(sol[0], rel=1e-6)
    for t, v in zip(keep, sol[1:]):
        assert got[t] == pytest.approx(v, rel=1e-6, abs=1e-9)


def test_ridge_path_closed_form(spark, medium_root, design):
    ids, X, y = _rows(design)
    mu, sd = X.mean(0), X.std(0)
    use = sd > 0
    Z = (X[:, use] - mu[use]) / sd[use]
    rows = P.ridge_path(spark, medium_root).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r["step"], {})[r["term"]] = r
    for step in (1, 50, 100):
        lam = next(iter(by_step[step].values()))["lambda"]
        A = Z.T @ Z / len(y) + lam / y.std() * np.eye(Z.shape[1])
        beta = np.linalg.solve(A, Z.T @ (y - y.mean()) / len(y))
        terms = [t for t, u in zip(design[4], use) if u]
        got = np.array([by_step[step][t]["coef"] for t in terms])
        assert np.allclose(got, beta / sd[use], rtol=1e-6, atol=1e-9)


def test_results_do_not_depend_on_partitioning(spark, medium_root):
    st = Study(spark, medium_root)
    d = st.design("base")
    a = fit(d, PathSpec(), ["o3"], st.outcomes, rows=d.training().repartition(1)).curve()
    b = fit(d, PathSpec(), ["o3"], st.outcomes, rows=d.training().repartition(7, "id")).curve()
    ra = sorted((r["step"], r["cvm"]) for r in a.collect())
    rb = sorted((r["step"], r["cvm"]) for r in b.collect())
    assert [x[0] for x in ra] == [x[0] for x in rb]
    assert np.allclose([x[1] for x in ra], [x[1] for x in rb], rtol=1e-9)


def test_multi_response_cv_matches_bruteforce(spark, small_root):
    curve = {r["step"]: r for r in MR.multi_response_cv(spark, small_root).collect()}
    ids, X, Y, train, _ = BF.base_design(small_root)
    keep = train & ~np.isnan(X).any(1) & ~np.isnan(Y).any(1)
    ids, X, Y = ids[keep], X[keep], Y[keep]
    folds = ids % 10
    for step in (20, 60):
        lam = curve[step]["lambda"]
        sse, n = 0.0, 0
        for f in np.unique(folds):
            t = folds == f
            b0, B = BF.group_lasso_pg(X[~t], Y[~t], lam)
            sse += ((Y[t] - b0 - X[t] @ B) ** 2).sum()
            n += t.sum()
        assert curve[step]["cvm"] == pytest.approx(sse / n, rel=1e-5)


def test_empty_training_rows_give_empty_results(spark, odd_root):
    # every subject in the odd set has some null value, so no row is complete
    assert P.lasso_cv(spark, odd_root).count() == 0
    assert P.predict_outcomes_base(spark, odd_root).columns[:2] == ["id", "o1"]


def test_wide_route_agrees_with_tall_route(spark, small_root):
    from keyfit.plans.fitting import tall_fit
    from keyfit.plans.wide import wide_fit

    st = Study(spark, small_root)
    d = st.design("base")
    tall = {(r["outcome"], r["step"]): r["cvm"] for r in tall_fit(d, PathSpec(), ["o1", "o5"], st.outcomes).curve().collect()}
    wide = {(r["outcome"], r["step"]): r["cvm"] for r in wide_fit(d, PathSpec(), ["o1", "o5"], st.outcomes).curve().collect()}
    assert tall.keys() == wide.keys()
    for key, v in tall.items():
        assert wide[key] == pytest.approx(v, rel=1e-6, abs=1e-8)


def test_wide_route_imputation_agrees_with_tall_route(spark, small_root):
    from keyfit.plans.fitting import tall_fit
    from keyfit.plans.wide import wide_fit

    st = Study(spark, small_root)
    d = st.design("base")
    spec = PathSpec(grid="auto")
    a = {(r["outcome"], r["step"]): (r["lambda"], r["train_mse"]) for r in tall_fit(d, spec, ["o2"], st.outcomes, impute=True).path().collect()}
    b = {(r["outcome"], r["step"]): (r["lambda"], r["train_mse"]) for r in wide_fit(d, spec, ["o2"], st.outcomes, impute=True).path().collect()}
    assert a.keys() == b.keys()
    for key, (lam, mse) in a.items():
        assert b[key][0] == pytest.approx(lam, rel=1e-9)
        assert b[key][1] == pytest.approx(mse, rel=1e-6, abs=1e-8)
