"""Prediction jobs and the lab-file import against plain NumPy and each other."""

from __future__ import annotations

import numpy as np
import pytest

from keyfit.plans import integration as I
from keyfit.plans import multiresponse as MR
from keyfit.plans import prediction as P
from keyfit.plans.design import Study
from keyfit.sources import labfiles, sinks

from . import bruteforce as BF


@pytest.fixture(scope="module")
def design(medium_root):
    return BF.base_design(medium_root)


def test_ridge_of_every_score(spark, medium_root, design):
    ids, X, Y, train, _ = design
    whole = ~np.isnan(X).any(axis=1)
    fit = train & whole & ~np.isnan(Y[:, 0])
    best = min(P.ridge_cv(spark, medium_root).collect(), key=lambda r: (r.cvm, r.step))
    mu, sd, y = X[fit].mean(0), X[fit].std(0), Y[fit, 0]
    Z = np.where(sd > 1e-12, (X - mu) / np.where(sd > 1e-12, sd, 1.0), 0.0)
    beta = np.linalg.solve(Z[fit].T @ Z[fit] / fit.sum() + best["lambda"] / y.std() * np.eye(Z.shape[1]), Z[fit].T @ (y - y.mean()) / fit.sum())
    found = {r.id: r.o1 for r in P.predict_outcomes_ridge(spark, medium_root).collect()}
    assert set(found) == set(ids[~train].tolist())
    for i, row in zip(ids[~train & whole].tolist(), Z[~train & whole]):
        assert found[i] == pytest.approx(y.mean() + row @ beta, rel=1e-6)


def test_given_range_reaches_the_fixed_grid(spark, small_root):
    found = {r.id: tuple(r)[2:] for r in P.predict_outcomes_given_range(spark, small_root, 3.0, -3.0).filter("feature_set = 'base'").collect()}
    want = {r.id: tuple(r)[1:] for r in P.predict_outcomes_base(spark, small_root).collect()}
    assert found.keys() == want.keys()
    for i, row in want.items():
        assert np.allclose(np.array(row, float), np.array(found[i], float), rtol=1e-9, equal_nan=True)


def test_joint_coefficients_give_the_joint_predictions(spark, small_root):
    ids, X, _, train, terms = BF.base_design(small_root)
    rows = {r.term: np.array(r[1:]) for r in MR.multi_response_coefficients(spark, small_root).collect()}
    assert all(np.any(b != 0) for b in rows.values())
    found = {r.id: r[1:] for r in MR.multi_response_predict(spark, small_root).collect()}
    for i, x in zip(ids[~train].tolist(), X[~train]):
        if not np.isnan(x).any():
            assert found[i] == pytest.approx(rows["(Intercept)"] + sum(x[terms.index(t)] * b for t, b in rows.items() if t in terms), rel=1e-8)


def test_holdout_error(spark, medium_root, design, monkeypatch):
    monkeypatch.setattr(P, "FEATURE_SETS", ("base",))
    found = {r.outcome: r for r in P.holdout_by_feature_set(spark, medium_root).collect()}
    ids, X, Y, train, _ = design
    rows = train & ~np.isnan(X).any(axis=1) & ~np.isnan(Y[:, 0])
    held = rows & (ids // 10 % 5 == 0)
    fit = rows & ~held
    assert (found["o1"].n_fit, found["o1"].n_test, found["o1"].mse_common) == (fit.sum(), held.sum(), None)
    errors = []
    grid = BF.fixed_grid()[45:75:3]
    cvm, _ = BF.cv_curve(ids[fit], X[fit], Y[fit, 0], grid)
    for lam in grid:
        b0, b = BF.lasso_cd(X[fit], Y[fit, 0], lam)
        errors.append(np.mean((Y[held, 0] - b0 - X[held] @ b) ** 2))
    near = [e for e, c in zip(errors, cvm) if c < cvm.min() * 1.02]
    assert min(near) * 0.98 <= found["o1"].mse <= max(near) * 1.02
    assert len(found) == 18


def test_every_subject_is_predicted(spark, small_root):
    found = {r.id: r[1:] for r in P.predict_every_subject(spark, small_root).collect()}
    st = Study(spark, small_root)
    assert found.keys() == {r.id for r in st.base().scoring().select("id").collect()}
    assert all(x is not None and np.isfinite(x) for row in found.values() for x in row)
    d, res = P._fit(st, "extended", P.AUTO_LASSO, impute=True)
    whole = P._predictions(d, res, st.outcomes).filter("o1 is not null").collect()
    assert whole
    for r in whole:
        assert found[r.id] == pytest.approx(r[1:], rel=1e-6)


def test_lab_lines(spark):
    # made-up lines, most of them damaged
    lines = ["7,1.5,NA", "7,1.5,NA", "8,1,2", "8,1,3", "9,1", "9,4,5", "10,x,1", "a,1,2", "", "11,2,3,4", " 12 , 1e-3,NA"]
    read = labfiles.read_lines(spark.createDataFrame([(x,) for x in lines], "value string"), "t", 2)
    assert {r.id: r.features for r in read.clean.collect()} == {7: [1.5, None], 9: [4.0, 5.0], 12: [0.001, None]}
    assert {r.reason: r.n_rows for r in labfiles.quarantine_report(read).collect()} == {"malformed": 5, "conflicting_id": 2}


def test_staged_table_is_replaced(spark):
    with pytest.raises(FileNotFoundError):
        sinks.read_staged(spark, "never_staged")
    first = sinks.stage_table(spark.range(5), "numbers")
    sinks.stage_table(spark.range(3), "numbers")
    assert sinks.read_staged(spark, "numbers").count() == spark.table("numbers").count() == 3
    assert first.count() == 5  # a reader of the copy before isn't disturbed


def test_output_is_replaced(spark):
    for n in (5, 3):
        path = sinks.output_path(spark, "numbers.csv")
        sinks.write_csv(spark.range(n), path)
        assert sinks.latest_output(spark, "numbers.csv").endswith(path.rsplit("/", 1)[1])
    sinks.output_path(spark, "numbers.csv")  # a run that never finished
    assert sinks.read_csv(spark, sinks.latest_output(spark, "numbers.csv"), "id long").count() == 3


def test_bad_keys_fail(spark, tmp_path):
    for name in ("demo", "outcome", "pred"):
        twice = spark.createDataFrame([(1,), (1,)], "id long")
        twice.write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError):
        I.load_database(spark, str(tmp_path))
