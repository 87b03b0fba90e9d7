"""One joint lasso for all outcomes: a shared penalty and a shared set of predictors.

The objective is sum_k RSS_k / (2n) + lam * sum_j sd_j * |B_j|_2, with B_j the
row of slopes of predictor j across the outcomes; outcomes are not scaled.  The
grid starts at the largest |cov(x_j, Y)| / sd_j (Euclidean norm over outcomes) and
falls 100 log steps to ratio * lambda_max.

Rows are the training subjects with every score and every predictor present.  One
moments pass gives per-fold moments of [x, Y]; eleven tasks (one per fold
complement, one for all rows) solve the path and score their held-out fold from
its moments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cohorts import N_FOLDS
from . import solvers
from .design import Study
from .fitting import stored, predict_wide, select_lambda, stored_rows
from .moments import KeyedMoments, keyed_moments, sample_shift, unpack

MR_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("n_active", T.IntegerType()),
        T.StructField("coefs", T.ArrayType(T.DoubleType())),  # intercepts (q) then B row-major (p x q)
        T.StructField("converged", T.BooleanType()),
    ]
)


def _multi_sse(test: KeyedMoments, shift, p, q, intercepts, B):
    """Summed squared errors over outcomes of the rows behind ``test``."""
    W = np.vstack([-B, np.eye(q)])  # (p+q) x q
    c0 = shift[p:] - intercepts - shift[:p] @ B
    quad = np.einsum("ik,ij,jk->", W, test.szz, W)
    return float(quad + 2.0 * c0 @ (W.T @ test.sz) + test.n * (c0 @ c0))


def fit_multi_response(study: Study, steps: int = 100, n_folds: int = N_FOLDS):
    """Fit the joint path and its cross-validation; returns (raw fit table, design)."""
    d = study.design("base")
    p, q = d.p, len(study.outcomes)
    rows = stored_rows(d.training().filter((F.col("n_null") == 0) & F.forall("scores", lambda y: y.isNotNull())))
    shift = sample_shift(rows, "features", "scores", p, q)
    mom = keyed_moments(rows, ["fold"], "features", "scores", p, q, shift)
    groups = F.array(*[F.lit(g) for g in range(-1, n_folds)])
    replicated = mom.withColumn("grp", F.explode(groups))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        grp = int(pdf["grp"].iloc[0])
        folds = {}
        for fold, part in pdf.groupby("fold"):
            vec = np.concatenate([np.asarray(v, dtype=float) for v in part.sort_values("chunk")["vals"]])
            folds[int(fold)] = KeyedMoments(*unpack(vec, p + q))
        total = None
        for km in folds.values():
            total = km if total is None else total + km
        m_all = total.to_moments(p, shift)
        R, c, sd, usable, _ = solvers.standardize(m_all)
        C = np.where(usable[:, None], m_all.xy / sd[:, None], 0.0)
        lam_max = float(np.max(np.linalg.norm(C[usable], axis=1), initial=0.0))
        grid = solvers.log_grid(lam_max, 1e-4 if total.n > p else 1e-2, steps)
        if grp == -1:
            fit_m, test = m_all, None
            Rf, sdf, uf, Cf = R, sd, usable, C
        else:
            if grp not in folds:
                return pd.DataFrame([], columns=MR_SCHEMA.fieldNames())
            test = folds[grp]
            fit_m = (total - test).to_moments(p, shift, m_all.size)
            Rf, _, sdf, uf, _ = solvers.standardize(fit_m)
            Cf = np.where(uf[:, None], fit_m.xy / sdf[:, None], 0.0)
        Bs, conv = solvers.group_lasso_path(Rf, Cf, uf, grid)
        out = []
        for s in range(len(grid)):
            B = Bs[s] / sdf[:, None]
            intercepts = fit_m.mean_y - fit_m.mean_x @ B
            active = int(np.sum(np.any(Bs[s] != 0, axis=1)))
            if test is None:
                out.append((-1, s + 1, float(grid[s]), None, None, active, np.concatenate([intercepts, B.ravel()]).tolist(), bool(conv[s])))
            else:
                sse = _multi_sse(test, shift, p, q, intercepts, B)
                out.append((grp, s + 1, float(grid[s]), max(sse, 0.0), int(round(test.n)), active, None, bool(conv[s])))
        return pd.DataFrame(out, columns=MR_SCHEMA.fieldNames())

    solved = replicated.repartition(n_folds + 1, "grp").groupBy("grp").applyInPandas(solve, MR_SCHEMA)
    return stored(solved, "multi-response"), d


def _curve(raw: DataFrame) -> DataFrame:
    folds = raw.filter(F.col("fold") >= 0).withColumn("mse", F.col("sse") / F.col("n_test"))
    cvm = folds.groupBy("step").agg((F.sum("sse") / F.sum("n_test")).alias("cvm"), F.sum("n_test").alias("N"), F.count(F.lit(1)).alias("K"))
    dev = folds.join(cvm, "step").groupBy("step", "cvm", "N", "K").agg(F.sum(F.col("n_test") * (F.col("mse") - F.col("cvm")) ** 2).alias("dev"))
    fit = raw.filter(F.col("fold") == -1).select("step", "lambda", "n_active")
    return dev.join(fit, "step").select(
        "step", "lambda", "cvm", F.when(F.col("K") > 1, F.sqrt(F.col("dev") / F.col("N") / (F.col("K") - 1))).alias("cvsd"), F.col("n_active").cast("int")
    )


def multi_response_cv(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validation curve of the joint lasso: (step, lambda, cvm, cvsd, n_active)."""
    raw, _ = fit_multi_response(Study(spark, root))
    return _curve(raw)


def _best(raw: DataFrame) -> DataFrame:
    """The step of the joint fit with the lowest CV error."""
    curve = _curve(raw).select("*", F.lit("joint").alias("outcome"), F.lit(0).alias("n_train"))
    return select_lambda(curve).select(F.col("step_min").alias("step"))


def multi_response_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """(term, o1..o18): intercepts and the predictors with a coefficient for some score, at lambda_min."""
    st = Study(spark, root)
    raw, d = fit_multi_response(st)
    q = len(st.outcomes)
    names = F.array(F.lit("(Intercept)"), *[F.lit(t) for t in d.terms])
    model = raw.filter(F.col("fold") == -1).join(_best(raw), "step").select(F.posexplode(names).alias("i", "term"), "coefs")
    terms = model.select("i", "term", F.slice("coefs", F.col("i") * q + 1, F.lit(q)).alias("b"))
    used = terms.filter((F.col("i") == 0) | F.exists("b", lambda x: x != 0))
    return used.select("term", *[F.get("b", F.lit(k)).alias(o) for k, o in enumerate(st.outcomes)])


def multi_response_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predict all scores of the scoring subjects from the joint fit at its lambda_min."""
    st = Study(spark, root)
    raw, d = fit_multi_response(st)
    p, q = d.p, len(st.outcomes)
    model = raw.filter(F.col("fold") == -1).join(_best(raw), "step").select("coefs")
    # one (outcome, intercept, idx, val) row per outcome, from the packed joint model
    idx = F.sequence(F.lit(0), F.lit(p - 1))
    per_outcome = model.select(F.explode(F.sequence(F.lit(0), F.lit(q - 1))).alias("k"), "coefs").select(
        F.element_at(F.array(*[F.lit(o) for o in st.outcomes]), F.col("k") + 1).alias("outcome"),
        F.element_at("coefs", F.col("k") + 1).alias("intercept"),
        idx.alias("idx"),
        F.transform(idx, lambda j: F.element_at("coefs", F.lit(q + 1) + j * F.lit(q) + F.col("k"))).alias("val"),
    )
    return predict_wide(per_outcome, d.scoring(), st.outcomes, p)
