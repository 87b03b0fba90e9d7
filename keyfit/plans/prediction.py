"""Prediction jobs: fit, cross-validate, select and score the study's outcomes.

Each job takes ``(spark, root)`` and returns a DataFrame.  Fits use the routes of
``fitting`` (tall designs) and ``wide`` (tens of thousands of predictors); all
views of a fit (curves, selections, coefficients, predictions) are Spark joins and
aggregations over the fit's small output table.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.encoding import pack
from ..operators import cohorts as C
from ..operators import joins as J
from ..operators import quality as Q
from ..sources import sinks
from ..sources.labfiles import LabRead
from ..sources.tables import ASSAYS, OUTCOMES
from . import solvers
from .design import FEATURE_SETS, Design, Study
from .factors import ols
from .fitting import FitResult, PathSpec, fill_with, fit, impute_means, predict_wide, sparse_dot, stored, stored_rows

log = logging.getLogger(__name__)

FIXED = PathSpec(method="lasso", grid="fixed")
AUTO_LASSO = PathSpec(method="lasso", grid="auto")
AUTO_RIDGE = PathSpec(method="ridge", grid="auto")
OUTPUT_FILES = {"base": "output2.csv", "extended": "output3.csv", "wide": "output4.csv", "cumulative": "output5.csv"}


def report(spark: SparkSession, name: str, lines: list[str]) -> None:
    """Write a short text report beside the job outputs and log it."""
    for line in lines:
        log.info("%s: %s", name, line)
    spark.createDataFrame([(ln,) for ln in lines], "value string").coalesce(1).write.mode("overwrite").text(
        sinks.output_path(spark, f"{name}.txt")
    )


def _study(spark: SparkSession, root: str, validate: bool = False) -> Study:
    st = Study(spark, root)
    if validate:
        Q.require_valid_keys({"demo": st.demo, "outcome": st.outcome, "pred": st.pred})
    return st


def _fit(st: Study, feature_set: str, spec: PathSpec, outcomes=None, **kw) -> tuple[Design, FitResult]:
    d = st.design(feature_set)
    wanted = tuple(outcomes or st.outcomes)
    return d, fit(d, spec, list(wanted), st.outcomes, **kw)


def _predictions(d: Design, res: FitResult, outcomes: list[str], step_col: str = "step_min") -> DataFrame:
    sel = res.selection()
    fits = res.coefficients_at(sel.select("outcome", step_col), step_col)
    return predict_wide(fits.select("outcome", "intercept", "idx", "val"), d.scoring(), outcomes, d.p)


def _total_line(feature_set: str, sel: DataFrame) -> str:
    total = sel.agg(F.sum("cvm_min")).first()[0]
    return f"total cv error, {feature_set} predictors: {total}"


# --- single outcome, single penalty ------------------------------------------------------


def lasso_fit(spark: SparkSession, root: str, outcome: str = "o1", lam: float = 1.0) -> DataFrame:
    """Lasso of one score on the base design at one penalty: (term, coef), zeros included."""
    st = _study(spark, root)
    d, res = _fit(st, "base", PathSpec(lambdas=(lam,), cv=False), [outcome])
    return res.long_coefficients(res.path(), keep_zero=True).select("term", "coef")


def ols_fit(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Least squares of one score on the base design; dependent columns get a null coefficient."""
    st = _study(spark, root)
    d = st.design("base")
    return ols(d.training().filter(F.col("n_null") == 0), d.terms, st.outcomes.index(outcome))


# --- grids and paths ---------------------------------------------------------------------


def lambda_grid(spark: SparkSession, root: str) -> DataFrame:
    """Each score's automatic lasso grid from its training rows: (outcome, step, lambda)."""
    st = _study(spark, root)
    d, res = _fit(st, "base", PathSpec(grid="auto", cv=False))
    return res.path().select("outcome", "step", "lambda")


def lasso_path(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Lasso coefficients of one score at every step of its automatic grid, zeros kept."""
    st = _study(spark, root)
    d, res = _fit(st, "base", PathSpec(grid="auto", cv=False), [outcome])
    return res.long_coefficients(res.path().drop("outcome"), keep_zero=True).select("step", "lambda", "term", "coef")


def ridge_path(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Ridge coefficients of one score along ridge's automatic grid."""
    st = _study(spark, root)
    d, res = _fit(st, "base", PathSpec(method="ridge", grid="auto", cv=False), [outcome])
    return res.long_coefficients(res.path().drop("outcome"), keep_zero=True).select("step", "lambda", "term", "coef")


# --- cross-validation ----------------------------------------------------------------------


def lasso_cv(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold CV error of every score's lasso on the fixed grid: (outcome, step, lambda, cvm, cvsd)."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED)
    return res.curve().select("outcome", "step", "lambda", "cvm", "cvsd")


def ridge_cv(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Ten-fold CV error of one score's ridge along its automatic grid."""
    st = _study(spark, root)
    d, res = _fit(st, "base", AUTO_RIDGE, [outcome])
    return res.curve().select("step", "lambda", "cvm", "cvsd")


def select_lambda_job(spark: SparkSession, root: str) -> DataFrame:
    """Each score's best and one-standard-error penalties on the fixed grid."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED)
    return res.selection().select("outcome", "step_min", "lambda_min", "cvm_min", "step_1se", "lambda_1se")


def min_cv_error(spark: SparkSession, root: str) -> DataFrame:
    """Lowest CV error of each score's base-design lasso, with its training rows."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED)
    return res.selection().select("outcome", "n_train", "cvm_min")


def total_cv_error(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted sum over the scores of their lowest CV errors (base design)."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED)
    return res.selection().agg(F.sum("cvm_min").alias("total_cv_error"))


def cv_rmse(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Root CV error of one score at every fixed-grid step, marking the selected steps."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED, [outcome])
    return _marked(res.curve(), res.selection()).select("step", "lambda", "cv_rmse", "is_min", "is_1se")


def _marked(curve: DataFrame, sel: DataFrame) -> DataFrame:
    return curve.join(sel.select("outcome", "step_min", "step_1se"), "outcome").select(
        *curve.columns,
        F.sqrt("cvm").alias("cv_rmse"),
        (F.col("step") == F.col("step_min")).alias("is_min"),
        (F.col("step") == F.col("step_1se")).alias("is_1se"),
    )


def null_model_cv_error(spark: SparkSession, root: str) -> DataFrame:
    """CV error of predicting each score by the mean of the rows outside the fold."""
    st = _study(spark, root)
    d = st.design("base")
    rows = d.training().filter(F.col("n_null") == 0).select("id", "fold", F.posexplode("scores").alias("k", "y")).filter(F.col("y").isNotNull())
    names = F.array(*[F.lit(o) for o in st.outcomes])
    rows = rows.withColumn("outcome", F.element_at(names, F.col("k") + 1))
    per_fold = rows.groupBy("outcome", "fold").agg(F.count(F.lit(1)).alias("n_k"), F.sum("y").alias("s_k"))
    w = Window.partitionBy("outcome")
    # with all rows in one fold there is no mean outside it, and the outcome has no row
    n_out = F.sum("n_k").over(w) - F.col("n_k")
    per_fold = per_fold.withColumn("m_out", F.when(n_out > 0, (F.sum("s_k").over(w) - F.col("s_k")) / F.nullif(n_out, F.lit(0))))
    sse = rows.join(per_fold.select("outcome", "fold", "m_out"), ["outcome", "fold"]).groupBy("outcome", "fold").agg(
        F.sum((F.col("y") - F.col("m_out")) ** 2).alias("sse"), F.count(F.lit(1)).alias("n_k")
    )
    sse = sse.filter(F.col("sse").isNotNull())
    stats = sse.withColumn("mse", F.col("sse") / F.col("n_k"))
    cvm = stats.groupBy("outcome").agg((F.sum("sse") / F.sum("n_k")).alias("cvm"), F.sum("n_k").alias("N"), F.count(F.lit(1)).alias("K"))
    dev = stats.join(cvm, "outcome").groupBy("outcome", "cvm", "N", "K").agg(F.sum(F.col("n_k") * (F.col("mse") - F.col("cvm")) ** 2).alias("dev"))
    n_train = rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_train"))
    return dev.join(n_train, "outcome").select(
        "outcome", "n_train", "cvm", F.when(F.col("K") > 1, F.sqrt(F.col("dev") / F.col("N") / (F.col("K") - 1))).alias("cvsd")
    )


# --- selected models ----------------------------------------------------------------------


def coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and non-zero coefficients of each score's lasso at its best penalty."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED)
    fits = res.coefficients_at(res.selection().select("outcome", "step_min"), "step_min")
    return res.long_coefficients(fits.select("outcome", "intercept", "idx", "val")).select("outcome", "term", "coef")


def coefficient_norms(spark: SparkSession, root: str) -> DataFrame:
    """L1 and squared L2 norms of each score's slopes at lambda_min and lambda_1se."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED)
    sel = res.selection()
    chosen = sel.select("outcome", F.lit("lambda_min").alias("choice"), F.col("step_min").alias("step")).unionByName(
        sel.select("outcome", F.lit("lambda_1se").alias("choice"), F.col("step_1se").alias("step"))
    )
    fits = res.coefficients_at(chosen)
    return fits.select(
        "outcome",
        "choice",
        "lambda",
        F.aggregate("val", F.lit(0.0), lambda a, v: a + F.abs(v)).alias("l1"),
        F.aggregate("val", F.lit(0.0), lambda a, v: a + v * v).alias("l2_sq"),
    )


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, predictors, non-zero slopes and training error of each score's selected lasso."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED)
    fits = res.coefficients_at(res.selection().select("outcome", "step_min"), "step_min")
    return fits.select(
        "outcome",
        F.col("n_train").cast("long").alias("n_train"),
        F.lit(d.p).cast("int").alias("n_predictors"),
        F.size(F.filter("val", lambda v: v != 0)).cast("int").alias("n_nonzero"),
        "train_mse",
    )


def tune_and_predict(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Cross-validate one score, refit at lambda_min and predict the scoring subjects."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED, [outcome])
    pred = _predictions(d, res, [outcome])
    cvm_min = res.selection().select("cvm_min", F.lit(1).alias("_one"))
    return pred.withColumn("_one", F.lit(1)).join(F.broadcast(cvm_min), "_one", "left").select("id", F.col(outcome).alias("prediction"), "cvm_min")


def predict_first_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Predict the first score for the scoring subjects; write output1.csv (id, o1)."""
    st = _study(spark, root, validate=True)
    d, res = _fit(st, "base", FIXED, ["o1"])
    pred = _predictions(d, res, ["o1"])
    path = sinks.output_path(spark, "output1.csv")
    sinks.write_csv(pred, path)
    return sinks.read_csv(spark, path, "id bigint, o1 double")


def predict_scores(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Score the training subjects at lambda_1se, with residuals."""
    st = _study(spark, root)
    d, res = _fit(st, "base", FIXED, [outcome])
    sel = res.selection()
    fit_row = res.coefficients_at(sel.select("outcome", "step_1se"), "step_1se").select("intercept", "idx", "val")
    rows = d.training().select("id", "features", "n_null", F.element_at("scores", st.outcomes.index(outcome) + 1).alias("y"))
    # one fitted model, joined to every row on a constant key
    scored = rows.withColumn("_one", F.lit(1)).join(F.broadcast(fit_row.withColumn("_one", F.lit(1))), "_one", "left")
    prediction = F.when(F.col("n_null") == 0, F.col("intercept") + sparse_dot(F.col("features"), F.col("idx"), F.col("val")))
    return scored.select("id", prediction.alias("prediction")).join(rows.select("id", "y"), "id").select(
        "id", "prediction", (F.col("y") - F.col("prediction")).alias("residual")
    )


# --- all outcomes, all feature sets ---------------------------------------------------------


def predict_outcomes(spark: SparkSession, root: str, feature_set: str) -> DataFrame:
    """Predict all 18 scores of the scoring subjects with one lasso per score; write the CSV."""
    st = _study(spark, root, validate=True)
    d, res = _fit(st, feature_set, FIXED)
    pred = _predictions(d, res, st.outcomes)
    report(spark, f"total_cv_error_{feature_set}", [_total_line(feature_set, res.selection())])
    path = sinks.output_path(spark, OUTPUT_FILES[feature_set])
    sinks.write_csv(pred, path)
    return sinks.read_csv(spark, path, "id bigint, " + ", ".join(f"{o} double" for o in st.outcomes))


def predict_outcomes_base(spark: SparkSession, root: str) -> DataFrame:
    return predict_outcomes(spark, root, "base")


def predict_outcomes_extended(spark: SparkSession, root: str) -> DataFrame:
    return predict_outcomes(spark, root, "extended")


def predict_outcomes_wide(spark: SparkSession, root: str) -> DataFrame:
    return predict_outcomes(spark, root, "wide")


def predict_outcomes_cumulative(spark: SparkSession, root: str) -> DataFrame:
    return predict_outcomes(spark, root, "cumulative")


def predict_outcomes_given_range(spark: SparkSession, root: str, high: float = 2.0, low: float = -2.0) -> DataFrame:
    """Predict all scores with penalties from 10^high down to 10^low, on the base and extended sets.

    Each set's predictions are written as a numbered CSV; the total CV errors are reported.
    """
    st = _study(spark, root, validate=True)
    spec = PathSpec(lambdas=tuple(solvers.fixed_grid(100, high, low).tolist()))
    parts, lines = [], []
    for feature_set in ("base", "extended"):
        d, res = _fit(st, feature_set, spec)
        pred = _predictions(d, res, st.outcomes)
        sinks.write_numbered_csv(pred, sinks.output_path(spark, f"given_range_{feature_set}.csv"), "id")
        lines.append(_total_line(feature_set, res.selection()))
        parts.append(pred.select(F.lit(feature_set).alias("feature_set"), "*"))
    report(spark, "total_cv_error_given_range", lines)
    return parts[0].unionByName(parts[1])


def predict_outcomes_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Predict all scores with one cross-validated ridge each, on the base set; write the CSV.

    The report puts each score's lowest CV error beside that of its lasso.
    """
    st = _study(spark, root, validate=True)
    d = st.design("base")
    rows = stored_rows(d.training())
    ridge, lasso = (fit(d, spec, st.outcomes, st.outcomes, rows=rows) for spec in (AUTO_RIDGE, FIXED))
    errors = ridge.selection().select("outcome", F.col("cvm_min").alias("ridge")).join(lasso.selection().select("outcome", F.col("cvm_min").alias("lasso")), "outcome").collect()
    lines = [f"{r['outcome']}: ridge {r['ridge']}, lasso {r['lasso']}" for r in errors]
    report(spark, "ridge_cv_errors", [*lines, f"total: ridge {sum(r['ridge'] for r in errors)}, lasso {sum(r['lasso'] for r in errors)}"])
    path = sinks.output_path(spark, "output_ridge.csv")
    sinks.write_csv(_predictions(d, ridge, st.outcomes), path)
    return sinks.read_csv(spark, path, "id bigint, " + ", ".join(f"{o} double" for o in st.outcomes))


def predict_every_subject(spark: SparkSession, root: str) -> DataFrame:
    """Predict all scores for every subject lacking outcomes, also without assays or with missing values.

    A missing predictor takes its mean over the score's training rows, as in the fit; no
    prediction is null unless a score has no training row.
    """
    st = _study(spark, root, validate=True)
    d, q = st.design("extended"), len(st.outcomes)
    rows = stored_rows(d.training())
    means = stored(impute_means(rows, q, d.p), "means")
    res = fit(d, AUTO_LASSO, st.outcomes, st.outcomes, impute=True, rows=rows, means=means)
    names = F.array(*[F.lit(o) for o in st.outcomes])
    best = res.coefficients_at(res.selection().select("outcome", "step_min"), "step_min").join(means.withColumn("outcome", F.get(names, "k")), "outcome")
    terms = F.transform(F.arrays_zip("idx", "val"), lambda t: F.struct(t["idx"].alias("i"), t["val"].alias("b"), F.get("means", t["idx"]).alias("mean")))
    # one row for all scores, bounded by scores times predictors
    models = best.select("outcome", F.struct("intercept", terms.alias("terms")).alias("m")).agg(F.map_from_entries(F.collect_list(F.struct("outcome", "m"))).alias("models"))
    assays = st.assays.clean.select("id", pack([F.col(c) for c in ASSAYS]).alias("features"))
    subjects = J.attach_block(st.base().scoring(), assays, len(ASSAYS), how="left").withColumn("_one", F.lit(1))

    def prediction(outcome: str):
        m = F.col("models")[outcome]
        value = lambda t: t["b"] * F.coalesce(F.get("features", t["i"]), t["mean"])
        return F.aggregate(m["terms"], m["intercept"], lambda total, t: total + value(t)).alias(outcome)

    path = sinks.output_path(spark, "every_subject.csv")
    sinks.write_csv(subjects.join(F.broadcast(models.withColumn("_one", F.lit(1))), "_one").select("id", *map(prediction, st.outcomes)), path)
    return sinks.read_csv(spark, path, "id bigint, " + ", ".join(f"{o} double" for o in st.outcomes))


def _per_set(spark: SparkSession, root: str):
    st = _study(spark, root)
    for fs in FEATURE_SETS:
        d, res = _fit(st, fs, FIXED)
        yield fs, d, res


def compare_feature_sets(spark: SparkSession, root: str) -> DataFrame:
    """Total CV error per feature set, with its width and scoring rows; also as text lines."""
    parts = []
    for fs, d, res in _per_set(spark, root):
        total = res.selection().agg(F.sum("cvm_min").alias("total_cv_error"))
        n_scoring = d.scoring().agg(F.count(F.lit(1)).alias("n_scoring"))
        parts.append(total.withColumn("_one", F.lit(1)).join(n_scoring.withColumn("_one", F.lit(1)), "_one").select(
            F.lit(fs).alias("feature_set"), F.lit(d.p).cast("int").alias("n_predictors"), "n_scoring", "total_cv_error"
        ))
    out = reduce(DataFrame.unionByName, parts)
    rows = out.collect()
    report(spark, "compare_feature_sets", [f"{r['feature_set']}: {r['n_predictors']} predictors, {r['n_scoring']} scored, total cv error {r['total_cv_error']}" for r in rows])
    return spark.createDataFrame(rows, out.schema)


def compare_feature_sets_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Per feature set and score: training rows, lambda_min and lowest CV error."""
    parts = [res.selection().select(F.lit(fs).alias("feature_set"), "outcome", "n_train", "lambda_min", "cvm_min") for fs, d, res in _per_set(spark, root)]
    return reduce(DataFrame.unionByName, parts)


def cv_curves(spark: SparkSession, root: str) -> DataFrame:
    """CV curves of every score on every feature set."""
    parts = [res.curve().select(F.lit(fs).alias("feature_set"), "outcome", "step", "lambda", "cvm", "cvsd") for fs, d, res in _per_set(spark, root)]
    return reduce(DataFrame.unionByName, parts)


def wide_lasso(spark: SparkSession, root: str) -> DataFrame:
    """Per score, CV on the 44,959-wide design: selection and non-zero slopes at lambda_min."""
    st = _study(spark, root)
    d, res = _fit(st, "wide", FIXED)
    sel = res.selection()
    fits = res.coefficients_at(sel.select("outcome", "step_min"), "step_min").select("outcome", F.size("val").cast("int").alias("n_nonzero"))
    return sel.join(fits, "outcome").select("outcome", "n_train", "step_min", "lambda_min", "cvm_min", "n_nonzero")


# --- exploration of one outcome ----------------------------------------------------------


def _exploration(spark: SparkSession, root: str, spec: PathSpec, outcome: str, norm: str) -> tuple[DataFrame, FitResult]:
    st = _study(spark, root)
    d, res = _fit(st, "base", spec, [outcome])
    path = res.path().select(
        "step",
        F.aggregate("val", F.lit(0.0), lambda a, v: a + (F.abs(v) if norm == "l1" else v * v)).alias(norm),
        F.size(F.filter("val", lambda v: v != 0)).cast("int").alias("n_nonzero"),
    )
    table = _marked(res.curve(), res.selection()).join(path, "step")
    return table, res


def _report_selected(spark: SparkSession, name: str, res: FitResult) -> None:
    sel = res.selection()
    chosen = sel.select("outcome", F.lit("lambda_min").alias("choice"), F.col("step_min").alias("step")).unionByName(
        sel.select("outcome", F.lit("lambda_1se").alias("choice"), F.col("step_1se").alias("step"))
    )
    fits = res.coefficients_at(chosen)
    coefs = res.long_coefficients(fits.select("outcome", "choice", "intercept", "idx", "val")).collect()
    lines = [f"{r['choice']} {r['term']} {r['coef']}" for r in coefs]
    train = fits.filter(F.col("choice") == "lambda_1se").select("train_mse").first()
    lines.append(f"training mse at lambda_1se: {train[0] if train else None}")
    report(spark, name, lines)


def lasso_exploration(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """The first score's lasso on its automatic grid: CV error, norms, sparsity, selection."""
    table, res = _exploration(spark, root, AUTO_LASSO, outcome, "l1")
    _report_selected(spark, "lasso_exploration", res)
    return table.select("step", "lambda", "cvm", "cvsd", "cv_rmse", "l1", "n_nonzero", "is_min", "is_1se")


def ridge_exploration(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """The first score's ridge on its automatic grid: CV error, squared norm, selection."""
    table, res = _exploration(spark, root, AUTO_RIDGE, outcome, "l2_sq")
    _report_selected(spark, "ridge_exploration", res)
    return table.select("step", "lambda", "cvm", "cvsd", "cv_rmse", "l2_sq", "is_min", "is_1se")


def ridge_lasso_comparison(spark: SparkSession, root: str, outcome: str = "o1") -> DataFrame:
    """Ridge against lasso for one score by CV RMSE at their selected penalties."""
    st = _study(spark, root)
    parts = []
    for method, spec in (("ridge", AUTO_RIDGE), ("lasso", AUTO_LASSO)):
        d, res = _fit(st, "base", spec, [outcome])
        sel = res.selection()
        curve = res.curve()
        at = lambda col, name: curve.select("outcome", F.col("step").alias(col), F.sqrt("cvm").alias(name))
        train = res.path().select("outcome", F.col("step").alias("step_1se"), F.col("train_mse").alias("train_mse_1se"))
        parts.append(
            sel.join(at("step_min", "cv_rmse_min"), ["outcome", "step_min"])
            .join(at("step_1se", "cv_rmse_1se"), ["outcome", "step_1se"])
            .join(train, ["outcome", "step_1se"])
            .select(F.lit(method).alias("method"), "lambda_min", "cv_rmse_min", "lambda_1se", "cv_rmse_1se", "train_mse_1se")
        )
    return parts[0].unionByName(parts[1])


# --- cluster-style search and holdout validation -----------------------------------------


def cluster_lambda_search(spark: SparkSession, root: str, feature_set: str) -> DataFrame:
    """Per score: automatic grid, mean imputation, lowest training error, and the CV error apart."""
    st = _study(spark, root)
    if feature_set == "wide":
        st.markers = LabRead(sinks.stage_table(st.markers.clean, "wide_features"), st.markers.quarantine)
    d, res = _fit(st, feature_set, AUTO_LASSO, impute=True)
    path = res.path()
    w = Window.partitionBy("outcome")
    best = (
        path.withColumn("m", F.min("train_mse").over(w))
        .filter(F.col("train_mse") == F.col("m"))
        .groupBy("outcome")
        .agg(F.min("step").alias("step_best"), F.first("m").alias("train_mse_min"), F.first("n_train").alias("n_train"))
    )
    cv = res.curve().groupBy("outcome").agg(F.min("cvm").alias("cvm_min"))
    out = best.join(cv, "outcome").select("outcome", F.col("n_train").cast("long"), F.col("step_best").cast("int"), "train_mse_min", "cvm_min")
    total = out.agg(F.sum("train_mse_min")).first()[0]
    report(spark, f"cluster_lambda_search_{feature_set}", [f"sum of lowest training errors, {feature_set}: {total}"])
    return out


def cluster_lambda_search_extended(spark: SparkSession, root: str) -> DataFrame:
    return cluster_lambda_search(spark, root, "extended")


def cluster_lambda_search_wide(spark: SparkSession, root: str) -> DataFrame:
    return cluster_lambda_search(spark, root, "wide")


def holdout(spark: SparkSession, root: str, outcomes: list[str]) -> DataFrame:
    """Fit each score on the training part of the split, score the testing part.

    Rows: training subjects with the extended design and the score.  Nulls in both
    parts are replaced by means over the fitting rows; the lasso is taken at the
    last step of the fitting rows' automatic grid.
    """
    st = _study(spark, root)
    d = st.design("extended")
    rows = stored_rows(d.training()).withColumn("split", C.split_of(F.col("id")))
    fitting = rows.filter(F.col("split") == "training")
    testing = rows.filter(F.col("split") == "testing")
    q, p = len(st.outcomes), d.p
    means = impute_means(fitting, q, p)
    res = fit(d, PathSpec(grid="auto", cv=False), outcomes, st.outcomes, impute=True, rows=fitting, means=means)
    last = res.path().groupBy("outcome").agg(F.max("step").alias("step"))
    fits = res.coefficients_at(last).select("outcome", "intercept", "idx", "val")
    names = F.array(*[F.lit(o) for o in st.outcomes])
    test = (
        testing.select("id", "features", F.posexplode("scores").alias("k", "actual"))
        .filter(F.col("actual").isNotNull())
        .withColumn("outcome", F.element_at(names, F.col("k") + 1))
        .filter(F.col("outcome").isin(outcomes))
        .join(F.broadcast(means), "k")
        .withColumn("features", fill_with(F.col("features"), F.col("means")))
        .join(F.broadcast(fits), "outcome")
    )
    predicted = F.when(F.forall("features", lambda x: x.isNotNull()), F.col("intercept") + sparse_dot(F.col("features"), F.col("idx"), F.col("val")))
    return test.select("outcome", "id", predicted.alias("predicted"), "actual")


def holdout_validation(spark: SparkSession, root: str) -> DataFrame:
    return holdout(spark, root, ["o1"]).select("id", "predicted", "actual")


def holdout_validation_all_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return holdout(spark, root, list(OUTCOMES)).select("outcome", "id", "predicted", "actual")


def holdout_by_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """Each score's error on withheld subjects per feature set, tuned and fitted on the others.

    ``mse_common`` is the error on the subjects that every set has: the cumulative set's.
    Without test rows, or with fitting rows in a single fold, an error is null.
    """
    st = _study(spark, root)
    scored = F.posexplode(F.arrays_zip("scores", "predicted")).alias("k", "pair")
    counts, errors = [], []
    for feature_set in FEATURE_SETS:
        d = st.design(feature_set)
        rows = stored_rows(d.training()).filter("n_null = 0").withColumn("split", C.split_of(F.col("id")))
        res = fit(d, FIXED, st.outcomes, st.outcomes, rows=rows.filter("split = 'training'"))
        best = res.coefficients_at(res.selection().select("outcome", "step_min"), "step_min").select("outcome", "intercept", "idx", "val")
        test = rows.filter("split = 'testing'")
        predicted = predict_wide(best, test, st.outcomes, d.p).select("id", F.array(*st.outcomes).alias("predicted"))
        name = F.lit(feature_set).alias("feature_set")
        pairs = test.select("id", "scores").join(predicted, "id").select("id", scored).filter("pair.scores is not null")
        errors.append(pairs.select(name, "id", "k", F.expr("power(pair.scores - pair.predicted, 2)").alias("error")))
        fitting = rows.filter("split = 'training'").select(F.posexplode("scores").alias("k", "y")).filter("y is not null")
        counts.append(fitting.groupBy("k").agg(F.count("*").alias("n_fit")).select(name, "k", "n_fit"))
    found = stored(reduce(DataFrame.unionByName, errors), "holdout")
    common = found.filter(F.col("feature_set") == "cumulative").select("id", "k", F.lit(True).alias("common"))
    mean = found.join(common, ["id", "k"], "left").groupBy("feature_set", "k").agg(
        F.count("*").alias("n_test"), F.avg("error").alias("mse"), F.avg(F.when(F.col("common"), F.col("error"))).alias("mse_common")
    )
    every = spark.createDataFrame([(s, k, o) for s in FEATURE_SETS for k, o in enumerate(st.outcomes)], "feature_set string, k int, outcome string")
    out = every.join(reduce(DataFrame.unionByName, counts), ["feature_set", "k"], "left").join(mean, ["feature_set", "k"], "left")
    out = stored(out.select("feature_set", "outcome", F.coalesce("n_fit", F.lit(0)).alias("n_fit"), F.coalesce("n_test", F.lit(0)).alias("n_test"), "mse", "mse_common"), "holdout")
    sums = out.groupBy("feature_set").agg(F.sum("mse").alias("mse")).collect()
    report(spark, "holdout_by_feature_set", [f"{r['feature_set']}: sum of holdout errors {r['mse']}" for r in sums])
    return out


def mean_squared_error(spark: SparkSession, root: str) -> DataFrame:
    """MSE of the first score's holdout predictions against the withheld scores."""
    pairs = holdout_validation(spark, root).filter(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    return pairs.agg(F.count(F.lit(1)).alias("n_test"), F.avg((F.col("actual") - F.col("predicted")) ** 2).alias("mse"))


# --- SQL statements of results that SQL can state -------------------------------------------

def _complete_training_sql() -> str:
    from .integration import _long_base_sql

    return f"""{_long_base_sql("c.cohort = 'training'")},
complete AS (SELECT id FROM long GROUP BY id HAVING count(value) = count(*)),
ys AS (UNPIVOT (SELECT id, {", ".join(OUTCOMES)} FROM outcome) ON {", ".join(OUTCOMES)} INTO NAME outcome VALUE y),
r AS (SELECT ys.outcome, ys.id, ys.y FROM ys JOIN complete c ON c.id = ys.id)"""


LAMBDA_GRID_SQL = f"""
WITH {_complete_training_sql()},
pairs AS (SELECT r.outcome, l.term, l.value AS x, r.y FROM r JOIN long l ON l.id = r.id),
stats AS (SELECT outcome, term, covar_pop(x, y) AS cxy, stddev_pop(x) AS sx, var_pop(x) AS vx FROM pairs GROUP BY outcome, term),
lmax AS (SELECT outcome, max(abs(cxy) / sx) FILTER (WHERE vx > 0) AS lambda_max FROM stats GROUP BY outcome),
n AS (SELECT outcome, count(*) AS n FROM r GROUP BY outcome),
p AS (SELECT count(DISTINCT term) AS p FROM long)
SELECT lmax.outcome, CAST(s AS INTEGER) AS step,
       lambda_max * pow(CASE WHEN n.n > p.p THEN 1e-4 ELSE 1e-2 END, (s - 1) / 99.0) AS lambda
FROM lmax JOIN n ON n.outcome = lmax.outcome CROSS JOIN p CROSS JOIN range(1, 101) t(s)
"""

NULL_MODEL_CV_ERROR_SQL = f"""
WITH {_complete_training_sql()},
rf AS (SELECT outcome, id, y, id % 10 AS fold FROM r),
f AS (SELECT outcome, fold, count(*) AS n_k, sum(y) AS s_k FROM rf GROUP BY outcome, fold),
t AS (SELECT outcome, sum(n_k) AS nn, sum(s_k) AS ss FROM f GROUP BY outcome),
m AS (SELECT f.outcome, f.fold, (t.ss - f.s_k) / (t.nn - f.n_k) AS m_out FROM f JOIN t ON t.outcome = f.outcome),
e AS (SELECT rf.outcome, rf.fold, sum((rf.y - m.m_out) ^ 2) AS sse, count(*) AS n_k
      FROM rf JOIN m ON m.outcome = rf.outcome AND m.fold = rf.fold GROUP BY rf.outcome, rf.fold),
c AS (SELECT outcome, sum(sse) / sum(n_k) AS cvm, sum(n_k) AS nn, count(*) AS kk FROM e GROUP BY outcome)
SELECT c.outcome, c.nn AS n_train, c.cvm,
       sqrt(sum(e.n_k * (e.sse / e.n_k - c.cvm) ^ 2) / c.nn / (c.kk - 1)) AS cvsd
FROM c JOIN e ON e.outcome = c.outcome GROUP BY c.outcome, c.nn, c.cvm, c.kk
"""
