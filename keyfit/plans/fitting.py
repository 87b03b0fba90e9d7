"""Cross-validated penalized regression for many outcomes, as Spark jobs.

Two routes share one output format (``FIT_SCHEMA``):

* **Tall** (up to ``TALL_MAX_PREDICTORS`` predictors): one distributed pass
  computes moments per (outcome, fold) (``moments.keyed_moments``); then one task
  per outcome solves the path on the whole data and on each fold's complement, and
  scores each held-out fold from its own moments, so no second scan is needed and
  no task ever sees subject rows.
* **Wide** (``wide.py``): for designs with tens of thousands of predictors.

Output rows: ``fold = -1`` carries the all-rows fit at each step (sparse
coefficients on the original scale, training error); ``fold >= 0`` carries the
held-out squared error of that fold at each step.  Cross-validation curves,
selection and scoring are then plain Spark aggregations and joins.

Semantics (per outcome): training rows have the score and every predictor
non-null (or, with ``impute``, nulls replaced by the column mean over the
outcome's training rows); predictors are standardized with the population
standard deviation over the fitting rows; the intercept is unpenalized; a constant
predictor gets 0; ``cvm`` weights fold errors by fold size.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cohorts import N_FOLDS
from ..session import checkpoint_root
from . import solvers
from .design import Design
from .moments import KeyedMoments, held_out_sse, keyed_moments, sample_shift, score_moments, spread, unpack

TALL_MAX_PREDICTORS = 2048
# Coefficients of all outcomes are broadcast to the scoring rows only below this size.
BROADCAST_COEF_BYTES = 256 * 1024 * 1024

FIT_SCHEMA = T.StructType(
    [
        T.StructField("outcome", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("idx", T.ArrayType(T.IntegerType())),
        T.StructField("val", T.ArrayType(T.DoubleType())),
        T.StructField("train_mse", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class PathSpec:
    """How to fit: method, penalty grid and folds.

    ``grid="fixed"`` is 10^(3 - 6(s - 1)/99); ``grid="auto"`` starts at the largest
    useful penalty of the outcome's rows (``lambda_max / max(alpha, 0.001)``) and
    falls 100 log steps to ``ratio * lambda_max``, ratio 1e-4 when rows outnumber
    predictors and 1e-2 otherwise; the automatic grid is computed once on all of an
    outcome's rows and used in every fold.
    """

    method: str = "lasso"  # lasso | ridge
    grid: str = "fixed"  # fixed | auto
    steps: int = 100
    n_folds: int = N_FOLDS
    cv: bool = True
    lambdas: tuple[float, ...] | None = None  # explicit penalties, in place of the grid

    @property
    def alpha(self) -> float:
        return 0.0 if self.method == "ridge" else 1.0


def grid_for(spec: PathSpec, c_all: np.ndarray, usable: np.ndarray, n: float, p: int) -> np.ndarray:
    if spec.lambdas is not None:
        return np.asarray(spec.lambdas, dtype=float)
    if spec.grid == "fixed":
        return solvers.fixed_grid(spec.steps)
    lam_max = solvers.lasso_lambda_max(c_all, usable, spec.alpha)
    ratio = 1e-4 if n > p else 1e-2
    return solvers.log_grid(lam_max, ratio, spec.steps)


def solve_standardized(spec: PathSpec, R, c, usable, grid, var_y):
    if spec.method == "lasso":
        betas, conv = solvers.lasso_path(R, c, usable, grid)
    else:
        betas = solvers.ridge_path(R, c, usable, grid, float(np.sqrt(max(var_y, 0.0))))
        conv = np.ones(len(grid), dtype=bool)
    return betas, conv


def _fit_rows(outcome, grid, betas_std, sd, mom, total, shift, p, conv):
    """fold = -1 rows: coefficients on the original scale and training error per step."""
    rows = []
    for s in range(len(grid)):
        b = betas_std[s] / sd
        b[betas_std[s] == 0] = 0.0
        intercept = float(mom.mean_y[0] - mom.mean_x @ b)
        sse = held_out_sse(total, shift, p, intercept, b)
        nz = np.nonzero(b)[0]
        rows.append((outcome, -1, s + 1, float(grid[s]), None, None, intercept, nz.astype(np.int32).tolist(), b[nz].tolist(), max(sse, 0.0) / total.n, int(round(total.n)), bool(conv[s])))
    return rows


def _solve_outcome(spec: PathSpec, name: str, folds: dict, shift, p: int):
    total = None
    for km in folds.values():
        total = km if total is None else total + km
    if total is None or total.n <= 0:
        return []
    mom = total.to_moments(p, shift)
    R, c, sd, usable, var_y = solvers.standardize(mom)
    grid = grid_for(spec, c, usable, total.n, p)
    betas, conv = solve_standardized(spec, R, c, usable, grid, var_y)
    rows = _fit_rows(name, grid, betas, sd, mom, total, shift, p, conv)
    if not spec.cv:
        return rows
    for f, test in folds.items():
        if test.n <= 0:
            continue
        train = total - test
        if train.n <= 0:
            continue
        mf = train.to_moments(p, shift, mom.size)
        Rf, cf, sdf, uf, vyf = solvers.standardize(mf)
        bf, cvf = solve_standardized(spec, Rf, cf, uf, grid, vyf)
        for s in range(len(grid)):
            b = bf[s] / sdf
            b[bf[s] == 0] = 0.0
            intercept = float(mf.mean_y[0] - mf.mean_x @ b)
            sse = held_out_sse(test, shift, p, intercept, b)
            rows.append((name, int(f), s + 1, float(grid[s]), max(sse, 0.0), int(round(test.n)), None, None, None, None, None, bool(cvf[s])))
    return rows


@dataclass
class FitResult:
    """Fitted paths of many outcomes; every view is a DataFrame."""

    raw: DataFrame
    terms: list[str]
    outcomes: list[str]

    def path(self) -> DataFrame:
        """(outcome, step, lambda, intercept, idx, val, train_mse, n_train, converged) of the all-rows fits."""
        return self.raw.filter(F.col("fold") == -1).select(
            "outcome", "step", "lambda", "intercept", "idx", "val", "train_mse", "n_train", "converged"
        )

    def curve(self) -> DataFrame:
        """(outcome, step, lambda, cvm, cvsd, n_train): fold-size weighted CV error and its spread.

        Small (outcomes x steps rows) and read by several views, so it is cached;
        its lineage is a scan of the written fit table.
        """
        if getattr(self, "_curve", None) is None:
            self._curve = self._compute_curve().cache()
        return self._curve

    def _compute_curve(self) -> DataFrame:
        folds = self.raw.filter(F.col("fold") >= 0).withColumn("mse", F.col("sse") / F.col("n_test"))
        w = Window.partitionBy("outcome", "step")
        with_cvm = folds.withColumn("cvm", F.sum("sse").over(w) / F.sum("n_test").over(w))
        agg = with_cvm.groupBy("outcome", "step").agg(
            F.first("cvm").alias("cvm"),
            F.sum("n_test").alias("N"),
            F.count(F.lit(1)).alias("K"),
            F.sum(F.col("n_test") * (F.col("mse") - F.col("cvm")) ** 2).alias("dev"),
        )
        cvsd = F.when(F.col("K") > 1, F.sqrt(F.col("dev") / F.col("N") / (F.col("K") - 1)))
        fit = self.path().select("outcome", "step", "lambda", "n_train")
        return agg.join(fit, ["outcome", "step"], "inner").select(
            "outcome", "step", "lambda", "cvm", cvsd.alias("cvsd"), "n_train"
        )

    def selection(self) -> DataFrame:
        if getattr(self, "_selection", None) is None:
            self._selection = select_lambda(self.curve()).cache()
        return self._selection

    def coefficients_at(self, steps: DataFrame, step_col: str = "step") -> DataFrame:
        """(outcome, ..., intercept, idx, val) of the all-rows fit at each outcome's chosen step."""
        chosen = steps.withColumnRenamed(step_col, "step")
        return self.path().join(chosen, ["outcome", "step"], "inner")

    def long_coefficients(self, fits: DataFrame, keep_zero: bool = False) -> DataFrame:
        """Explode sparse fits to (…, term, coef), (Intercept) first; zeros only when asked."""
        spark = fits.sparkSession
        names = spark.createDataFrame([(i, t) for i, t in enumerate(self.terms)], "pos int, term string")
        base_cols = [c for c in fits.columns if c not in ("intercept", "idx", "val", "train_mse", "n_train", "converged")]
        icpt = fits.select(*base_cols, F.lit(-1).alias("pos"), F.lit("(Intercept)").alias("term"), F.col("intercept").alias("coef"))
        if keep_zero:
            dense = fits.select(*base_cols, F.map_from_arrays("idx", "val").alias("_m"))
            slopes = (
                dense.select(*base_cols, "_m", F.explode(F.sequence(F.lit(0), F.lit(len(self.terms) - 1))).alias("pos"))
                .select(*base_cols, "pos", F.coalesce(F.element_at("_m", F.col("pos")), F.lit(0.0)).alias("coef"))
                .join(F.broadcast(names), "pos")
                .select(*base_cols, "pos", "term", "coef")
            )
        else:
            slopes = (
                fits.select(*base_cols, F.explode(F.arrays_zip("idx", "val")).alias("e"))
                .select(*base_cols, F.col("e.idx").alias("pos"), F.col("e.val").alias("coef"))
                .join(F.broadcast(names), "pos")
                .select(*base_cols, "pos", "term", "coef")
            )
        return icpt.unionByName(slopes)


def select_lambda(curve: DataFrame) -> DataFrame:
    """Best and one-standard-error penalties per outcome, identified by integer step.

    ``step_min``: the largest penalty (smallest step) whose cvm equals the lowest.
    ``step_1se``: the largest penalty whose cvm is at most cvm_min + cvsd(step_min).
    """
    w = Window.partitionBy("outcome")
    c = curve.withColumn("cvm_min", F.min("cvm").over(w))
    c = c.withColumn("step_min", F.min(F.when(F.col("cvm") == F.col("cvm_min"), F.col("step"))).over(w))
    c = c.withColumn("sd_min", F.max(F.when(F.col("step") == F.col("step_min"), F.coalesce(F.col("cvsd"), F.lit(0.0)))).over(w))
    c = c.withColumn("lambda_min", F.max(F.when(F.col("step") == F.col("step_min"), F.col("lambda"))).over(w))
    inside = F.col("cvm") <= F.col("cvm_min") + F.col("sd_min")
    return c.groupBy("outcome").agg(
        F.first("step_min").alias("step_min"),
        F.first("lambda_min").alias("lambda_min"),
        F.first("cvm_min").alias("cvm_min"),
        F.min(F.when(inside, F.col("step"))).alias("step_1se"),
        F.max(F.when(inside, F.col("lambda"))).alias("lambda_1se"),
        F.first("n_train").alias("n_train"),
    )


def stored(df: DataFrame, name: str = "fit", page_rows: int | None = None) -> DataFrame:
    """Compute once and cut lineage: write a table in the shared checkpoint folder.

    Every later view (curves, selection, coefficients, predictions) reads the
    written table, so a lost executor never forces the fit to be recomputed.
    ``page_rows`` is for rows of megabytes: Parquet otherwise packs at least 100 into a
    page, which a reader must unpack as a whole.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    limits = {"parquet.page.row.count.limit": page_rows} if page_rows else {}
    df.write.mode("overwrite").options(**limits).parquet(path)
    return spark.read.parquet(path)


def stored_rows(rows: DataFrame) -> DataFrame:
    """Design rows written once, so that the passes of a fit don't repeat joins and cleaning."""
    return spread(stored(rows.select("id", "fold", "scores", "features", "n_null"), "design"))


# --- tall route ------------------------------------------------------------------------


def impute_means(rows: DataFrame, q: int, p: int) -> DataFrame:
    """(k, means array<double>) per outcome index: mean of each predictor over rows with score k.

    All rows are summed once; the few that lack a score are then taken away from its sums.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    values = array_to_vector(F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))).alias("x")
    present = array_to_vector(F.transform("features", lambda x: x.isNotNull().cast("double"))).alias("n")
    total = lambda c: vector_to_array(Summarizer.metrics("sum").summary(F.col(c))["sum"]).alias(c)
    every = F.explode(F.sequence(F.lit(0), F.lit(q - 1))).alias("k")
    whole = rows.select(values, present).agg(total("x"), total("n")).select(every, "x", "n")
    lacking = rows.select(F.posexplode("scores").alias("k", "y"), "features").filter("y is null").select("k", values, present)
    less = lacking.groupBy("k").agg(total("x"), total("n")).select("k", F.col("x").alias("less_x"), F.col("n").alias("less_n"))
    none = F.array_repeat(F.lit(0.0), p)
    rest = lambda c: F.zip_with(c, F.coalesce(f"less_{c}", none), lambda a, b: a - b)
    return whole.join(less, "k", "left").select("k", F.zip_with(rest("x"), rest("n"), lambda a, b: F.when(b > 0, a / b)).alias("means"))


def fill_with(features: Column, means: Column) -> Column:
    return F.zip_with(features, means, lambda x, m: F.coalesce(x, m))


def tall_fit(design: Design, spec: PathSpec, outcomes: list[str], all_outcomes: list[str], impute: bool = False, rows: DataFrame | None = None, means: DataFrame | None = None) -> FitResult:
    """Fit every outcome in ``outcomes`` with the tall (moments) route."""
    p, q = design.p, len(all_outcomes)
    wanted = [all_outcomes.index(o) for o in outcomes]
    base_rows = rows if rows is not None else stored_rows(design.training())
    shift = sample_shift(base_rows.filter(F.col("n_null") == 0), "features", "scores", p, q)
    sx, sy = shift[:p], shift[p:]
    sy_lit = F.array(*[F.lit(float(v)) for v in sy])
    keep = F.array(*[F.lit(k) for k in wanted])

    # rows without a null predictor share one block, whatever the number of scores
    blocks = score_moments(base_rows.filter(F.col("n_null") == 0), p, q, shift, wanted)
    shared = blocks.filter(F.col("kind") == 0).select(F.explode(keep).alias("k"), "fold", "chunk", "vals", "kind")
    stacked = shared.unionByName(blocks.filter(F.col("kind") == 1).select("k", "fold", "chunk", "vals", "kind"))
    if impute:
        # the means depend on the score, so only rows with a null are copied for each score
        means = means if means is not None else impute_means(base_rows, q, p)
        filled = (
            base_rows.filter(F.col("n_null") > 0)
            .select("fold", "features", F.posexplode("scores").alias("k", "y"))
            .filter(F.col("y").isNotNull() & F.array_contains(keep, F.col("k")))
            .join(F.broadcast(means), "k")
            .select("k", "fold", fill_with(F.col("features"), F.col("means")).alias("features"), F.array(F.col("y") - F.element_at(sy_lit, F.col("k") + 1)).alias("y1"))
            .filter(F.forall("features", lambda x: x.isNotNull()))
        )
        one = keyed_moments(filled, ["k", "fold"], "features", "y1", p, 1, np.concatenate([sx, [0.0]]))
        stacked = stacked.unionByName(one.withColumn("kind", F.lit(2)))

    names = list(all_outcomes)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf["k"].iloc[0])
        sel = np.concatenate([np.arange(p), [p + k]])
        folds: dict[int, KeyedMoments] = {}
        for (kind, fold), part in pdf.groupby(["kind", "fold"], sort=True):
            part = part.sort_values("chunk")
            vec = np.concatenate([np.asarray(v, dtype=float) for v in part["vals"]])
            if kind == 0:
                n, sz, szz = unpack(vec, p + q)
                km = KeyedMoments(n, sz, szz).select(sel)
            else:
                n, sz, szz = unpack(vec, p + 1)
                km = KeyedMoments(n, sz, szz)
            folds[int(fold)] = folds[int(fold)] + km if int(fold) in folds else km
        shift_k = np.concatenate([sx, [sy[k]]])
        rows_out = _solve_outcome(spec, names[k], folds, shift_k, p)
        return pd.DataFrame(rows_out, columns=FIT_SCHEMA.fieldNames())

    solved = stacked.repartition(max(1, len(wanted)), "k").groupBy("k").applyInPandas(solve, FIT_SCHEMA)
    return FitResult(stored(solved), design.terms, list(outcomes))


def fit(design: Design, spec: PathSpec, outcomes: list[str], all_outcomes: list[str], impute: bool = False, rows: DataFrame | None = None, means: DataFrame | None = None) -> FitResult:
    """Fit with the route that suits the design's width."""
    if design.p <= TALL_MAX_PREDICTORS:
        return tall_fit(design, spec, outcomes, all_outcomes, impute=impute, rows=rows, means=means)
    from .wide import wide_fit

    return wide_fit(design, spec, outcomes, all_outcomes, impute=impute, rows=rows)


# --- scoring --------------------------------------------------------------------------


def sparse_dot(features: Column, idx: Column, val: Column) -> Column:
    """Sum of features[idx] * val over the non-zero coefficients."""
    return F.aggregate(
        F.arrays_zip(idx.alias("i"), val.alias("v")),
        F.lit(0.0),
        lambda acc, e: acc + F.element_at(features, e["i"] + 1) * e["v"],
    )


def predict_wide(fits: DataFrame, rows: DataFrame, outcomes: list[str], p: int) -> DataFrame:
    """(id, o1..oK): intercept + x'b per outcome; null when any predictor is null.

    ``fits`` holds one (outcome, intercept, idx, val) row per outcome.  They are
    packed into one row and broadcast; its size is bounded by outcomes x predictors
    and checked against ``BROADCAST_COEF_BYTES``, with a shuffle join beyond it.
    """
    order = {o: i for i, o in enumerate(outcomes)}
    o_index = F.create_map(*[x for o, i in order.items() for x in (F.lit(o), F.lit(i))])
    if len(outcomes) * p * 12 <= BROADCAST_COEF_BYTES:
        packed = fits.select(
            o_index[F.col("outcome")].alias("oi"), F.struct("intercept", "idx", "val").alias("m")
        ).agg(F.map_from_entries(F.collect_list(F.struct("oi", "m"))).alias("models"), F.lit(1).alias("_one"))
        joined = rows.withColumn("_one", F.lit(1)).join(F.broadcast(packed), "_one")
        cols = []
        for o, i in order.items():
            m = F.element_at(F.col("models"), F.lit(i))
            val = m["intercept"] + sparse_dot(F.col("features"), m["idx"], m["val"])
            cols.append(F.when((F.col("n_null") == 0) & m.isNotNull(), val).cast("double").alias(o))
        return joined.select("id", *cols)
    exploded = rows.select("id", "features", "n_null", F.explode(F.array(*[F.lit(o) for o in outcomes])).alias("outcome"))
    scored = exploded.join(fits, "outcome", "left").select(
        "id",
        "outcome",
        F.when(F.col("n_null") == 0, F.col("intercept") + sparse_dot(F.col("features"), F.col("idx"), F.col("val"))).alias("yhat"),
    )
    return scored.groupBy("id").pivot("outcome", outcomes).agg(F.first("yhat")).select("id", *[F.col(o).cast("double") for o in outcomes])
