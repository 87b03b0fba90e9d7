"""The wide route: the exact lasso over tens of thousands of predictors.

A Gram matrix of 45,000 predictors would be 16 GB, so it is never formed, and no task
ever holds all rows of all predictors.  The design is stored once in tiles, a block of
predictors by a chunk of rows.  Then every round

1. gathers the *candidate* predictors of each outcome from the tiles, and reduces their
   rows to triangular factors (``factors``);
2. solves the lasso path on the candidates, one task per outcome and fold complement;
3. multiplies every tile with the solutions' residuals, which shows the predictors that
   violate the optimality conditions at some penalty.

Violators join the candidates.  Penalties above the first violation are final, and the
path goes on from there, until no penalty is left.  The first candidates are those most
correlated with the outcome.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import WIDE_BATCH_ROWS, rows_at_once
from . import solvers
from .design import Design
from .factors import centred, combined, packed, reduced, unpacked
from .fitting import FIT_SCHEMA, FitResult, PathSpec, stored, stored_rows
from .moments import _list_matrix

# Rows of a tile at most (on average), and its values.  A tile is one value to Spark, which copies it several times.
CHUNK_ROWS, TILE_VALUES = 4096, 1 << 18
# Neighbouring tiles that meet the same copy of the residuals.
BLOCK_TILES = 8
# Rows of a chunk whose candidates are held together.
PART_ROWS = 512
# Tiles, or parts of candidates, that a task reads at once.
TILES_AT_ONCE = 1
# Candidates that join an outcome's in one round, at most; further violators join later.
MOST_NEW = 2000
# Penalties that a round goes on, at least, from those that are final (more with few rows), and the gradient, as a share of the
# penalty, from which a predictor joins the candidates before it violates anything.
AHEAD, NEAR = 16, 0.8
# Tasks among which an outcome's paths are divided; each receives all of its candidates.
SHARES = 4
# Residuals that meet a tile at once.
PRODUCT_BYTES = 64 << 20
NEVER = 1 << 30  # no penalty
ALL = -1  # the fit on all rows, beside those on each fold's complement
TILE = "r int, c int, x binary, fold binary, y binary"
SOLVED = (
    "k int, g int, first int, lambdas array<double>, cols array<int>, b binary, intercepts array<double>, sse array<double>, "
    "n_test long, mse array<double>, n_train long, exact array<boolean>, start_lambda double, start_cols array<int>, start array<double>"
)


def make_tiles(rows: DataFrame, p: int, chunks: int, width: int) -> DataFrame:
    """Rows (id, fold, scores, features) as ``TILE``: values of ``width`` predictors, rows by id."""

    def cut(batches):
        for b in batches:
            x, r = _list_matrix(b.column("features"), p), b.column("r").to_numpy()
            ids, fold, y = b.column("id").to_numpy(), b.column("fold").to_numpy().astype(float), _list_matrix(b.column("scores"), len(b.column("scores")[0]) if b.num_rows else 1)
            for chunk in np.unique(r):
                mine = r == chunk
                for c in range(0, p, width):
                    values = (ids[mine].tobytes(), packed(x[mine, c : c + width]), fold[mine].tobytes(), packed(y[mine]))
                    yield pa.RecordBatch.from_pydict({"r": [int(chunk)], "c": [c // width], **{k: [v] for k, v in zip(("ids", "x", "fold", "y"), values)}}, schema=schema)

    schema = pa.schema([("r", pa.int32()), ("c", pa.int32()), ("ids", pa.binary()), ("x", pa.binary()), ("fold", pa.binary()), ("y", pa.binary())])

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = np.concatenate([np.frombuffer(v, np.int64) for v in pdf["ids"]])
        order = np.argsort(ids, kind="stable")
        whole = {name: np.frombuffer(b"".join(pdf[name])).reshape(len(ids), -1)[order].tobytes() for name in ("x", "fold", "y")}
        return pd.DataFrame({"r": pdf["r"].iloc[:1], "c": pdf["c"].iloc[:1], **{k: [v] for k, v in whole.items()}})

    chunked = rows.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("r"), "id", "fold", "scores", "features")
    pieces = chunked.mapInArrow(cut, "r int, c int, ids binary, x binary, fold binary, y binary")
    with rows_at_once(rows.sparkSession, WIDE_BATCH_ROWS):
        return stored(pieces.groupBy("r", "c").applyInPandas(join, TILE), "tiles", TILES_AT_ONCE)


def _values(tile, k: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(predictors, folds, scores) of a tile; with ``k``, nulls filled with outcome k's means."""
    fold = np.frombuffer(tile.fold)
    x, y = (np.frombuffer(v).reshape(len(fold), -1) for v in (tile.x, tile.y))
    if k is not None and getattr(tile, "fill", None) is not None:
        fill = np.frombuffer(tile.fill).reshape(y.shape[1], -1)[k]
        x = np.where(np.isnan(x), fill, x)
    return x, fold, y


def with_means(tiles: DataFrame) -> DataFrame:
    """``tiles`` with ``fill``: each outcome's mean of every predictor, zero where it has no value."""

    def sums(frames):
        for pdf in frames:
            for tile in pdf.itertuples():
                x, _, y = _values(tile)
                scored, present = (~np.isnan(y)).astype(float).T, (~np.isnan(x)).astype(float)
                yield pd.DataFrame({"c": [tile.c], "s": [packed(np.stack([scored @ np.nan_to_num(x), scored @ present]))]})

    def mean(pdf: pd.DataFrame) -> pd.DataFrame:
        total, n = sum(np.frombuffer(s) for s in pdf["s"]).reshape(2, -1)
        return pd.DataFrame({"c": pdf["c"].iloc[:1], "fill": [(total / np.maximum(n, 1)).tobytes()]})

    means = tiles.mapInPandas(sums, "c int, s binary").groupBy("c").applyInPandas(mean, "c int, fill binary")
    with rows_at_once(tiles.sparkSession, TILES_AT_ONCE):
        return tiles.join(stored(means, "means"), "c")


def _merge(a, b):
    """Counts, means, squared deviations and co-deviations (n, x, y, xx, xy) of two sets of rows as one."""
    n = a[0] + b[0]
    if a[0] == 0 or b[0] == 0:
        return a if b[0] == 0 else b
    dx, dy, w = b[1] - a[1], b[2] - a[2], a[0] * b[0] / n
    return n, a[1] + dx * (b[0] / n), a[2] + dy * (b[0] / n), a[3] + b[3] + dx * dx * w, a[4] + b[4] + dx * dy * w


def deviations(tiles: DataFrame, wanted: list[int], groups: list[int], n_folds: int) -> DataFrame:
    """(k, g, c, n, sd, corr): every group's rows, each predictor's deviation there, 0 if constant, and
    its covariance with the outcome, divided by that deviation."""

    def of_folds(frames):
        for pdf in frames:
            for tile in pdf.itertuples():
                for k in wanted:
                    x, fold, y = _values(tile, k)
                    parts = []
                    for f in range(n_folds):
                        mine = (fold == f) & ~np.isnan(y[:, k])
                        a, b, n = x[mine], y[mine, k], int(mine.sum())
                        if n:
                            mx, my = a.mean(axis=0), b.mean()
                            a = a - mx
                            parts.append(np.concatenate([[f, n, my], mx, (a * a).sum(axis=0), (b - my) @ a]))
                    if parts:
                        yield pd.DataFrame({"k": [k], "c": [tile.c], "s": [packed(np.stack(parts))], "width": [len(parts[0])]})

    def of_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        width = int(pdf["width"].iloc[0])
        p = (width - 3) // 3
        rows = np.vstack([unpacked(s, width) for s in pdf["s"]])
        nothing = (0, np.zeros(p), 0.0, np.zeros(p), np.zeros(p))
        out = []
        for g in groups:
            n, x, _, xx, xy = reduce(_merge, ((r[1], r[3 : 3 + p], r[2], r[3 + p : 3 + 2 * p], r[3 + 2 * p :]) for r in rows if r[0] != g), nothing)
            sd = np.sqrt(xx / max(n, 1))
            sd[sd <= 1e-12 * np.abs(x)] = 0.0
            corr = np.divide(xy / max(n, 1), sd, out=np.zeros(p), where=sd > 0)
            out.append((pdf["k"].iloc[0], g, pdf["c"].iloc[0], int(n), packed(sd), packed(corr)))
        return pd.DataFrame(out, columns=["k", "g", "c", "n", "sd", "corr"])

    found = tiles.mapInPandas(of_folds, "k int, c int, s binary, width int")
    with rows_at_once(tiles.sparkSession, TILES_AT_ONCE):
        return stored(found.groupBy("k", "c").applyInPandas(of_groups, "k int, g int, c int, n long, sd binary, corr binary"), "deviations")


def _strongest(scored: DataFrame, most: int) -> dict[tuple[int, int], np.ndarray]:
    """The ``most`` predictors j of each outcome k and group g with the highest score."""
    rank = F.row_number().over(Window.partitionBy("k", "g").orderBy(F.desc("score"), "j"))
    top = scored.withColumn("rank", rank).filter(F.col("rank") <= most).select("k", "g", "j").toPandas()
    return {(int(k), int(g)): np.sort(part["j"].to_numpy()) for (k, g), part in top.groupby(["k", "g"])}


def gather(tiles: DataFrame, candidates: dict[int, np.ndarray], width: int) -> DataFrame:
    """(k, r, part, x, fold, y): each outcome's candidates, in ascending order, and its scores, ``PART_ROWS`` rows at a time."""

    def pick(frames):
        for pdf in frames:
            for tile in pdf.itertuples():
                for k, cols in candidates.items():
                    own = cols[cols // width == tile.c] - tile.c * width
                    if len(own):
                        x, fold, y = _values(tile, k)
                        for part, at in enumerate(range(0, len(fold), PART_ROWS)):
                            some = slice(at, at + PART_ROWS)
                            values = {"x": [packed(x[some, own].T)], "fold": [packed(fold[some])], "y": [packed(y[some, k])]}
                            yield pd.DataFrame({"k": [k], "r": [tile.r], "part": [part], "c": [tile.c], **values})

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("c")
        one = pdf.iloc[:1].drop(columns="c")
        n = len(one["fold"].iloc[0]) // 8
        one["x"] = [packed(np.frombuffer(b"".join(pdf["x"])).reshape(-1, n).T)]
        return one

    picked = tiles.mapInPandas(pick, "k int, r int, part int, c int, x binary, fold binary, y binary")
    with rows_at_once(tiles.sparkSession, TILES_AT_ONCE):
        return stored(picked.groupBy("k", "r", "part").applyInPandas(join, "k int, r int, part int, x binary, fold binary, y binary"), "candidates", TILES_AT_ONCE)


def fold_factors(chosen: DataFrame) -> DataFrame:
    """(k, fold, part, width, z): rows standing for [1, candidates, score] of each fold."""

    def run(frames):
        for pdf in frames:
            for row in pdf.itertuples():
                fold, y = np.frombuffer(row.fold), np.frombuffer(row.y)
                z = np.column_stack([np.ones(len(y)), np.frombuffer(row.x).reshape(len(y), -1), y])
                for f in np.unique(fold[~np.isnan(y)]):
                    part = reduced(z[(fold == f) & ~np.isnan(y)])
                    yield pd.DataFrame({"k": [row.k], "fold": [int(f)], "part": [row.r * parts + row.part], "width": [z.shape[1]], "z": [packed(part)]})

    last = chosen.agg(F.max("r"), F.max("part")).first()
    parts = last[1] + 1
    return combined(chosen.mapInPandas(run, "k int, fold int, part int, width int, z binary"), ["k", "fold"], (last[0] + 1) * parts)


def solve_paths(
    factors: DataFrame,
    before: DataFrame,
    open_: dict[tuple[int, int], tuple[int, int]],
    gathered: dict[int, np.ndarray],
    candidates: dict[tuple[int, int], np.ndarray],
    grids: dict[int, np.ndarray],
) -> DataFrame:
    """Solve every open (outcome, group) on its own candidates, for its range of penalties; rows of ``SOLVED``."""
    names = [f.split()[0] for f in SOLVED.split(", ")]

    def solve(pdf: pd.DataFrame, last: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=names)
        k, share = int(pdf["k"].iloc[0]), int(pdf["share"].iloc[0])
        before = {int(old["g"]): old for _, old in last.iterrows()}
        rows = [one(pdf, k, g, before.get(g)) for outcome, g in open_ if outcome == k and g % SHARES == share]
        return pd.DataFrame([row for row in rows if row], columns=names)

    def one(pdf: pd.DataFrame, k: int, g: int, old: pd.Series | None) -> tuple | None:
        width = int(pdf["width"].iloc[0])
        train, test = pdf[pdf["fold"] != g], pdf[pdf["fold"] == g]
        if train.empty or (g != ALL and test.empty):
            return None
        (first, end), cols = open_[k, g], candidates[k, g]
        grid = grids[k][first:end]
        own = np.concatenate(([0], np.searchsorted(gathered[k], cols) + 1, [width - 1]))
        stacked = lambda part: np.vstack([unpacked(z, width)[:, own] for z in part["z"]])
        n, mean, factor = centred(stacked(train))
        factor, target = factor[:, :-1] / np.sqrt(n), factor[:, -1] / np.sqrt(n)
        sd = np.sqrt((factor * factor).sum(axis=0))
        usable = sd > 1e-12 * np.abs(mean[:-1])
        sd = np.where(usable, sd, 1.0)
        factor = np.where(usable, factor / sd, 0.0)
        start_lambda, start_cols, start = None, [], []
        if first:
            done = first - int(old["first"])  # penalties of the last round that are final
            if done:
                b = np.frombuffer(old["b"]).reshape(len(old["cols"]), -1)[:, done - 1]
                start_lambda, start_cols, start = float(old["lambdas"][done - 1]), np.asarray(old["cols"])[b != 0], b[b != 0]
            else:
                start_lambda, start_cols, start = float(old["start_lambda"]), np.asarray(old["start_cols"]), np.asarray(old["start"])
        begin = None
        if start_lambda is not None:
            at = np.zeros(len(cols))
            at[np.searchsorted(cols, start_cols)] = start
            begin = (start_lambda, at * sd)
        beta, exact = solvers.lasso_path(factor.T @ factor, factor.T @ target, usable, grid, start=begin)
        b = np.where(usable, beta / sd, 0.0).T
        intercepts = mean[-1] - mean[:-1] @ b
        errors = lambda part: (stacked(part) @ np.vstack([-intercepts, -b, np.ones(len(grid))])) ** 2
        sse = errors(test).sum(axis=0) if g != ALL else None
        n_test = int(round(sum((unpacked(z, width)[:, 0] ** 2).sum() for z in test["z"])))
        mse = errors(train).sum(axis=0) / n if g == ALL else None
        return k, g, first, grid, cols, packed(b), intercepts, sse, n_test, mse, n, exact, start_lambda, start_cols, start

    shares = sorted({(k, g % SHARES) for k, g in open_})
    tasks = factors.sparkSession.createDataFrame(shares, "k int, share int")
    left = factors.join(F.broadcast(tasks), "k").repartition(len(shares), "k", "share")
    right = before.withColumn("share", F.pmod("g", F.lit(SHARES))).repartition(len(shares), "k", "share")
    solved = left.groupBy("k", "share").cogroup(right.groupBy("k", "share")).applyInPandas(solve, SOLVED)
    with rows_at_once(factors.sparkSession, TILES_AT_ONCE):
        return stored(solved, "paths", TILES_AT_ONCE)


def violations(
    tiles: DataFrame, chosen: DataFrame, solved: DataFrame, spread: DataFrame, gathered: dict[int, np.ndarray], largest: dict[tuple[int, int], float], chunks: int, blocks: int, width: int, batches: int
) -> DataFrame:
    """(k, g, step, j, score): predictors that break the optimality conditions of a problem, or nearly.

    ``score`` is the largest gradient relative to its penalty.  ``step`` is the first penalty
    that any predictor of the same tile violates, or ``NEVER``.  From ``largest`` up, all is zero and optimal.
    """
    models = solved.groupBy("k").agg(F.collect_list(F.struct("g", "first", "lambdas", "cols", "b", "intercepts")).alias("models"))

    def residuals(frames):
        """Residuals of each problem's rows divided by rows and penalty, one column for each penalty."""
        for pdf in frames:
            for row in pdf.itertuples():
                fold, y = np.frombuffer(row.fold), np.frombuffer(row.y)
                x, scored = np.frombuffer(row.x).reshape(len(y), -1), ~np.isnan(y)
                for m in row.models:
                    lam = np.asarray(m["lambdas"])
                    check = np.flatnonzero((lam < largest[row.k, m["g"]]) & (lam > 0))
                    if len(check):
                        b = np.frombuffer(m["b"]).reshape(len(m["cols"]), -1)[:, check]
                        live = np.any(b != 0, axis=1)
                        at = np.searchsorted(gathered[row.k], np.asarray(m["cols"])[live])
                        error = np.nan_to_num(y)[:, None] - np.asarray(m["intercepts"])[check] - x[:, at] @ b[live]
                        error[~scored | (fold == m["g"])] = 0.0
                        yield pd.DataFrame({"k": [row.k], "r": [row.r], "g": [m["g"]], "steps": [m["first"] + check], "cols": [m["cols"]], "part": [row.part], "e": [packed(error / lam[check])]})

    def judge(row, gradient: np.ndarray) -> pd.DataFrame:
        """Violations of one problem in one tile, from its predictors' products with the residuals."""
        bound = np.frombuffer(row.sd) * row.n
        np.abs(gradient, out=gradient)
        most = np.divide(gradient.max(axis=0), bound, out=np.zeros(len(bound)), where=bound > 0)
        own = np.asarray(row.cols)
        most[own[own // width == row.c] - row.c * width] = 0.0
        bad, near = np.flatnonzero(most > 1 + 1e-9), np.flatnonzero(most > NEAR)
        broken = np.asarray(row.steps)[(gradient[:, bad] > bound[bad] * (1 + 1e-9)).any(axis=1)]
        near = near[np.argsort(-most[near], kind="stable")][:MOST_NEW]
        return pd.DataFrame({"k": row.k, "g": row.g, "step": int(min(broken, default=NEVER)), "j": row.c * width + near, "score": most[near]})

    found, about = "k int, g int, step int, j int, score double", "k int, g int, steps array<int>, cols array<int>, part int, e binary"
    product = "k int, g int, steps array<int>, cols array<int>, e binary, c int, n long, sd binary"
    whole = chunks == 1  # a tile then holds all rows of its predictors
    names = [f.split()[0] for f in (found if whole else product).split(", ")]

    def multiply(tiles: pd.DataFrame, problems: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (k, g), parts in problems.groupby(["k", "g"]):
            parts = parts.sort_values("part")
            first, e = parts.iloc[0], np.frombuffer(b"".join(parts["e"])).reshape(-1, len(parts["steps"].iloc[0]))
            sd = {s["c"]: s["sd"] for s in first["sds"]}
            for tile in tiles.itertuples():
                gradient = e.T @ _values(tile, k)[0]
                row = pd.DataFrame({"k": [k], "g": [g], "steps": [first["steps"]], "cols": [first["cols"]], "e": [None if whole else packed(gradient)], "c": [tile.c], "n": [first["n"]], "sd": [sd[tile.c]]})
                out.append(judge(next(row.itertuples()), gradient) if whole else row)
        out = [part for part in out if len(part)]
        return pd.concat(out) if out else pd.DataFrame(columns=names)

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        row = next(pdf.itertuples())
        return judge(row, sum(np.frombuffer(e) for e in pdf["e"]).reshape(len(row.steps), -1))

    left = chosen.join(models, "k").mapInPandas(residuals, f"r int, {about}")
    of_block = F.floor(F.col("c") / BLOCK_TILES).cast("int").alias("block")
    bounds = spread.groupBy("k", "g", of_block).agg(F.max("n").alias("n"), F.collect_list(F.struct("c", "sd")).alias("sds"))
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    right = left.withColumns({"block": block, "batch": F.pmod(F.col("k") * 31 + F.col("g"), F.lit(batches))}).join(bounds, ["k", "g", "block"])
    keys, tasks = ["r", "block", "batch"], chunks * blocks * batches
    copies = tiles.select("*", of_block, F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"))
    pairs = copies.repartition(tasks, *keys).groupBy(*keys).cogroup(right.repartition(tasks, *keys).groupBy(*keys))
    if whole:
        return pairs.applyInPandas(multiply, found)
    parts = pairs.applyInPandas(multiply, product)
    return parts.groupBy("k", "g", "c").applyInPandas(total, found)


def final_rows(solved: DataFrame, until: dict[tuple[int, int], int], names: list[str]) -> DataFrame:
    """Rows of ``FIT_SCHEMA`` of all penalties below ``until``."""

    def run(frames):
        for pdf in frames:
            out = []
            for s in pdf.itertuples():
                b = np.frombuffer(s.b).reshape(len(s.cols), -1)
                for i in range(until[s.k, s.g] - s.first):
                    head = (names[s.k], s.g, s.first + i + 1, s.lambdas[i])
                    if not s.exact[i]:
                        raise ArithmeticError(f"{names[s.k]}, fold {s.g}: no exact solution at penalty {s.lambdas[i]}")
                    if s.g == ALL:
                        live = np.flatnonzero(b[:, i])
                        out.append((*head, None, None, s.intercepts[i], np.asarray(s.cols)[live], b[live, i], s.mse[i], s.n_train, True))
                    else:
                        out.append((*head, s.sse[i], s.n_test, None, None, None, None, None, True))
            yield pd.DataFrame(out, columns=FIT_SCHEMA.fieldNames())

    return solved.mapInPandas(run, FIT_SCHEMA)


def wide_fit(design: Design, spec: PathSpec, outcomes: list[str], all_outcomes: list[str], impute: bool = False, rows: DataFrame | None = None) -> FitResult:
    """Fit every outcome's lasso path and, with ``spec.cv``, those of each fold's complement."""
    if spec.method != "lasso":
        raise ValueError("the wide route fits the lasso only")
    p, wanted = design.p, [all_outcomes.index(o) for o in outcomes]
    rows = rows if rows is not None else stored_rows(design.training())
    rows = rows if impute else rows.filter(F.col("n_null") == 0)
    n = rows.count()
    session = rows.sparkSession
    if not n:
        return FitResult(session.createDataFrame([], FIT_SCHEMA), design.terms, list(outcomes))
    chunks = -(-n // CHUNK_ROWS)
    width = int(np.clip(TILE_VALUES // min(n, CHUNK_ROWS), 64, 8192))
    ahead = max(AHEAD, 5000 // n)
    blocks, cores = -(-p // (width * BLOCK_TILES)), session.sparkContext.defaultParallelism
    groups = [ALL, *range(spec.n_folds if spec.cv else 0)]
    tiles = make_tiles(rows, p, chunks, width)
    tiles = with_means(tiles) if impute else tiles
    spread = deviations(tiles, wanted, groups, spec.n_folds)

    new = min(max(2 * n + 50, 200), MOST_NEW)

    def scores(frames):
        for pdf in frames:
            for row in pdf.itertuples():
                corr = np.abs(np.frombuffer(row.corr))
                top = np.argsort(-corr, kind="stable")[:new]
                yield pd.DataFrame({"k": row.k, "g": row.g, "j": row.c * width + top, "score": corr[top], "n": row.n})

    screened = stored(spread.mapInPandas(scores, "k int, g int, j int, score double, n long"), "screened")
    tops = screened.groupBy("k", "g").agg(F.max("score").alias("top"), F.max("n").alias("n")).collect()
    largest = {(r["k"], r["g"]): r["top"] for r in tops}

    def grid(row) -> np.ndarray:
        if spec.lambdas is not None:
            return np.asarray(spec.lambdas, dtype=float)
        return solvers.fixed_grid(spec.steps) if spec.grid == "fixed" else solvers.log_grid(row["top"], 1e-4 if row["n"] > p else 1e-2, spec.steps)

    grids = {r["k"]: grid(r) for r in tops if r["g"] == ALL}
    candidates = _strongest(screened, new)
    done = dict.fromkeys(candidates, 0)
    solved, final = session.createDataFrame([], SOLVED), []
    while done:  # every round settles a penalty or adds a candidate
        # penalties from the largest correlation up need no work, as nothing enters there
        idle = {key: int((grids[key[0]] >= largest[key]).sum()) for key in done}
        open_ = {key: (first, min(max(first, idle[key]) + ahead, len(grids[key[0]]))) for key, first in done.items()}
        gathered = {k: reduce(np.union1d, [candidates[key] for key in open_ if key[0] == k]) for k, _ in open_}
        chosen = gather(tiles, gathered, width)
        solved = solve_paths(fold_factors(chosen), solved, open_, gathered, candidates, grids)
        size = min(n, CHUNK_ROWS) * 8 * ahead * len(open_)
        batches = max(-(-size // PRODUCT_BYTES), -(-3 * cores // (chunks * blocks)))
        with rows_at_once(session, TILES_AT_ONCE):
            broken = stored(violations(tiles, chosen, solved, spread, gathered, largest, chunks, blocks, width, batches), "violations")
        stops = {(r["k"], r["g"]): r["step"] for r in broken.groupBy("k", "g").agg(F.min("step").alias("step")).collect()}
        until = {key: min(end, stops.get(key, NEVER)) for key, (_, end) in open_.items()}
        final.append(final_rows(solved, until, list(all_outcomes)))
        done = {key: step for key, step in until.items() if step < len(grids[key[0]])}
        for key, j in _strongest(broken, new).items():
            candidates[key] = np.union1d(candidates[key], j)
    return FitResult(stored(reduce(DataFrame.unionByName, final)), design.terms, list(outcomes))
