"""Distributed sufficient statistics for regression: one pass, any number of keys.

For rows (key..., x array<double> of length p, y array<double> of length q) this
computes, per key, the count, the sum of ``z = [x, y] - shift`` and the upper
triangle of ``sum z z'``.  Each task folds its Arrow batches into one partial per
key with BLAS (``mapInArrow``); the partials are cut into fixed-size chunks and
summed per (key, chunk) as vectors, combined before and after one shuffle, so memory does
not depend on the number of tasks.  The result is bounded by
keys x (p + q)^2 / 2, whatever the number of rows, and only the fitted models,
not the moments, are ever needed by the driver.

``shift`` is a per-column pilot value taken from a small sample: summing
shifted values keeps the cross-products well conditioned when a column's mean is
large relative to its spread.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .solvers import Moments

# Values of a packed vector in one row.
CHUNK = 4096


def packed_length(d: int) -> int:
    return 1 + d + d * (d + 1) // 2


def unpack(vec: np.ndarray, d: int):
    """(n, sum z, sum z z') from a packed vector."""
    n = vec[0]
    sz = vec[1 : 1 + d]
    tri = vec[1 + d :]
    szz = np.zeros((d, d))
    iu = np.triu_indices(d)
    szz[iu] = tri
    szz = szz + np.triu(szz, 1).T
    return n, sz, szz


def sample_shift(df: DataFrame, x_col: str, y_col: str, p: int, q: int, rows: int = 256) -> np.ndarray:
    """Per-column pilot values from a few rows (means of what is present)."""
    got = df.select(x_col, y_col).limit(rows).collect()
    if not got:
        return np.zeros(p + q)
    xs = np.array([[np.nan if v is None else v for v in r[0]] for r in got], dtype=float).reshape(len(got), p)
    ys = np.array([[np.nan if v is None else v for v in (r[1] or [None] * q)] for r in got], dtype=float).reshape(len(got), q)
    with np.errstate(all="ignore"):
        m = np.nanmean(np.hstack([xs, ys]), axis=0)
    m = np.where(np.isfinite(m), m, 0.0)
    return np.round(m, 6)


def _list_matrix(col: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=float).reshape(-1, width)


def keyed_moments(
    df: DataFrame,
    keys: list[str],
    x_col: str,
    y_col: str,
    p: int,
    q: int,
    shift: np.ndarray | None = None,
) -> DataFrame:
    """Per-key packed moments of z = [x, y] - shift.

    Rows must carry complete x and y arrays (no null elements); the caller filters.
    Returns (keys..., chunk int, vals array<double>) with the packed vector of each
    key split into chunks in order.
    """
    d = p + q
    L = packed_length(d)
    shift = np.zeros(d) if shift is None else np.asarray(shift, dtype=float)
    iu = np.triu_indices(d)
    key_fields = [df.schema[k] for k in keys]
    out_schema = T.StructType([*key_fields, T.StructField("chunk", T.IntegerType()), T.StructField("vals", T.ArrayType(T.DoubleType()))])
    arrow_schema = pa.schema([pa.field(f.name, pa.int64() if isinstance(f.dataType, T.LongType) else pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string()) for f in key_fields] + [pa.field("chunk", pa.int32()), pa.field("vals", pa.list_(pa.float64()))])

    def fold(batches):
        acc: dict[tuple, list] = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            X = _list_matrix(b.column(x_col), p)
            Y = _list_matrix(b.column(y_col), q)
            Z = np.hstack([X, Y]) - shift
            kcols = [b.column(k).to_numpy(zero_copy_only=False) for k in keys]
            if len(keys) == 1:
                labels = kcols[0]
                uniq, inv = np.unique(labels, return_inverse=True)
                groups = [((u,), np.where(inv == i)[0]) for i, u in enumerate(uniq)]
            else:
                frame = pd.DataFrame({f"k{i}": c for i, c in enumerate(kcols)})
                groups = [(k if isinstance(k, tuple) else (k,), np.asarray(ix)) for k, ix in frame.groupby(list(frame.columns), sort=False).indices.items()]
            for key, ix in groups:
                Zk = Z[ix]
                slot = acc.get(key)
                if slot is None:
                    slot = [0.0, np.zeros(d), np.zeros((d, d))]
                    acc[key] = slot
                slot[0] += len(ix)
                slot[1] += Zk.sum(axis=0)
                slot[2] += Zk.T @ Zk
        key_vals = {k: [] for k in keys}
        chunks, vals = [], []
        for key, (n, sz, szz) in acc.items():
            packed = np.concatenate([[n], sz, szz[iu]])
            for ci, start in enumerate(range(0, L, CHUNK)):
                for kname, kv in zip(keys, key):
                    key_vals[kname].append(kv.item() if hasattr(kv, "item") else kv)
                chunks.append(ci)
                vals.append(packed[start : start + CHUNK])
        if chunks:
            arrays = [pa.array(key_vals[k], type=arrow_schema.field(k).type) for k in keys]
            arrays.append(pa.array(chunks, type=pa.int32()))
            offsets = np.concatenate([[0], np.cumsum([len(v) for v in vals])]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(vals))))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    partials = df.select(*keys, x_col, y_col).mapInArrow(fold, out_schema)
    return summed(partials, *keys, "chunk")


def summed(partials: DataFrame, *keys: str) -> DataFrame:
    """Element-wise sum of ``vals`` per key, in one buffer of the array's own length."""
    total = Summarizer.metrics("sum").summary(array_to_vector("vals"))
    return partials.groupBy(*keys).agg(total.alias("s")).select(*keys, vector_to_array("s.sum").alias("vals"))


def spread(df: DataFrame) -> DataFrame:
    """Give passes over a stored table at least one partition per core.

    Small inputs arrive as a single file, hence a single partition; a pass of BLAS
    work then runs in one task.  Inputs that already have enough partitions (any
    large table) are left as they are, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def _packed_batch(entries, L, arrow_schema):
    """One Arrow batch of (k, fold, kind, chunk, vals) rows from accumulated moments."""
    ks, folds, kinds, chunks, vals = [], [], [], [], []
    for (k, fold, kind, d), (n, sz, szz) in entries.items():
        iu = np.triu_indices(d)
        packed = np.concatenate([[n], sz, szz[iu]])
        for ci, start in enumerate(range(0, len(packed), CHUNK)):
            ks.append(k)
            folds.append(fold)
            kinds.append(kind)
            chunks.append(ci)
            vals.append(packed[start : start + CHUNK])
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in vals])]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ks, pa.int32()),
            pa.array(folds, pa.int32()),
            pa.array(kinds, pa.int32()),
            pa.array(chunks, pa.int32()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(vals))),
        ],
        schema=arrow_schema,
    )


SCORE_MOMENTS_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]
)


def score_moments(rows: DataFrame, p: int, q: int, shift: np.ndarray, wanted: list[int]) -> DataFrame:
    """Per-fold moments for many scores in one pass over rows of complete predictors.

    Rows with every score present share one moment block per fold, of
    z = [x, y_1..y_q] (``kind`` 0, ``k`` = -1).  Rows missing some score add, for
    each wanted score k they do have, to a block of z = [x, y_k] (``kind`` 1).  The
    moments of score k on a fold are then the [x, y_k] part of the shared block plus
    its own block, so the rows are read once whatever the number of scores.
    Returns (k, fold, kind, chunk, vals) summed over tasks.
    """
    shift = np.asarray(shift, dtype=float)
    arrow_schema = pa.schema([pa.field(f.name, pa.int32()) for f in SCORE_MOMENTS_SCHEMA.fields[:4]] + [pa.field("vals", pa.list_(pa.float64()))])

    def fold_batches(batches):
        acc: dict[tuple, list] = {}

        def add(key, Z):
            slot = acc.get(key)
            if slot is None:
                d = Z.shape[1]
                slot = [0.0, np.zeros(d), np.zeros((d, d))]
                acc[key] = slot
            slot[0] += Z.shape[0]
            slot[1] += Z.sum(axis=0)
            slot[2] += Z.T @ Z

        for b in batches:
            if b.num_rows == 0:
                continue
            X = _list_matrix(b.column("features"), p) - shift[:p]
            Y = _list_matrix(b.column("scores"), q) - shift[p:]
            folds = b.column("fold").to_numpy(zero_copy_only=False)
            complete = ~np.isnan(Y).any(axis=1)
            for f in np.unique(folds):
                in_f = folds == f
                sel = in_f & complete
                if sel.any():
                    add((-1, int(f), 0, p + q), np.hstack([X[sel], Y[sel]]))
                part = in_f & ~complete
                if part.any():
                    for k in wanted:
                        rk = part & ~np.isnan(Y[:, k])
                        if rk.any():
                            add((k, int(f), 1, p + 1), np.hstack([X[rk], Y[rk, k : k + 1]]))
        if acc:
            yield _packed_batch(acc, None, arrow_schema)

    partials = rows.select("fold", "scores", "features").mapInArrow(fold_batches, SCORE_MOMENTS_SCHEMA)
    return summed(partials, "k", "fold", "kind", "chunk")


@dataclass
class KeyedMoments:
    """Moments of one key, reassembled on an executor from its chunks."""

    n: float
    sz: np.ndarray
    szz: np.ndarray

    def __add__(self, other: "KeyedMoments") -> "KeyedMoments":
        return KeyedMoments(self.n + other.n, self.sz + other.sz, self.szz + other.szz)

    def __sub__(self, other: "KeyedMoments") -> "KeyedMoments":
        return KeyedMoments(self.n - other.n, self.sz - other.sz, self.szz - other.szz)

    def to_moments(self, p: int, shift: np.ndarray, size: np.ndarray | None = None) -> Moments:
        return Moments.from_sums(self.n, self.sz, self.szz, p, shift, size)

    def select(self, cols: np.ndarray) -> "KeyedMoments":
        """Restrict z to the given columns (e.g. x and one response)."""
        return KeyedMoments(self.n, self.sz[cols], self.szz[np.ix_(cols, cols)])


def held_out_sse(test: KeyedMoments, shift: np.ndarray, p: int, intercept: float, b: np.ndarray) -> float:
    """Sum of squared errors of y - intercept - x'b over the rows behind ``test``.

    ``test`` holds shifted moments of z = [x, y]; the error of a row is
    w'z + c0 with w = (-b, 1) and c0 = shift_y - intercept - shift_x'b.
    """
    w = np.concatenate([-b, [1.0]])
    c0 = shift[p] - intercept - shift[:p] @ b
    return float(w @ test.szz @ w + 2.0 * c0 * (w @ test.sz) + test.n * c0 * c0)
