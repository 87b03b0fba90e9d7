"""Orthogonal factors of tall tables, combined in a tree.

The triangular factor of a QR decomposition stands for all rows behind it: sums of
squares of any linear combination of the columns stay the same.  Tasks reduce their rows
to one factor, and factors are stacked and reduced again, a few at a time, until one is
left per key.  Unlike sums of cross-products this doesn't square the condition number, so
predictors of any unit keep their precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Factors that one task stacks.
FAN_IN = 4


def reduced(z: np.ndarray) -> np.ndarray:
    """Rows that stand for ``z``: its triangular factor, or ``z`` itself when that has no more rows."""
    return np.linalg.qr(z, mode="r") if len(z) > z.shape[1] else z


def packed(z: np.ndarray) -> bytes:
    return np.ascontiguousarray(z, dtype=float).tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data).reshape(-1, width)


def combined(parts: DataFrame, keys: list[str], count: int) -> DataFrame:
    """At most ``FAN_IN`` parts for each of ``keys``, from parts numbered below ``count``.

    ``parts`` has the keys, ``part``, ``width`` and ``z``, packed rows of that width.
    """
    schema = T.StructType([*(parts.schema[k] for k in keys), *(parts.schema[c] for c in ("part", "width", "z"))])

    def stack(pdf: pd.DataFrame) -> pd.DataFrame:
        width = int(pdf["width"].iloc[0])
        one = pdf.iloc[:1].copy()
        one["z"] = [packed(reduced(np.vstack([unpacked(z, width) for z in pdf["z"]])))]
        return one[schema.fieldNames()]

    while count > FAN_IN:
        parts = parts.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy(*keys, "part").applyInPandas(stack, schema)
        count = -(-count // FAN_IN)
    return parts


def centred(z: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, means, factor of the centred columns) behind stacked rows whose first column is one."""
    r = np.linalg.qr(z, mode="r")
    return int(round(r[0, 0] ** 2)), r[0, 1:] / r[0, 0], r[1:, 1:]


def least_squares(z: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """Coefficients of [1, predictors] for the last column of the rows ``z``.

    Columns are taken in order; one that is a linear combination of those before it gets NaN
    and the rest are fitted without it.
    """
    b = np.full(z.shape[1] - 1, np.nan)
    norms = np.linalg.norm(z, axis=0)
    r = np.linalg.qr(z / np.where(norms > 0, norms, 1.0), mode="r")
    kept = [0]
    for j in range(1, len(b)):
        # what is left of the column beside those kept
        kept += [j] if j < len(r) and np.linalg.norm(_beside(r[:, kept], r[:, j])) > tol else []
    b[kept] = np.linalg.lstsq(r[:, kept], r[:, -1], rcond=None)[0] * norms[-1] / norms[kept]
    return b


def _beside(basis: np.ndarray, column: np.ndarray) -> np.ndarray:
    return column - basis @ np.linalg.lstsq(basis, column, rcond=None)[0]


def ols(rows: DataFrame, terms: list[str], score: int) -> DataFrame:
    """(term, coef) of least squares of one score on all predictors; dependent columns have a null coef.

    ``rows`` has ``features`` without nulls and ``scores``; rows without the score don't count.
    """
    width, tasks = len(terms) + 2, max(1, rows.rdd.getNumPartitions())

    def run(frames):
        z = np.zeros((0, width))
        for pdf in frames:
            if len(pdf):
                more = np.column_stack([np.ones(len(pdf)), np.stack(pdf["features"]), pdf["y"]])
                z = reduced(np.vstack([z, more]))
        if len(z):
            yield pd.DataFrame({"one": [1], "part": [0], "width": [width], "z": [packed(z)]})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        b = least_squares(np.vstack([unpacked(z, width) for z in pdf["z"]]))
        return pd.DataFrame({"term": ["(Intercept)", *terms], "coef": [None if np.isnan(x) else x for x in b]})

    scored = rows.select("features", F.element_at("scores", score + 1).alias("y")).filter("y is not null")
    parts = scored.mapInPandas(run, "one int, part int, width int, z binary").withColumn("part", F.spark_partition_id())
    return combined(parts, ["one"], tasks).groupBy("one").applyInPandas(solve, "term string, coef double")
