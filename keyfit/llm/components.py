"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of the nodes 0..n-1 over the links (a, b)."""
    label = np.arange(n)
    if not len(a):
        return label
    ends, others = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.argsort(ends, kind="stable")
    ends, others = ends[order], others[order]
    starts = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
    nodes = ends[starts]
    while True:
        new = label.copy()
        new[nodes] = np.minimum(label[nodes], np.minimum.reduceat(label[others], starts))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to one row (node, component) per linked node.

    ``component`` is the smallest node reachable.  Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest neighbour, until nothing moves;
    the number of rounds grows with the logarithm of a component's size.  Rounds are
    written to the shared folder.  Null ends and self-links are left out.
    """
    stars = staged(
        links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    before = None
    while True:
        ways = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ways.join(least, "u").filter("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").filter("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = staged(small.union(least.select("hi", "m")).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if now == before:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = now
