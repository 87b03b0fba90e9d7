"""Near-duplicate embeddings by search on one flat, pruned neighbour graph.

Vectors are dealt to the shards of their nearest pivots, several each.  Every shard links
its members to near neighbours in different directions (robust pruning); a vector's lists
from all its shards are joined.  Each vector then searches its shards greedily, from the
medoid and from its own neighbours, and widens the search for as long as it finds vectors
in range.  Links are verified in double precision, and a brute-force audit of some queries
measures the recall; shards overlap more until it is good enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import staged
from .components import connected_components, local_roots
from .pieces import ragged

# Vectors per pivot, shards of a vector to begin with, candidates and neighbours of a node, pruning slack.
SHARD, OVERLAP, CANDIDATES, DEGREE, ALPHA = 500, 4, 64, 24, 1.2
# The search also passes through vectors this much farther (in squared distance) than a link.
DETOUR = 1.5
# Pivots closer than this stand for the same region.
APART = 0.8
# Queries of the audit and the recall it asks for.
AUDIT, RECALL = 256, 0.98
BLOCK = 512
# Neighbours looked at together, and (query, vector) marks held at once.
EXPANDED, SEEN = 1 << 17, 1 << 26


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray, candidates: int = CANDIDATES, degree: int = DEGREE, alpha: float = ALPHA) -> np.ndarray:
    """Per row at most ``degree`` near rows, -1 where none: each rules out those it is much closer to."""
    n, k = len(x), min(candidates, len(x) - 1)
    out = np.full((n, degree), -1)
    if k < 1:
        return out
    for at in range(0, n, BLOCK):
        near = x[at : at + BLOCK] @ x.T
        rows = np.arange(len(near))
        near[rows, at + rows] = -np.inf
        some = np.argpartition(-near, k - 1, axis=1)[:, :k]
        some = np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1), 1)
        far = 1 - np.take_along_axis(near, some, 1)
        between = 1 - x[some] @ x[some].transpose(0, 2, 1)
        open_ = np.ones(some.shape, bool)
        for i in range(degree):
            left = open_.any(axis=1)
            pick = open_.argmax(axis=1)
            out[at + rows[left], i] = some[rows, pick][left]
            open_ &= alpha * between[rows, pick] > far
            open_[rows, pick] = False
    return out


def _around(place: np.ndarray, starts: np.ndarray, near: np.ndarray):
    """(i, neighbour) for every neighbour of each place[i], about EXPANDED at a time."""
    sizes = starts[place + 1] - starts[place]
    piece = np.cumsum(sizes) // EXPANDED
    for rows in np.split(np.arange(len(place)), np.flatnonzero(np.diff(piece)) + 1):
        yield np.repeat(rows, sizes[rows]), ragged(near, starts[place[rows]], sizes[rows])


def links_in_range(x: np.ndarray, starts: np.ndarray, near: np.ndarray, least: float):
    """Arrays (query, found) of different rows with cosine ``least`` or more that the search reaches.

    Row i's neighbours are ``near[starts[i] : starts[i + 1]]``.  Each pair comes once from
    either side, in pieces of bounded size however many rows lie close together.
    """
    medoid = int((x @ x.mean(axis=0)).argmax())
    detour = 1 - (1 - least) * DETOUR
    block = max(1, min(BLOCK, SEEN // len(x)))
    for at in range(0, len(x), block):
        mine = np.arange(at, min(at + block, len(x)))
        here, best = np.full(len(mine), medoid), x[mine] @ x[medoid]
        moving = np.arange(len(mine))
        while len(moving):  # greedy walk towards the query
            step, cosine = here[moving], best[moving]
            for rows, places in _around(here[moving], starts, near):
                close = np.einsum("nd,nd->n", x[places], x[mine[moving[rows]]])
                order = np.lexsort((close, rows))
                top = order[np.flatnonzero(np.diff(rows[order], append=-1))]
                step[rows[top]], cosine[rows[top]] = places[top], close[top]
            better = cosine > best[moving]
            moving = moving[better]
            here[moving], best[moving] = step[better], cosine[better]
        seen = np.zeros(len(mine) * len(x), bool)
        ahead = [(np.arange(len(mine)), here), (np.arange(len(mine)), mine)]
        while ahead:  # widen while there is something in range
            query, place = (np.concatenate(part) for part in zip(*ahead))
            ahead = []
            for rows, places in _around(place, starts, near):
                keys = query[rows] * len(x) + places
                keys = np.unique(keys[~seen[keys]])
                if not len(keys):
                    continue
                seen[keys] = True
                asked, met = np.divmod(keys, len(x))
                cosine = np.einsum("nd,nd->n", x[mine[asked]], x[met])
                hit = (cosine >= least) & (mine[asked] != met)
                yield mine[asked[hit]], met[hit]
                if (cosine >= detour).any():
                    ahead.append((asked[cosine >= detour], met[cosine >= detour]))


def _pivots(nodes: DataFrame, count: int) -> np.ndarray:
    """About one vector in SHARD, by a hash of their ids, and no two of one region."""
    rows = nodes.orderBy(F.xxhash64("node"), "node").limit(max(1, count // SHARD)).select("vector").toArrow()
    x = _unit(rows.column("vector"))
    near = x @ x.T >= APART
    kept: list[int] = []
    for i in range(len(x)):
        if not near[i, kept].any():
            kept.append(i)
    return x[kept]


def _search(nodes: DataFrame, pivots: np.ndarray, overlap: int, least: float) -> DataFrame:
    """(node, root, n): what each shard finds; a pair of vectors is counted in its first common shard."""

    def deal(batches):
        for batch in batches:
            near = _unit(batch.column("vector")) @ pivots.T
            shards = np.sort(np.argpartition(-near, min(overlap, len(pivots)) - 1, axis=1)[:, :overlap].astype(np.int32), axis=1)
            for i in range(shards.shape[1]):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards[:, i]), pa.array(list(shards))], [*batch.schema.names, "shard", "shards"])

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        graph = pruned_neighbours(_unit(table.column("vector")))
        a, i = np.nonzero(graph >= 0)
        b = graph[a, i]
        return pa.table({"node": ids[np.concatenate((a, b))], "near": ids[np.concatenate((b, a))]})

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids, x = table.column("node").to_numpy(), _unit(table.column("vector"))
        lists = table.column("near").combine_chunks()
        a = np.repeat(np.arange(len(ids)), np.nan_to_num(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(int))
        near = lists.flatten().to_numpy()
        b = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        inside = ids[b] == near  # others are met in the shards they belong to
        a, b = a[inside], b[inside]
        starts = np.searchsorted(a, np.arange(len(ids) + 1))
        shards, copies = np.stack(table.column("shards").to_numpy()), table.column("copies").to_numpy()
        earlier = shards < table.column("shard")[0].as_py()
        roots, n = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for a, b in links_in_range(x, starts, b, least):
            roots = local_roots(roots[a], roots[b], len(ids))[roots]
            counted = ~((shards[a, :, None] == shards[b, None, :]) & earlier[a, :, None]).any(axis=(1, 2))
            n += np.bincount(a[counted], copies[b[counted]], len(ids)).astype(np.int64)
        return pa.table({"node": ids, "root": ids[roots], "n": n})

    vector = dict(nodes.dtypes)["vector"]
    dealt = staged(nodes.mapInArrow(deal, f"node long, copies long, vector {vector}, shard int, shards array<int>"), "vector-shards")
    lists = dealt.select("shard", "node", "vector").groupBy("shard").applyInArrow(build, "node long, near long")
    graph = lists.groupBy("node").agg(F.collect_set("near").alias("near"))
    joined = dealt.join(graph, "node", "left")
    return staged(joined.groupBy("shard").applyInArrow(search, "node long, root long, n long"), "vector-links")


def audit(nodes: DataFrame, found: DataFrame, least: float, queries: int = AUDIT) -> float:
    """Share of the links of some vectors, found by brute force over all, that ``found`` counts."""
    asked = nodes.orderBy(F.xxhash64(F.lit("audit"), "node"), "node").limit(queries).select("node", "vector").toArrow()
    if not len(asked):
        return 1.0
    ids, x = asked.column("node").to_numpy(), _unit(asked.column("vector"))

    def run(batches):
        for batch in batches:
            hit = (x @ _unit(batch.column("vector")).T >= least) & (ids[:, None] != batch.column("node").to_numpy()[None, :])
            yield pa.RecordBatch.from_pydict({"node": ids, "n": (hit @ batch.column("copies").to_numpy()).astype(np.int64)})

    true = nodes.mapInArrow(run, "node long, n long").agg(F.sum("n")).first()[0]
    got = found.filter(F.col("node").isin(ids.tolist())).agg(F.sum("n")).first()[0]
    return got / true if true else 1.0


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept, and the audited ``recall``.

    ``vectors`` has vec_id and embedding.  Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing.  Equal vectors are searched once and count
    as links of each other.  ``component_id`` is the smallest vec_id reachable.
    """
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    # comparisons with null are null, and NaN is larger than infinity
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    usable = plain.filter(F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull())
    nodes = staged(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).select("node", "copies", "vector"), "vectors")
    count = nodes.count()
    recall, found = 1.0, None
    if count:
        pivots, overlap = _pivots(nodes, count), OVERLAP
        while True:
            found = _search(nodes, pivots, overlap, least)
            found_sums = found.groupBy("node").agg(F.sum("n").alias("n"))
            recall = audit(nodes, found_sums, least)
            if recall >= RECALL or overlap >= len(pivots):
                break
            overlap *= 2
        parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        nodes = nodes.join(found_sums, "node", "left").join(parts, "node", "left")
    else:
        nodes = nodes.withColumn("n", F.lit(0)).withColumn("component", F.lit(None).cast("long"))
    groups = nodes.select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_links"), F.coalesce("component", "node").alias("_part"))
    alone = plain.filter(~F.coalesce(finite, F.lit(False)) | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long").alias("_links"), F.col("vec_id").alias("_part"))
    return (
        usable.join(groups, "vector").select("vec_id", "_links", "_part").union(alone)
        .select("vec_id", F.col("_links").alias("n_links"), F.col("_part").alias("component_id"), (F.col("vec_id") == F.col("_part")).alias("kept"), F.lit(float(recall)).alias("recall"))
    )
