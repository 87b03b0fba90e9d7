"""Near-duplicates by SimHash: fingerprints within a few bits of each other are linked.

Candidates meet in the middle: two fingerprints at most r bits apart both have some value
within r/2 bits (rounded up), so every fingerprint stands for all such variants and equal
variants are links.  Variants are dealt out by their first bits; a task spells out the
remaining bits step by step and drops variants that no second fingerprint can reach, so
the shuffle carries a few dozen short rows per fingerprint and not thousands.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import carrying, slices, staged, text_bytes
from .components import connected_components, local_roots

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42
# One bit in each 16-bit lane; lanes are summed over at most LANE_ROWS hashes at a time.
LANES, LANE_ROWS = np.uint64(0x0001000100010001), 65_535
# Rows that a task expands at once, and bits that one step spells out.
EXPAND_ROWS, STEP_BITS = 1 << 20, 4


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, lower-cased in A-Z and joined by single spaces."""
    from xxhash import xxh64_intdigest

    found = text.translate(LOWER).split()
    if not found:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(words, len(found))
    spans = map(slice, starts[: len(found) - k + 1].tolist(), ends[k - 1 :].tolist())
    return np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64, len(found) - k + 1)


def simhash(hashes: np.ndarray) -> int:
    """Bits set in over half of the hashes; zero when there are none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), LANE_ROWS):
        part = hashes[at : at + LANE_ROWS]
        for bit in range(16):
            lanes = int(np.sum((part >> np.uint64(bit)) & LANES))
            counts[bit::16] += [lanes >> 16 * i & 0xFFFF for i in range(4)]
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, words: int, *carried: str) -> DataFrame:
    """doc_id, ``fingerprint`` (the 64 bits as a long) of every whole text, and the ``carried`` string columns."""

    def run(batches):
        for batch in slices(batches, "text"):
            prints = [simhash(shingle_hashes(t, words)) for t in batch.column("text").to_pylist()]
            bits = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits, *map(batch.column, carried)], ["doc_id", "fingerprint", *carried])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"), *carried).mapInArrow(run, ", ".join(["doc_id long, fingerprint long", *(f"{c} string" for c in carried)]))


def _masks(bits: int, most: int) -> list[int]:
    return [sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)]


def colliding(prints: np.ndarray, spent: np.ndarray, bits: int, radius: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions) among fingerprints that share a variant in the last ``bits`` bits.

    ``spent`` is how many bits each has changed before these.  Fingerprints at one variant
    are linked to the first that leaves the others enough of ``distance``; those that share
    a variant but are too far apart are not linked.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    work = [(np.arange(len(prints)), np.zeros(len(prints), np.uint64), spent.astype(np.int8), bits)]
    while work:
        who, key, cost, left = work.pop()
        if left == 0:
            far = cost > distance - radius
            order = np.lexsort((who, far, key))
            who, key, far = who[order], key[order], far[order]
            first = np.concatenate(([True], key[1:] != key[:-1]))
            centre = np.flatnonzero(first)[np.cumsum(first) - 1]
            keep = ~first & ~far[centre]
            pairs = np.unique(np.stack((who[centre[keep]], who[keep]), axis=1), axis=0)
            found.append((pairs[:, 0], pairs[:, 1]))
            continue
        step = min(STEP_BITS, left)
        left -= step
        nibble = prints[who] >> np.uint64(left) & np.uint64((1 << step) - 1)
        parts = []
        for mask in _masks(step, radius):
            ok = np.flatnonzero(cost <= radius - mask.bit_count())
            parts.append((who[ok], key[ok] << np.uint64(step) | nibble[ok] ^ np.uint64(mask), cost[ok] + np.int8(mask.bit_count())))
        who, key, cost = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(key, kind="stable")
        who, key, cost = who[order], key[order], cost[order]
        same = key[1:] == key[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        who, key, cost = who[shared], key[shared], cost[shared]
        at = 0
        while at < len(key):
            # whole groups only, so that no link is lost between two pieces
            to = len(key) if len(key) - at <= EXPAND_ROWS else int(np.searchsorted(key, key[at + EXPAND_ROWS], "left"))
            to = to if to > at else int(np.searchsorted(key, key[at], "right"))
            work.append((who[at:to], key[at:to], cost[at:to], left))
            at = to
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b


def _close_pairs(bits: int, radius: int, distance: int):
    def run(table: pa.Table) -> pa.Table:
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        ids = table.column("node").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, prints, spent = ids[order], prints[order], table.column("spent").to_numpy()[order]
        roots = local_roots(*colliding(prints, spent, bits, radius, distance), len(ids))
        linked = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[roots[linked]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``nodes`` has one row per distinct fingerprint: node (long) and fingerprint.
    """
    radius = -(-distance // 2)
    # so many first bits that the expected size of a task's group stays in the thousands
    bits = min(24, max(4, nodes.count().bit_length() - 6))
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m.bit_count()).cast("byte").alias("spent")) for m in _masks(bits, radius)])
    dealt = nodes.select("node", "fingerprint", F.explode(masks).alias("m")).select(
        F.shiftrightunsigned("fingerprint", 64 - bits).bitwiseXOR(F.col("m.mask")).alias("first"), "node", "fingerprint", "m.spent"
    )
    return dealt.groupBy("first").applyInArrow(_close_pairs(64 - bits, radius, distance), "a long, b long")


def near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``distance`` bits apart.  Null and empty texts have fingerprint zero, linked like any
    other; repeated rows each get a row.
    """
    prints = staged(fingerprints(docs, words), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    parts = connected_components(fingerprint_links(nodes.filter("node is not null"), distance))
    groups = nodes.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """One document of each group of near-duplicates, in its own columns.

    The one with the smallest doc_id stays, null ids last.  Rows are told apart by doc_id and
    text, so different texts under one doc_id, or under none, are judged separately; of
    fully repeated rows one stays.
    """
    row_key = F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary"), 256)

    def left(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("row_key", row_key)
        prints = staged(fingerprints(keyed, words, "row_key"), "fingerprints")
        nodes = staged(prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct(), "fingerprint-nodes")
        parts = connected_components(fingerprint_links(nodes, distance)).withColumnRenamed("node", "fingerprint")
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
        winners = prints.join(parts, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint")).agg(first.alias("first")).select("first.row_key")
        again = Window.partitionBy("row_key").orderBy(F.lit(1))
        return keyed.join(winners, "row_key", "left_semi").withColumn("again", F.row_number().over(again)).filter("again = 1")

    return carrying(docs, {"doc_id", "text"}, left)
