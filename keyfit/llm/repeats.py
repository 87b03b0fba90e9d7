"""Passages that occur more than once anywhere in a corpus, found with suffix arrays.

A byte is repeated when it lies in a string of ``length`` bytes that also starts elsewhere.
Equal strings choose the same anchor, the 32 bytes in them with the least hash.  Documents
send their anchors with a digest of the surroundings; anchors met once are done with, and so
are equal surroundings.  What remains, passages with different surroundings, is dealt to
shards by the text that all strings of a passage have in common, and each shard's suffix
array shows how far the passages agree.

Where too many passages have that text in common for one shard, each is halved: fewer strings
have more text in common.  Halves that are equal as a whole are repeated, and only one of
them goes on, so that in the end no shard grows with the number of copies in the corpus.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, staged, text_bytes
from .suffixes import common_prefixes, suffix_array

# Bytes hashed for an anchor, and passages in a shard's suffix array: on average, and at most with one text in common.
GRAM, SHARD_ROWS = 32, 8000
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def anchors(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of the anchor of every string of ``length`` bytes inside each text of ``data``."""
    n, width = len(data), length - GRAM + 1
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.ndarray((n - 7,), "<u8", data, strides=(1,))
    count = n - GRAM + 1
    hashed = sum((words[8 * i : 8 * i + count] * m for i, m in enumerate(MIX)), np.zeros(count, np.uint64))
    hashed ^= hashed >> np.uint64(29)
    hashed *= MIX[1]
    hashed ^= hashed >> np.uint64(32)
    # least hash first, then leftmost
    least = hashed & np.uint64(0xFFFFFFFF00000000) | np.arange(count, dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: n - length + 1], least[width - span :][: n - length + 1])
    inside = np.ones(n + 1, np.int8)
    for end in ends.tolist():  # strings must not reach over the end of their text
        inside[max(0, end - length + 1) : end] = 0
    place = np.unique(least[inside[: len(least)].astype(bool)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return place, hashed[place].view(np.int64)


def _sides(length: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """The strings that hold an anchor, as two ranges of starts relative to it."""
    reach = length - GRAM
    return (-(reach // 2), 1), (-reach, 1 - reach // 2)


def _occurrences(docs: DataFrame, length: int) -> DataFrame:
    """anchor, digest of up to ``length`` bytes around it, doc (key) and place of every anchor.

    ``right`` and ``left`` are digests of the text that the strings of either side have in
    common, null where the document has no such string.
    """
    from xxhash import xxh3_64_intdigest

    reach = length - GRAM

    def run(batches):
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            data = b"".join(texts)
            ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
            place, hashed = anchors(data, ends, length)
            row = np.searchsorted(ends, place, "right")
            starts, ends = np.concatenate(([0], ends[:-1]))[row], ends[row]

            def digests(lo: np.ndarray, hi: np.ndarray, seeds) -> np.ndarray:
                texts = map(data.__getitem__, map(slice, lo.tolist(), hi.tolist()))
                return np.fromiter(map(xxh3_64_intdigest, texts, seeds), np.uint64, len(lo)).view(np.int64)

            lo = np.maximum(starts, place - reach)
            columns = [pa.array(hashed), pa.array(digests(lo, np.minimum(ends, place + length), (place - lo).tolist()))]
            for first, stop in _sides(length):
                none = np.maximum(starts, place + first) > np.minimum(ends - length, place + stop - 1)
                common = digests(np.where(none, place, place + stop - 1), np.where(none, place, place + first + length), repeat(-first))
                columns.append(pa.array(common, mask=none))
            columns += [batch.column("doc").take(pa.array(row)), pa.array((place - starts).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "right", "left", "doc", "at"])

    return docs.select("doc", "text").mapInArrow(run, "anchor long, digest long, right long, left long, doc long, at int")


PASSAGE = {"key": pa.int64(), "doc": pa.int64(), "at": pa.int32(), "first": pa.int32(), "stop": pa.int32(), "lo": pa.int32(), "passage": pa.binary()}
PASSAGE_SCHEMA = "key long, doc long, at int, first int, stop int, lo int, passage binary"


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _passages(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of the strings that start from ``first`` to before ``stop``, relative to each wanted anchor."""

    def run(batches):
        for batch in slices(batches, "text"):
            for row in batch.select(["doc", "text", "places"]).to_pylist():
                text, rows = row["text"], []
                for p in row["places"]:
                    lo = max(p["at"] + p["first"], 0)
                    rows.append((p["key"], row["doc"], p["at"], p["first"], p["stop"], lo, text[lo : p["at"] + p["stop"] - 1 + length]))
                yield _batch(rows, PASSAGE)

    places = wanted.groupBy("doc").agg(F.collect_list(F.struct("key", "at", "first", "stop")).alias("places"))
    return docs.select("doc", "text").join(places, "doc").mapInArrow(run, PASSAGE_SCHEMA)


def _halves(passages: DataFrame, length: int) -> DataFrame:
    """Each passage as two, of half the strings each, with a digest of the ``whole`` text."""
    from xxhash import xxh3_64_intdigest

    def run(batches):
        for batch in slices(batches, "passage"):
            rows = []
            for _, doc, at, first, stop, lo, text in zip(*(batch.column(c).to_pylist() for c in PASSAGE)):
                middle, base = (first + stop) // 2, at - lo
                for a, b in ((first, middle), (middle, stop)):
                    start = max(base + a, 0)
                    part = text[start : base + b - 1 + length]
                    if len(part) >= length:
                        key = xxh3_64_intdigest(text[base + b - 1 : base + a + length], -a)
                        rows.append((_signed(key), doc, at, a, b, lo + start, part, _signed(xxh3_64_intdigest(part))))
            yield _batch(rows, PASSAGE | {"whole": pa.int64()})

    return passages.mapInArrow(run, PASSAGE_SCHEMA + ", whole long")


def _signed(digest: int) -> int:
    return digest - (digest >> 63 << 64)


def _recurring(passages: DataFrame) -> tuple[DataFrame, int, int]:
    """Passages whose key is met again, with the number ``n`` of its passages; how many there are, and the largest n."""
    keys = staged(passages.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "passage-keys")
    total, most = keys.agg(F.sum("n"), F.max("n")).first()
    return passages.join(keys, "key"), total or 0, most or 0


def comparable_passages(docs: DataFrame, places: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame | None, int]:
    """Passages to be compared, spans (doc, start, end) found repeated on the way, and about how many passages there are.

    ``places`` has key, doc, at, first and stop.  No key has more than ``most`` passages.
    """
    places, total, largest = _recurring(places)
    few, spans = _passages(docs, places.filter(F.col("n") <= most), length), None
    many = _passages(docs, places.filter(F.col("n") > most), length) if largest > most else None
    while many is not None:
        halves = staged(_halves(many, length), "passage-halves")
        place = F.struct("doc", "lo")
        equal = staged(halves.groupBy("whole").agg(F.min(place).alias("one"), F.max(place).alias("other")), "equal-passages")
        halves = staged(halves.join(equal, "whole"), "passage-halves")
        found = halves.filter("one <> other").select("doc", F.col("lo").alias("start"), (F.col("lo") + F.length("passage")).alias("end"))
        spans = spans.union(found) if spans else found
        # one of each stays to be compared; a single string is equal as a whole or not at all
        left, more, largest = _recurring(halves.filter((F.col("one") == place) & (F.col("stop") - F.col("first") > 1)).select(*PASSAGE))
        total += more
        few = few.union(left.filter(F.col("n") <= most).select(*PASSAGE))
        many = left.filter(F.col("n") > most).select(*PASSAGE) if largest > most else None
    return few, spans, total


def repeated_starts(passages: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(passage, offset) of every string of ``length`` bytes found at two different ``places``.

    ``places`` identifies the first byte of each passage in the corpus, so that overlapping
    passages of one text do not count as repeats of each other.
    """
    sizes = np.fromiter(map(len, passages), np.int64, len(passages)) + 1
    # bytes move up by one, and 0 parts the passages
    text = np.frombuffer(b"".join(p + b"\0" for p in passages), np.uint8).astype(np.uint16) + 1
    text[np.cumsum(sizes) - 1] = 0
    order = suffix_array(text)
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(passages)), sizes)
    offset = np.arange(len(text)) - starts[row]
    whole = offset + length < sizes[row]
    raw = np.where(text > 0, text - 1, 0)
    shared = common_prefixes(raw, order, length) >= length
    order = order[whole[order]]
    first = ~shared[order]
    first[:1] = True
    group = np.cumsum(first) - 1
    at = places[row[order]] + offset[order].astype(np.uint64)
    cuts = np.flatnonzero(first)
    several = np.minimum.reduceat(at, cuts) != np.maximum.reduceat(at, cuts) if len(cuts) else np.empty(0, bool)
    found = np.sort(order[several[group]]) if len(cuts) else order
    return row[found], offset[found]


def _agreements(length: int):
    def run(table: pa.Table) -> pa.Table:
        # a document's key spread over 64 bits, plus the place in it, tells places apart
        doc = table.column("doc").to_numpy().view(np.uint64) * MIX[0]
        lo = table.column("lo").to_numpy().astype(np.int64)
        row, offset = repeated_starts(table.column("passage").to_pylist(), doc + lo.astype(np.uint64), length)
        begins = np.concatenate(([True], (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)))[: len(row)]
        last = np.concatenate((begins[1:], [True]))[: len(row)]
        row, first, end = row[begins], offset[begins], offset[last] + length
        return pa.table({"doc": table.column("doc").take(row), "start": pa.array((first + lo[row]).astype(np.int32)), "end": pa.array((end + lo[row]).astype(np.int32))})

    return run


def remove_repeats(docs: DataFrame, length: int = 200, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per document: doc_id, n_bytes, ``removed`` (array of start, end) and ``kept`` (binary).

    Texts are bytes of UTF-8, null is empty, and ``length`` is at least 64 and a multiple of
    8.  Strings never cross documents; all copies of a repeated string go.
    """
    keyed = docs.select("doc_id", text_bytes().alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    seen = staged(_occurrences(keyed, length), "anchors")
    several = staged(seen.groupBy("anchor").agg(F.count("*").alias("met")).filter("met > 1").select("anchor"), "repeated-anchors")
    met = staged(seen.join(several, "anchor"), "anchor-places")
    around = staged(met.groupBy("anchor", "digest").agg(F.count("*").alias("equal"), F.min(F.struct("doc", "at", "right", "left")).alias("one")), "surroundings")
    wholly = met.join(around.filter("equal > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "doc", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("start"), (F.col("at") + length).alias("end")
    )
    # one of each surroundings is compared with the others
    sides = [F.struct(F.col(f"one.{side}").alias("key"), F.lit(a).alias("first"), F.lit(b).alias("stop")) for side, (a, b) in zip(("right", "left"), _sides(length))]
    places = around.select("one.doc", "one.at", F.explode(F.array(*sides)).alias("side")).select("side.key", "doc", "at", "side.first", "side.stop").filter("key is not null")
    passages, equal, total = comparable_passages(keyed, places, length, shard_rows)
    shards = -(-total // shard_rows) or 1
    partly = passages.select(F.pmod("key", F.lit(shards)).alias("shard"), "doc", "lo", "passage").groupBy("shard").applyInArrow(_agreements(length), "doc long, start int, end int")
    found = wholly.union(partly).union(equal) if equal else wholly.union(partly)
    spans = found.distinct().groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches):
        for batch in slices(batches, "text"):
            removed, kept, sizes = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                merged: list[list[int]] = []
                for span in spans or []:
                    start, end = span["start"], min(span["end"], len(text))
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
                sizes.append(len(text))
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    joined = keyed.join(spans, "doc", "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
