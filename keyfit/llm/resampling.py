"""Importance resampling: draw the documents that look most like a target collection.

Runs of one to three words are hashed into a fixed number of buckets.  A bucket's gain
is the log ratio of its share among the target's features and among the corpus's; a
document's weight is the sum of its features' gains.  Gumbel noise fixed by the doc_id
turns the highest weights into a draw without replacement.

The bucket is a CRC-32.  That checksum is linear: every byte contributes a value that
depends only on the byte and its distance from the end, and XOR joins the contributions.
A table of them hashes all features of a batch at once, straight from the text's bytes.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import number_rows
from .common import slices, staged, text_bytes

BUCKETS, LONGEST_RUN = 10_000, 3
# Bytes from the end that the table covers; longer features are folded block by block.
BLOCK = 64
# Text and features handled at once inside a task.
BATCH_BYTES, SPANS = 1 << 20, 1 << 15
# Lower-cased letters, digits and bytes of other alphabets; everything else is a space.
FOLD = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    FOLD[_low : _high + 1] = np.arange(_low, _high + 1)
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


class SpanChecksums:
    """CRC-32 of many spans of one buffer."""

    def __init__(self):
        # what start and end values add for a length, and what byte b adds at distance d: [256 * d + b]
        self.constants = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
        values = [zlib.crc32(bytes([b]) + bytes(d)) for d in range(BLOCK) for b in range(256)]
        self.places = np.array(values, np.uint32) ^ np.repeat(self.constants[1:], 256)

    def _linear(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """XOR of the contributions of spans of 1 to BLOCK bytes."""
        ends = np.cumsum(lengths)
        every = np.arange(ends[-1])
        distance = np.repeat(ends - 1, lengths) - every
        byte = data[every + np.repeat(starts - ends + lengths, lengths)]
        return np.bitwise_xor.reduceat(self.places[distance * 256 + byte], ends - lengths)

    def __call__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums of ``data[s : s + n]`` for each start and length; no length is zero."""
        if not len(starts):
            return np.zeros(0, np.uint32)
        head = (lengths - 1) % BLOCK + 1
        value = self._linear(data, starts, head)
        at, left = starts + head, lengths - head
        longer = more = np.flatnonzero(left)
        while len(more):
            # what came before counts like a change to the next block's first four bytes
            before, carried = value[more], np.zeros(len(more), np.uint32)
            for i in range(4):
                carried ^= self.places[(BLOCK - 1 - i) * 256 + (before >> 8 * i & 0xFF).astype(np.int64)]
            value[more] = carried ^ self._linear(data, at[more], np.full(len(more), BLOCK))
            at[more] += BLOCK
            left[more] -= BLOCK
            more = more[left[more] > 0]
        value ^= self.constants[np.minimum(lengths, BLOCK)]
        sizes, which = np.unique(lengths[longer], return_inverse=True)
        value[longer] ^= np.array([zlib.crc32(bytes(n)) for n in sizes.tolist()], np.uint32)[which] ^ self.constants[BLOCK]
        return value


def word_runs(texts: list[bytes]):
    """Yield (document, data, starts, lengths) of all runs of one to three words, in pieces.

    ``document`` is the index of each run's text.  ``data`` has the words one space apart.
    """
    raw = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    folded = FOLD[raw]
    word = folded != 0x20
    after = np.zeros(len(word), bool)
    after[1:] = word[:-1] & ~word[1:]
    data = folded[word | after]
    ends = np.flatnonzero(data == 0x20)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    limits = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(limits, np.flatnonzero(after), side="right")
    for size in range(1, LONGEST_RUN + 1):
        for at in range(0, len(starts) - size + 1, SPANS):
            first = np.arange(at, min(at + SPANS, len(starts) - size + 1))
            first = first[owner[first] == owner[first + size - 1]]
            yield owner[first], data, starts[first], ends[first + size - 1] - starts[first]


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        checksums, counts = SpanChecksums(), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text", BATCH_BYTES):
            for _, *spans in word_runs(batch.column("text").to_pylist()):
                counts += np.bincount(checksums(*spans) % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])

    found = docs.select(text_bytes().alias("text")).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # one row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share, one added to every count; rounded down."""
    ours, theirs = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * ours / ((s + 1) * theirs))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """One row per document: doc_id, n_words, n_features and weight, the sum of its features' gains."""

    def run(batches):
        checksums = SpanChecksums()
        for batch in slices(batches, "text", BATCH_BYTES):
            n = batch.num_rows
            features, weight = np.zeros(n, np.int64), np.zeros(n, np.int64)
            for owner, *spans in word_runs(batch.column("text").to_pylist()):
                features += np.bincount(owner, minlength=n)
                weight += np.bincount(owner, gains[checksums(*spans) % BUCKETS], n).astype(np.int64)
            words = features // 3 + (features > 0)  # w words have 3w - 3 features, a single one has 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, f"doc_id {ids}, n_words long, n_features long, weight long")


def draw_report(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    ``docs`` has doc_id and text, ``target`` has text; null texts count as empty.  Of the
    documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, rounded
    down: those with the highest scores, ties to the smaller doc_id, a null one first.  They
    have ranks from 1, all others a null rank.  Rows that share a doc_id share its noise.
    """
    weights = importance(docs, bucket_gains(feature_counts(docs), feature_counts(target)))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = staged(weights.withColumn("score", F.col("weight") + noise), "importance")
    enough = F.col("n_words") >= least_words
    drawn = scored.filter(enough).count() * percent // 100
    ranked = number_rows(scored.filter(enough).withColumn("order", F.struct(-F.col("score"), "doc_id")), "order", "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(scored.filter(~enough).select(*columns, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The drawn documents in their own columns; every row whose doc_id was drawn, null ids included."""
    drawn = draw_report(docs, target, percent, least_words, seed).filter("rank is not null").select(F.col("doc_id").alias("id")).distinct()
    return docs.alias("d").join(drawn.alias("drawn"), F.col("d.doc_id").eqNullSafe(F.col("drawn.id")), "left_semi")
