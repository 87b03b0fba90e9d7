"""Token ids of a corpus in files that give any token without decoding a block.

Ids are stored as directly addressable codes: level 0 holds every id's low byte, and a
bitmap marks the ids that continue in level 1, which holds their next byte, and so on.
A rank directory over each bitmap says where in the next level an id continues.
"""

from __future__ import annotations

import hashlib
import os
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, staged
from .pieces import ragged, segments

# Bits of a bitmap that one entry of the rank directory covers.
BLOCK = 512
# Segments of text whose ids a worker remembers from task to task, by tokenizer.
MEMO = 600_000
# Segments encoded as one string.
JOINED = 500
_ENCODERS: dict[str, "SegmentEncoder"] = {}


def pack(ids: np.ndarray) -> bytes:
    """Count and number of levels, then per level its length, chunks, bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate((bits, np.zeros(-len(bits) % (BLOCK // 8), np.uint8)))
        ranks = np.cumsum(np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32), dtype=np.uint32)
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + ranks.astype("<u4").tobytes())
        if not more.any():
            return struct.pack("<QQ", len(ids), len(levels)) + b"".join(levels)
        rest = rest[more] >> 8


class TokenCodes:
    """Reads packed ids: ``codes[i]`` one id by rank lookups, ``codes.all()`` every id."""

    def __init__(self, packed: bytes):
        self._count, n = struct.unpack_from("<QQ", packed)
        self._levels, at = [], 16
        for _ in range(n):
            (size,) = struct.unpack_from("<Q", packed, at)
            blocks = -(-size // BLOCK)
            chunks = np.frombuffer(packed, np.uint8, size, at + 8)
            bits = np.frombuffer(packed, np.uint8, blocks * BLOCK // 8, at + 8 + size)
            ranks = np.frombuffer(packed, "<u4", blocks, at + 8 + size + len(bits))
            self._levels.append((chunks, bits, ranks))
            at += 8 + size + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self._count:
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self._levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            before = bits[block * BLOCK // 8 : i >> 3]
            i = (int(ranks[block - 1]) if block else 0) + int(np.bitwise_count(before).sum()) + (int(bits[i >> 3]) & (1 << (i & 7)) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        out = np.zeros(self._count, np.uint32)
        where = np.arange(self._count)
        for level, (chunks, bits, _) in enumerate(self._levels):
            out[where] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            where = where[np.unpackbits(bits, bitorder="little")[: len(where)].astype(bool)]
        return out


class SegmentEncoder:
    """Segments of text to ids; a segment is encoded once while it is remembered.

    New segments are encoded many at a time as one string, and its ids are dealt out by
    their lengths in bytes.  This is exact for a byte-level BPE, which never joins a
    character that isn't white space to a space after it.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
        vocabulary = self._tokenizer.get_vocab()
        # a token is spelled with one character for each of its bytes
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._begin, self._size = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self, new: list[str]) -> None:
        joined = [p for p in new if p[:1] == " " and not p[-1].isspace()]
        alone = [p for p in new if p[:1] != " " or p[-1].isspace()]
        texts = ["".join(joined[at : at + JOINED]) for at in range(0, len(joined), JOINED)] + alone
        parts = [np.empty(0, np.uint32)]
        for at in range(0, len(texts), JOINED):
            for found in self._tokenizer.encode_batch_fast(texts[at : at + JOINED], add_special_tokens=False):
                parts.append(np.array(found.ids, np.uint32))
        ids = np.concatenate(parts)
        upto = np.cumsum(np.fromiter((len(p.encode()) for p in (*joined, *alone)), np.int64, len(new)))
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), upto, "right")
        sizes = np.diff(ends, prepend=0)
        for p in (*joined, *alone):
            self._known[p] = len(self._known)
        self._begin = np.concatenate((self._begin, ends - sizes + len(self._ids)))
        self._size = np.concatenate((self._size, sizes.astype(np.int32)))
        self._ids = np.concatenate((self._ids, ids))

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begin, size): the ids of ``parts[i]`` are ``size[i]`` of ``ids`` from ``begin[i]`` on."""
        if len(self._known) > MEMO:
            self._forget()
        new = [p for p in dict.fromkeys(parts) if p not in self._known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))
        return self._ids, self._begin[at], self._size[at].astype(np.int64)


def _encoder(tokenizer_json: str) -> SegmentEncoder:
    """This worker's encoder, which outlives a task."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = SegmentEncoder(tokenizer_json)
    return _ENCODERS[key]


def write_ids(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Write every text's ids and ``end_id`` in ascending doc_id order; return the files' table.

    One row holds the packed ids of consecutive documents.  ``part`` is the writing task,
    a range of ids, and ``before`` counts what that task wrote earlier.
    """

    def run(batches):
        encoder, part, before = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            codes, offsets, parts = segments(batch.column("text"))
            flat, begin, sizes = encoder.encode(parts)
            each = sizes[codes]
            ends = np.concatenate(([0], np.cumsum(each)))[offsets[1:]]
            ids = np.insert(ragged(flat, begin[codes], each), ends, end_id)
            counts = np.diff(ends, prepend=0) + 1
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "before": [before], "doc_ids": [batch.column("doc_id").to_pylist()], "counts": [counts], "codes": [pack(ids)]},
                schema=pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("codes", pa.binary())]),
            )
            before += len(ids)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(run, "part int, before long, doc_ids array<long>, counts array<long>, codes binary"), "token-ids")


def read_index(files: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens, ids_crc32 (of 32-bit little-endian ids)."""
    from pyspark.sql import Window

    def run(batches):
        import zlib

        for batch in batches:
            for row in batch.to_pylist():
                ids = TokenCodes(row["codes"]).all().astype("<u4")
                ends = list(accumulate(row["counts"]))
                begins = [0, *ends[:-1]]
                start = row["base"] + row["before"]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": [start + a for a in begins], "n_tokens": row["counts"], "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]}
                )

    sizes = files.select("part", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    # one row per writing task
    bases = sizes.select(F.col("part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return files.join(F.broadcast(bases), "part").select("base", "before", "doc_ids", "counts", "codes").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
