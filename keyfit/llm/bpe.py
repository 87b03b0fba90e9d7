"""Byte-level BPE in Spark expressions: ranked merges folded over the bytes of distinct words.

Documents are cut into words; each distinct word of a task is encoded once.  Pairs of bytes
that merge whatever stands around them are joined first, for all words at once
(``FirstMerges``).  An ``aggregate`` then merges a word's lowest-ranked pair until none is
left, looking ranks up in a broadcast map.  Words are held as strings with one character for each byte or token.
Decoding looks the pieces of the ids up and concatenates them.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import slices
from .pieces import ragged, segments

# How texts are cut into words before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The map of merges is split by a hash of its keys, since Spark searches a map entry by entry.
BUCKETS = 1 << 17
# Seed of Spark's xxhash64.
SEED = 42
# Text of one batch.
BATCH_BYTES = 2 << 20
# Encoded words that a task remembers from batch to batch before it starts anew.
REMEMBERED = 1_000_000
# A merge is compared as id * POSITIONS + place, so the leftmost of equal ranks comes first.
POSITIONS = 1 << 31
# The rank of what is no token.
NEVER = np.iinfo(np.int32).max
# Documents put out at once.
OUT_ROWS = 256
# Tokens decoded at once.
DECODED = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file: a base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _char(piece: bytes, rank: int) -> str:
    """The character that stands for a token: a byte's own, or one after these by rank, past the surrogates."""
    return chr(piece[0]) if len(piece) == 1 else chr(256 + rank + (0x800 if rank >= 0xD700 else 0))


def merge_table(spark: SparkSession, ranks: dict[bytes, int], chars: list[str]) -> DataFrame:
    """One row: ``merges``, buckets of {two tokens' characters: id of their union * POSITIONS}, and ``chars``.

    A table and not a literal, which every plan would spell out and every task unpack anew.
    """
    from xxhash import xxh64_intdigest

    char_of = {piece: chars[rank] for piece, rank in ranks.items()}
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        for i in range(1, len(piece)):
            left, right = char_of.get(piece[:i]), char_of.get(piece[i:])
            if left and right:
                buckets[xxh64_intdigest((left + right).encode(), SEED) % BUCKETS][left + right] = rank * POSITIONS
    texts = spark.createDataFrame([(json.dumps(buckets), json.dumps(chars))], "merges string, chars string")
    return texts.select(F.from_json("merges", "array<map<string,bigint>>").alias("merges"), F.from_json("chars", "array<string>").alias("chars"))


def encode_word(word: Column, merges: Column, chars: Column) -> Column:
    """The tokens of one word, as their characters; ``word`` has a character for each byte or token.

    The fold takes two steps for a merge: find the lowest-ranked pair, then join it.
    ``best`` is the merge found, -1 to look for one, -2 when none is left.
    """

    def union(text: Column, at: Column) -> Column:
        pair = F.substring(text, at, F.lit(2))
        return F.get(merges, F.xxhash64(pair).bitwiseAND(BUCKETS - 1).cast("int"))[pair] + at

    def step(state: Column, _: Column) -> Column:
        text, best = state["text"], state["best"]
        pairs = F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda at: union(text, at))
        found = F.when(F.length(text) > 1, F.coalesce(F.array_min(pairs), F.lit(-2).cast("long"))).otherwise(F.lit(-2).cast("long"))
        at = best.bitwiseAND(POSITIONS - 1).cast("int")
        joined = F.concat(F.substring(text, F.lit(1), at - 1), F.get(chars, F.shiftright(best, 31).cast("int")), F.substring(text, at + 2, F.length(text)))
        return (
            F.when(best == -2, state)
            .when(best == -1, F.struct(text.alias("text"), found.alias("best")))
            .otherwise(F.struct(joined.alias("text"), F.lit(-1).cast("long").alias("best")))
        )

    begin = F.struct(word.alias("text"), F.lit(-1).cast("long").alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(word) * 2), begin, step, lambda s: s["text"])


class FirstMerges:
    """Joins two neighbouring bytes where no other merge can reach either of them before.

    That holds when their pair ranks lower than any token that ends in the byte before and the
    first of them, and than any that starts with the second and the byte after.  Most merges of
    a word are such, and the rest has fewer pairs to look at.
    """

    def __init__(self, ranks: dict[bytes, int], chars: list[str]):
        self.chars = np.array([ord(c) if c else 0 for c in chars], np.uint32)
        # by two bytes: the rank of their pair, of the first merge that ends in them, and of the first that starts with them
        self.own, self.ending, self.starting = (np.full(1 << 16, NEVER, np.int32) for _ in range(3))
        number = lambda two: two[0] << 8 | two[1]
        longer: dict[int, int] = {}
        for piece, rank in ranks.items():
            if len(piece) == 2:
                self.own[number(piece)] = rank
            elif len(piece) > 2:
                for two in (number(piece[:2]), number(piece[-2:])):
                    longer[two] = min(rank, longer.get(two, NEVER))
            if len(piece) > 1:
                end, start = number(piece[-2:]), number(piece[:2])
                self.ending[end], self.starting[start] = min(rank, self.ending[end]), min(rank, self.starting[start])
        # a pair that a longer token precedes is left to the fold
        for two, rank in longer.items():
            if rank < self.own[two]:
                self.own[two] = NEVER

    def __call__(self, words: list[str]) -> list[str]:
        """Each word with one character for each byte or joined pair."""
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
        bytes_ = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint32)
        if len(bytes_) < 2:
            return [w.decode("latin-1") for w in raw]
        pairs = bytes_[:-1] << 8 | bytes_[1:]
        own, ending, starting = self.own[pairs], self.ending[pairs], self.starting[pairs]
        between = ends[(ends > 0) & (ends < len(bytes_))] - 1
        for rank in (own, ending, starting):  # nothing merges across words
            rank[between] = NEVER
        joined = own < NEVER
        joined[1:] &= own[1:] < ending[:-1]
        joined[:-1] &= own[:-1] < starting[1:]
        at = np.flatnonzero(joined)
        bytes_[at] = self.chars[own[at]]
        kept = np.ones(len(bytes_), bool)
        kept[at + 1] = False
        text = bytes_[kept].astype("<u4").tobytes().decode("utf-32-le")
        upto = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))].tolist()
        return [text[a:b] for a, b in zip(upto, upto[1:])]


def cut_words(parts: list[str], words) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(found, begin, sizes): part i has the words found[begin[i] : begin[i] + sizes[i]].

    Parts are cut as one text where that changes no word: a part that starts with a space may
    follow any that doesn't end in white space.  Searching each by itself takes most of the time.
    """
    together = np.array([p.startswith(" ") and not p[-1].isspace() for p in parts], bool)
    joined = [p for p, t in zip(parts, together.tolist()) if t]
    text = "".join(joined)
    found = words.findall(text)
    upto, ends = np.cumsum([len(w) for w in found], dtype=np.int64), np.cumsum([len(p) for p in joined], dtype=np.int64)
    last = np.searchsorted(upto, ends) + 1
    if sum(map(len, found)) < len(text) or not np.array_equal(upto[last - 1], ends):
        together[:], found, last = False, [], last[:0]  # a pattern that skips characters
    sizes = np.zeros(len(parts), np.int64)
    sizes[together] = np.diff(last, prepend=0)
    alone = np.flatnonzero(~together)
    own = [words.findall(parts[i]) for i in alone.tolist()]
    sizes[alone] = [len(x) for x in own]
    begin, order = np.zeros(len(parts), np.int64), np.concatenate((np.flatnonzero(together), alone))
    begin[order] = np.cumsum(sizes[order]) - sizes[order]
    return [*found, *chain.from_iterable(own)], begin, sizes


def _cut_batch(batch: pa.RecordBatch, words, known: dict[str, int], first_merges: FirstMerges) -> pa.RecordBatch:
    """One row: the batch's documents as numbers of words, and the words that ``known`` lacked."""
    codes, offsets, parts = segments(batch.column("text"))
    first = len(known)
    found, begin, sizes = cut_words(parts, words)
    flat = np.fromiter((known.setdefault(w, len(known)) for w in found), np.int32, len(found))
    every = ragged(flat, begin[codes], sizes[codes])
    upto = np.concatenate(([0], np.cumsum(sizes[codes])))[offsets]
    return pa.RecordBatch.from_pydict(
        {
            "doc_ids": [batch.column("doc_id").to_pylist()],
            "ends": [upto[1:].astype("<i8").tobytes()],
            "codes": [every.astype("<i4").tobytes()],
            "first": [first],
            "words": [first_merges(list(islice(known, first, None)))],
        },
        schema=pa.schema([("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("codes", pa.binary()), ("first", pa.int32()), ("words", pa.list_(pa.string()))]),
    )


def _decode(tokens: np.ndarray, pieces: np.ndarray) -> bytes:
    return b"".join([b"".join(pieces[tokens[at : at + DECODED]].tolist()) for at in range(0, len(tokens), DECODED)])


def _documents(batch: pa.RecordBatch, row: int, flat: np.ndarray, begin: np.ndarray, sizes: np.ndarray, pieces: np.ndarray) -> Iterator[pa.RecordBatch]:
    """doc_id, ids and decoded bytes of the documents in one row of cut texts."""
    codes = np.frombuffer(batch.column("codes")[row].as_py(), "<i4")
    ends = np.frombuffer(batch.column("ends")[row].as_py(), "<i8")
    ids = batch.column("doc_ids")[row].values
    at = 0
    for first in range(0, len(ends), OUT_ROWS):
        last = ends[first : first + OUT_ROWS]
        mine = codes[at : last[-1]]
        tokens = ragged(flat, begin[mine], sizes[mine])
        upto = np.concatenate(([0], np.cumsum(sizes[mine])))[np.concatenate(([at], last)) - at]
        decoded = [_decode(tokens[a:b], pieces) for a, b in zip(upto[:-1].tolist(), upto[1:].tolist())]
        lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(tokens, pa.int32()))
        yield pa.RecordBatch.from_arrays([ids.slice(first, len(last)), lists, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])
        at = int(last[-1])


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per document: doc_id, ``ids`` (array<int>) and ``decoded`` (binary, from the ids).

    Whole texts, without special tokens; a null text counts as empty and has no ids.  Time
    grows with the square of a single word's length, as every merge looks at all its pairs.
    """
    chars = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        chars[rank] = _char(piece, rank)
    first_merges = FirstMerges(ranks, chars)

    def cut(batches):
        import regex

        words = regex.compile(pattern)
        known: dict[str, int] = {}
        for batch in slices(batches, "text", BATCH_BYTES):
            if len(known) > REMEMBERED:
                known = {}
            yield _cut_batch(batch, words, known, first_merges)
            pa.default_memory_pool().release_unused()

    def put_together(batches):
        pieces = np.empty(len(chars), object)
        rank_of = np.zeros(0x110000, np.int32)
        for piece, rank in ranks.items():
            pieces[rank] = piece
            rank_of[ord(chars[rank])] = rank
        flat, begin, sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch.column("words")[row].values
                new = pa.compute.utf8_length(words).to_numpy().astype(np.int64)
                tokens = rank_of[np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)]
                # batches of a task arrive in order, each with the words not met before
                if batch.column("first")[row].as_py():
                    flat, sizes = np.concatenate((flat, tokens)), np.concatenate((sizes, new))
                else:
                    flat, sizes = tokens, new
                begin = np.cumsum(sizes) - sizes
                yield from _documents(batch, row, flat, begin, sizes, pieces)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    batches = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(cut, "doc_ids array<long>, ends binary, codes binary, first int, words array<string>")
    known = batches.crossJoin(F.broadcast(merge_table(docs.sparkSession, ranks, chars)))
    words = F.transform("words", lambda w: encode_word(w, F.col("merges"), F.col("chars")))
    encoded = known.select("doc_ids", "ends", "codes", "first", words.alias("words"))
    return encoded.mapInArrow(put_together, "doc_id long, ids array<int>, decoded binary")
