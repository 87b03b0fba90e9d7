"""Fill-in-the-middle: documents cut at two random tokens and put together in another order.

A model that reads the text before and after a gap learns to write what belongs inside.
A token is a word with the white space before it; white space at the end is a token too.
The tokens of a text form an indexable skip list, whose express lanes carry how many
tokens and how many code points each link passes.  Going down the lanes by these widths
leads from a token's rank to its place in the text.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Links of a lane that one link of the lane above passes.
STEP = 16
# ASCII white space, by byte value.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class SkipList:
    """Token lengths under express lanes; every lane holds (tokens, code points) of its links."""

    def __init__(self, lengths: np.ndarray):
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self.lanes[-1][0]) > STEP:
            links = np.arange(0, len(self.lanes[-1][0]), STEP)
            self.lanes.append(tuple(np.add.reduceat(widths, links) for widths in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """Code points in the first ``rank`` tokens."""
        link = passed = offset = 0
        for tokens, chars in reversed(self.lanes):
            while link < len(tokens) and passed + tokens[link] <= rank:
                passed += tokens[link]
                offset += chars[link]
                link += 1
            link *= STEP
        return int(offset)


def token_lengths(text: bytes) -> np.ndarray:
    """Code points of every token of a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    space = SPACE[data]
    last = ~space
    last[:-1] &= space[1:]
    last[-1:] = True
    starts = np.flatnonzero(last) + 1
    starts = np.concatenate(([0], starts[:-1])) if len(starts) else starts
    return np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64) if len(starts) else starts


def rearrange(key: str, text: bytes, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(tokens, form, code points of prefix and middle, output) of one text; ``key`` fixes the draws."""
    draws = sha256(key.encode()).hexdigest()
    first, second, form, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    lengths, whole = token_lengths(text), text.decode()
    n = len(lengths)
    if not whole or form % 100 >= share or any(mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, whole
    tokens = SkipList(lengths)
    a, b = (tokens.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = PREFIX + whole[:a], MIDDLE + whole[a:b], SUFFIX + whole[b:]
    if order % 100 < suffix_first:
        return n, "spm", a, b - a, suffix + prefix + middle
    return n, "psm", a, b - a, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """One row per document: doc_id, n (tokens), form, prefix_chars, middle_chars and output.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of those with
    the suffix in front (``spm``), the others with the prefix in front (``psm``).  All
    draws depend on ``seed`` and doc_id alone, so rows with one doc_id share them; a null
    doc_id counts as an empty one.  A null text counts as empty.  An empty text, and one
    that holds a mark already, stays as it is (``plain``) and has null lengths.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            keys, texts = batch.column("key").to_pylist(), batch.column("text").to_pylist()
            rows = [rearrange(key, text, share, suffix_first) for key, text in zip(keys, texts)]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(columns, types))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias("key")
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", key, text_bytes().alias("text")).mapInArrow(
        run, f"doc_id {ids}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from.

    No mark can arise where two parts meet, so the three marks always part the output.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == "spm", F.array(parts[2], parts[3], parts[1])).otherwise(F.array(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(F.array_join(order, ""))
