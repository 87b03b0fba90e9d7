"""Texts as short repeated segments, so that tokenizers see each distinct segment once.

A byte-level BPE never joins a character that isn't white space to a space after it.
Texts can therefore be cut there, and the ids of a text are those of its segments in turn.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r"(?<=\S)(?= )")
MERGED_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}] "


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s : s + n]`` for each start and length, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


def segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(codes, offsets, distinct): text i is made of distinct[c] for c in codes[offsets[i]:offsets[i + 1]]."""
    plain = pc.invert(pc.match_substring_regex(texts, MERGED_SPACE)).to_numpy(zero_copy_only=False)
    split = pc.split_pattern(pc.if_else(pa.array(plain), texts, pa.scalar("", texts.type)), " ")
    offsets = split.offsets.to_numpy().astype(np.int64)
    flat = split.flatten()
    offsets = offsets - offsets[0]
    first = np.zeros(len(flat), bool)
    first[offsets[:-1]] = True
    after, start = flat.filter(pa.array(~first)).dictionary_encode(), flat.filter(pa.array(first)).dictionary_encode()
    codes = np.empty(len(flat), np.int64)
    codes[~first] = after.indices.to_numpy()
    codes[first] = start.indices.to_numpy() + len(after.dictionary)
    distinct = [" " + x for x in after.dictionary.to_pylist()] + start.dictionary.to_pylist()
    if plain.all():
        return codes, offsets, distinct
    # texts with a space after other white space are cut one by one
    known = {x: i for i, x in enumerate(distinct)}
    own = {i: [known.setdefault(x, len(known)) for x in CUT.split(texts[i].as_py())] for i in np.flatnonzero(~plain).tolist()}
    parts = [own[i] if i in own else codes[offsets[i] : offsets[i + 1]] for i in range(len(texts))]
    return np.concatenate(parts).astype(np.int64), np.concatenate(([0], np.cumsum([len(x) for x in parts]))), [*known]
