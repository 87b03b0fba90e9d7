"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes that are larger or smaller than their successor are told apart; the leftmost
smaller ones are sorted first, by their substrings and then by the reduced text of these
substrings' names; all others follow by induction, one bucket of equal first bytes at a time.
"""

from __future__ import annotations

import numpy as np


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last one is larger than the end."""
    n = len(text)
    differs = np.concatenate((text[:-1] != text[1:], [True]))
    place = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    smaller = np.concatenate((text[:-1] < text[1:], [False]))
    return smaller[place]


def _deal(where: np.ndarray, text: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append positions to the buckets of their bytes, in order."""
    if len(where):
        byte = text[where]
        order = np.argsort(byte, kind="stable")
        where, byte = where[order], byte[order]
        cuts = np.flatnonzero(byte[1:] != byte[:-1]) + 1
        for part in np.split(where, cuts):
            into[text[part[0]]].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    empty = np.empty(0, np.int64)
    seeded: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    _deal(seeds, text, seeded)
    large: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    large[text[-1]].append(np.array([len(text) - 1]))  # the end comes before all
    for c in range(symbols):
        at = 0
        while at < len(large[c]):  # grows while runs of c are followed
            before = large[c][at] - 1
            at += 1
            before = before[before >= 0]
            _deal(before[~smaller[before]], text, large)
        for part in seeded[c]:
            _deal(part[part > 0] - 1, text, large)
    small: list[list[np.ndarray]] = [[] for _ in range(symbols)]  # from the right
    for c in range(symbols - 1, -1, -1):
        at = 0
        while at < len(small[c]):
            before = small[c][at] - 1
            at += 1
            before = before[before >= 0]
            _deal(before[smaller[before]], text, small)
        for part in reversed(large[c]):
            before = part[::-1] - 1
            before = before[before >= 0]
            _deal(before[smaller[before]], text, small)
    return np.concatenate([np.concatenate([*large[c], np.concatenate([empty, *small[c]])[::-1]]) for c in range(symbols)])


def _ranks(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the reduced text, by doubling the compared length until all differ."""
    rank, step = np.unique(names, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)))[: len(rank)]
        keys = rank * (len(rank) + 1) + after
        order = np.argsort(keys, kind="stable")
        new = np.empty_like(rank)
        new[order] = np.cumsum(np.concatenate(([0], keys[order][1:] != keys[order][:-1])))
        rank, step = new, step * 2
        if rank.max() == len(rank) - 1 or step > len(rank):
            return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` (uint8 or uint16) in ascending order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    symbols = int(text.max()) + 1
    smaller = _types(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        by_substring = _induce(text, smaller, seeds, symbols)
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        ordered = by_substring[is_seed[by_substring]]
        size = np.zeros(n, np.int64)
        size[seeds] = np.diff(np.concatenate((seeds, [n - 1]))) + 1
        a, b = ordered[:-1], ordered[1:]
        same = size[a] == size[b]
        left, offset = np.flatnonzero(same), 0
        while len(left):
            equal = text[a[left] + offset] == text[b[left] + offset]
            same[left[~equal]] = False
            offset += 1
            left = left[equal & (size[a[left]] > offset)]
        # the last substring runs to the end of the text, which no other one does
        same &= (a != seeds[-1]) & (b != seeds[-1])
        names = np.zeros(n, np.int64)
        names[ordered] = np.cumsum(np.concatenate(([0], ~same)))
        seeds = seeds[_ranks(names[seeds])]
    return _induce(text, smaller, seeds, symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Per suffix, in the text's order: bytes shared with its predecessor in ``order``, up to ``most`` in steps of 8."""
    padded = np.concatenate((text.astype(np.uint8), np.zeros(most + 8, np.uint8)))
    words = np.ndarray((len(padded) - 7,), "<u8", padded.tobytes(), strides=(1,))
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), np.int64)
    left = np.sort(order[1:])
    for offset in range(0, most, 8):
        left = left[words[left + offset] == words[before[left] + offset]]
        shared[left] = offset + 8
    return shared
