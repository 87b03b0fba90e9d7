"""Fill-in-the-middle, importance resampling and quality rules against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfit.llm import fill_middle, quality_rules, resampling

from .test_operators import TEXTS, docs, empty, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
RUN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def number(key: str, at: int) -> int:
    return int(hashlib.sha256(key.encode()).hexdigest()[8 * at : 8 * at + 8], 16)


def test_skip_list_reaches_every_rank():
    text = "  é a\n" + prose(5000) + " \x85x\t "
    lengths = fill_middle.token_lengths(text.encode())
    tokens = TOKEN.findall(text)
    assert lengths.tolist() == [len(t) for t in tokens]
    lanes = fill_middle.SkipList(lengths)
    assert len(lanes.lanes) > 2
    ends = np.concatenate(([0], np.cumsum(lengths)))
    assert all(lanes.offset(rank) == ends[rank] for rank in range(len(tokens) + 1))
    assert fill_middle.SkipList(fill_middle.token_lengths(b"")).offset(0) == 0


def test_middles_move_and_come_back(docs, empty):
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat(F.lit("a <S> "), "text")).otherwise(F.col("text")))
    moved = fill_middle.fill_in_middle(marked, share=90)
    rows = moved.select("*", fill_middle.restored(F.col("output"), F.col("form")).alias("back")).join(marked.select("doc_id", "text"), "doc_id").collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(TEXTS)
    for r in rows:
        text, key = r.text or "", f"42:{r.doc_id}"
        tokens = TOKEN.findall(text)
        assert r.back == text and r.n == len(tokens)
        if not text or "<S>" in text or number(key, 2) % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
            continue
        a, b = sorted(number(key, i) % (len(tokens) + 1) for i in (0, 1))
        prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert fill_middle.fill_in_middle(empty).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long")).filter("text is not null")
    assert fill_middle.fill_in_middle(unnamed).select("form").distinct().count() <= 2


def test_checksums_of_spans():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    lengths = np.array([1, 2, 63, 64, 65, 127, 128, 129, 1000, 4096, *rng.integers(1, 300, 200)])
    starts = rng.integers(0, 900, len(lengths))
    want = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths)]
    assert resampling.SpanChecksums()(data, starts, lengths).tolist() == want


def features(text):
    words = RUN_WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_draw_matches_plain_python(spark, docs, empty):
    texts = {i * 3 + 1: t for i, t in enumerate(TEXTS)} | {1000 + i: prose(25) + " " + "é" * 90 for i in range(40)}
    many = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, rank int, `order` string")
    wanted = [prose(50), None, "", prose(30)]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    runs = {i: features(t) for i, t in texts.items()}
    ours, theirs = Counter(), Counter()
    for _, found in runs.values():
        ours.update(found)
    for t in wanted:
        theirs.update(features(t)[1])
    s, t = sum(ours.values()), sum(theirs.values())
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    scores = {}
    for i, (_, found) in runs.items():
        weight = sum(gain[b] for b in found)
        scores[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((number(f"42:{i}", 0) + 0.5) / 2**32))))
    order = sorted((i for i in runs if runs[i][0] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(order[: len(order) * 30 // 100])}
    found = {r.doc_id: tuple(r)[1:] for r in resampling.draw_report(many, target, percent=30).collect()}
    assert found == {i: (*scores[i], ranks.get(i)) for i in texts}
    drawn = resampling.resample(many, target, percent=30)
    assert drawn.columns == many.columns and {r.doc_id for r in drawn.collect()} == set(ranks)
    assert resampling.draw_report(empty, target).count() == 0
    assert resampling.draw_report(many, target.filter("false")).filter("rank is not null").count() == len(order) // 20


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, docs, empty):
    block = prose(12)
    odd = [f"{block}\n{block}\n\n \n{block} #|#", "a b c d e f g h", "a " * 40, f"{prose(100)} {block} {prose(100)} {block}", "x\x0by\x0cz", "\n".join(["same line"] * 3)]
    texts = dict(enumerate(TEXTS + odd))
    table = spark.createDataFrame([(i, t, None, None, i) for i, t in texts.items()], "doc_id long, text string, lang string, source string, distance long")
    for r in quality_rules.judge(table).collect():
        want = counts(texts[r.doc_id])
        assert tuple(r[1:6]) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept) and r.kept is not None
    assert quality_rules.judge(empty).count() == 0


@pytest.mark.parametrize("junk_share", [0.02, 0.2])
def test_outliers_of_their_group(spark, junk_share):
    random.seed(1)
    rows = []
    for i in range(600):
        junk = i < 600 * junk_share
        # made-up prose; junk has a symbol after every second word
        text = " ".join(w + "##" * (junk and k % 2) for k, w in enumerate(prose(random.randint(40, 200)).split()))
        rows.append((i, text, "en", "web" if i % 3 else None, junk))
    lone = (9999, prose(60), "xx", "lone", False)
    table = spark.createDataFrame([*rows, lone], "doc_id long, text string, lang string, source string, junk boolean")
    judged = quality_rules.judge(table).join(table.select("doc_id", "junk"), "doc_id").filter("not base_failed")
    assert judged.filter("junk and kept").count() == 0
    assert judged.filter("not junk and not kept").count() <= 3
    assert judged.filter("doc_id = 9999").first().kept
