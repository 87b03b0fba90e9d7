"""Language of a text by a string kernel: which one- to three-letter runs it shares with landmarks.

The kernel of two texts is the share of letter runs present in both.  Landmark texts stand
in for the whole training sample (Nystroem), one ridge regression per language is solved on
them, and texts are scored in batches by two matrix products.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import slices

# Training texts and landmarks of each language, the ridge, and texts scored at once.
SAMPLE, LANDMARKS, RIDGE, BATCH = 400, 80, 0.1, 512
# Groups of letters told apart.  The most common letters have a group each; the others share
# SHARED groups by blocks of 1,024 code points, so that no script goes unseen.
ALPHABET, SHARED = 128, 64
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; numerals such as fractions are none."""
    return any(map(str.isalpha, text))


def letter_groups(texts: list[str]) -> np.ndarray:
    """Code point to letter group, from 1 on; 0 for all that isn't a letter."""
    groups = np.zeros(0x110000, np.int32)
    own = ALPHABET - 1 - SHARED
    seen = Counter(c for t in texts for c in t.lower() if c.isalpha())
    common = sorted(seen, key=lambda c: (-seen[c], c))[:own]
    every = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    groups[every] = own + 1 + every // 1024 % SHARED
    groups[[ord(c) for c in sorted(common)]] = np.arange(1, len(common) + 1)
    return groups


@dataclass
class LanguageModel:
    languages: list[str]
    letters: np.ndarray  # code point to letter number
    runs: list[np.ndarray]  # per length, letter run to column, or -1
    landmarks: np.ndarray  # column x landmark, scaled to unit length
    weights: np.ndarray  # landmark x language

    def presence(self, texts: list[str]) -> np.ndarray:
        return _presence(texts, self.letters, self.runs, len(self.landmarks))

    def scores(self, texts: list[str]) -> np.ndarray:
        return self.presence(texts) @ self.landmarks @ self.weights


def _presence(texts: list[str], letters: np.ndarray, runs: list[np.ndarray], columns: int) -> np.ndarray:
    """Unit rows that mark the runs present in each text."""
    points = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), np.uint32) for t in texts]
    sizes = np.array([len(p) + 2 for p in points])
    joined = np.zeros(int(sizes.sum()), np.int32)
    for start, p in zip((np.cumsum(sizes) - sizes).tolist(), points):
        joined[start : start + len(p)] = letters[p]
    row = np.repeat(np.arange(len(texts)), sizes)
    out = np.zeros((len(texts), columns), np.float32)
    code = np.zeros(len(joined), np.int32)
    for n, columns_of in enumerate(runs, 1):
        # runs that reach over a text's end hold the padding, which counts as "no letter"
        code = code[: len(joined) - n + 1] * ALPHABET + joined[n - 1 :]
        column = columns_of[code]
        hit = np.flatnonzero(column >= 0)
        out[row[hit], column[hit]] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit(texts: list[str], langs: list[str], landmarks: int = LANDMARKS) -> LanguageModel | None:
    """A model of the languages given; None without training texts."""
    if not texts:
        return None
    letters = letter_groups(texts)
    languages = sorted(set(langs))
    chosen = [i for lang in languages for i in [j for j, x in enumerate(langs) if x == lang][:landmarks]]
    runs, columns = [], 0
    for n in (1, 2, 3):
        seen = np.zeros(ALPHABET**n, bool)
        for i in chosen:
            p = letters[np.frombuffer(texts[i].lower().encode("utf-32-le", "replace"), np.uint32)]
            code = np.zeros(max(0, len(p) - n + 1), np.int64)
            for k in range(n):
                code = code * ALPHABET + p[k : k + len(code)]
            seen[code] = True
        seen[0] = False
        where = np.flatnonzero(seen)
        column = np.full(ALPHABET**n, -1, np.int32)
        column[where] = np.arange(columns, columns + len(where))
        columns += len(where)
        runs.append(column)
    every = np.concatenate([_presence(texts[i : i + BATCH], letters, runs, columns) for i in range(0, len(texts), BATCH)])
    marks = every[chosen].T
    kernel = (every @ marks).astype(np.float64)
    own = kernel[chosen]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    keep = values > 1e-6 * max(values.max(), 1e-12)
    spread = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ spread
    wanted = np.where(np.array(langs)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ wanted)
    return LanguageModel(languages, letters, runs, marks, (spread @ solved).astype(np.float32))


def training_sample(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], list[str]]:
    """At most ``sample`` whole texts of each language in ``docs``, by a hash of their ids."""
    by = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = docs.filter("lang is not null and text is not null").select("doc_id", "lang").withColumn("_i", F.row_number().over(by)).filter(F.col("_i") <= sample)
    # at most `sample` ids per language
    rows = docs.select("doc_id", "text").join(F.broadcast(some.select("doc_id", "lang")), "doc_id").select("lang", "text", "doc_id").collect()
    rows = sorted(((r.doc_id, r.lang, r.text) for r in rows if has_letter(r.text)), key=lambda r: r[:2])
    return [r[2] for r in rows], [r[1] for r in rows]


def predict(texts: list[str], model: LanguageModel | None) -> tuple[list[str], np.ndarray]:
    """Language and score (0 to 1) of each text; ``und`` and 0 without letters or a model."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if has_letter(t)] if model else []
    for at in range(0, len(known), BATCH):
        some = known[at : at + BATCH]
        found = model.scores([texts[i] for i in some])
        best = found.argmax(axis=1)
        for i, b in zip(some, best.tolist()):
            names[i] = model.languages[b]
        scores[some] = np.clip((found[np.arange(len(some)), best] + 1) / 2, 0, 1)
    return names, scores


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score.

    A null text, one without letters, and every text when there is no model is ``und``.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            names, scores = predict(batch.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text is in some language that the model knows.

    Without a model, as when no document has a language to learn from, every row whose text
    has a letter stays.
    """

    def run(batches):
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            known = [n != UNDETERMINED for n in predict(texts, model)[0]] if model else [has_letter(t) for t in texts]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
