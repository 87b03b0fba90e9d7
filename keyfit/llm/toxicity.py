"""Toxicity by a weighted finite-state grammar over clauses.

Words fall into classes: insults, threats, targets, negations and reports of speech.  One
transducer marks the insults and threats that a negation or a report covers; a second one
tells those aimed at a target from the others.  Their composition reads every clause that
holds an insult or a threat, and the matches it puts out are weighed by a logistic model.
Insults are learned from labelled texts, as whole words and as stems, and so are the weights.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import slices

# Labelled texts of each class that the model is fitted on.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 3000
# An insult occurs in at least this many and this share of the toxic texts, and this much more often than in others.
LEAST_TEXTS, LEAST_SHARE, LEAST_ODDS = 3, 0.01, 20.0
STEMS = (4, 5, 6)

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")
# English, German, French and Spanish words of the closed classes.
TARGETS = "you your yourself he she they him her them du dich dir ihr euch sie er tu toi vous te il elle ils tú usted ustedes vosotros él ella ellos".split()
NEGATIONS = "not no never nobody isn aren wasn don nicht kein keine nie niemals ne pas jamais aucun nunca jamás tampoco".split()
REPORTS = "said says say called calls wrote quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split()
THREATS = "kill hurt destroy beat shoot stab töten umbringen schlagen tuer frapper détruire matar golpear destruir".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult threat target negation report other".split()
MATCHES = ("aimed insult", "insult", "aimed threat", "threat", "negated", "reported")

# A transducer maps (state, input) to (next state, output); other inputs keep the state and pass through.
Transducer = dict[tuple[str, str], tuple[str, str]]


def scope_transducer(reach: int = 3) -> Transducer:
    """Marks insults and threats up to ``reach`` words after a negation, or after a report of speech."""
    negated = [f"negated {i}" for i in range(reach, 0, -1)]
    rules: Transducer = {}
    for state in ("open", "quoted", *negated):
        rules[state, NEGATION] = (negated[0] if state != "quoted" else state, OTHER)
        rules[state, REPORT] = ("quoted", OTHER)
    for at, then in zip(negated, [*negated[1:], "open"]):
        rules |= {(at, INSULT): (then, "negated"), (at, THREAT): (then, "negated"), (at, OTHER): (then, OTHER), (at, TARGET): (then, TARGET)}
    return rules | {("quoted", INSULT): ("quoted", "reported"), ("quoted", THREAT): ("quoted", "reported")}


def aim_transducer() -> Transducer:
    """Tells insults and threats that follow a target from others."""
    return {("open", TARGET): ("aimed", OTHER), ("aimed", INSULT): ("aimed", "aimed insult"), ("aimed", THREAT): ("aimed", "aimed threat")}


def compose(first: Transducer, second: Transducer) -> dict[tuple[tuple[str, str], str], tuple[tuple[str, str], str]]:
    """The transducer that feeds what ``first`` puts out to ``second``."""
    rules, todo, seen = {}, [("open", "open")], {("open", "open")}
    while todo:
        a, b = state = todo.pop()
        for word in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER):
            a2, middle = first.get((a, word), (a, word))
            b2, out = second.get((b, middle), (b, middle))
            rules[state, word] = ((a2, b2), out)
            if (a2, b2) not in seen:
                seen.add((a2, b2))
                todo.append((a2, b2))
    return rules


GRAMMAR = compose(scope_transducer(), aim_transducer())
CLASSES = dict.fromkeys(TARGETS, TARGET) | dict.fromkeys(NEGATIONS, NEGATION) | dict.fromkeys(REPORTS, REPORT) | dict.fromkeys(THREATS, THREAT)


@dataclass
class ToxicityModel:
    words: list[str]
    stems: list[str]
    weights: np.ndarray  # of a constant and each of MATCHES

    def reader(self):
        """A function from texts to counts of matches; one automaton finds the words that matter."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        whole = set(self.words) | set(THREATS)
        for entry in whole | set(self.stems):
            automaton.add_word(entry, len(entry))
        if whole or self.stems:
            automaton.make_automaton()
        words, stems = set(self.words), tuple(self.stems)

        def kind(word: str) -> str:
            return CLASSES.get(word) or (INSULT if word in words or stems and word.startswith(stems) else OTHER)

        def read(text: str) -> list[int]:
            text = text.lower()
            starts = [end - size + 1 for end, size in automaton.iter(text)]
            starts = [s for s in starts if not s or not text[s - 1].isalpha()]
            counts = Counter()
            if starts:
                marks = [-1, *(m.start() for m in CLAUSE_END.finditer(text)), len(text)]
                for i in sorted({bisect(marks, s) for s in starts}):
                    state = ("open", "open")
                    for word in WORD.findall(text, marks[i - 1] + 1, marks[i]):
                        state, out = GRAMMAR[state, kind(word)]
                        counts[out] += 1
            return [counts[m] for m in MATCHES]

        return read

    def scores(self, counts: list[list[int]]) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(counts) @ self.weights))


def _features(counts: list[list[int]]) -> np.ndarray:
    counts = np.array(counts, np.float64).reshape(-1, len(MATCHES))
    return np.hstack((np.ones((len(counts), 1)), np.log1p(counts)))


def learn_insults(toxic: list[str], clean: list[str]) -> tuple[list[str], list[str]]:
    """Words, and stems, that many toxic texts and hardly any others hold."""

    def entries(text: str) -> set[str]:
        words = set(WORD.findall(text.lower())) - CLASSES.keys()
        return words | {w[:n] + "-" for w in words for n in STEMS if len(w) > n}

    in_toxic = Counter(e for t in toxic for e in entries(t))
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    likely = {e for e, n in in_toxic.items() if n >= least}
    in_clean = Counter(e for t in clean for e in entries(t) & likely)
    odds = {e: (in_toxic[e] / (len(toxic) + 1)) / ((in_clean[e] + 0.5) / (len(clean) + 1)) for e in likely}
    found = sorted(e for e, x in odds.items() if x >= LEAST_ODDS)
    return [e for e in found if e[-1] != "-"], [e[:-1] for e in found if e[-1] == "-"]


def fit(texts: list[str], labels: list[int], ridge: float = 0.1, steps: int = 50) -> ToxicityModel:
    """Learn insults and weights; without texts of both classes every score is 0.5 or the only class's share."""
    wanted = np.array(labels, np.float64)
    words, stems = learn_insults([t for t, y in zip(texts, labels) if y], [t for t, y in zip(texts, labels) if not y])
    model = ToxicityModel(words, stems, np.zeros(len(MATCHES) + 1))
    if texts:
        x = _features(list(map(model.reader(), texts)))
        penalty = ridge * np.eye(x.shape[1])
        for _ in range(steps):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            gradient = x.T @ (p - wanted) + penalty @ model.weights
            model.weights = model.weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
    return model


def training_sample(docs: DataFrame, labels: DataFrame, toxic: int = TOXIC_SAMPLE, clean: int = CLEAN_SAMPLE) -> tuple[list[str], list[int]]:
    """Whole texts and labels of at most so many rows of each class, by a hash of their ids."""
    by = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").withColumn("_i", F.row_number().over(by))
    some = some.filter((F.col("_i") <= clean) & ((F.col("toxic") == 0) | (F.col("_i") <= toxic)))
    # at most `toxic` + `clean` ids; equal texts count once
    rows = docs.select("doc_id", "text").join(F.broadcast(some.select("doc_id", "toxic")), "doc_id").filter("text is not null").collect()
    once = {r.text: r.toxic for r in sorted(rows, key=lambda r: r.doc_id)}
    return list(once), list(once.values())


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1) of every whole text; null counts as empty."""

    def run(batches):
        read = model.reader()
        for batch in slices(batches, "text"):
            scores = model.scores([read(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(run, "doc_id long, score double")
