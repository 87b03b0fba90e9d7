"""Quality rules: plain limits, then documents unlike the others of their language and source.

Every text becomes a vector of transformed statistics.  The minimum covariance
determinant fits centre and covariance of each language and source to the three quarters
of documents that lie closest together, so that junk cannot hide by widening the norm.
Documents too far from the centre by Mahalanobis distance are rejected.

Everything is DataFrame expressions.  A step of the fit aggregates sums by group and
distance bucket before any shuffle, so its cost doesn't depend on how rows fall into groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

SPACES = " \t\n\x0b\x0c\r"
WORD, GAP, SYMBOL = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]+", r"[#*$%&|<>]"
WINDOW = 8  # words of a repeated passage
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Statistics and how far each may vary, at least, where a group shows no variation.
SPREADS = {"length": 0.1, "symbols": 0.2, "repeats": 0.2, "lines": 0.2, "variety": 0.05}
# A group's covariance also counts the spreads above as so many documents of its own.
PRIOR = 20
# Share of a group that the fit covers, the variance it then misses as a factor (for five normal
# variables), and the squared distance that one in 10,000 of such normal rows exceeds.
CORE, MISSED, LIMIT = 0.75, 1.4146, 25.745
STEPS = 6


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that the text holds twice or more, the first included."""

    def covered(placed: Column) -> Column:
        """Size of the union of all windows with a neighbour of the same hash."""
        same = lambda x, i: F.get(placed, i)["hash"] == x["hash"]
        starts = F.sort_array(F.transform(F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
        begin = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        more = lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n"))
        return F.aggregate(starts, begin, more, lambda s: s["n"])

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, covered))

    def joined(hashes: Column, gap: int) -> Column:
        """Hashes of windows twice as long: each with the one that starts where it ends."""
        return F.transform(F.slice(hashes, 1, F.size(hashes) - gap), lambda x, i: F.xxhash64(x, F.get(hashes, i + gap)))

    single = F.transform(words, lambda word: F.xxhash64(word))
    windows = let(single, lambda x: let(joined(x, 1), lambda y: let(joined(y, 2), lambda z: joined(z, 4))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, count))


def text_statistics(text: Column) -> Column:
    """A struct of counts of one text: ``COUNTS``, distinct words and lines with a word."""
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    of_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("distinct"),
    )
    of_lines = lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    return F.struct(let(words, of_words).alias("words"), let(lines, of_lines).alias("lines"), F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"))


def _vector() -> dict[str, Column]:
    """The transformed statistics; only used where a text has 20 words or more."""
    n = F.greatest("n_words", F.lit(2))
    return {
        "length": F.log(F.greatest(F.col("word_chars"), n) / n),
        "symbols": F.log1p(10 * F.col("n_symbols") / n),
        "repeats": F.col("n_repeat_words") / n,
        "lines": F.col("n_dup_lines") / F.greatest("lines", F.lit(1)),
        "variety": F.log(F.greatest("distinct", F.lit(1))) / F.log(n),
    }


NAMES = list(SPREADS)
PAIRS = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[i:]]
CENTRES, CELLS = [f"{a}_centre" for a in NAMES], [f"{a}_{b}" for a, b in PAIRS]


def _inverted(groups: DataFrame) -> DataFrame:
    """Replace the symmetric matrix in columns ``CELLS`` by its inverse, sweeping one variable at a time."""
    cell = lambda a, b: f"{a}_{b}" if (a, b) in PAIRS else f"{b}_{a}"
    for k in NAMES:
        swept = {(a, b): f"{cell(a, b)} - {cell(a, k)} * {cell(k, b)} / {cell(k, k)}" for a, b in PAIRS}
        swept |= {(a, b): f"{cell(a, b)} / {cell(k, k)}" for a, b in PAIRS if k in (a, b)} | {(k, k): f"-1 / {cell(k, k)}"}
        groups = groups.select("lang", "source", *CENTRES, *[F.expr(x).alias(cell(a, b)) for (a, b), x in swept.items()])
    return groups.select("lang", "source", *CENTRES, *[F.expr(f"-{x}").alias(x) for x in CELLS])


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's centre."""
    terms = [f"({a} - {a}_centre) * ({b} - {b}_centre) * {a}_{b} * {1 if a == b else 2}" for a, b in PAIRS]
    same = F.col("r.lang").eqNullSafe(F.col("g.lang")) & F.col("r.source").eqNullSafe(F.col("g.source"))
    return rows.alias("r").join(groups.alias("g"), same, "left").select("r.*", F.expr(" + ".join(terms)).alias("distance"))


def _first_guess(rows: DataFrame) -> DataFrame:
    """Medians, and the plain spreads as covariance.  Rounding bounds the values that a median counts."""
    medians = [F.expr(f"percentile(round({a}, 2), 0.5)").alias(f"{a}_centre") for a in NAMES]
    matrix = [F.lit(SPREADS[a] ** 2 if a == b else 0.0).alias(f"{a}_{b}") for a, b in PAIRS]
    return _inverted(rows.groupBy("lang", "source").agg(*medians).select("*", *matrix))


def _concentrated(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group's closest rows under the estimates before."""
    sums = [F.sum(a).alias(a) for a in NAMES] + [F.expr(f"sum({a} * {b})").alias(f"{a}_{b}") for a, b in PAIRS]
    bucket = F.expr("round(ln(greatest(distance, 0.0001)), 1)").alias("bucket")
    cells = _with_distance(rows, groups).groupBy("lang", "source", bucket).agg(F.count("*").alias("n"), *sums)
    group = Window.partitionBy("lang", "source")
    nearer = F.sum("n").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    near = cells.withColumns({"nearer": F.coalesce(nearer, F.lit(0)), "whole": F.sum("n").over(group)}).filter(F.col("nearer") < CORE * F.col("whole"))
    total = near.groupBy("lang", "source").agg(F.first("whole").alias("whole"), *[F.sum(c).alias(c) for c in ("n", *NAMES, *CELLS)])
    own = {a: f"{SPREADS[a] ** 2} * (0.25 + {PRIOR} / whole)" for a in NAMES}
    matrix = [F.expr(f"{MISSED} * ({a}_{b} / n - {a} / n * {b} / n) + {own[a] if a == b else 0}").alias(f"{a}_{b}") for a, b in PAIRS]
    return _inverted(total.select("lang", "source", *[F.expr(f"{a} / n").alias(f"{a}_centre") for a in NAMES], *matrix))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``COUNTS``, base_failed, distance and kept.

    ``docs`` has doc_id, text, lang and source; null languages and sources are groups of
    their own, a null text counts as empty.  A text fails the plain rules with fewer than 20
    words or with over 30% of them in repeated passages.  Others are kept within ``LIMIT`` of
    their group's centre.  In a small group the prior spread weighs more, so that a lone
    document is kept.  Texts that fail the plain rules have no distance.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select("doc_id", "lang", "source", text_statistics(text).alias("s"))
    counted = counted.select("doc_id", "lang", "source", "s.words.*", "s.lines.*", "s.n_symbols")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words").cast("long") > 30 * F.col("n_words").cast("long"))
    counts, vector = [F.col(c).cast("long").alias(c) for c in COUNTS], [c.alias(a) for a, c in _vector().items()]
    rows = staged(counted.select("doc_id", "lang", "source", *counts, failed.alias("base_failed"), *vector), "quality")
    judged = rows.filter(~F.col("base_failed"))
    groups = staged(_first_guess(judged), "quality-groups")
    for _ in range(STEPS):
        groups = staged(_concentrated(judged, groups), "quality-groups")
    verdict = _with_distance(judged, groups).withColumn("kept", F.col("distance") <= LIMIT)
    columns = ["doc_id", *COUNTS, "base_failed", "distance", "kept"]
    plain = rows.filter("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return verdict.select(*columns).union(plain.select(*columns))
