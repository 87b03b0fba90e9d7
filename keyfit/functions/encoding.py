"""Categorical levels, dummy terms and the packed design vector.

Levels are the distinct non-null stored values of a column, compared exactly as
stored (case and spaces count) and sorted by code point, which is Spark's binary
string order.  The first level is the baseline and gets no term; every other level
``L`` of column ``c`` gives the term ``c + L`` with value 1.0 when the stored value
equals ``L``, 0.0 for another non-null value and null when the value is null.

Predictors are packed into one ``array<double>`` column early, so a design of any
width is two columns in the plan and whole-stage code generation stays on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def factor_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, level, position) for every distinct non-null value, position 1 = baseline."""
    parts = [
        df.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")).filter(F.col("level").isNotNull()).distinct()
        for c in columns
    ]
    levels = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("column").orderBy(F.col("level").asc())
    return levels.select("column", "level", F.row_number().over(w).cast("int").alias("position"))


def collect_levels(levels: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Levels per column in position order.  Bounded by the columns' cardinality."""
    got: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in levels.collect():
        got[r["column"]].append((r["position"], r["level"]))
    return {c: [lv for _, lv in sorted(v)] for c, v in got.items()}


@dataclass(frozen=True)
class DummyTerm:
    column: str
    level: str

    @property
    def name(self) -> str:
        return f"{self.column}{self.level}"


def dummy_terms(levels: dict[str, list[str]], columns: list[str]) -> list[DummyTerm]:
    """Non-baseline levels in column order, each column's levels in position order."""
    return [DummyTerm(c, lv) for c in columns for lv in levels[c][1:]]


def dummy_value(term: DummyTerm) -> Column:
    c = F.col(term.column)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c == F.lit(term.level), F.lit(1.0)).otherwise(F.lit(0.0))


def dummy_encode_long(df: DataFrame, terms: list[DummyTerm], on: str = "id") -> DataFrame:
    """(id, term, value) for every row and term."""
    pairs = F.array(*[F.struct(F.lit(t.name).alias("term"), dummy_value(t).alias("value")) for t in terms])
    return df.select(on, F.inline(pairs))


def pack(columns: list[Column]) -> Column:
    """Pack numeric columns into one array<double>, nulls kept as null elements."""
    return F.array(*[c.cast("double") for c in columns])


def count_nulls(arr: Column) -> Column:
    return F.size(F.filter(arr, lambda x: x.isNull())).cast("int")


def base_features(terms: list[DummyTerm], measures: list[str]) -> tuple[Column, list[str]]:
    """The base design vector: dummy terms, then the measures; and the term names."""
    cols = [dummy_value(t) for t in terms] + [F.col(m) for m in measures]
    return pack(cols), [t.name for t in terms] + list(measures)
