"""Study designs: the tables of one study joined into training and scoring rows.

A design row is ``(id, cohort, fold, scores, features, n_null)``: ``scores`` holds
the 18 outcome values of a training subject (nulls kept) and is null for a scoring
subject; ``features`` is the ordered predictor vector of the feature set; ``n_null``
counts its null elements.  Term names travel beside the DataFrame, never in its
schema, so a design of 45,000 predictors is still six columns.

Feature sets:

* ``base``        dummy terms of gender and age, then the 105 measures,
* ``extended``    base, then the 199 lab assays,
* ``wide``        base, then the 44,850 genotype markers,
* ``cumulative``  base, then assays, then markers.

A subject stays in a set only when it has a row in every block of that set.

Tables and blocks are joined by sorting, never by broadcast: Spark takes an array for one
value when it estimates a table's size, and compressed text for its size in memory, so it
would send whole blocks, or a row of every subject, to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import base_features, collect_levels, count_nulls, dummy_terms, factor_levels, pack
from ..operators.cohorts import SCORING, TRAINING, fold_of
from ..sources.labfiles import LabRead, marker_name, read_feature_csv, read_wide_csv
from ..sources.tables import ASSAYS, CATEGORICAL, MEASURES, N_MARKERS, OUTCOMES, read_table

FEATURE_SETS = ("base", "extended", "wide", "cumulative")


@dataclass
class Design:
    name: str
    frame: DataFrame
    terms: list[str]

    @property
    def p(self) -> int:
        return len(self.terms)

    def training(self) -> DataFrame:
        return self.frame.filter(F.col("cohort") == TRAINING)

    def scoring(self) -> DataFrame:
        return self.frame.filter(F.col("cohort") == SCORING)


@dataclass
class Study:
    """The study's tables under one root, with the derived pieces built once."""

    spark: SparkSession
    root: str
    outcomes: list[str] = field(default_factory=lambda: list(OUTCOMES))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def demo(self) -> DataFrame:
        return self.table("demo")

    @cached_property
    def pred(self) -> DataFrame:
        return self.table("pred")

    @cached_property
    def outcome(self) -> DataFrame:
        return self.table("outcome")

    @cached_property
    def levels_frame(self) -> DataFrame:
        return factor_levels(self.demo, CATEGORICAL)

    @cached_property
    def levels(self) -> dict[str, list[str]]:
        return collect_levels(self.levels_frame, CATEGORICAL)

    @cached_property
    def terms(self):
        return dummy_terms(self.levels, CATEGORICAL)

    @cached_property
    def assays(self) -> LabRead:
        return read_feature_csv(self.table("pred2"))

    @cached_property
    def markers(self) -> LabRead:
        return read_wide_csv(self.table("pred3"))

    def base(self) -> Design:
        """Base design for every subject in demo and pred, with cohort, fold and scores."""
        vec, names = base_features(self.terms, MEASURES)
        scores = self.outcome.select("id", pack([F.col(o) for o in self.outcomes]).alias("scores"), F.lit(True).alias("_has"))
        frame = (
            self.demo.join(self.pred.hint("merge"), "id", "inner")
            .join(scores.hint("merge"), "id", "left")
            .select(
                "id",
                F.when(F.col("_has"), F.lit(TRAINING)).otherwise(F.lit(SCORING)).alias("cohort"),
                fold_of(F.col("id")).alias("fold"),
                F.col("scores"),
                vec.alias("features"),
            )
        )
        return Design("base", frame, names)

    def design(self, name: str) -> Design:
        base = self.base()
        frame, terms = base.frame, list(base.terms)
        if name in ("extended", "cumulative"):
            block = self.assays.clean.select("id", pack([F.col(c) for c in ASSAYS]).alias("_assays"))
            frame = frame.join(block.hint("merge"), "id", "inner").withColumn("features", F.concat("features", "_assays")).drop("_assays")
            terms += ASSAYS
        if name in ("wide", "cumulative"):
            block = self.markers.clean.select("id", F.col("features").alias("_markers"))
            frame = frame.join(block.hint("merge"), "id", "inner").withColumn("features", F.concat("features", "_markers")).drop("_markers")
            terms += [marker_name(k) for k in range(1, N_MARKERS + 1)]
        elif name not in ("base", "extended"):
            raise ValueError(f"unknown feature set {name!r}")
        return Design(name, frame.withColumn("n_null", count_nulls(F.col("features"))), terms)
