"""Cohorts, folds and the holdout split.

A subject with rows in both ``demo`` and ``pred`` has predictors.  It is a
*training* subject when it also has an ``outcome`` row (whatever the scores hold)
and a *scoring* subject otherwise.  Folds and the holdout split are functions of
the id alone, so they do not depend on row order, partitioning or the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_FOLDS = 10
TRAINING, SCORING = "training", "scoring"


def split_cohorts(demo: DataFrame, pred: DataFrame, outcome: DataFrame, on: str = "id") -> DataFrame:
    """(id, cohort) for every id in both demo and pred."""
    with_pred = demo.select(on).join(pred.select(on), on, "inner")
    has_outcome = outcome.select(on).distinct().withColumn("_has", F.lit(True))
    return with_pred.join(has_outcome, on, "left").select(
        on, F.when(F.col("_has"), F.lit(TRAINING)).otherwise(F.lit(SCORING)).alias("cohort")
    )


def fold_of(id_col, k: int = N_FOLDS):
    """Cross-validation fold of a subject: id mod k."""
    return F.pmod(id_col, F.lit(k)).cast("int")


def assign_folds(df: DataFrame, on: str = "id", k: int = N_FOLDS) -> DataFrame:
    return df.select(on, fold_of(F.col(on), k).alias("fold"))


def split_of(id_col):
    """Holdout part of a subject: testing when floor(id / 10) mod 5 = 0, about one fifth."""
    return F.when(F.pmod(F.floor(id_col / F.lit(10)), F.lit(5)) == 0, F.lit("testing")).otherwise(F.lit("training"))


def train_test_split(df: DataFrame, on: str = "id") -> DataFrame:
    return df.select(on, split_of(F.col(on)).alias("split"))


def training_subjects(demo: DataFrame, pred: DataFrame, outcome: DataFrame) -> DataFrame:
    return split_cohorts(demo, pred, outcome).filter(F.col("cohort") == TRAINING).select("id")


def scoring_subjects(demo: DataFrame, pred: DataFrame, outcome: DataFrame) -> DataFrame:
    return split_cohorts(demo, pred, outcome).filter(F.col("cohort") == SCORING).select("id")


def complete_cases(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no null (or NaN) in any of ``columns``."""
    return df.na.drop("any", subset=columns)
