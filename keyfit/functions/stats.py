"""Column summaries of designs and outcomes.

Summaries run on a long view ``(id, term, value)`` of a packed design, so one
aggregation keyed by term covers any number of predictors, with map-side partial
aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_values(frame: DataFrame, terms: list[str], features: str = "features") -> DataFrame:
    """(id, term, value): one row per subject and design element."""
    names = F.array(*[F.lit(t) for t in terms])
    return frame.select("id", F.posexplode(features).alias("pos", "value")).select(
        "id", F.element_at(names, F.col("pos") + 1).alias("term"), "value"
    )


def column_summary(frame: DataFrame, terms: list[str], features: str = "features") -> DataFrame:
    """Per term: non-null count, nulls, mean, population sd, and whether it is constant."""
    long = term_values(frame, terms, features)
    n = F.count("value")
    return long.groupBy("term").agg(
        n.alias("n"),
        (F.count(F.lit(1)) - n).alias("n_null"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("sd_pop"),
        ((n == 0) | (F.min("value") == F.max("value"))).alias("is_constant"),
    )


def outcome_summary(frame: DataFrame, outcomes: list[str]) -> DataFrame:
    """Per outcome column over its non-null values: n, mean, population variance, min, max."""
    parts = [
        frame.agg(
            F.count(o).alias("n"),
            F.avg(o).alias("mean"),
            F.var_pop(o).alias("var_pop"),
            F.min(o).alias("min"),
            F.max(o).alias("max"),
        ).select(F.lit(o).alias("outcome"), "n", "mean", "var_pop", "min", "max")
        for o in outcomes
    ]
    return reduce(DataFrame.unionByName, parts)
