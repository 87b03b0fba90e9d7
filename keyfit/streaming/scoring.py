"""Scoring newly arriving subjects with a fitted model.

The study's inputs are finite tables, but new subjects keep arriving after a model
is fitted.  ``score_stream`` applies the same scoring expression as the batch jobs
(intercept plus the sparse dot product, null when any predictor is null) to a
streaming DataFrame of design rows: a stream-static join against the one-row
broadcast of the fitted coefficients, so each micro-batch is scored where it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..plans.fitting import predict_wide


def score_stream(rows: DataFrame, fits: DataFrame, outcomes: list[str], p: int) -> DataFrame:
    """(id, o1..oK) for a streaming DataFrame of (id, features, n_null) rows.

    ``fits`` is a static DataFrame with one (outcome, intercept, idx, val) row per
    outcome, as selected from a fit.
    """
    return predict_wide(fits, rows, outcomes, p)
