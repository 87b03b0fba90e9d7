"""Scoring a stream of design rows gives the batch predictions."""

from __future__ import annotations

import os
import tempfile

import pytest

from keyfit.plans.design import Study
from keyfit.plans.fitting import PathSpec, fit, predict_wide
from keyfit.streaming import score_stream


def test_stream_scores_match_batch(spark, small_root):
    st = Study(spark, small_root)
    d = st.design("base")
    res = fit(d, PathSpec(), ["o1", "o2"], st.outcomes)
    fits = res.coefficients_at(res.selection().select("outcome", "step_min"), "step_min").select("outcome", "intercept", "idx", "val")
    rows = d.scoring().select("id", "features", "n_null")
    batch = {r["id"]: (r["o1"], r["o2"]) for r in predict_wide(fits, rows, ["o1", "o2"], d.p).collect()}

    scratch = tempfile.mkdtemp(prefix="keyfit-stream-", dir="/tmp")
    src = os.path.join(scratch, "rows")
    rows.write.parquet(src)
    stream = spark.readStream.schema(rows.schema).parquet(src)
    query = (
        score_stream(stream, fits, ["o1", "o2"], d.p)
        .writeStream.format("memory")
        .queryName("scored_stream")
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(300)
    got = {r["id"]: (r["o1"], r["o2"]) for r in spark.table("scored_stream").collect()}
    assert got.keys() == batch.keys()
    for i, (a, b) in batch.items():
        for x, y in zip(got[i], (a, b)):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12)
