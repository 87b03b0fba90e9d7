"""Sources and sinks: round trips through text files, quarantine rules, numbering."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from keyfit.operators.quality import key_report
from keyfit.plans.design import Study
from keyfit.sources import labfiles as LF
from keyfit.sources import sinks
from keyfit.sources.tables import ASSAYS, N_MARKERS, read_table

from .conftest import duck


def _scratch():
    return tempfile.mkdtemp(prefix="keyfit-src-", dir="/tmp")


def test_headerless_csv_round_trip(spark, small_root):
    pred2 = read_table(spark, small_root, "pred2")
    path = os.path.join(_scratch(), "pred2.csv")
    pred2.write.option("header", False).option("nullValue", "NA").csv(path)
    back = LF.read_headerless_csv(spark, path, ASSAYS)
    a = sorted(tuple(r) for r in pred2.collect())
    b = sorted(tuple(r) for r in back.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0]
        assert all((u is None and v is None) or (u is not None and v is not None and abs(u - v) < 1e-12) for u, v in zip(x[1:], y[1:]))


def test_wide_text_round_trip_and_quarantine(spark):
    # made-up genotype lines: a clean subject, a repeated line, a conflicting id,
    # a short line next to a good one, and NA calls
    n = 6
    lines = [
        "10," + ",".join(["0"] * n),
        "11," + ",".join(["1"] * n),
        "11," + ",".join(["1"] * n),
        "12," + ",".join(["2"] * n),
        "12," + ",".join(["1"] * n),
        "13," + ",".join(["0", "NA", "2", "1", "1", "0"]),
        "13," + ",".join(["0", "NA", "2"]),
    ]
    path = os.path.join(_scratch(), "wide.csv")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    raw = LF.read_wide_text(spark, path)
    read = LF.read_wide_csv(raw, n_markers=n)
    clean = {r["id"]: r["features"] for r in read.clean.collect()}
    assert sorted(clean) == [10, 11, 13]
    assert clean[13] == [0.0, None, 2.0, 1.0, 1.0, 0.0]
    report = {(r["reason"]): (r["n_rows"], r["n_ids"]) for r in LF.quarantine_report(read).collect()}
    assert report == {"wrong_length": (1, 1), "conflicting_id": (2, 1)}


def test_assay_quarantine_rules(spark):
    # made-up assay rows: exact repeats count once, NaN equals null, a conflict is set aside
    cols = ["a", "b"]
    rows = [(1, 1.0, 2.0), (1, 1.0, 2.0), (2, float("nan"), 3.0), (2, None, 3.0), (3, 1.0, 1.0), (3, 1.0, 1.5)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    read = LF.read_feature_csv(df, columns=cols)
    clean = {r["id"]: (r["a"], r["b"]) for r in read.clean.collect()}
    assert clean == {1: (1.0, 2.0), 2: (None, 3.0)}
    assert [(r["reason"], r["n_rows"], r["n_ids"]) for r in LF.quarantine_report(read).collect()] == [("conflicting_id", 2, 1)]


def test_numbering_is_gapless_and_ordered(spark):
    ids = spark.range(0, 5000, 7).select((F.col("id") * 13 % 100003).alias("id")).repartition(9)
    numbered = sinks.number_rows(ids, "id").collect()
    pairs = sorted((r["row_number"], r["id"]) for r in numbered)
    assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
    assert [p[1] for p in pairs] == sorted(p[1] for p in pairs)


def test_numbered_csv_header(spark, small_root):
    ids = read_table(spark, small_root, "demo").select("id")
    path = os.path.join(_scratch(), "numbered.csv")
    sinks.write_numbered_csv(ids, path, "id")
    first = sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0]
    with open(os.path.join(path, first)) as fh:
        assert fh.readline().strip() == '"",id'


def test_missing_values_written_as_na(spark):
    df = spark.createDataFrame([(1, None), (2, 2.5)], "id long, o1 double")
    path = os.path.join(_scratch(), "na.csv")
    sinks.write_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "1,NA" in text
    back = {r["id"]: r["o1"] for r in sinks.read_csv(spark, path, "id bigint, o1 double").collect()}
    assert back == {1: None, 2: 2.5}


def test_cohorts_are_disjoint_and_cover(spark, small_root):
    from keyfit.plans import integration as I

    got = I.split_cohorts(spark, small_root).collect()
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids))
    con = duck(small_root)
    joined = {r[0] for r in con.execute("SELECT d.id FROM demo d JOIN pred p ON p.id = d.id").fetchall()}
    assert set(ids) == joined


def test_wide_rows_are_read_few_at_a_time(spark, small_root):
    name = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, 4096)
        read_table(spark, small_root, "pred3")
        assert int(spark.conf.get(name)) * N_MARKERS * 8 <= 32 << 20
        spark.conf.set(name, 16)
        read_table(spark, small_root, "pred3")
        assert spark.conf.get(name) == "16"  # the caller's smaller setting stays
    finally:
        spark.conf.set(name, before)


def test_only_repeated_wide_rows_are_grouped(spark):
    # made-up genotype rows: an exact repeat, a conflict, a row without id, and a null beside a value
    rows = [(1, [0.0, 1.0]), (2, [1.0, None]), (2, [1.0, float("nan")]), (3, [0.0, 1.0]), (3, [1.0, 0.0]), (None, [2.0, 2.0]), (4, [None, 1.0]), (4, [1.0, None])]
    read = LF.read_wide_csv(spark.createDataFrame(rows, "id long, features array<double>"), n_markers=2)
    assert {r["id"]: r["features"] for r in read.clean.collect()} == {1: [0.0, 1.0], 2: [1.0, None]}
    report = {r["reason"]: (r["n_rows"], r["n_ids"]) for r in LF.quarantine_report(read).collect()}
    assert report == {"conflicting_id": (4, 2), "null_id": (1, 0)}
    # rows of other ids come by an anti join with the repeated ids, without a shuffle
    assert "LeftAnti" in read.clean._jdf.queryExecution().executedPlan().toString()


def test_key_report_compares_wide_rows_by_hash_first(spark):
    # made-up rows; a hash leaves nulls out, so the rows of id 2 share one without being equal
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [None, 1.0]), (2, [1.0, None]), (None, None), (None, None), (3, [float("nan")]), (4, [])]
    report = key_report(spark.createDataFrame(rows, "id long, features array<double>"), "t")
    assert tuple(report.first()) == ("t", 9, 2, 2, 3, False)
    assert "xxhash64" in report._jdf.queryExecution().executedPlan().toString()


def test_blocks_of_a_design_are_not_broadcast(spark, small_root):
    for name, blocks in (("base", 2), ("extended", 3), ("wide", 3), ("cumulative", 4)):
        plan = Study(spark, small_root).design(name).frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == blocks, name


def test_no_table_of_subjects_is_broadcast(spark, small_root):
    for name in ("base", "extended"):
        plan = Study(spark, small_root).design(name).frame._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" not in plan, name
