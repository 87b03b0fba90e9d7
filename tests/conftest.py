"""Shared fixtures: one local Spark session, the table folders and a DuckDB oracle.

The folder holding the table sets (sf0.001, sf0.01, sf0.1 and odd) comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Spark's Python workers import the package from the repository too.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")

TABLES = ("demo", "outcome", "pred", "pred2", "pred3")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="keyfit-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("keyfit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("keyfit.output.dir", os.path.join(scratch, "outputs"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_dir("odd")


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel, ab):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= ab + rel * max(abs(a), abs(b))
    if isinstance(a, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, ab) for x, y in zip(a, b))
    return a == b


def _key(r):
    return tuple((0, "") if x is None else (2, str(x)) if isinstance(x, tuple) else (1, x) for x in r)


def assert_same_rows(got_df, sql: str, root: str, rel: float = 1e-9, ab: float = 1e-9):
    """The Spark result equals the SQL result as a multiset of rows, doubles within tolerance."""
    con = duck(root)
    exp = con.execute(sql).fetchall()
    exp_cols = [d[0] for d in con.description]
    assert got_df.columns == exp_cols
    got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in exp), key=_key)
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, ab)]
    assert not bad, f"{len(bad)} rows differ, first: {str(bad[0])[:400]}"
