"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keyfit") -> SparkSession:
    """A local session tuned for small runs; on a cluster the caller supplies its own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        # Each Python worker runs its own small linear algebra; one BLAS thread per
        # worker avoids oversubscribing the cores that Spark already fills.
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Rows that a Parquet read decodes at a time: with 45,000 values in each, about 23 MB.
WIDE_BATCH_ROWS = 64


def read_wide_rows(spark: SparkSession) -> None:
    """Let Parquet reads decode few rows at a time, for tables with tens of thousands of values a row.

    The usual 4,096 such rows take 1.5 GB in every task.  Spark has this setting for a whole
    session, not for one table; a smaller one stays as it is.
    """
    name = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(name)) > WIDE_BATCH_ROWS:
        spark.conf.set(name, WIDE_BATCH_ROWS)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, Parquet reads and Python functions receive at most ``rows`` rows at a time.

    For tables whose rows take megabytes each: Spark bounds a batch by its rows only.
    """
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, rows)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster ``spark.checkpoint.dir`` must name storage that every executor can see.
    Only a session whose executors run inside the driver may leave it unset; a fresh
    folder under the system temporary directory then serves for the session.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc._jsc.sc().isLocal():
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="keyfit-checkpoint-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()
