"""Shared pieces: intermediate tables in the shared folder and bounded slices of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Text handled at once inside a task; a longer single text makes a slice of its own.
SLICE_BYTES = 8 << 20


def read_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a reread of the table, not a rerun
    of everything before it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def carrying(docs: DataFrame, used: set[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` in the columns of ``docs``, whatever the columns that it doesn't use are called.

    Those bear neutral names meanwhile, so they can't clash with columns that ``change`` adds.
    """
    names = [c if c in used else f"carried_{i}" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def text_bytes(column: str = "text") -> Column:
    """The text in UTF-8, empty for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + (size or 0) > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)
