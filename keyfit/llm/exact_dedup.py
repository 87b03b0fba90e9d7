"""Exact de-duplication with a separate way for very frequent texts.

A Misra-Gries summary of text digests finds every digest that could hold more than a
small share of the rows.  Those few are counted exactly and their winners broadcast, so
their copies are settled where they are read; all other digests are bounded in size and
meet by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import carrying

# Counters of the summary: a digest outside it holds at most a share 1/COUNTERS of the rows.
COUNTERS = 512


def _summarise(counters: int):
    def run(batches):
        kept: Counter = Counter()
        for batch in batches:
            kept.update(batch.column(0).to_pylist())
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = Counter({k: n - cut for k, n in kept.items() if n > cut})
        if kept:
            yield pa.RecordBatch.from_pydict({"_digest": list(kept), "_seen": list(kept.values())}, schema=pa.schema([("_digest", pa.string()), ("_seen", pa.int64())]))

    return run


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, each with its exact size and winner.

    ``digests`` has ``_digest`` and ``doc_id``.  Every digest with more than a share
    1/``counters`` of any task's rows survives that task's summary.
    """
    seen = digests.select("_digest").mapInArrow(_summarise(counters), "_digest string, _seen long")
    likely = seen.groupBy("_digest").agg(F.sum("_seen").alias("_seen")).filter("_seen > 1").orderBy(F.desc("_seen"), "_digest").limit(counters)
    exact = digests.join(F.broadcast(likely.select("_digest")), "_digest").groupBy("_digest").agg(F.max("doc_id").alias("_top"), F.count("*").alias("_size"))
    rows = exact.collect()  # at most `counters` rows
    return digests.sparkSession.createDataFrame(rows, exact.schema)


def mark_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with ``_digest``, ``_top`` (doc_id of the copy that stays), ``_size`` and ``_kept``.

    Texts are equal when identical; null counts as empty.  The row with the largest
    doc_id stays, null ids last, and exactly one of fully repeated rows.
    """
    hashed = docs.withColumn("_digest", F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    frequent = frequent_digests(hashed.select("_digest", "doc_id"), counters)
    known = hashed.join(F.broadcast(frequent), "_digest", "left")
    # Rows of a frequent text are spread by their id; only repeats of one id need to meet.
    group = Window.partitionBy("_digest", F.when(F.col("_size").isNotNull(), F.col("doc_id")))
    ordered = group.orderBy(F.col("doc_id").desc_nulls_last())
    return (
        known.withColumn("_row", F.row_number().over(ordered))
        .withColumn("_last", F.max("doc_id").over(group))
        .withColumn("_all", F.count(F.lit(1)).over(group))
        .withColumn("_top", F.when(F.col("_size").isNull(), F.col("_last")).otherwise(F.col("_top")))
        .withColumn("_size", F.coalesce("_size", "_all"))
        .withColumn("_kept", (F.col("_row") == 1) & F.col("doc_id").eqNullSafe(F.col("_top")))
        .drop("_row", "_last", "_all")
    )


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    marked = mark_copies(docs.select("doc_id", "text"), counters)
    return marked.select(
        "doc_id", F.col("_top").alias("keep_id"), F.col("_size").alias("group_size"), F.col("_kept").alias("kept"), F.col("_digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` without exact copies, one row of each group, in their own columns."""
    return carrying(docs, {"doc_id", "text"}, lambda rows: mark_copies(rows, counters).filter("_kept"))
