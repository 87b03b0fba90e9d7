"""Mixing sources to target weights by nested hash histograms.

Each document has a fixed hash.  Its source takes every document a whole number of
times, and once more those whose hash lies below the source's threshold.  The threshold
comes from histograms of size by hash bucket: the bucket in which the budget runs out is
split again, and only that one, until it holds a single hash.  Nothing is sorted by hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import carrying, staged

WORD = r"[^\x20\x09-\x0D]+"
# Bits of the hash that one level of the histogram resolves, and bits in all.
LEVEL_BITS, HASH_BITS = 10, 60


def _hash():
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``; one row per source.

    Sources by code point, null last, get the weights in turn and divide ``share`` times
    all sizes; none takes over ``most`` times its own size, and what it leaves is shared
    among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("_i", (F.row_number().over(by_name) - 1) % len(weights)).withColumn(
        "_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_i") + 1)
    )
    # A source is full when the common level per weight reaches its own limit per weight.
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.col("_budget") - F.col("_full")) / F.col("_open")
    return (
        weighed.withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_full", F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
        .fillna(0.0, ["_full"])
        .withColumn("_open", F.sum("_w").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        # the first source that the level does not fill fixes the level for all after it
        .withColumn("_level", F.first(F.when(level * F.col("_w") <= limit, level), ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.when(F.col("_level").isNull(), limit).otherwise(F.least(limit, F.col("_level") * F.col("_w"))))
        .select("source", "source_size", "target")
    )


def mixing_rates(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: target, ``copies`` of every document, and ``below``: hashes that get one more.

    ``sized`` has source, size and hash of every document.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - F.col("copies") * F.col("source_size")
    rates = staged(
        targets.withColumn("copies", copies.cast("long"))
        .withColumn("left", left)
        .withColumn("below", F.lit(0).cast("long"))
        .withColumn("open", F.col("left") > 0),
        "mix",
    )
    for rest in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        # `below` is where a source's open bucket starts; only its documents are counted again
        edge = rates.filter("open").select(F.col("source").alias("_s"), F.col("below").alias("_b"), F.col("left").alias("_left"))
        above = rest + LEVEL_BITS
        inside = sized.join(
            edge,
            F.col("source").eqNullSafe(F.col("_s")) & (F.shiftrightunsigned("hash", above) == F.shiftrightunsigned("_b", above)),
        )
        buckets = inside.groupBy("_s", "_left", F.shiftrightunsigned("hash", rest).alias("_bucket")).agg(
            F.sum("size").alias("_size"), F.min("hash").alias("_from"), F.max("hash").alias("_to")
        )
        upto = F.sum("_size").over(Window.partitionBy("_s").orderBy("_bucket"))
        edges = F.struct("_bucket", "_size", "_from", "_to", (F.col("_left") - F.col("_upto") + F.col("_size")).alias("_rest"))
        # the first bucket that does not fit whole
        found = buckets.withColumn("_upto", upto).filter("_upto > _left").groupBy("_s").agg(F.min_by(edges, "_bucket").alias("_e"))
        single = F.col("_e._from") == F.col("_e._to")
        taken = F.col("_e._rest") * 2 >= F.col("_e._size")
        rates = staged(
            rates.join(found, F.col("source").eqNullSafe(F.col("_s")) & F.col("open"), "left").select(
                "source", "source_size", "target", "copies",
                F.coalesce("_e._rest", "left").alias("left"),
                F.when(F.col("_e").isNull(), F.col("below"))
                .when(single, F.col("_e._from") + taken.cast("long"))
                .otherwise(F.shiftleft(F.col("_e._bucket"), rest)).alias("below"),
                F.coalesce(~single, F.lit(False)).alias("open"),
            ),
            "mix",
        )
        if not rates.filter("open").head(1):
            break
    return rates.select("source", "source_size", "target", "copies", "below")


def _sized(docs: DataFrame) -> DataFrame:
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return staged(docs.select("doc_id", "source", size.alias("size"), _hash().alias("hash")), "sizes")


def _times():
    return F.col("copies") + (F.col("hash") < F.col("below")).cast("long")


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken (words taken, repeats counted).

    Size counts words between ASCII white space; a null text has none.  Whole documents
    are taken, so a source misses its target by half a document at most.
    """
    sized = _sized(docs)
    rates = mixing_rates(sized, weights, share, most).withColumnRenamed("source", "_s")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed documents in their own columns: each row as many times as its source takes it."""
    rates = mixing_rates(_sized(docs), weights, share, most).select(F.col("source").alias("_s"), "copies", "below")
    rates = rates.select("_s", F.struct("copies", "below").alias("_rate"))
    times = F.col("_rate.copies") + (_hash() < F.col("_rate.below")).cast("long")

    def repeated(rows: DataFrame) -> DataFrame:
        taken = rows.join(rates, F.col("source").eqNullSafe(F.col("_s"))).withColumn("_times", times).filter("_times > 0")
        return taken.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))

    return carrying(docs, {"doc_id", "text", "source"}, repeated)
