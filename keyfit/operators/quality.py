"""Key quality, missing values and table coverage.

All reports here are aggregations with map-side partial aggregation, so a key that
holds a large share of the rows (the lab files' control sample) costs one partial
row per task, never a gathered group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import write_csv

KEY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("n_null_ids", T.LongType(), False),
        T.StructField("n_repeated_ids", T.LongType(), False),
        T.StructField("n_exact_repeats", T.LongType(), False),
        T.StructField("valid", T.BooleanType(), False),
    ]
)


def key_report(df: DataFrame, table: str, on: str = "id") -> DataFrame:
    """One row of key quality for a table.

    ``n_exact_repeats`` counts rows beyond the first in each group of rows equal in
    every column.  Spark's grouping compares nulls as equal, NaN as equal to NaN, and
    arrays element by element, which is the notion of an exact repeat needed here.
    """
    if any(isinstance(f.dataType, T.ArrayType) for f in df.schema.fields):
        copies = _wide_copies(df)
    else:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    rows = copies.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n_exact_repeats"),
        F.coalesce(F.sum(F.when(F.col(on).isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("n_null_ids"),
    )
    ids = (
        df.filter(F.col(on).isNotNull())
        .groupBy(on)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("long").alias("n_repeated_ids"))
    )
    # Both sides are single-row aggregates, joined on a constant.
    joined = rows.withColumn("_one", F.lit(1)).join(ids.withColumn("_one", F.lit(1)), "_one")
    return joined.select(
        F.lit(table).alias("table"),
        "n_rows",
        "n_null_ids",
        "n_repeated_ids",
        "n_exact_repeats",
        ((F.col("n_null_ids") == 0) & (F.col("n_repeated_ids") == 0)).alias("valid"),
    )


def _wide_copies(df: DataFrame) -> DataFrame:
    """Rows of each group of equal rows (``_c``), for a table with long arrays.

    Equal rows have equal hashes, so only rows whose hash is repeated are compared in full.
    These hashes are broadcast: a row is far larger than its hash.
    """
    keys = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.ArrayType)]
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    counts = hashed.groupBy(*keys, "_hash").agg(F.count(F.lit(1)).alias("_c"))
    repeated = F.broadcast(counts.filter(F.col("_c") > 1).select("_hash").distinct())
    full = hashed.join(repeated, "_hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    once = counts.join(repeated, "_hash", "left_anti")
    return once.select(*keys, "_c").unionByName(full.select(*keys, "_c"))


def validate_keys(spark: SparkSession, tables: dict[str, DataFrame], required: tuple[str, ...], on: str = "id", path: str | None = None) -> DataFrame:
    """Report key quality of every table; raise when a required table has a null or repeated key.

    The report has one small row per table.  It is written to ``path`` (CSV), when given,
    before the failure, which names every offending table.
    """
    parts = [key_report(df, name, on) for name, df in tables.items()]
    rows = reduce(DataFrame.unionByName, parts).collect()
    report = spark.createDataFrame(rows, KEY_REPORT_SCHEMA)
    if path:
        write_csv(report, path)
    bad = [r["table"] for r in rows if r["table"] in required and not r["valid"]]
    if bad:
        detail = "; ".join(
            f"{r['table']}: {r['n_null_ids']} null ids, {r['n_repeated_ids']} repeated ids" for r in rows if r["table"] in bad
        )
        raise ValueError(f"key validation failed: {detail}")
    return report


def missing_value_counts(tables: dict[str, DataFrame], on: str = "id") -> DataFrame:
    """Rows and null values per table and non-key column (NaN counts as null).

    A numeric column counts null or NaN values; an array column counts null or NaN
    elements over all arrays, whatever their length.  One aggregation per table.
    """
    parts = []
    for name, df in tables.items():
        aggs, names = [F.count(F.lit(1)).cast("long").alias("n_rows")], []
        for f in df.schema.fields:
            if f.name == on:
                continue
            c = F.col(f.name)
            if isinstance(f.dataType, T.ArrayType):
                nulls = F.size(F.filter(c, lambda x: x.isNull() | F.isnan(x)))
                expr = F.sum(F.coalesce(nulls, F.lit(0)))
            elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                expr = F.count_if(c.isNull() | F.isnan(c))
            else:
                expr = F.count_if(c.isNull())
            aggs.append(F.coalesce(expr.cast("long"), F.lit(0)).alias(f"_{len(names)}"))
            names.append(f.name)
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{n}', _{i}" for i, n in enumerate(names))
        parts.append(
            wide.selectExpr(f"'{name}' AS table", "n_rows", f"stack({len(names)}, {stack}) AS (column, n_null)")
        )
    return reduce(DataFrame.unionByName, parts).select("table", "column", "n_rows", F.col("n_null").cast("long"))


def id_coverage(tables: dict[str, DataFrame], on: str = "id") -> DataFrame:
    """Distinct ids per combination of table presence flags.

    Each table contributes (id, bit); one aggregation ORs the bits per id and a
    second counts ids per combination.  Repeated rows add no ids.
    """
    names = list(tables)
    parts = [df.select(F.col(on).alias("id"), F.lit(1 << i).alias("bit")) for i, df in enumerate(tables.values())]
    bits = reduce(DataFrame.unionByName, parts).filter(F.col("id").isNotNull())
    per_id = bits.groupBy("id").agg(F.bit_or("bit").alias("mask"))
    flags = [((F.col("mask").bitwiseAND(F.lit(1 << i))) != 0).alias(f"in_{n}") for i, n in enumerate(names)]
    return per_id.select(*flags).groupBy(*[f"in_{n}" for n in names]).agg(F.count(F.lit(1)).alias("n_ids"))


def level_counts(cohorts: DataFrame, demo: DataFrame, levels: DataFrame, columns: list[str]) -> DataFrame:
    """Subjects per categorical level in each cohort; every level appears, with zeros."""
    joined = cohorts.join(demo, "id", "inner")
    parts = [
        joined.select(F.lit(c).alias("column"), F.col(c).alias("level"), "cohort").filter(F.col("level").isNotNull())
        for c in columns
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("column", "level").agg(
        F.count_if(F.col("cohort") == "training").cast("long").alias("n_training"),
        F.count_if(F.col("cohort") == "scoring").cast("long").alias("n_scoring"),
    )
    return (
        levels.select("column", "level")
        .join(counts, ["column", "level"], "left")
        .select(
            "column",
            "level",
            F.coalesce("n_training", F.lit(0)).cast("long").alias("n_training"),
            F.coalesce("n_scoring", F.lit(0)).cast("long").alias("n_scoring"),
        )
    )


def require_valid_keys(tables: dict[str, DataFrame], on: str = "id") -> None:
    """Raise when any table has a null or repeated key; one aggregation for all tables.

    The failure condition is that of ``validate_keys``; this check skips the rest
    of the report, for jobs that only need the guarantee.
    """
    parts = [df.select(F.lit(name).alias("table"), F.col(on).alias("key")) for name, df in tables.items()]
    per_key = reduce(DataFrame.unionByName, parts).groupBy("table", "key").agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.filter(F.col("key").isNull() | (F.col("n") > 1)).limit(5).collect()
    if bad:
        detail = "; ".join(f"{r['table']}: key {r['key']!r} on {r['n']} rows" for r in bad)
        raise ValueError(f"key validation failed: {detail}")
