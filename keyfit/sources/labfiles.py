"""Lab files: read with quarantine.

Both lab files come from an instrument, not a database, so their keys are not
trusted.  Reading one

* normalizes ``NaN`` to null,
* (wide file only) sets aside lines whose marker array has the wrong length,
* counts exact repeats of a line once, and
* sets aside every line of an id that still has more than one distinct line
  (the pooled control sample run in every batch is such an id).

The clean rows have one row per id.  The quarantined rows are reported by
reason, with the number of lines (repeats included) and of distinct ids.

Conflicts are found with a single shuffle on ``id`` (of the wide file, only rows of
repeated ids are shuffled): per id the aggregation keeps
the row count and the smallest and largest line.  Both are partially aggregated on
the map side, so an id holding a third of all lines never gathers its lines in one
task, and an id is clean exactly when its smallest and largest lines are equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import ASSAYS, MARKER_OFFSET, N_MARKERS

QUARANTINE_SCHEMA = "table string, reason string, id bigint, n_rows bigint"


@dataclass
class LabRead:
    """A lab file after reading: one clean row per id, and the lines set aside."""

    clean: DataFrame
    quarantine: DataFrame  # table, reason, id, n_rows


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nan_to_null_array(c: Column) -> Column:
    return F.transform(c, lambda x: F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x))


def _resolve_conflicts(df: DataFrame, payload: Column, table: str) -> tuple[DataFrame, DataFrame]:
    """Split rows of (id, payload) into clean ids and conflicting ids."""
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(payload).alias("lo"),
        F.max(payload).alias("hi"),
    )
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    clean = per_id.filter(F.col("id").isNotNull() & agree).select("id", F.col("lo").alias("payload"))
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("conflicting_id"))
    quarantine = per_id.filter(F.col("id").isNull() | ~agree).select(
        F.lit(table).alias("table"), reason.alias("reason"), "id", "n_rows"
    )
    return clean, quarantine


def _resolve_wide_conflicts(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """``_resolve_conflicts`` for rows of tens of thousands of ``features``, of which only those of repeated ids are shuffled.

    The repeated ids are broadcast: a row is tens of thousands of times as large as its id.
    """
    repeated = F.broadcast(df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("id").isNull() | (F.col("n") > 1)).select(F.col("id").alias("_id")))
    same = F.col("id").eqNullSafe(F.col("_id"))
    agreed, quarantine = _resolve_conflicts(df.join(repeated, same, "left_semi"), F.col("features"), table)
    once = df.join(repeated, same, "left_anti").select("id", "features")
    return once.unionByName(agreed.select("id", F.col("payload").alias("features"))), quarantine


def read_feature_csv(pred2: DataFrame, table: str = "pred2", columns: list[str] = ASSAYS) -> LabRead:
    """Clean the assay file: NaN to null, exact repeats once, conflicting ids set aside."""
    norm = pred2.select(F.col("id").cast("long").alias("id"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    clean, quarantine = _resolve_conflicts(norm, F.struct(*columns), table)
    clean = clean.select("id", *[F.col(f"payload.{c}").alias(c) for c in columns])
    return LabRead(clean, quarantine)


def read_wide_csv(pred3: DataFrame, table: str = "pred3", n_markers: int = N_MARKERS) -> LabRead:
    """Clean the genotype file: wrong-length lines and conflicting ids set aside.

    A subject with one good and one malformed line keeps the good line: length is
    checked before conflicts are looked for.
    """
    sized = pred3.select(F.col("id").cast("long").alias("id"), "features", F.size("features").alias("n"))
    malformed = (
        sized.filter(F.col("features").isNull() | (F.col("n") != n_markers))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("table"), F.lit("wrong_length").alias("reason"), "id", "n_rows")
    )
    good = sized.filter(F.col("n") == n_markers).select("id", nan_to_null_array(F.col("features")).alias("features"))
    clean, conflicts = _resolve_wide_conflicts(good, table)
    return LabRead(clean, malformed.unionByName(conflicts))


def quarantine_report(*reads: LabRead) -> DataFrame:
    """Quarantined lines per table and reason: lines with their repeats, and distinct ids."""
    q = reads[0].quarantine
    for r in reads[1:]:
        q = q.unionByName(r.quarantine)
    return q.groupBy("table", "reason").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )


# --- text sources --------------------------------------------------------------------


def feature_names(first: int, count: int, prefix: str = "V") -> list[str]:
    """Positional names of a headerless feature block: prefix plus a running number."""
    return [f"{prefix}{first + k}" for k in range(count)]


def read_headerless_csv(spark: SparkSession, path: str, names: list[str], key: str = "id") -> DataFrame:
    """Read a headerless CSV whose columns are known only by position.

    The first column is the key; the rest get ``names`` in order.  ``NA`` and empty
    fields read as null; a field that is not a number is null as well, because the
    columns are read as text and converted with ``try_cast``.
    """
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(names) + 1)])
    raw = spark.read.schema(text_schema).option("header", "false").option("nullValue", "NA").option("mode", "PERMISSIVE").csv(path)
    cols = [F.trim(F.col("_c0")).try_cast("bigint").alias(key)]
    cols += [nan_to_null(F.trim(F.col(f"_c{i + 1}")).try_cast("double")).alias(n) for i, n in enumerate(names)]
    return raw.select(*cols)


def read_wide_text(spark: SparkSession, path: str, n_values: int | None = None, sep: str = ",") -> DataFrame:
    """Read a very wide headerless CSV as (id, features array<double>, n_fields).

    Never one column per feature: each line is split into one array, so the plan has
    two columns however wide the file is.  ``n_values`` is not enforced here; the
    caller quarantines lines of the wrong length (``read_wide_csv``).
    """
    lines = spark.read.text(path).filter(F.length("value") > 0)
    parts = F.split(F.col("value"), sep)
    values = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    as_double = F.transform(
        values,
        lambda s: F.when(F.trim(s).isin("NA", ""), F.lit(None).cast("double")).otherwise(F.trim(s).try_cast("double")),
    )
    return lines.select(
        F.trim(F.element_at(parts, 1)).try_cast("bigint").alias("id"),
        nan_to_null_array(as_double).alias("features"),
    )


def read_lines(lines: DataFrame, table: str, n_values: int) -> LabRead:
    """Clean a lab file given as lines of comma-separated text: an id and ``n_values`` values.

    A value is a number or ``NA``.  Any other line is malformed, and doesn't affect a good
    line of the same id.  Never one column per value, however wide the file is.
    """
    parts = F.split(F.col("value"), ",")
    number = lambda x: F.trim(x).try_cast("double")
    rows = lines.select(
        F.when(parts[0].rlike(r"^\s*[+-]?\d+\s*$"), F.trim(parts[0]).try_cast("bigint")).alias("id"), F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))).alias("raw")
    )
    good = F.col("id").isNotNull() & (F.size("raw") == n_values) & F.forall("raw", lambda x: (F.trim(x) == "NA") | number(x).isNotNull())
    checked = rows.withColumn("good", F.coalesce(good, F.lit(False)))
    malformed = checked.filter(~F.col("good")).groupBy("id").agg(F.count("*").alias("n_rows"))
    clean, conflicts = _resolve_conflicts(checked.filter("good").select("id", nan_to_null_array(F.transform("raw", number)).alias("features")), F.col("features"), table)
    malformed = malformed.select(F.lit(table).alias("table"), F.lit("malformed").alias("reason"), "id", "n_rows")
    return LabRead(clean.select("id", F.col("payload").alias("features")), malformed.unionByName(conflicts))


def marker_name(k: int) -> str:
    """Name of marker element ``k`` (1-based) of the wide file."""
    return f"V{MARKER_OFFSET + k}"
