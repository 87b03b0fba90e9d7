"""Equi-joins on the subject key.

Every join here is an equi-join on one key (or on all shared names), so Spark plans
each one as a broadcast or sort-merge join and, when several tables join on the same
key, reuses one hash partitioning for the whole chain.  A null key matches nothing,
as in SQL; ``null_safe=True`` matches null keys to each other instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _on(left: DataFrame, right: DataFrame, on: str, null_safe: bool):
    if not null_safe:
        return on
    return left[on].eqNullSafe(right[on])


def inner_join(left: DataFrame, right: DataFrame, on: str = "id", null_safe: bool = False) -> DataFrame:
    """Rows whose key is present in both tables."""
    if not null_safe:
        return left.join(right, on, "inner")
    return left.join(right, _on(left, right, on, True), "inner").drop(right[on])


def join_all(tables: list[DataFrame], on: str = "id") -> DataFrame:
    """Inner-join any number of tables on one key, as one plan."""
    if not tables:
        raise ValueError("join_all needs at least one table")
    return reduce(lambda a, b: a.join(b, on, "inner"), tables)


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Column names the two tables share, compared without regard to case."""
    right_lower = {c.lower(): c for c in right.columns}
    return [c for c in left.columns if c.lower() in right_lower]


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on every column name the tables share (case-insensitive); fails if none."""
    names = shared_columns(left, right)
    if not names:
        raise ValueError("natural_join: the tables share no column name")
    right_lower = {c.lower(): c for c in right.columns}
    renamed = right
    for n in names:
        if right_lower[n.lower()] != n:
            renamed = renamed.withColumnRenamed(right_lower[n.lower()], n)
    return left.join(renamed, names, "inner")


def anti_join(left: DataFrame, right: DataFrame, on: str | list[str] | None = None) -> DataFrame:
    """Rows of ``left`` with no matching row in ``right``; by shared names when ``on`` is None."""
    keys = on if on is not None else shared_columns(left, right)
    if not keys:
        raise ValueError("anti_join: no key given and no shared column name")
    return left.join(right.select(*([keys] if isinstance(keys, str) else keys)), keys, "left_anti")


def left_join(left: DataFrame, right: DataFrame, on: str = "id") -> DataFrame:
    """Every row of ``left``, with ``right``'s columns where the key matches."""
    return left.join(right, on, "left")


def repeated_keys(df: DataFrame, on: str = "id") -> DataFrame:
    """Keys found on more than one row (partially aggregated, so a hot key is cheap)."""
    return df.groupBy(on).count().filter(F.col("count") > 1)


def require_unique(df: DataFrame, on: str = "id", what: str = "table") -> None:
    """Raise when a key repeats: a one-to-one pairing must not multiply rows."""
    dup = repeated_keys(df, on).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {on}={dup[0][on]!r} is repeated")


def bind_columns(left: DataFrame, right: DataFrame, on: str = "id", validate: bool = True) -> DataFrame:
    """Put two tables side by side, matched one to one by key instead of row position.

    With ``validate`` a repeated key on either side raises instead of multiplying
    rows; a key missing on either side gives no row.
    """
    if validate:
        require_unique(left, on, "bind_columns left side")
        require_unique(right, on, "bind_columns right side")
    return left.join(right, on, "inner")


def attach_block(design: DataFrame, block: DataFrame, width: int, on: str = "id", how: str = "inner") -> DataFrame:
    """Append a block's ``features``, ``width`` values a row, to those of a design.

    ``how="inner"`` drops subjects without a block row; ``how="left"`` keeps them, with
    nulls in place of the block.  The join sorts: Spark takes an array for one value when it
    estimates a table's size, and would broadcast a large block.
    """
    joined = design.join(block.select(on, F.col("features").alias("_block")).hint("merge"), on, how)
    filler = F.array_repeat(F.lit(None).cast("double"), width)
    return joined.withColumn("features", F.concat("features", F.coalesce("_block", filler))).drop("_block")
