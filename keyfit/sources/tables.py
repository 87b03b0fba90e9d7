"""Study tables: declared schemas, loading by name and the database listing.

A study database holds ``demo``, ``outcome`` and ``pred``; two lab files add
``pred2`` (one column per assay) and ``pred3`` (one array of genotype markers per
line).  Tables are stored one Parquet dataset per name under a root folder, and are
always read with the schemas declared here rather than inferred ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import read_wide_rows

N_OUTCOMES = 18
N_MEASURES = 105
# Lab assays follow the measures: columns v106 .. v304.
ASSAY_FIRST, ASSAY_LAST = 106, 304
# Genotype markers follow the assays: element k (1-based) of pred3 is marker V(304 + k).
N_MARKERS = 44_850
MARKER_OFFSET = 304

OUTCOMES = [f"o{i}" for i in range(1, N_OUTCOMES + 1)]
MEASURES = [f"v{i}" for i in range(1, N_MEASURES + 1)]
ASSAYS = [f"v{i}" for i in range(ASSAY_FIRST, ASSAY_LAST + 1)]
CATEGORICAL = ["gender", "age"]


def _doubles(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType(), True) for n in names]


ID = T.StructField("id", T.LongType(), True)

SCHEMAS: dict[str, T.StructType] = {
    "demo": T.StructType([ID, T.StructField("gender", T.StringType(), True), T.StructField("age", T.StringType(), True)]),
    "outcome": T.StructType([ID, *_doubles(OUTCOMES)]),
    "pred": T.StructType([ID, *_doubles(MEASURES)]),
    "pred2": T.StructType([ID, *_doubles(ASSAYS)]),
    "pred3": T.StructType([ID, T.StructField("features", T.ArrayType(T.DoubleType(), True), True)]),
}

DATABASE_TABLES = ("demo", "outcome", "pred")
LAB_TABLES = ("pred2", "pred3")
# Names the study database uses for its own bookkeeping tables, which are never loaded.
SYSTEM_TABLE_PREFIXES = ("sqlite_",)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one study table with its declared schema."""
    if name == "pred3":
        read_wide_rows(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the datasets stored under ``root``, through the cluster file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    names = []
    for status in fs.listStatus(path):
        base = status.getPath().getName()
        if base.endswith(".parquet"):
            names.append(base[: -len(".parquet")])
    return sorted(names)


def is_system_table(name: str) -> bool:
    return name.startswith(SYSTEM_TABLE_PREFIXES)


def database_tables(spark: SparkSession, root: str) -> list[str]:
    """The study database's tables present under ``root``, system tables skipped."""
    present = [n for n in list_tables(spark, root) if not is_system_table(n)]
    return [n for n in DATABASE_TABLES if n in present]


def load_tables(spark: SparkSession, root: str, names=DATABASE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
