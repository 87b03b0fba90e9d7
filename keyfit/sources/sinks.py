"""Sinks: headed CSV files, numbered CSV files and staged tables.

CSV outputs are written by every task in parallel (a folder of part files, each
with the header), with ``NA`` for nulls; the latest complete copy counts.  Nothing is
funnelled through a single task.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root

OUTPUT_DIR_CONF = "keyfit.output.dir"


def output_path(spark: SparkSession, name: str) -> str:
    """A new folder for a job's named output; once complete, it replaces the output of earlier runs.

    ``latest_output`` finds it, in later sessions too.  No folder of another run is touched.
    """
    return _new_copy(f"{_lasting_root(spark)}/outputs/{name}")


def latest_output(spark: SparkSession, name: str) -> str:
    """Where the latest complete copy of a named output lies."""
    return _latest_copy(spark, f"{_lasting_root(spark)}/outputs/{name}")


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("nullValue", "NA").csv(path)


def number_rows(df: DataFrame, order_by: str, name: str = "row_number") -> DataFrame:
    """Number rows 1..n without gaps in ``order_by`` order, without a single-partition window.

    Rows are range-partitioned and sorted; each task numbers its own rows; the
    per-partition counts (one small row per partition) give each partition's offset.
    The partitioned rows are checkpointed first, so the partition of a row is fixed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, df.rdd.getNumPartitions())
    ranged = (
        df.repartitionByRange(parts, order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType())])

    def local_numbers(batches):
        seen = 0
        for pdf in batches:
            pdf = pdf.copy()
            pdf["_local"] = range(seen + 1, seen + 1 + len(pdf))
            seen += len(pdf)
            yield pdf

    numbered = ranged.mapInPandas(local_numbers, schema)
    counts = ranged.groupBy("_pid").count()
    offsets = counts.select(
        "_pid",
        (F.sum("count").over(_running()) - F.col("count")).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_pid").select(
        (F.col("_local") + F.col("_offset")).cast("long").alias(name), *[c for c in df.columns]
    )


def _running():
    from pyspark.sql import Window

    # The counts table has one row per partition, so this window is small.
    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def write_numbered_csv(df: DataFrame, path: str, order_by: str) -> None:
    """CSV with an unnamed leading row number, as written with row names: header ``"",id``."""
    numbered = number_rows(df, order_by)
    write_csv(numbered.withColumnRenamed("row_number", ""), path)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Store a prepared table under ``name`` and read it back; it replaces any earlier copy.

    Every copy is a folder of its own, whose name sorts by time.  The latest complete one is
    the table, in later sessions too, so readers never see half a copy and no folder of
    another run is removed.
    """
    spark = df.sparkSession
    df.write.parquet(_new_copy(f"{_lasting_root(spark)}/staged/{name}"))
    back = read_staged(spark, name)
    back.createOrReplaceTempView(name)
    return back


def read_staged(spark: SparkSession, name: str) -> DataFrame:
    """The latest complete copy of a staged table."""
    return spark.read.parquet(_latest_copy(spark, f"{_lasting_root(spark)}/staged/{name}"))


def _new_copy(folder: str) -> str:
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex}"


def _latest_copy(spark: SparkSession, name: str) -> str:
    folder = spark._jvm.org.apache.hadoop.fs.Path(name)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    copies = [status.getPath() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [str(p) for p in copies if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"nothing complete under {name}")
    return max(done)


def _lasting_root(spark: SparkSession) -> str:
    """A folder that outlives the session where the settings name one."""
    checkpoint_root(spark)
    own = spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or own
    return root.rstrip("/")
