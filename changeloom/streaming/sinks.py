"""Idempotent table writes for micro-batches, and table generations.

A micro-batch may run twice (a retry after a failure). Every batch therefore
overwrites only what it owns - the ``batch_id=N`` folder of a table, or the
partitions it produced under dynamic partition overwrite - so a retry leaves
the same files as a single run. Derived tables that are rebuilt whole are
written as a new generation folder, and readers switch to it through a small
pointer file written last, so a table is never overwritten while being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.times import utc_date


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    line = reader.readLine()
    reader.close()
    return line


def overwrite_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``root/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def overwrite_partitions(df: DataFrame, root: str, partition_by: list[str], sort_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite).

    Rows are dealt to tasks in ranges of ``partition_by`` and ``sort_by``: a large
    partition is written by many tasks, and a task writes few partitions.
    """
    ordered = [*partition_by, *sort_by]
    (df.repartitionByRange(*ordered).sortWithinPartitions(*ordered)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(root))


def ensure_table(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Create an empty table at ``root`` if none exists, so readers always find one."""
    if not path_exists(spark, root):
        spark.createDataFrame([], schema).write.parquet(f"{root}/batch_id=-1")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``overwrite_batch`` without its ``batch_id`` column."""
    return spark.read.schema(schema).parquet(root)


def new_generation(spark: SparkSession, root: str) -> tuple[int, str]:
    """The next generation number under ``root`` and its folder."""
    gens = [int(n.split("=", 1)[1]) for n in list_children(spark, root) if n.startswith("gen=")]
    g = max(gens) + 1 if gens else 0
    return g, f"{root}/gen={g}"


def publish_generation(spark: SparkSession, root: str, folder: str) -> None:
    """Point readers at a complete generation (written last, after all its tables)."""
    write_text(spark, f"{root}/CURRENT", folder)


def current_generation(spark: SparkSession, root: str) -> str:
    return read_text(spark, f"{root}/CURRENT")


def committed_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The numbers N of the committed ``prefix=N`` folders under ``root``, ascending.

    A folder counts once its write committed (Spark leaves ``_SUCCESS``), so a
    reader never picks a generation that is still being written.
    """
    nums = sorted(int(n.split("=", 1)[1]) for n in list_children(spark, root) if n.startswith(prefix + "="))
    return [n for n in nums if path_exists(spark, f"{root}/{prefix}={n}/_SUCCESS")]


def latest_numbered(spark: SparkSession, root: str, prefix: str, below: int | None = None) -> int | None:
    """The highest committed ``prefix=N`` folder under ``root`` (below ``below``)."""
    return max((n for n in committed_numbers(spark, root, prefix) if below is None or n < below), default=None)


def with_event_date(df: DataFrame, ts_ms: str = "ts_ms") -> DataFrame:
    return df.withColumn("event_date", utc_date(F.col(ts_ms)))
