"""Batch and stream readers for the raw topic archives and table dumps.

A topic archive holds one row per delivered record, shaped like a Kafka source:
``topic, kafka_partition, kafka_offset, msg_key, msg_value, msg_ts``. An archive
may hold the same record twice (same topic, partition and offset); those exact
repeats are removed by ``distinct_records``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str, topic: str | None = None) -> DataFrame:
    """Read a topic archive; ``topic`` keeps one topic (the filter reaches the scan)."""
    df = read_table(spark, data_dir, name)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return df


def distinct_records(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per (topic, partition, offset): exact repeats of a record count once.

    Copies of a record are equal in every column, so this is a ``distinct``
    over the record id and ``columns`` (all columns when None). Projecting
    first keeps the shuffle to the columns a job reads, and a distinct with no
    aggregate functions plans as a hash aggregate with a map-side step, so a
    record repeated many times is collapsed before the shuffle.
    """
    if columns is None:
        return df.distinct()
    keep = [c for c in RECORD_ID if c in df.columns] + [c for c in columns if c not in RECORD_ID]
    return df.select(*keep).distinct()


def read_topic_stream(spark: SparkSession, path: str | None, topic: str | None = None,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet",
                      kafka_options: dict[str, str] | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic from its earliest record.

    ``fmt="kafka"`` subscribes to a broker (``kafka_options`` holds the bootstrap
    servers and topics; ``startingOffsets`` defaults to earliest) and renames the
    Kafka columns to the archive's. Otherwise ``path`` is an archive folder or a
    single file, read as a file stream with the archive schema. A batch then takes
    ``max_files_per_trigger`` files at most, or as many as fit into
    ``max_bytes_per_trigger``, but at least one.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(kafka_options or {})}
        df = (spark.readStream.format("kafka").options(**opts).load()
              .select(F.col("topic"), F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("msg_ts")))
    else:
        reader = spark.readStream.schema(RAW_TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        local = path.removeprefix("file:")
        if os.path.isfile(local):
            reader = reader.option("pathGlobFilter", os.path.basename(local))
            path = os.path.dirname(path)
        df = reader.format(fmt).load(path)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return df


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated."""
    return F.unix_millis(ts)


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                       partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a source table over JDBC as an initial snapshot, split on its key.

    ``partitions`` range queries over ``key`` between ``lower`` and ``upper``
    run in parallel, so no single task reads the whole table. Needs the
    database's JDBC driver on the classpath.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
