"""Operators on raw topic records: tombstones, copies, plain JSON topics,
message keys and partitions, routing and publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import parse_json_object, typed

RAW_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "msg_ts"]

#: The part of a change envelope that names its source table.
SOURCE_TABLE = T.StructType([T.StructField("source", T.StructType([
    T.StructField("schema", T.StringType()), T.StructField("table", T.StringType())]))])


def tombstone_filter(records: DataFrame) -> DataFrame:
    """Drop tombstones (NULL value); an empty value is not a tombstone."""
    return records.filter(F.col("msg_value").isNotNull())


def dedupe_records(records: DataFrame) -> DataFrame:
    """Keep the first delivery of each (topic, key, value), NULL key equal to NULL.

    Groups on a SHA-256 of key and value so the shuffle key stays small, and
    keeps the copy with the lowest (partition, offset) through a partial
    aggregate, so a value re-sent many times is collapsed map-side.
    """
    h = F.sha2(F.concat_ws("\u0000", F.coalesce(F.col("msg_key"), F.lit("")),
                           F.col("msg_key").isNull().cast("string"), F.col("msg_value")), 256)
    first = F.min(F.struct("kafka_partition", "kafka_offset", "msg_ts", "msg_key", "msg_value"))
    return (records.filter(F.col("msg_value").isNotNull())
            .groupBy("topic", h.alias("_h")).agg(first.alias("_f"))
            .select("topic", *[F.col("_f")[c].alias(c) for c in RAW_COLUMNS[1:]]))


def json_topic_scan(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode a plain JSON topic: record position and key plus typed fields.

    Fields are read as text and cast, so quoted numbers cast; a value that is
    not a JSON object, or a field missing, null or not castable, gives NULL.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed, _ = parse_json_object(F.col("msg_value"), text)
    fields = [typed(parsed[f.name], f.dataType).alias(f.name)
              for f in schema.fields]
    return records.select("kafka_partition", "kafka_offset", "msg_key", "msg_ts", *fields)


def json_value(cols: list[Column | str]) -> Column:
    """A JSON object of ``cols`` with NULL fields written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def publish_messages(rows: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Rows as keyed JSON messages: ``msg_key`` {key...}, ``msg_value`` {value_cols...}."""
    return rows.select(json_value(keys).alias("msg_key"), json_value(value_cols).alias("msg_value"))


def write_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Write messages to a folder (UTF-8 JSON text in ``msg_key``/``msg_value``)
    or, with ``fmt="kafka"``, to a topic named in ``options``."""
    if fmt == "kafka":
        (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").options(**(options or {})).save())
    else:
        messages.write.mode("errorifexists").format(fmt).save(target)


def change_key(log: DataFrame) -> Column:
    """The key a change belongs to: the after-image id, or the before-image id of a delete."""
    return F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("after_id"))


def key_messages(log: DataFrame, partitions: int = 4) -> DataFrame:
    """Key each change and assign an output partition from its key's hash.

    Equal keys share an output partition. The result is ordered by
    (output partition, seq): a range-partitioned sort, so the ordering work is
    spread over many tasks however few output partitions there are.
    """
    key = F.to_json(F.struct(change_key(log).alias("id")))
    keyed = log.select("kafka_partition", "seq", key.alias("msg_key"))
    part = F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int")
    return keyed.withColumn("out_partition", part).orderBy("out_partition", "seq", "kafka_partition")


def per_key_order(messages: DataFrame, key: str = "msg_key", order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Lay out messages for parallel publishing: every key in one task, in order.

    A producer task writes its rows in sequence, so hash-partitioning on the
    key and sorting within each task keeps each key's messages ordered in its
    topic partition while many tasks publish at once.
    """
    return messages.repartition(key).sortWithinPartitions(key, *order)


def route_changes(records: DataFrame, include: list[str], prefix: str) -> DataFrame:
    """Keep records whose source ``schema.table`` is listed; name the topic ``prefix.schema.table``."""
    parsed, _ = parse_json_object(F.col("msg_value"), SOURCE_TABLE)
    src = parsed["source"]
    qualified = F.concat_ws(".", src["schema"], src["table"])
    return (records.filter(F.col("msg_value").isNotNull())
            .withColumn("_q", F.when(src["schema"].isNotNull() & src["table"].isNotNull(), qualified))
            .filter(F.col("_q").isin(include))
            .select(F.concat_ws(".", F.lit(prefix), F.col("_q")).alias("topic"),
                    "kafka_partition", "kafka_offset", "msg_key", "msg_value"))
