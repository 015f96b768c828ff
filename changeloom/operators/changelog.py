"""From raw change records to the flat, typed change log.

The change log has one row per valid change: ``kafka_partition``, ``seq`` (the
record's offset), ``ts_ms`` (capture time), ``op`` derived from which images are
present, then ``before_<col>`` and ``after_<col>`` for every spec column.
Invalid records go to a quarantine set with the first check they failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import (
    decode_changes,
    envelope_schema,
    log_columns,
    parse_json_object,
    parsed_once,
    rounded_ms,
    typed,
)
from changeloom.spec import TableSpec


def changelog_flatten(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Valid records of ``records`` as change-log rows (tombstones and rejects dropped).

    ``records`` should already hold each record once (see
    ``sources.distinct_records``); producer re-sends stay separate rows.
    """
    decoded = decode_changes(records.filter(F.col("msg_value").isNotNull()), spec)
    return decoded.filter(F.col("reason").isNull()).select(*log_columns(spec))


def changelog_with_wire_op(records: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """The change log plus the envelope's own ``wire_op`` and any ``keep`` columns."""
    decoded = decode_changes(records.filter(F.col("msg_value").isNotNull()), spec, keep)
    return decoded.filter(F.col("reason").isNull()).select(*log_columns(spec), "wire_op", *keep)


def change_rejects(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Invalid non-tombstone records with the reason each failed.

    Together with ``changelog_flatten`` this covers every non-tombstone record
    exactly once.
    """
    decoded = decode_changes(records.filter(F.col("msg_value").isNotNull()), spec, keep=("msg_value",))
    return (decoded.filter(F.col("reason").isNotNull())
            .select("kafka_partition", F.col("seq").alias("kafka_offset"), "msg_value", "reason"))


def envelope_parse(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Envelopes with images kept as JSON text, the capture time and the wire op.

    Records that are not JSON objects or lack a numeric ``ts_ms`` give no row.
    """
    env, is_object = parse_json_object(F.col("msg_value"), envelope_schema(spec, image_as_text=True))
    staged = parsed_once(records.filter(F.col("msg_value").isNotNull()),
                         F.struct(env.alias("e"), is_object.alias("ok")), "_p",
                         ["kafka_partition", F.col("kafka_offset").alias("seq")]).select(
        "kafka_partition", "seq", "_p.e", "_p.ok")
    ts = rounded_ms(F.col("e.ts_ms"))
    return (staged.filter(F.col("ok") & ts.isNotNull())
            .select("kafka_partition", "seq", ts.alias("ts_ms"), F.col("e.op").alias("wire_op"),
                    F.col("e.before").alias("before"), F.col("e.after").alias("after")))


def op_classify(log_with_wire_op: DataFrame) -> DataFrame:
    """Count valid changes per (wire op, derived op) pair."""
    return log_with_wire_op.groupBy("wire_op", "op").agg(F.count(F.lit(1)).alias("changes"))


# Declared types of the source block of a change envelope. Numbers are BIGINT,
# everything else text.
SOURCE_FIELDS = (
    ("version", T.StringType()), ("connector", T.StringType()), ("name", T.StringType()),
    ("ts_ms", T.LongType()), ("snapshot", T.StringType()), ("db", T.StringType()),
    ("sequence", T.StringType()), ("schema", T.StringType()), ("table", T.StringType()),
    ("txId", T.LongType()), ("lsn", T.LongType()), ("xmin", T.LongType()),
)


def typed_envelope(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Valid changes as one nested, typed envelope struct per record.

    Validity is that of ``changelog_flatten`` under ``spec``; image fields beyond
    it, and the source block, are typed but never make a record invalid.
    """
    text = T.StructType([
        T.StructField("before", spec.image_text_schema()),
        T.StructField("after", spec.image_text_schema()),
        T.StructField("source", T.StructType([T.StructField(n, T.StringType()) for n, _ in SOURCE_FIELDS])),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.DoubleType()),
        T.StructField("transaction", T.StringType()),
    ])
    staged = parsed_once(records, F.from_json(F.col("msg_value"), text), "_parsed", ["kafka_partition", "kafka_offset"])
    parsed = F.col("_parsed")

    def image(side: str):
        img = parsed[side]
        return F.when(img.isNotNull(), F.struct(*[typed(img[c], t).alias(c) for c, t in spec.columns]))

    source = parsed["source"]
    envelope = F.struct(
        image("before").alias("before"), image("after").alias("after"),
        F.when(source.isNotNull(), F.struct(*[typed(source[n], t).alias(n) for n, t in SOURCE_FIELDS])).alias("source"),
        parsed["op"].alias("op"), rounded_ms(parsed["ts_ms"]).alias("ts_ms"),
        parsed["transaction"].alias("transaction"))
    return staged.select("kafka_partition", "kafka_offset", envelope.alias("envelope"))
