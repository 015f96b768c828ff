"""The second envelope format: ``{"before", "after", "updated"}`` changefeeds.

``updated`` is a decimal text (nanoseconds with a 10-digit logical part), held
as DECIMAL(38,10) and used as the version. Times are ISO text without a zone.
Resolved marks (``{"resolved": ...}``) carry no change and are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import parse_json_object, parsed_once
from changeloom.functions.keyed import latest_per_key
from changeloom.spec import DEVICES, TableSpec

VERSION_TYPE = T.DecimalType(38, 10)
ISO_NO_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def _envelope_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([
        T.StructField("before", spec.image_text_schema()),
        T.StructField("after", spec.image_text_schema()),
        T.StructField("updated", T.StringType()),
    ])


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def _times_ok(image: Column, spec: TableSpec) -> Column:
    checks = [image[c].isNull() | (image[c].rlike(ISO_NO_ZONE) & _typed(image[c], t).isNotNull())
              for c, t in spec.columns if isinstance(t, T.TimestampNTZType)]
    ok = reduce(lambda a, b: a & b, checks) if checks else F.lit(True)
    return image.isNull() | ok


def _valid_changes(records: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid changefeed records with ``updated``, ``op``, both images as text in ``e``, and ``keep``.

    Valid: a JSON object whose ``updated`` casts to DECIMAL(38,10), with a
    non-null image holding the key and ISO times without zone. ``op`` is 'c'
    without a before-image, 'd' without an after-image, else 'u'.
    """
    env, is_object = parse_json_object(F.col("msg_value"), _envelope_schema(spec))
    staged = parsed_once(records.filter(F.col("msg_value").isNotNull()),
                         F.struct(env.alias("e"), is_object.alias("ok")), "_p",
                         ["kafka_partition", "kafka_offset", *keep]).select(
        "kafka_partition", "kafka_offset", *keep, "_p.e", "_p.ok")
    before, after = F.col("e.before"), F.col("e.after")
    updated = F.col("e.updated").try_cast(VERSION_TYPE)
    key = spec.keys[0]
    has_key = (before.isNotNull() & before[key].isNotNull()) | (after.isNotNull() & after[key].isNotNull())
    valid = F.col("ok") & updated.isNotNull() & has_key & _times_ok(before, spec) & _times_ok(after, spec)
    op = F.when(before.isNull(), F.lit("c")).when(after.isNull(), F.lit("d")).otherwise(F.lit("u"))
    return staged.filter(valid).select("kafka_partition", "kafka_offset", updated.alias("updated"), op.alias("op"), "e", *keep)


def changefeed_parse(records: DataFrame, spec: TableSpec = DEVICES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed change rows from changefeed records; invalid records and resolved marks give none.

    The row image is the after-image, or the before-image of a delete. Text is kept as sent.
    """
    image = F.coalesce("e.after", "e.before")
    return _valid_changes(records, spec, keep).select(
        "kafka_partition", "kafka_offset", "updated", "op", *[_typed(image[c], t).alias(c) for c, t in spec.columns], *keep)


def changefeed_log(records: DataFrame, spec: TableSpec = DEVICES) -> DataFrame:
    """The same changes shaped like the change log of the other envelope format.

    ``ts_ms`` is ``updated`` in whole milliseconds, rounded down. ``updated`` stays
    beside it, since it also orders changes within a millisecond.
    """
    nanos = F.floor("updated")
    ts_ms = ((nanos - F.pmod(nanos, F.lit(1_000_000))) / 1_000_000).try_cast("bigint")
    images = [_typed(F.col(f"e.{side}")[c], t).alias(f"{side}_{c}") for side in ("before", "after") for c, t in spec.columns]
    return _valid_changes(records, spec).select(
        "kafka_partition", F.col("kafka_offset").alias("seq"), ts_ms.alias("ts_ms"), "updated", "op", *images)


def device_state(changes: DataFrame, spec: TableSpec = DEVICES) -> DataFrame:
    """Current rows: per key the change with the highest ``updated`` (then offset),
    hidden when it is a delete; ``version`` is that ``updated``."""
    payload = ["op", "updated"] + [c for c in spec.names if c not in spec.keys]
    won = latest_per_key(changes, list(spec.keys), [F.col("updated"), F.col("kafka_offset"), F.col("kafka_partition")],
                         payload)
    return (won.filter(F.col("op") != "d")
            .select(*spec.names, F.col("updated").alias("version")))


def epoch_micros_ntz(ts: Column) -> Column:
    """Epoch microseconds of a TIMESTAMP_NTZ read as UTC (independent of the session zone)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def micros_to_ntz(us: Column) -> Column:
    """Inverse of ``epoch_micros_ntz``."""
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wire_encode(changes: DataFrame, spec: TableSpec = DEVICES) -> DataFrame:
    """Wire values: timestamps as epoch microseconds, the decimal version as DOUBLE."""
    times = [c for c, t in spec.columns if isinstance(t, T.TimestampNTZType)]
    return changes.select("kafka_partition", "kafka_offset", *spec.keys,
                          *[epoch_micros_ntz(F.col(c)).alias(f"{c}_us") for c in times],
                          F.col("updated").cast("double").alias("updated_double"))
