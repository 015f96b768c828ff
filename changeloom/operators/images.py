"""Rebuilding full before-images and converting to the changefeed envelope.

Each key keeps the last after-image it was given (kept after deletes). A
create stores its image; an update's before-image is the stored image of its
after-key (the incoming before-image is ignored) and then stores the new one;
a delete's before-image is the stored image of its before-key. Stored and
emitted images carry ``updated_at`` stamped with the change's ``ts_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.keyed import CHUNK_WIDTH, carry_before
from changeloom.spec import TableSpec


def effective_op(wire_op: Column, image_op: Column) -> Column:
    """The wire op with snapshot reads ('r') taken as creates; any other gives way to the images' own op."""
    return F.when(wire_op == "r", F.lit("c")).when(wire_op.isin("c", "u", "d"), wire_op).otherwise(image_op)


def before_image(log: DataFrame, spec: TableSpec, stamp: str = "updated_at",
                 width: int = CHUNK_WIDTH, stored: DataFrame | None = None) -> DataFrame:
    """Log rows with rebuilt before-images, after-images stamped with ``ts_ms``.

    ``log`` holds the change-log columns plus ``wire_op``. ``stored`` may hold the last
    image of each key from before the log (the spec's columns, and the seq and
    kafka_partition of its change). The per-key lookup is an ordered scan in chunks
    of ``width`` offsets (``functions.keyed.carry_before``), so a hot key spreads
    over tasks.
    """
    lookup = [f"_key_{k}" for k in spec.keys]
    stamped = F.struct(*[(F.col("ts_ms") if c == stamp else F.col(f"after_{c}")).alias(c) for c in spec.names])
    x = log.withColumn("op", effective_op(F.col("wire_op"), F.col("op")))
    x = x.withColumn("_image", F.when(F.col("op").isin("c", "u"), stamped))
    for k, name in zip(spec.keys, lookup):
        x = x.withColumn(name, F.when(F.col("op") == "d", F.col(f"before_{k}")).otherwise(F.col(f"after_{k}")))
    if stored is not None:
        earlier = stored.select("kafka_partition", "seq", F.struct(*spec.names).alias("_image"),
                                *[F.col(k).alias(name) for k, name in zip(spec.keys, lookup)])
        x = x.unionByName(earlier.join(x.select(*lookup).distinct(), lookup, "left_semi"), allowMissingColumns=True)
    x = carry_before(x, lookup, F.col("seq"), ["seq", "kafka_partition"], F.col("_image"), how="last", out="_stored",
                     width=width).filter(F.col("op").isNotNull())
    stored = F.col("_stored")

    def before_col(c: str) -> Column:
        on_delete = F.when(stored.isNotNull(), F.col("ts_ms") if c == stamp else stored[c]) \
            .otherwise(F.col("ts_ms") if c == stamp else (F.col(f"before_{c}") if c in spec.keys else F.lit(None)))
        return (F.when(F.col("op") == "u", stored[c])
                .when(F.col("op") == "d", on_delete)
                .otherwise(F.lit(None))).cast(spec.type_of(c)).alias(f"before_{c}")

    def after_col(c: str) -> Column:
        v = F.col("ts_ms") if c == stamp else F.col(f"after_{c}")
        return F.when(F.col("op") != "d", v).cast(spec.type_of(c)).alias(f"after_{c}")

    return x.select("kafka_partition", "seq", "ts_ms", "op",
                    *[before_col(c) for c in spec.names], *[after_col(c) for c in spec.names])


def last_images(images: DataFrame, spec: TableSpec) -> DataFrame:
    """The images that creates and updates leave under their key, from rows of ``before_image``."""
    return images.filter(F.col("op") != "d").select(*[F.col(f"after_{c}").alias(c) for c in spec.names], "seq", "kafka_partition")


def changefeed_messages(images: DataFrame, spec: TableSpec) -> DataFrame:
    """``before``/``after``/``updated`` messages from before-image rows, for the changefeed topic.

    Images are JSON objects with NULL fields kept; ``before`` is NULL for a create
    and ``after`` NULL for a delete; ``updated`` is ``ts_ms``. The message key holds
    the key columns.
    """
    before = F.when(F.col("op") != "c", F.struct(*[F.col(f"before_{c}").alias(c) for c in spec.names]))
    after = F.when(F.col("op") != "d", F.struct(*[F.col(f"after_{c}").alias(c) for c in spec.names]))
    keys = [F.when(F.col("op") == "d", F.col(f"before_{k}")).otherwise(F.col(f"after_{k}")).alias(k) for k in spec.keys]
    value = F.to_json(F.struct(before.alias("before"), after.alias("after"), F.col("ts_ms").alias("updated")),
                      {"ignoreNullFields": "false"})
    return images.select(F.to_json(F.struct(*keys)).alias("msg_key"), value.alias("msg_value"),
                         "kafka_partition", "seq")
