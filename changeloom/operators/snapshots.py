"""Comparing and writing whole table snapshots.

* ``change_capture``  net creates, updates and deletes between two snapshots,
                      with full before and after images.
* ``reconcile``       labels each differing key of a replica against its source.
* ``conform_to_spec`` casts a snapshot to declared column types for writing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.operators.changefeed import epoch_micros_ntz
from changeloom.spec import TableSpec


def change_capture(old: DataFrame, new: DataFrame, spec: TableSpec, ts_ms: Column) -> DataFrame:
    """Changes that turn ``old`` into ``new``, one per differing key.

    A full outer join on the key: 'c' for keys only in ``new``, 'd' for keys
    only in ``old``, 'u' where some column differs (NULL equal to NULL).
    """
    o = old.select(*[F.col(c).alias(f"before_{c}") for c in spec.names], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"after_{c}") for c in spec.names], F.lit(True).alias("_in_new"))
    cond = reduce(lambda a, b: a & b, [o[f"before_{k}"] == n[f"after_{k}"] for k in spec.keys])
    j = o.join(n, cond, "full_outer")
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}")) for c in spec.names])
    op = F.when(~in_old, F.lit("c")).when(~in_new, F.lit("d")).otherwise(F.lit("u"))
    keys = [F.coalesce(F.col(f"after_{k}"), F.col(f"before_{k}")).alias(k) for k in spec.keys]
    return (j.filter(~(in_old & in_new & same))
            .select(*keys, op.alias("op"), ts_ms.alias("ts_ms"),
                    *[f"before_{c}" for c in spec.names], *[f"after_{c}" for c in spec.names]))


def reconcile(expected: DataFrame, actual: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Keys that differ: 'missing' (expected only), 'extra' (actual only) or 'changed'."""
    e = expected.select(*[F.col(c).alias(f"e_{c}") for c in cols], F.lit(True).alias("_e"))
    a = actual.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_a"))
    cond = reduce(lambda x, y: x & y, [e[f"e_{k}"] == a[f"a_{k}"] for k in keys])
    j = e.join(a, cond, "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"e_{c}").eqNullSafe(F.col(f"a_{c}")) for c in cols])
    has_e, has_a = F.col("_e").isNotNull(), F.col("_a").isNotNull()
    status = F.when(~has_a, F.lit("missing")).when(~has_e, F.lit("extra")).otherwise(F.lit("changed"))
    return (j.filter(~(has_e & has_a & same))
            .select(*[F.coalesce(F.col(f"e_{k}"), F.col(f"a_{k}")).alias(k) for k in keys], status.alias("status")))


def conform_to_spec(rows: DataFrame, spec: TableSpec, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Rows with a key, in declared column order and types.

    Timestamps stored as epoch microseconds, or without a zone in UTC, become
    TIMESTAMP instants. A declared column that ``rows`` lacks takes its value in
    ``defaults``, or else NULL; NULLs in the columns it has stay NULL.
    """
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.keys])
    cols = []
    for c, t in spec.columns:
        if c not in rows.columns:
            cols.append((defaults or {}).get(c, F.lit(None)).cast(t).alias(c))
            continue
        value, src = F.col(c), rows.schema[c].dataType
        if isinstance(t, T.TimestampType) and isinstance(src, T.TimestampNTZType):
            value, src = epoch_micros_ntz(value), T.LongType()
        if isinstance(t, T.TimestampType) and isinstance(src, (T.LongType, T.IntegerType)):
            value = F.timestamp_micros(value)
        cols.append(value.cast(t).alias(c))
    return rows.filter(has_key).select(*cols)


def write_sorted(rows: DataFrame, path: str, keys: list[str], partitions: int | None = None) -> None:
    """Write ``rows`` as Parquet, range-partitioned and sorted by ``keys``.

    Files then cover disjoint key ranges, so key filters skip whole files and
    row groups.
    """
    n = partitions or rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    (rows.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(path))
