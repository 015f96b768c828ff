"""Keyed building blocks: winners per key, and ordered scans that resist hot keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order`` tuple.

    Written as ``max(struct(order..., payload...))``, an aggregate with a
    map-side partial step: a hot key is reduced to one row per map task before
    the shuffle, so no task receives all of its rows.
    """
    packed = F.struct(*[col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(p) for p in payload])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col("_w")[p].alias(p) for p in payload]))


# Positions (offsets, say) in one chunk of an ordered scan.
CHUNK_WIDTH = 1_000_000


def carry_before(df: DataFrame, keys: list[str], position: Column, order: list[str], value: Column,
                 how: str = "last", out: str = "_carry", width: int = CHUNK_WIDTH,
                 hot_rows: int | None = None) -> DataFrame:
    """For each row, fold ``value`` over the earlier rows of its key.

    ``how="last"`` gives the last non-null value among rows strictly before the
    row in ``order``; ``how="max"`` gives their maximum. ``position`` is a number
    that must not decrease along ``order`` within a key. Keys must not be NULL.

    A window over the key alone would send every row of a hot key to one task.
    Instead each key's rows are cut into chunks of ``width`` positions. Offsets
    are dense, so a chunk of them is bounded by itself. Where many rows may
    share a span of positions (times, say), ``hot_rows`` narrows the chunks of
    each key with more rows than that, at the price of one more aggregate.

    A partial aggregate summarises each chunk (only summaries cross the
    network), a small window over the summaries carries values across chunks,
    and the rows are shuffled once by (key, chunk): the join with the carried
    values and the row-level window both run on that partitioning.
    """
    if how not in ("last", "max"):
        raise ValueError(how)
    chunk_width = F.lit(width)
    if hot_rows is not None:
        n, span = F.count(F.lit(1)), F.max(position) - F.min(position) + 1
        hot = (df.groupBy(*keys).agg(n.alias("_n"), span.alias("_span")).filter(F.col("_n") > hot_rows)
               .select(*keys, F.greatest(F.lit(1), F.floor(F.col("_span") * hot_rows / F.col("_n"))).alias("_w")))
        df = df.join(hot, keys, "left")
        chunk_width = F.coalesce(F.col("_w"), chunk_width)
    group = keys + ["_chunk"]
    base = df.withColumn("_chunk", F.floor(position / chunk_width)).drop("_w").withColumn("_val", value)
    if how == "last":
        ordered = F.struct(*[F.col(o) for o in order])
        summary = base.groupBy(*group).agg(
            F.max(F.when(F.col("_val").isNotNull(), F.struct(ordered.alias("o"), F.col("_val").alias("v"))))["v"]
            .alias("_sv"))
        fold = lambda c, w: F.last(c, ignorenulls=True).over(w)
    else:
        summary = base.groupBy(*group).agg(F.max("_val").alias("_sv"))
        fold = lambda c, w: F.max(c).over(w)
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*[F.col(c).alias(f"_s_{c}") for c in group], fold(F.col("_sv"), across).alias("_in"))
    rows = base.repartition(*group)
    cond = reduce(lambda a, b: a & b, [rows[c] == carried[f"_s_{c}"] for c in group])
    joined = rows.join(carried, cond, "left").drop(*[f"_s_{c}" for c in group])
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if how == "last":
        result = F.coalesce(fold(F.col("_val"), within), F.col("_in"))
    else:
        result = F.greatest(fold(F.col("_val"), within), F.col("_in"))
    return joined.withColumn(out, result).drop("_chunk", "_val", "_in")
