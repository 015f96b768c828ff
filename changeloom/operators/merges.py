"""Merge-time transformations of signed or partial rows, run as batch jobs.

* ``sum_merge``           sums measures per key and drops all-zero keys.
* ``aggregate_merge``     re-aggregates stored partial aggregates.
* ``sign_collapse``       a -1 row cancels a +1 row of its key.
* ``versioned_collapse``  -1 and +1 rows cancel on equal key and version,
                          whatever order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.functions.keyed import carry_before
from changeloom.functions.times import utc_hour
from changeloom.spec import TableSpec

# Chunks of the version lookup: an hour of versions, less for keys with more rows than this.
CHUNK_MS = 3_600_000
HOT_KEY_ROWS = 1_000_000


def _has_before_key(spec: TableSpec):
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(f"before_{k}").isNotNull()
    return cond


def signed_rows(log: DataFrame, spec: TableSpec) -> DataFrame:
    """+1 rows (after-image) for creates and updates, -1 rows (before-image) for
    updates and deletes with a key; each with the change's ``seq``, ``ts_ms``
    and ``kafka_partition``."""
    img = lambda side: [F.col(f"{side}_{c}").alias(c) for c in spec.names]
    plus = F.when(F.col("op").isin("c", "u"), F.struct(*img("after"), F.lit(1).alias("sign")))
    minus = F.when(F.col("op").isin("u", "d") & _has_before_key(spec),
                   F.struct(*img("before"), F.lit(-1).alias("sign")))
    return log.select("kafka_partition", "seq", "ts_ms",
                      F.inline(F.filter(F.array(plus, minus), lambda x: x.isNotNull())))


def sum_merge(signed: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Sum each signed measure per key; keys whose sums are all zero vanish.

    ``measures`` maps output name -> input column (already signed, NULL as 0).
    """
    out = signed.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(n) for n, c in measures.items()])
    nonzero = None
    for n in measures:
        term = F.col(n) != 0
        nonzero = term if nonzero is None else (nonzero | term)
    return out.filter(nonzero)


def hourly_partials(rows: DataFrame, group: str, measure: str, ts_ms: str = "ts_ms") -> DataFrame:
    """Partial aggregates (n, total, min, max) per (hour of ``ts_ms``, group)."""
    hour = utc_hour(F.col(ts_ms))
    return rows.groupBy(hour.alias("hour"), F.col(group).alias(group)).agg(
        F.count(measure).alias("n"), F.sum(measure).alias("total"),
        F.min(measure).alias("min_v"), F.max(measure).alias("max_v"))


def merge_partials(partials: DataFrame, group: str) -> DataFrame:
    """Final aggregates from partials: sums of n and total, min of mins, max of maxes."""
    return (partials.groupBy(group).agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("total").cast("bigint").alias("total"),
        F.min("min_v").alias("min_counter"), F.max("max_v").alias("max_counter"))
        .withColumn("avg_counter", F.when(F.col("n") > 0, F.col("total").cast("double") / F.col("n"))))


def sign_collapse(signed: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, net = sum of signs; keys with net > 0 keep their latest +1 image."""
    payload = [c for c in spec.names if c not in spec.keys]
    latest_plus = F.max(F.when(F.col("sign") == 1, F.struct("seq", "kafka_partition", *payload)))
    out = signed.groupBy(*spec.keys).agg(F.sum("sign").cast("bigint").alias("net"), latest_plus.alias("_p"))
    return out.filter(F.col("net") > 0).select(*spec.keys, *[F.col("_p")[c].alias(c) for c in payload], "net")


def versioned_collapse(log: DataFrame, spec: TableSpec, width_ms: int = CHUNK_MS,
                       hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Cancel rows of opposite sign on equal (key, version).

    A -1 row carries the version of the +1 row it cancels: the latest +1 row of
    its key, by (version, seq), before the change itself. That as-of lookup runs
    as a chunked ordered scan, so a hot key is spread over many tasks.
    """
    signed = signed_rows(log, spec)
    rest = [c for c in spec.names if c not in spec.keys]
    plus = F.col("sign") == 1
    # +1 rows carry their own version; -1 rows are probes looking one up.
    scan = signed.select(
        *spec.keys, F.col("ts_ms").alias("t"), "seq", "kafka_partition",
        F.when(plus, 1).otherwise(0).alias("kind"), F.when(plus, F.col("ts_ms")).alias("pv"),
        *[F.when(plus, F.col(c)).alias(f"_img_{c}") for c in rest])
    scanned = carry_before(scan, list(spec.keys), F.col("t"),
                           ["t", "seq", "kind", "kafka_partition"], F.col("pv"), how="last", out="cancels",
                           width=width_ms, hot_rows=hot_rows)
    rows = scanned.filter((F.col("kind") == 1) | F.col("cancels").isNotNull()).select(
        *spec.keys, F.when(F.col("kind") == 1, F.col("pv")).otherwise(F.col("cancels")).alias("version"),
        F.when(F.col("kind") == 1, F.lit(1)).otherwise(F.lit(-1)).alias("sign"),
        "seq", "kafka_partition", *[f"_img_{c}" for c in spec.names if c not in spec.keys])
    payload = [f"_img_{c}" for c in spec.names if c not in spec.keys]
    latest_plus = F.max(F.when(F.col("sign") == 1, F.struct("seq", "kafka_partition", *payload)))
    out = rows.groupBy(*spec.keys, "version").agg(F.sum("sign").cast("bigint").alias("net"), latest_plus.alias("_p"))
    return out.filter(F.col("net") > 0).select(
        *spec.keys, *[F.col("_p")[f"_img_{c}"].alias(c) for c in spec.names if c not in spec.keys],
        "version", "net")
