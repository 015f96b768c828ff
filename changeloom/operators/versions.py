"""Version rows and the current state read from them.

Every create or update writes a live row from its after-image; every update or
delete writes a delete marker from its before-image. Both carry
``version = ts_ms``. The current state keeps, per key, the row with the highest
version, then the highest ``seq``, then a live row before a marker, and hides
keys whose winner is a marker. Late records therefore lose to newer versions
whatever their offset, and repeated records change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.functions.keyed import carry_before, latest_per_key
from changeloom.session import materialize
from changeloom.spec import TableSpec


def version_columns(spec: TableSpec) -> list[str]:
    return ["kafka_partition", "seq", *spec.names, "version", "deleted"]


def _image(spec: TableSpec, side: str) -> list[Column]:
    return [F.col(f"{side}_{c}").alias(c) for c in spec.names]


def _key_present(spec: TableSpec, side: str) -> Column:
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(f"{side}_{k}").isNotNull()
    return cond


def upsert_rows(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Live version rows from the after-image of each create or update."""
    return log.filter(F.col("op").isin("c", "u")).select(
        "kafka_partition", "seq", *_image(spec, "after"),
        F.col("ts_ms").alias("version"), F.lit(0).alias("deleted"))


def delete_rows(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Delete markers from the before-image of each update or delete with a key."""
    return log.filter(F.col("op").isin("d", "u") & _key_present(spec, "before")).select(
        "kafka_partition", "seq", *_image(spec, "before"),
        F.col("ts_ms").alias("version"), F.lit(1).alias("deleted"))


def version_rows(log: DataFrame, spec: TableSpec, version: str = "ts_ms") -> DataFrame:
    """Live rows and delete markers in one pass over the log, versioned by its column ``version``.

    Each log row yields an array of at most two structs that ``inline`` expands,
    so the log is read and decoded once rather than once per branch of a union.
    """
    live = F.when(F.col("op").isin("c", "u"),
                  F.struct(*_image(spec, "after"), F.lit(0).alias("deleted")))
    marker = F.when(F.col("op").isin("d", "u") & _key_present(spec, "before"),
                    F.struct(*_image(spec, "before"), F.lit(1).alias("deleted")))
    rows = F.filter(F.array(live, marker), lambda x: x.isNotNull())
    return (log.select("kafka_partition", "seq", F.col(version).alias("version"), F.inline(rows))
            .select(*version_columns(spec)))


def winner_order() -> list[Column]:
    """Ranking of version rows: version, then seq, then live before marker."""
    return [F.col("version"), F.col("seq"), (1 - F.col("deleted")), F.col("kafka_partition")]


def winning_rows(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """Each key's winning version row, live or marker, with all version columns."""
    payload = [c for c in version_columns(spec) if c not in spec.keys]
    won = latest_per_key(versions, list(spec.keys), winner_order(), payload)
    return won.select(*version_columns(spec))


def current_state(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows: each key's winner, hidden when it is a delete marker."""
    return (winning_rows(versions, spec).filter(F.col("deleted") == 0)
            .select(*spec.names, "version"))


def history(versions: DataFrame, spec: TableSpec, hot_rows: int = 100_000) -> DataFrame:
    """Every state that each row was in, with the versions from which and until which it held.

    Of the version rows of a key and version the last counts, live before marker.
    Neighbours with equal values form one stretch; a delete marker leaves a gap.
    ``valid_to`` is exclusive, and NULL for the state that still holds. Keys with
    more than ``hot_rows`` versions are read by several tasks.
    """
    keys = list(spec.keys)
    values = [c for c in spec.names if c not in keys]
    image = F.when(F.col("deleted") == 0, F.struct(*values)).alias("image")
    states = materialize(latest_per_key(versions, keys + ["version"], winner_order()[1:], ["deleted", *values])
                         .select(*keys, "version", image), "states")
    whole = {"width": 1 << 62, "hot_rows": hot_rows}
    before = carry_before(states, keys, F.col("version"), ["version"], F.struct("image"), out="_before", **whole)
    changed = ~F.col("_before.image").eqNullSafe(F.col("image"))
    turns = materialize(before.filter(changed).select(*keys, "version", "image", (-F.col("version")).alias("_back")),
                        "turns")
    ends = carry_before(turns, keys, F.col("_back"), ["_back"], F.col("version"), out="valid_to", **whole)
    return (ends.filter(F.col("image").isNotNull())
            .select(*keys, "image.*", F.col("version").alias("valid_from"), "valid_to")
            .select(*spec.names, "valid_from", "valid_to"))


def compact_versions(versions: DataFrame, spec: TableSpec, purge_before: int | None = None) -> DataFrame:
    """Drop superseded version rows, keeping one winner per key.

    Winning delete markers are kept so that a late, older change cannot bring a
    deleted key back; with ``purge_before`` the markers older than it are dropped.
    """
    won = winning_rows(versions, spec)
    if purge_before is not None:
        won = won.filter((F.col("deleted") == 0) | (F.col("version") >= F.lit(purge_before)))
    return won


def snapshot_versions(dump: DataFrame, spec: TableSpec, version: Column) -> DataFrame:
    """Rows of an initial dump as live version rows that any captured change beats.

    They take ``seq = -1`` and the dump time as version, so a change captured in
    the same millisecond still wins.
    """
    return dump.select(F.lit(None).cast("int").alias("kafka_partition"), F.lit(-1).cast("bigint").alias("seq"),
                       *[F.col(c) for c in spec.names], version.alias("version"),
                       F.lit(0).alias("deleted"))


def snapshot_load(dump: DataFrame, spec: TableSpec, ts_ms: Column) -> DataFrame:
    """Rows of an initial dump as create events shaped like change-log rows."""
    return dump.select(
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(-1).cast("bigint").alias("seq"),
        ts_ms.alias("ts_ms"), F.lit("c").alias("op"),
        *[F.lit(None).cast(t).alias(f"before_{c}") for c, t in spec.columns],
        *[F.col(c).cast(t).alias(f"after_{c}") for c, t in spec.columns])


def conform_not_null(versions: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split version rows into (kept, rejected).

    Rows with a NULL key are rejected. In kept rows, NULL non-key values take
    their type's default: '' for text, 0 for numbers, false for booleans.
    """
    from pyspark.sql import types as T

    defaults = {T.StringType: "", T.LongType: 0, T.IntegerType: 0, T.BooleanType: False, T.DoubleType: 0.0}
    has_key = F.lit(True)
    for k in spec.keys:
        has_key = has_key & F.col(k).isNotNull()
    cols = []
    for c in version_columns(spec):
        if c in spec.names and c not in spec.keys:
            dtype = spec.type_of(c)
            cols.append(F.coalesce(F.col(c), F.lit(defaults[type(dtype)]).cast(dtype)).alias(c))
        else:
            cols.append(F.col(c))
    return versions.filter(has_key).select(*cols), versions.filter(~has_key)


def recently_changed(state: DataFrame, spec: TableSpec, n: int = 100) -> DataFrame:
    """The ``n`` most recently changed current rows, ranked newest first.

    ``orderBy(...).limit(n)`` plans as a top-n per task followed by a single
    merge of at most ``n`` rows per task, never a full sort.
    """
    from pyspark.sql import Window

    top = state.orderBy(F.col("version").desc(), *[F.col(k).asc() for k in spec.keys]).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("version").desc(), *[F.col(k).asc() for k in spec.keys]))
    return top.select(rank.cast("int").alias("rank"), *spec.names, "version")
