"""Putting tables right after something went wrong.

* ``differing_rows``  rows of two snapshots that differ, joining only key ranges whose digests differ
* ``corrections``     changes that bring a replica in line with a fresh full dump while changes keep flowing
* ``undo_requests``   requests that take back what happened to a table between two moments
* ``purge_deleted``   raw change records without the content of rows that are gone
* ``fill_absent``     column defaults in place of values that a change did not carry
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.operators.snapshots import change_capture
from changeloom.operators.versions import winner_order
from changeloom.spec import TableSpec


def range_digests(rows: DataFrame, spec: TableSpec, key_range: Column) -> DataFrame:
    """Per key range: its number of rows and two digests of their values, whatever the order of the rows.

    A hash skips NULLs, so the places of the NULLs are hashed too.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in spec.names])
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), nulls, *spec.names)).alias(f"digest_{seed}") for seed in (1, 2)]
    return rows.groupBy(key_range.alias("key_range")).agg(F.count(F.lit(1)).alias("n"), *digests)


def differing_rows(old: DataFrame, new: DataFrame, spec: TableSpec, ts_ms: Column, key_range: Column) -> DataFrame:
    """The result of ``change_capture``, from a join of only those key ranges that differ.

    ``key_range`` is computed from the key and should hold some dozens of rows.
    Where both tables are stored in key order, a digest is nearly complete
    before the shuffle, so equal ranges cost one scan and no row of them moves.
    """
    before, after = (range_digests(t, spec, key_range).select("key_range", F.struct("n", "digest_1", "digest_2").alias(side))
                     for t, side in ((old, "old"), (new, "new")))
    differing = before.join(after, "key_range", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new"))).select("key_range")
    old, new = (t.withColumn("key_range", key_range).join(differing, "key_range", "left_semi") for t in (old, new))
    return change_capture(old, new, spec, ts_ms)


def corrections(winners: DataFrame, dump: DataFrame, spec: TableSpec, dumped_ms: Column, key_range: Column) -> DataFrame:
    """Changes, stamped with the dump's time, that a replica needs to agree with ``dump``.

    ``winners`` are the replica's winning version rows, delete markers included.
    Keys that changed at or after the dump's time are settled by that change.
    """
    live = winners.filter(F.col("deleted") == 0).select(*spec.names)
    settled = winners.filter(F.col("version") >= dumped_ms).select(*spec.keys)
    return differing_rows(live, dump.select(*spec.names), spec, dumped_ms, key_range).join(settled, list(spec.keys), "left_anti")


def as_log_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Changes found by comparing tables, as change-log rows that any captured change of the same time beats."""
    return changes.select(F.lit(None).cast("int").alias("kafka_partition"), F.lit(-1).cast("bigint").alias("seq"),
                          "ts_ms", "op", *spec.log_columns())


def states_at(versions: DataFrame, spec: TableSpec, moments: dict[str, int | None]) -> DataFrame:
    """Each key's row at several moments (epoch milliseconds, inclusive; None: now) in one pass.

    One struct column per moment, NULL where the key had no live row.
    """
    image = F.struct(*spec.names)
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(winner_order())], F.col("deleted"), image.alias("image"))

    def winner(at: int | None) -> Column:
        return F.max(ranked if at is None else F.when(F.col("version") <= at, ranked))

    won = versions.groupBy(*spec.keys).agg(*[winner(at).alias(name) for name, at in moments.items()])
    return won.select(*spec.keys, *[F.when(F.col(name)["deleted"] == 0, F.col(name)["image"]).alias(name) for name in moments])


KEEP_NULLS = {"ignoreNullFields": "false"}


def _json_of(row: Column, columns: list[str], wanted: Column | None = None) -> Column:
    """A JSON object of those ``columns`` of a struct for which ``wanted`` (an array of names) holds the name."""
    if wanted is None:
        return F.to_json(F.struct(*[row[c].alias(c) for c in columns]), KEEP_NULLS)
    members = [F.when(F.array_contains(wanted, c), F.regexp_extract(F.to_json(F.struct(row[c].alias(c)), KEEP_NULLS),
                                                                    r"(?s)^\{(.*)\}$", 1)) for c in columns]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def undo_requests(versions: DataFrame, spec: TableSpec, start_ms: int, end_ms: int) -> DataFrame:
    """Requests that take back all changes from ``start_ms`` to before ``end_ms``, one per row they left different.

    A row that has changed again since is a ``conflict`` and gets no request.
    Updates and deletes name the whole row as it stands, so that a request does
    nothing if the row changes before it runs.
    """
    rows = states_at(versions, spec, {"old": start_ms - 1, "bad": end_ms - 1, "now": None})
    old, bad, now = F.col("old"), F.col("bad"), F.col("now")
    action = (F.when(~now.eqNullSafe(bad), "conflict").when(bad.isNull(), "insert").when(old.isNull(), "delete")
              .otherwise("update"))
    changed = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(bad[c]), F.lit(c)) for c in spec.names]))
    found = rows.filter(~old.eqNullSafe(bad)).withColumn("action", action)
    values = (F.when(F.col("action") == "insert", _json_of(old, spec.names))
              .when(F.col("action") == "update", _json_of(old, spec.names, changed)))
    where = F.when(F.col("action").isin("update", "delete"), _json_of(now, spec.names))
    return found.select(*spec.keys, "action", where.alias("where_json"), values.alias("values_json"))


def purge_deleted(changes: DataFrame, live: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw records of valid changes, without the images of rows that are gone.

    ``changes`` are change-log rows with their ``topic``, ``msg_value`` and
    ``msg_ts``; ``live`` holds the keys of the rows that exist. A record stays
    if an image of a live row is left, and is keyed by the last such image.
    Only records that move a row to another key need both images looked up.
    """
    def key(side: str) -> Column:
        present = reduce(lambda a, b: a & b, [F.col(f"{side}_{k}").isNotNull() for k in spec.keys])
        return F.when(present, F.struct(*[F.col(f"{side}_{k}").alias(k) for k in spec.keys]))

    keyed = changes.select("topic", "kafka_partition", F.col("seq").alias("kafka_offset"), "msg_value", "msg_ts",
                           key("before").alias("old_key"), key("after").alias("new_key"))
    moved = F.coalesce(F.col("old_key") != F.col("new_key"), F.lit(False))
    known = live.select(F.struct(*spec.keys).alias("live_key"))
    stayed = (keyed.filter(~moved).withColumn("live_key", F.coalesce("new_key", "old_key"))
              .join(known, "live_key", "left_semi"))
    looked_up = (keyed.filter(moved)
                 .join(known.select(F.col("live_key").alias("old_key"), F.lit(True).alias("old_lives")), "old_key", "left")
                 .join(known.select(F.col("live_key").alias("new_key"), F.lit(True).alias("new_lives")), "new_key", "left"))
    old_gone, new_gone = F.col("old_lives").isNull(), F.col("new_lives").isNull()
    gone = F.when(old_gone, "before").when(new_gone, "after")
    blanked = F.to_json(F.transform_values(
        F.from_json("msg_value", "map<string, variant>"),
        lambda name, value: F.when(~name.eqNullSafe(gone), value)))
    kept = looked_up.filter(~(old_gone & new_gone)).withColumns({
        "msg_value": F.when(gone.isNull(), F.col("msg_value")).otherwise(blanked),
        "live_key": F.when(new_gone, F.col("old_key")).otherwise(F.col("new_key"))})
    columns = ["topic", "kafka_partition", "kafka_offset", F.to_json("live_key").alias("msg_key"), "msg_value", "msg_ts"]
    return stayed.select(*columns).unionByName(kept.select(*columns))


def fill_absent(changes: DataFrame, defaults: dict[str, Column], prefix: str = "after_") -> DataFrame:
    """``changes`` with ``defaults`` in the columns that the after-image in ``msg_value`` does not mention.

    A NULL that was sent stays NULL, so a message is looked into only where such a column is NULL.
    """
    sent = F.json_object_keys(F.get_json_object("msg_value", "$.after"))
    return changes.withColumns({
        prefix + c: F.when(F.col(prefix + c).isNull() & ~F.array_contains(sent, c), default).otherwise(F.col(prefix + c))
        for c, default in defaults.items()})


TIMES_AS_TEXT = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_as_json(columns: list[str]) -> Column:
    """A table row as one JSON object with all ``columns``, times as text in UTC."""
    return F.to_json(F.struct(*columns), TIMES_AS_TEXT)
