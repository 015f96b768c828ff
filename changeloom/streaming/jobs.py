"""Streaming jobs over change topics.

Each function takes a streaming DataFrame of raw records (see
``sources.read_topic_stream``), output folders and a checkpoint folder, and
returns the started ``StreamingQuery``. Nothing is dropped by a watermark: late
changes lose to newer versions when the state is read instead.

Exact repeats of a record (same topic, partition and offset) land once, however
late they come (see ``streaming.landed``). Tables that keep the last change of each
key need no such care, since a repeat changes nothing there. Each micro-batch
overwrites only its own output, so a retried batch changes nothing either.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeloom.functions.envelope import decode_changes, log_columns
from changeloom.operators import charcount as cc
from changeloom.operators import versions as vr
from changeloom.operators.changefeed import changefeed_parse
from changeloom.operators.changelog import changelog_with_wire_op
from changeloom.operators.images import before_image, changefeed_messages, last_images
from changeloom.operators.monitoring import records_to_read
from changeloom.sources.tables import RAW_TOPIC_SCHEMA, RECORD_ID
from changeloom.spec import DEVICES, TableSpec
from changeloom.streaming import merge as mg
from changeloom.streaming import sinks
from changeloom.streaming.landed import new_records


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ---------------------------------------------------------------------------
# Landing and appending


def _per_batch(stream: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool) -> StreamingQuery:
    return _start(stream.writeStream.foreachBatch(run), checkpoint, available_now)


def _stored_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids and batch of the records in a table written batch by batch, which may not exist yet."""
    schema = T.StructType([*[f for f in RAW_TOPIC_SCHEMA if f.name in RECORD_ID], T.StructField("batch_id", T.IntegerType())])
    return (spark.read.schema(schema).parquet(root) if sinks.path_exists(spark, root) else spark.createDataFrame([], schema))


def land_records(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The raw archive: each record once, columns unchanged (tombstones and junk kept)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        with new_records(batch, batch_id, checkpoint, lambda: _stored_ids(batch.sparkSession, target)) as new:
            sinks.overwrite_batch(new, target, batch_id)

    return _per_batch(stream, run, checkpoint, available_now)


def materialized_view(stream: DataFrame, transform: Callable[[DataFrame], DataFrame] | str, target: str,
                      checkpoint: str, available_now: bool = True, view: str = "new_rows",
                      records: bool = True) -> StreamingQuery:
    """Apply a query to each batch of newly arrived rows and append its result to ``target``.

    ``transform`` is a DataFrame function, or SQL text that reads the new rows
    from the temporary view ``view``. The query may be any batch query; an aggregate,
    say, is one over the new rows. If they are ``records`` of a topic, each counts
    once, however often it is delivered. Their ids are kept beside the checkpoint, as the
    result need not hold them.
    """
    ids = f"{checkpoint}/landed/ids"

    def query(rows: DataFrame, batch_id: int) -> None:
        if isinstance(transform, str):
            rows.createOrReplaceTempView(view)
            rows = rows.sparkSession.sql(transform)
        else:
            rows = rows.transform(transform)
        sinks.overwrite_batch(rows, target, batch_id)

    def run(batch: DataFrame, batch_id: int) -> None:
        if not records:
            return query(batch, batch_id)
        with new_records(batch, batch_id, checkpoint, lambda: _stored_ids(batch.sparkSession, ids)) as new:
            sinks.overwrite_batch(new.select(*RECORD_ID), ids, batch_id)
            query(new, batch_id)

    return _per_batch(stream, run, checkpoint, available_now)


def log_schema(spec: TableSpec) -> T.StructType:
    """Columns of a stored change log. Reading with them works while the log is still empty."""
    own = {"kafka_partition": T.IntegerType(), "seq": T.LongType(), "ts_ms": T.LongType(), "op": T.StringType()}
    fields = [T.StructField(c, own[c] if c in own else spec.type_of(c.split("_", 1)[1])) for c in log_columns(spec)]
    return T.StructType([*fields, T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.IntegerType())])


def create_change_log(spark: SparkSession, spec: TableSpec, log_root: str) -> None:
    """Create an empty change log unless one is there."""
    if not sinks.path_exists(spark, log_root):
        spark.createDataFrame([], log_schema(spec)).write.partitionBy("event_date", "batch_id").parquet(log_root)


def read_change_log(spark: SparkSession, spec: TableSpec, log_root: str) -> DataFrame:
    """The change log stored under ``log_root``, with each change's ``event_date``."""
    return spark.read.schema(log_schema(spec)).parquet(log_root).drop("batch_id")


def _logged_ids(spark: SparkSession, spec: TableSpec, log_root: str) -> DataFrame:
    """Ids and batch of the records in a change log."""
    return spark.read.schema(log_schema(spec)).parquet(log_root).select(
        F.lit(spec.topic).alias("topic"), "kafka_partition", F.col("seq").alias("kafka_offset"), "batch_id")


def _decoded(new: DataFrame, spec: TableSpec) -> DataFrame:
    """The decoded records but for tombstones; only invalid ones keep their ``msg_value``, so that caching them costs little."""
    decoded = decode_changes(new.filter(F.col("msg_value").isNotNull()), spec, keep=("msg_value",))
    return decoded.withColumn("msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value")))


def append_change_log(stream: DataFrame, spec: TableSpec, log_root: str, rejects_root: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append valid changes to a log partitioned by event date, sorted by ts_ms.

    Invalid records go to the quarantine table with their reason. Each batch
    writes partitions ``event_date=D/batch_id=N`` through dynamic overwrite, so
    late changes land under their own date and a retry replaces its own files.
    """
    create_change_log(stream.sparkSession, spec, log_root)

    def run(batch: DataFrame, batch_id: int) -> None:
        # A tombstone leaves nothing in either table, and neither does its repeat.
        stored = lambda: _logged_ids(batch.sparkSession, spec, log_root).unionByName(
            _stored_ids(batch.sparkSession, rejects_root).withColumn("topic", F.lit(spec.topic)))
        with new_records(batch, batch_id, checkpoint, stored) as new:
            append(new, batch_id)

    def append(new: DataFrame, batch_id: int) -> None:
        decoded = _decoded(new, spec).persist()
        try:
            log = sinks.with_event_date(decoded.filter(F.col("reason").isNull()).select(*log_columns(spec)))
            sinks.overwrite_partitions(log.withColumn("batch_id", F.lit(batch_id)), log_root,
                                       ["event_date", "batch_id"], ["ts_ms", "seq"])
            rejects = decoded.filter(F.col("reason").isNotNull()).select(
                "kafka_partition", F.col("seq").alias("kafka_offset"), "msg_value", "reason")
            sinks.overwrite_batch(rejects, rejects_root, batch_id)
        finally:
            decoded.unpersist()

    return _per_batch(stream, run, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Replication


def replication_tables(root: str) -> dict[str, str]:
    return {n: f"{root}/{n}" for n in ("raw", "log", "rejects", "versions")}


def create_replication_tables(spark: SparkSession, spec: TableSpec, root: str) -> dict[str, str]:
    """Create the raw, log, quarantine and version tables if they are missing."""
    t = replication_tables(root)
    version_schema = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("seq", T.LongType())]
                                  + [T.StructField(c, dt) for c, dt in spec.columns]
                                  + [T.StructField("version", T.LongType()), T.StructField("deleted", T.IntegerType())])
    reject_schema = T.StructType([T.StructField("kafka_partition", T.IntegerType()),
                                  T.StructField("kafka_offset", T.LongType()),
                                  T.StructField("msg_value", T.StringType()), T.StructField("reason", T.StringType())])
    sinks.ensure_table(spark, t["raw"], RAW_TOPIC_SCHEMA)
    sinks.ensure_table(spark, t["rejects"], reject_schema)
    sinks.ensure_table(spark, t["versions"], version_schema)
    create_change_log(spark, spec, t["log"])
    return t


def replicate(stream: DataFrame, spec: TableSpec, root: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    """Raw records -> raw archive, change log, quarantine and version rows, per batch.

    Each batch is decoded once and cached while its four outputs are written.
    The current state is a view over the version table (``current_state_of``).
    """
    spark = stream.sparkSession
    t = create_replication_tables(spark, spec, root)

    def run(batch: DataFrame, batch_id: int) -> None:
        # A rebuilt generation has the changes of earlier batches in its log, but not in its raw archive.
        stored = lambda: _stored_ids(batch.sparkSession, t["raw"]).unionByName(
            _logged_ids(batch.sparkSession, spec, t["log"]))
        with new_records(batch, batch_id, checkpoint, stored) as new:
            write(new, batch_id)

    def write(new: DataFrame, batch_id: int) -> None:
        decoded = _decoded(new, spec).persist()
        try:
            sinks.overwrite_batch(new, t["raw"], batch_id)
            valid = decoded.filter(F.col("reason").isNull()).select(*log_columns(spec))
            log = sinks.with_event_date(valid).withColumn("batch_id", F.lit(batch_id))
            sinks.overwrite_partitions(log, t["log"], ["event_date", "batch_id"], ["ts_ms", "seq"])
            rejects = decoded.filter(F.col("reason").isNotNull()).select(
                "kafka_partition", F.col("seq").alias("kafka_offset"), "msg_value", "reason")
            sinks.overwrite_batch(rejects, t["rejects"], batch_id)
            sinks.overwrite_batch(vr.version_rows(valid, spec), t["versions"], batch_id)
        finally:
            decoded.unpersist()

    return _per_batch(stream, run, checkpoint, available_now)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version rows to read the state from: the latest compacted generation
    (if any) plus every batch written after the last batch it covers."""
    versions = spark.read.parquet(replication_tables(root)["versions"])
    compacted = f"{root}/compacted"
    gen = sinks.latest_numbered(spark, compacted, "covers")
    if gen is None:
        return versions.drop("batch_id")
    base = spark.read.parquet(f"{compacted}/covers={gen}")
    return base.unionByName(versions.filter(F.col("batch_id") > gen).drop("batch_id"))


def compact_replication(spark: SparkSession, spec: TableSpec, root: str, purge_before: int | None = None) -> int | None:
    """Compact the version table beside a running replication stream.

    Reads the committed batches up to the newest one present, keeps each key's
    winning row (delete markers included, older markers purged on request) and
    writes them as a new generation ``compacted/covers=N``. The batch folders
    are left in place, so the stream keeps appending and a reader never sees a
    table being overwritten. Returns the last batch covered.
    """
    t = replication_tables(root)
    batches = sorted(int(n.split("=", 1)[1]) for n in sinks.list_children(spark, t["versions"])
                     if n.startswith("batch_id="))
    # Only batches whose write has committed (marked by _SUCCESS) and every
    # batch before them: a batch still being written is left for next time.
    last = None
    for b in batches:
        if not sinks.path_exists(spark, f"{t['versions']}/batch_id={b}/_SUCCESS"):
            break
        last = b
    if last is None:
        return None
    previous = sinks.latest_numbered(spark, f"{root}/compacted", "covers")
    if previous is not None and previous >= last:
        return previous
    versions = spark.read.parquet(t["versions"])
    current = versions.filter(F.col("batch_id") <= last).drop("batch_id")
    if previous is not None:
        current = spark.read.parquet(f"{root}/compacted/covers={previous}").unionByName(
            versions.filter((F.col("batch_id") > previous) & (F.col("batch_id") <= last)).drop("batch_id"))
    vr.compact_versions(current, spec, purge_before).write.mode("overwrite").parquet(f"{root}/compacted/covers={last}")
    return last


def read_log(spark: SparkSession, spec: TableSpec, root: str) -> DataFrame:
    return read_change_log(spark, spec, replication_tables(root)["log"])


def current_state_of(spark: SparkSession, spec: TableSpec, root: str, view: str | None = None) -> DataFrame:
    """The current state over the replicated version table, optionally as a temp view."""
    state = vr.current_state(read_versions(spark, root), spec)
    if view:
        state.createOrReplaceTempView(view)
    return state


# ---------------------------------------------------------------------------
# Maintained character counts


def maintain_char_counts(stream: DataFrame, spec: TableSpec, base: DataFrame | None, root: str,
                         checkpoint: str, column: str = "text", available_now: bool = True) -> StreamingQuery:
    """Keep signed character counts of ``column`` from a change stream.

    Records with equal values count once. A copy has the capture time of the first,
    so a batch is compared with the stored value hashes of its own days alone.
    Each batch writes its deltas, then a new counts generation ``gen=N`` = the
    previous generation plus the deltas; a retried batch rebuilds the same
    generation from the same inputs.
    """
    spark = stream.sparkSession
    counts_root, deltas_root, seen_root = f"{root}/counts", f"{root}/deltas", f"{root}/seen"
    seen_schema = "value_hash string, event_date date, batch_id int"
    if not sinks.path_exists(spark, counts_root):
        start = cc.char_counts(base, column) if base is not None else \
            spark.createDataFrame([], "char_ string, count bigint")
        start.write.parquet(f"{counts_root}/gen=-1")

    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_changes(batch.filter(F.col("msg_value").isNotNull()), spec, keep=("msg_value",))
        valid = sinks.with_event_date(decoded.filter(F.col("reason").isNull()))
        # Equal values give equal rows, so these few columns can be made distinct by hashing, without sorting whole changes.
        log = valid.select(F.sha2("msg_value", 256).alias("value_hash"), "event_date", "op", f"before_{column}",
                           f"after_{column}").distinct().persist()
        new = log
        try:
            days = [r.event_date for r in log.select("event_date").distinct().collect()]
            if days and sinks.path_exists(spark, seen_root):
                seen = spark.read.schema(seen_schema).parquet(seen_root).filter(
                    F.col("event_date").isin(days) & (F.col("batch_id") < batch_id))
                new = log.join(seen.select("event_date", "value_hash"), ["event_date", "value_hash"], "left_anti").persist()
            sinks.overwrite_batch(cc.signed_char_totals(cc.signed_texts(new, column)), deltas_root, batch_id)
            sinks.overwrite_partitions(new.select("value_hash", "event_date", F.lit(batch_id).alias("batch_id")), seen_root,
                                       ["event_date", "batch_id"], [])
        finally:
            new.unpersist()
            log.unpersist()
        prev = sinks.latest_numbered(spark, counts_root, "gen", below=batch_id)
        previous = spark.read.parquet(f"{counts_root}/gen={prev}")
        fresh = spark.read.parquet(f"{deltas_root}/batch_id={batch_id}")
        total = (previous.unionByName(fresh).groupBy("char_").agg(F.sum("count").alias("count"))
                 .filter(F.col("count") != 0))
        total.write.mode("overwrite").parquet(f"{counts_root}/gen={batch_id}")

    return _per_batch(stream, run, checkpoint, available_now)


def read_char_counts(spark: SparkSession, root: str) -> DataFrame:
    g = sinks.latest_numbered(spark, f"{root}/counts", "gen")
    return spark.read.parquet(f"{root}/counts/gen={g}")


# ---------------------------------------------------------------------------
# Keyed upserts


def replica_columns(spec: TableSpec) -> tuple[list[str], list[str]]:
    """The key columns of a replica and its other columns."""
    keys = list(spec.keys)
    return keys, [c for c in vr.version_columns(spec) if c not in keys]


def replica_order() -> list[Column]:
    return [F.col("version"), F.col("seq"), 1 - F.col("deleted"), F.col("kafka_partition")]


def upsert_replica(stream: DataFrame, spec: TableSpec, initial: DataFrame, root: str, checkpoint: str,
                   fold_every: int = 10, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of changes into a keyed replica table, starting from ``initial``.

    ``initial`` holds version rows (see ``versions.snapshot_versions``). A change
    replaces a row only when it wins (higher version, then seq, then live).
    ``fold_every`` is the number of batches after which the table is written anew.
    """
    spark = stream.sparkSession
    keys, payload = replica_columns(spec)
    mg.init_target(spark, initial.select(*keys, *payload), root)

    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_changes(batch.filter(F.col("msg_value").isNotNull()), spec)
        log = decoded.filter(F.col("reason").isNull()).select(*log_columns(spec))
        mg.merge_batch(spark, vr.version_rows(log, spec), root, batch_id, keys, replica_order(), payload, fold_every)

    return _per_batch(stream, run, checkpoint, available_now)


def read_replica(spark: SparkSession, spec: TableSpec, root: str) -> DataFrame:
    keys, payload = replica_columns(spec)
    rows = mg.read_merged(spark, root, keys, replica_order(), payload)
    return rows.filter(F.col("deleted") == 0).select(*spec.names, "version")


def device_columns(spec: TableSpec) -> tuple[list[str], list[str]]:
    """The key columns of a device table and its other columns."""
    keys = list(spec.keys)
    return keys, [c for c in spec.names if c not in keys] + ["updated", "kafka_offset", "kafka_partition", "deleted"]


def device_order() -> list[Column]:
    return [F.col("updated"), F.col("kafka_offset"), F.col("kafka_partition")]


def sync_devices(stream: DataFrame, root: str, checkpoint: str, spec: TableSpec = DEVICES,
                 fold_every: int = 10, available_now: bool = True) -> StreamingQuery:
    """Keep a device table in sync from its changefeed; resolved marks are skipped.

    A change replaces a row only with a higher ``updated`` (then offset), so
    re-emitted and late records never overwrite newer rows; deletes stay as
    hidden markers.
    """
    spark = stream.sparkSession
    keys, payload = device_columns(spec)
    empty = spark.createDataFrame([], T.StructType(
        [T.StructField(c, t) for c, t in spec.columns] +
        [T.StructField("updated", T.DecimalType(38, 10)), T.StructField("kafka_offset", T.LongType()),
         T.StructField("kafka_partition", T.IntegerType()), T.StructField("deleted", T.IntegerType())]))
    mg.init_target(spark, empty.select(*keys, *payload), root)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = changefeed_parse(batch, spec).withColumn("deleted", (F.col("op") == "d").cast("int"))
        mg.merge_batch(spark, rows.select(*keys, *payload), root, batch_id, keys, device_order(), payload, fold_every)

    return _per_batch(stream, run, checkpoint, available_now)


def read_devices(spark: SparkSession, root: str, spec: TableSpec = DEVICES) -> DataFrame:
    keys, payload = device_columns(spec)
    rows = mg.read_merged(spark, root, keys, device_order(), payload)
    return rows.filter(F.col("deleted") == 0).select(*spec.names, F.col("updated").alias("version"))


# ---------------------------------------------------------------------------
# Before-images on an unbounded stream


def before_images(stream: DataFrame, spec: TableSpec, root: str, checkpoint: str, fold_every: int = 10,
                  available_now: bool = True, publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Rebuild before-images continuously; write the rows and publish keyed changefeed messages.

    The last image of every key is kept in a keyed table, as it was after each
    batch. A batch runs the batch operator on its own changes and the images from
    before it. Records must arrive in the order of their offsets, as a topic delivers them.

    Messages go to ``root/messages`` unless ``publish(messages, batch_id)`` sends them elsewhere.
    """
    spark = stream.sparkSession
    rows_root, table = f"{root}/rows", f"{root}/images"
    keys, order = list(spec.keys), [F.col("seq"), F.col("kafka_partition")]
    payload = [c for c in spec.names if c not in keys] + ["seq", "kafka_partition"]
    schema = T.StructType([*[T.StructField(c, spec.type_of(c)) for c in [*keys, *payload[:-2]]],
                           T.StructField("seq", T.LongType()), T.StructField("kafka_partition", T.IntegerType())])
    mg.init_target(spark, spark.createDataFrame([], schema), table)

    def stored_ids() -> DataFrame:
        ids = "kafka_partition int, seq long, batch_id int"
        rows = spark.read.schema(ids).parquet(rows_root) if sinks.path_exists(spark, rows_root) else spark.createDataFrame([], ids)
        return rows.withColumnRenamed("seq", "kafka_offset").withColumn("topic", F.lit(spec.topic))

    def run(batch: DataFrame, batch_id: int) -> None:
        with new_records(batch, batch_id, checkpoint, stored_ids) as new:
            before = mg.read_merged(spark, table, keys, order, payload, upto=batch_id - 1, schema=schema)
            images = before_image(changelog_with_wire_op(new, spec), spec, stored=before)
            sinks.overwrite_batch(images, rows_root, batch_id)
        done = spark.read.parquet(f"{rows_root}/batch_id={batch_id}")
        messages = changefeed_messages(done, spec)
        if publish:
            publish(messages, batch_id)
        else:
            sinks.overwrite_batch(messages, f"{root}/messages", batch_id)
        mg.merge_batch(spark, last_images(done, spec), table, batch_id, keys, order, payload, fold_every, schema)

    return _per_batch(stream, run, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Consumer groups


GROUP_RECORD = "topic string, kafka_partition int, kafka_offset long, group_id string"


def deal_to_groups(stream: DataFrame, positions: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Read the topics once and deal each record to all consumer groups that have still to read it.

    ``positions`` holds (group_id, topic, kafka_partition, position): a group gets the
    records from its position on. Each batch writes one folder per group, and a
    group takes them up from there in its own time (see ``take_records``).
    """
    checkpoint, ids, dealt = f"{root}/checkpoint", f"{root}/records", f"{root}/dealt"

    def run(batch: DataFrame, batch_id: int) -> None:
        with new_records(batch.select(*RECORD_ID), batch_id, checkpoint, lambda: _stored_ids(batch.sparkSession, ids)) as new:
            sinks.overwrite_batch(new, ids, batch_id)
            (records_to_read(positions, new).select(*RECORD_ID, "group_id")
             .write.mode("overwrite").partitionBy("group_id").parquet(f"{dealt}/batch_id={batch_id}"))

    return _per_batch(stream, run, checkpoint, available_now)


def take_records(spark: SparkSession, root: str, group: str) -> tuple[DataFrame, int]:
    """The records dealt to ``group`` since it last finished, and the batch to name in ``finish_records``."""
    done = sinks.latest_numbered(spark, _progress(root, group), "upto")
    batches = [n for n in sinks.committed_numbers(spark, f"{root}/dealt", "batch_id") if done is None or n > done]
    if not batches:
        return spark.createDataFrame([], GROUP_RECORD), -1 if done is None else done
    paths = [f"{root}/dealt/batch_id={n}" for n in batches]
    parts = [spark.read.schema(GROUP_RECORD).parquet(p).filter(F.col("group_id") == group) for p in paths]
    return reduce(DataFrame.unionByName, parts), batches[-1]


def finish_records(spark: SparkSession, root: str, group: str, batch_id: int) -> None:
    """Note that ``group`` has worked through all batches up to ``batch_id``; other groups are not touched."""
    done = spark.createDataFrame([(group, batch_id)], "group_id string, batch_id int")
    done.write.mode("overwrite").parquet(f"{_progress(root, group)}/upto={batch_id}")


def _progress(root: str, group: str) -> str:
    return f"{root}/progress/{quote(group, safe='')}"
