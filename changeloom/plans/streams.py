"""Streaming jobs run to completion over a topic archive.

Each job streams the archive file of ``data_dir`` from its first record with
an ``availableNow`` trigger (every record available now, then stop), writes
its tables and checkpoint under a fresh folder of the session's checkpoint
root, and returns the resulting table read back as a batch DataFrame. Run
again with the same folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import changelog as cl
from changeloom.operators import monitoring as mon
from changeloom.operators import topics as tp
from changeloom.operators import versions as vr
from changeloom.plans.changes import CHANGES
from changeloom.plans.dumps import dump
from changeloom.plans.topics import PLAIN, PLAIN_SCHEMA, TOPIC_TABLES
from changeloom.session import new_work_dir
from changeloom.sources import read_table, read_topic_stream, table_path
from changeloom.spec import POSTS, POSTS_ADDED, spec_from_declarations
from changeloom.streaming import jobs, sinks


#: Archive bytes in one batch. Each batch has fixed costs, so their number follows the data, not how many files hold it.
BATCH_BYTES = 512 << 20


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_table(spark: SparkSession, data_dir: str, table: str, topic: str | None = None) -> DataFrame:
    return read_topic_stream(spark, table_path(data_dir, table), topic=topic, max_bytes_per_trigger=BATCH_BYTES)


def change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both change topics landed once per record from the earliest offset."""
    work = new_work_dir(spark, "change_archive")
    run_to_end(jobs.land_records(stream_table(spark, data_dir, CHANGES), f"{work}/records", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/records").drop("batch_id")


def topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain id topic appended to a table, one row per record with a usable id."""
    work = new_work_dir(spark, "id_samples_table")

    def decode(df: DataFrame) -> DataFrame:
        rows = tp.json_topic_scan(df, PLAIN_SCHEMA)
        return rows.filter(F.col("id").isNotNull()).select("id", "kafka_partition", "kafka_offset", "msg_ts")

    run_to_end(jobs.materialized_view(stream_table(spark, data_dir, PLAIN), decode, f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").drop("batch_id")


def materialized_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user transformation (here: the posts change-log view) applied to each new batch."""
    work = new_work_dir(spark, "posts_log_view")
    stream = stream_table(spark, data_dir, CHANGES, POSTS.topic)
    run_to_end(jobs.materialized_view(stream, lambda df: cl.changelog_flatten(df, POSTS),
                                f"{work}/table", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/table").drop("batch_id")


def changelog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "posts_changelog")
    run_to_end(jobs.append_change_log(stream_table(spark, data_dir, CHANGES, POSTS.topic), POSTS, f"{work}/log",
                                f"{work}/rejects", f"{work}/checkpoint"))
    return jobs.read_change_log(spark, POSTS, f"{work}/log")


def replicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole posts replication as one restartable stream; returns the current state."""
    work = new_work_dir(spark, "posts_replication")
    run_to_end(jobs.replicate(stream_table(spark, data_dir, CHANGES, POSTS.topic), POSTS, f"{work}/tables",
                        f"{work}/checkpoint"))
    return jobs.current_state_of(spark, POSTS, f"{work}/tables", view="posts_current")


def char_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "posts_char_counts")
    run_to_end(jobs.maintain_char_counts(stream_table(spark, data_dir, CHANGES, POSTS.topic), POSTS,
                                   dump(spark, data_dir, 1), f"{work}/tables", f"{work}/checkpoint"))
    return jobs.read_char_counts(spark, f"{work}/tables")


def upsert_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "posts_replica")
    initial = vr.snapshot_versions(dump(spark, data_dir, 1), POSTS, F.unix_millis("dumped_at"))
    run_to_end(jobs.upsert_replica(stream_table(spark, data_dir, CHANGES, POSTS.topic), POSTS, initial,
                             f"{work}/replica", f"{work}/checkpoint"))
    return jobs.read_replica(spark, POSTS, f"{work}/replica")


def device_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "device_table")
    run_to_end(jobs.sync_devices(stream_table(spark, data_dir, "device_changes"), f"{work}/devices", f"{work}/checkpoint"))
    return jobs.read_devices(spark, f"{work}/devices")


def before_image_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "posts_images")
    run_to_end(jobs.before_images(stream_table(spark, data_dir, CHANGES, POSTS.topic), POSTS, f"{work}/out",
                            f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out/rows").drop("batch_id")


def resume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that each consumer group has still to read, from its committed positions on.

    One stream reads the topics for all groups; each group then resumes from a checkpoint of its own.
    """
    work = new_work_dir(spark, "group_reads")
    positions = mon.committed_positions(read_table(spark, data_dir, "group_offsets"))
    streams = [stream_table(spark, data_dir, t).select("topic", "kafka_partition", "kafka_offset") for t in TOPIC_TABLES]
    run_to_end(jobs.deal_to_groups(reduce(DataFrame.unionByName, streams), positions, work))
    reads = spark.createDataFrame([], jobs.GROUP_RECORD)
    for group in [r.group_id for r in positions.select("group_id").distinct().orderBy("group_id").collect()]:
        taken, upto = jobs.take_records(spark, work, group)
        jobs.finish_records(spark, work, group, upto)
        reads = reads.unionByName(taken)
    return reads.select("group_id", "topic", "kafka_partition", "kafka_offset")


def rebuild_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh: log, versions and current state rebuilt from the retained raw records."""
    work = new_work_dir(spark, "posts_rebuild")
    records = read_table(spark, data_dir, CHANGES)
    rebuild_generation(spark, records, POSTS, work)
    return spark.read.parquet(f"{sinks.current_generation(spark, work)}/current")


def rebuild_generation(spark: SparkSession, records: DataFrame, spec, root: str) -> str:
    """Write log, version and current-state tables as a new generation, then publish it.

    The log and version tables use the replication layout (batch -1), so a
    replication stream restarted on this generation appends its batches beside
    them.
    """
    from changeloom.sources import distinct_records

    _, folder = sinks.new_generation(spark, root)
    # Dealing rows out in ranges reads them twice: once to find the ranges.
    log = cl.changelog_flatten(distinct_records(records.filter(F.col("topic") == spec.topic), ("msg_value",)), spec).persist()
    try:
        sinks.overwrite_partitions(sinks.with_event_date(log).withColumn("batch_id", F.lit(-1)), f"{folder}/log",
                                   ["event_date", "batch_id"], ["ts_ms", "seq"])
    finally:
        log.unpersist()
    log_back = jobs.read_change_log(spark, spec, f"{folder}/log").drop("event_date")
    vr.version_rows(log_back, spec).write.parquet(f"{folder}/versions/batch_id=-1")
    versions = spark.read.parquet(f"{folder}/versions").drop("batch_id")
    vr.current_state(versions, spec).write.parquet(f"{folder}/current")
    sinks.publish_generation(spark, root, folder)
    return folder


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen posts with its later declared columns and carry them into the current state.

    The stream first runs on the original spec; then the spec is widened from
    the column declarations, the retained raw records are parsed again into a
    new generation of wide tables, and the stream restarts on the wide spec.
    """
    work = new_work_dir(spark, "posts_widened")
    declared = read_table(spark, data_dir, "table_specs")
    wide = spec_from_declarations(declared, "posts", topic=POSTS.topic)
    wide = POSTS.widen([(c, wide.type_of(c)) for c in wide.names if c not in POSTS.names])
    stream = lambda: stream_table(spark, data_dir, CHANGES, POSTS.topic)
    run_to_end(jobs.replicate(stream(), POSTS, f"{work}/narrow", f"{work}/checkpoint"))
    raw = spark.read.parquet(f"{work}/narrow/raw").drop("batch_id")
    folder = rebuild_generation(spark, raw, wide, f"{work}/wide")
    run_to_end(jobs.replicate(stream(), wide, folder, f"{work}/checkpoint"))
    state = vr.current_state(spark.read.parquet(f"{folder}/versions").drop("batch_id"), wide)
    return state.select(*POSTS.names, "version", *[c for c, _ in POSTS_ADDED])
