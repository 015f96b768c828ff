"""Jobs that combine the posts table dumps with its change topic: character
histograms, replicas from an initial load, point-in-time state, snapshot diffs
and reconciliation, typed table writes and compaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import ORIGIN, decode_changes, log_columns, typed
from changeloom.operators import changelog as cl
from changeloom.operators import charcount as cc
from changeloom.operators import merges as mg
from changeloom.operators import monitoring as mon
from changeloom.operators import snapshots as sn
from changeloom.operators import versions as vr
from changeloom.plans.changes import posts_log, posts_versions
from changeloom.session import materialize, new_work_dir
from changeloom.sources import read_table, read_topic
from changeloom.spec import POSTS, POSTS_ADDED, spec_from_declarations

DUMPS = "post_dumps"
WIDE_POSTS = POSTS.widen(list(POSTS_ADDED))


def dump(spark: SparkSession, data_dir: str, dump_id: int) -> DataFrame:
    return read_table(spark, data_dir, DUMPS).filter(F.col("dump_id") == dump_id)


def dump_time_ms(spark: SparkSession, data_dir: str, dump_id: int) -> Column:
    """Epoch milliseconds of a dump, as a scalar subquery (no join, no collect)."""
    return dump(spark, data_dir, dump_id).agg(F.max(F.unix_millis("dumped_at"))).scalar()


def char_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.char_explode(dump(spark, data_dir, 2), "text", ["id"])


def char_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.char_counts(dump(spark, data_dir, 2))


def _log_with_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes with their message value; the counts deduplicate on the value
    itself, which also removes exact repeats, so no record-level pass is needed."""
    records = read_topic(spark, data_dir, "change_events", POSTS.topic)
    return cl.changelog_with_wire_op(records, POSTS, keep=("msg_value",))


def char_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.char_counts_incremental(dump(spark, data_dir, 1), _log_with_value(spark, data_dir))


def char_counts_check(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """Maintained counts (changes captured by dump 2's time) against a recount of dump 2."""
    t = F.lit(as_of_ms) if as_of_ms is not None else dump_time_ms(spark, data_dir, 2)
    log = _log_with_value(spark, data_dir).filter(F.col("ts_ms") <= t)
    actual = cc.char_counts_incremental(dump(spark, data_dir, 1), log)
    return cc.char_counts_diff(cc.char_counts(dump(spark, data_dir, 2)), actual)


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dump(spark, data_dir, 1)
    return vr.snapshot_load(d, POSTS, F.unix_millis("dumped_at"))


def replica_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    initial = vr.snapshot_versions(dump(spark, data_dir, 1), POSTS, F.unix_millis("dumped_at"))
    return initial.unionByName(posts_versions(spark, data_dir, distinct=False))


def replica_with_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return vr.current_state(replica_versions(spark, data_dir), POSTS)


def state_as_of(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    t = F.lit(as_of_ms) if as_of_ms is not None else dump_time_ms(spark, data_dir, 2)
    return vr.current_state(replica_versions(spark, data_dir).filter(F.col("version") <= t), POSTS)


def posts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every post with its validity times, from the initial dump on."""
    return vr.history(replica_versions(spark, data_dir), POSTS)


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts changes before which a change was lost on the way from the source."""
    records = read_topic(spark, data_dir, "change_events", POSTS.topic).filter(F.col("msg_value").isNotNull())
    valid = decode_changes(records, POSTS, extra=ORIGIN).filter(F.col("reason").isNull())
    log = valid.select(*log_columns(POSTS), typed(F.col("source.lsn"), T.LongType()).alias("lsn")).dropna(subset=["lsn"])
    known = dump(spark, data_dir, 1).withColumn("ts_ms", F.unix_millis("dumped_at"))
    return mon.capture_gaps(materialize(log, "posts_log"), known, POSTS)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replica as of dump 2's time against dump 2 itself."""
    return sn.reconcile(dump(spark, data_dir, 2), state_as_of(spark, data_dir), list(POSTS.keys), POSTS.names)


def change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return sn.change_capture(dump(spark, data_dir, 1), dump(spark, data_dir, 2), WIDE_POSTS,
                             dump_time_ms(spark, data_dir, 2))


def table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump 2 conformed to the declared posts columns, written sorted by id."""
    spec = spec_from_declarations(read_table(spark, data_dir, "table_specs"), "posts", warehouse_times=False)
    path = new_work_dir(spark, "posts_table") + "/posts"
    sn.write_sorted(sn.conform_to_spec(dump(spark, data_dir, 2), spec), path, list(spec.keys))
    return spark.read.parquet(path)


def compact_versions(spark: SparkSession, data_dir: str, purge_before: int | None = 1775692800000) -> DataFrame:
    """Winning version rows written as a new table generation (never over a table being read)."""
    path = new_work_dir(spark, "versions_compacted") + "/generation"
    vr.compact_versions(posts_versions(spark, data_dir, distinct=False), POSTS, purge_before).write.parquet(path)
    return spark.read.parquet(path)


def sum_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    signed = mg.signed_rows(posts_log(spark, data_dir), POSTS).select(
        "id", F.col("sign").cast("bigint").alias("live"), (F.col("sign") * F.col("counter")).alias("counter"))
    return mg.sum_merge(signed, ["id"], {"live": "live", "counter_sum": "counter"})


def aggregate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly partial aggregates of post counters are stored, then merged per state."""
    rows = posts_log(spark, data_dir).filter(F.col("op").isin("c", "u")).select(
        "ts_ms", F.col("after_state").alias("state"), F.col("after_counter").alias("counter"))
    path = new_work_dir(spark, "counter_partials") + "/partials"
    mg.hourly_partials(rows, "state", "counter").write.parquet(path)
    return mg.merge_partials(spark.read.parquet(path), "state")


def sign_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.sign_collapse(mg.signed_rows(posts_log(spark, data_dir), POSTS), POSTS)


def versioned_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.versioned_collapse(materialize(posts_log(spark, data_dir), "posts_log"), POSTS)
