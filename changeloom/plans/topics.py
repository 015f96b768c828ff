"""Jobs over raw topic records: filtering, copies, plain topics, keys, routing,
publishing, flattening and capture monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.functions.envelope import decode_changes, rounded_ms
from changeloom.functions.flatten import struct_flatten as flatten
from changeloom.functions.times import utc_date
from changeloom.operators import changelog as cl
from changeloom.operators import monitoring as mon
from changeloom.operators import rollups
from changeloom.operators import topics as tp
from changeloom.plans.changes import CHANGES, current_state, posts_log, topic_records
from changeloom.plans.dumps import WIDE_POSTS
from changeloom.session import materialize, new_work_dir
from changeloom.sources import distinct_records, read_table
from changeloom.spec import POSTS, SPECS

PLAIN = "plain_events"
TOPIC_TABLES = ("change_events", "device_changes", "plain_events")
PLAIN_SCHEMA = T.StructType([T.StructField("id", T.LongType())])

#: When the source committed a change.
COMMIT_TIME = T.StructType([T.StructField("source", T.StructType([T.StructField("ts_ms", T.DoubleType())]))])


def tombstone_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.tombstone_filter(read_table(spark, data_dir, CHANGES))


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.dedupe_records(read_table(spark, data_dir, CHANGES))


def json_topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.json_topic_scan(distinct_records(read_table(spark, data_dir, PLAIN)), PLAIN_SCHEMA)


def route_changes(spark: SparkSession, data_dir: str, include: tuple[str, ...] = ("public.posts",),
                  prefix: str = "pg") -> DataFrame:
    records = distinct_records(read_table(spark, data_dir, CHANGES), ("msg_key", "msg_value"))
    return tp.route_changes(records, list(include), prefix)


def key_messages(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    return tp.key_messages(posts_log(spark, data_dir), partitions)


def json_topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts rows published as keyed JSON messages (NULL fields kept)."""
    messages = tp.publish_messages(current_state(spark, data_dir), ["id"], POSTS.names + ["version"])
    target = new_work_dir(spark, "posts_current_topic") + "/messages"
    tp.write_messages(messages, target)
    return spark.read.parquet(target)


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope field of the valid posts changes as one flat column."""
    decoded = decode_changes(topic_records(spark, data_dir).filter(F.col("msg_value").isNotNull()),
                             POSTS, keep=("msg_value",))
    valid = decoded.filter(F.col("reason").isNull()).select(
        "kafka_partition", F.col("seq").alias("kafka_offset"), "msg_value")
    return flatten(cl.typed_envelope(valid, WIDE_POSTS), "envelope", ["kafka_partition", "kafka_offset"])


def _log_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    records = distinct_records(read_table(spark, data_dir, CHANGES), ("msg_value",))
    logs = [cl.changelog_flatten(records.filter(F.col("topic") == topic), spec)
            .select(F.lit(topic).alias("topic"), "ts_ms", "op") for topic, spec in SPECS.items()]
    return logs[0].unionByName(logs[1])


def change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.change_volume(_log_both_topics(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records of both change topics counted per day and reason."""
    records = distinct_records(read_table(spark, data_dir, CHANGES), ("msg_value", "msg_ts"))
    parts = [decode_changes(records.filter((F.col("topic") == topic) & F.col("msg_value").isNotNull()), spec,
                            keep=("msg_ts",))
             .filter(F.col("reason").isNotNull()).select(F.lit(topic).alias("topic"), "msg_ts", "reason")
             for topic, spec in SPECS.items()]
    return mon.reject_summary(parts[0].unionByName(parts[1]))


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily creates, updates, deletes and net row change of each source table."""
    return mon.table_growth(_log_both_topics(spark, data_dir))


def _with_commit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts change log with each record's broker time and the time of its commit, where the source gives one."""
    records = topic_records(spark, data_dir, columns=("msg_value", "msg_ts"))
    decoded = decode_changes(records.filter(F.col("msg_value").isNotNull()), POSTS, keep=("msg_ts",), extra=COMMIT_TIME)
    return decoded.filter(F.col("reason").isNull()).withColumn("source_ts_ms", rounded_ms(F.col("source.ts_ms")))


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.capture_lags(_with_commit_time(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes, distinct posts and capture delays over 3 and 7 days, from stored daily states.

    The states are first written from the changes delivered on their own day, and then updated with the late ones.
    """
    day, lag = utc_date(F.col("ts_ms")), F.unix_millis("msg_ts") - F.col("source_ts_ms")
    log = _with_commit_time(spark, data_dir)
    changes = materialize(log.select(
        day.alias("day"), tp.change_key(log).alias("key"), lag.alias("lag_ms"),
        (utc_date(F.unix_millis("msg_ts")) > day).alias("late")), "changes_by_day")
    states = materialize(rollups.daily_states(changes.filter("NOT late")), "daily_states")
    states = materialize(rollups.update_states(states, changes.filter("late")), "daily_states")
    return rollups.period_rollup(states, (3, 7))


def capture_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.capture_latency(_lags(spark, data_dir))


def lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.lag_quantiles_approx(_lags(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    records = topic_records(spark, data_dir, columns=("msg_value",))
    log = materialize(cl.changelog_with_wire_op(records, POSTS), "posts_log")
    return mon.late_arrivals(log)


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [read_table(spark, data_dir, t).select("topic", "kafka_partition", "kafka_offset")
             for t in TOPIC_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.distinct()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = mon.committed_positions(read_table(spark, data_dir, "group_offsets"))
    return mon.consumer_lag(positions, _all_records(spark, data_dir))


def replica_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its newest change each micro-batch of each replica was reflected."""
    records = read_table(spark, data_dir, CHANGES).filter(F.col("msg_value").isNotNull())
    logs = [cl.changelog_flatten(records.filter(F.col("topic") == topic), spec)
            .select(F.lit(topic).alias("topic"), "kafka_partition", F.col("seq").alias("kafka_offset"), "ts_ms")
            for topic, spec in SPECS.items()]
    # Exact repeats are dropped after decoding, when a record is a few numbers.
    changes = materialize(logs[0].unionByName(logs[1]).distinct(), "changes")
    return mon.replica_lag(read_table(spark, data_dir, "group_offsets"), changes)


def hot_keys_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return mon.hot_keys_topk(posts_log(spark, data_dir), k)


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.distinct_keys_approx(posts_log(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    envelopes = cl.envelope_parse(topic_records(spark, data_dir), POSTS)
    declared = read_table(spark, data_dir, "table_specs").filter(F.col("table_name") == "posts")
    return mon.schema_profile(envelopes, declared)
