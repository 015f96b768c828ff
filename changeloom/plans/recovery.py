"""Jobs for when something went wrong: repair a replica, take changes back,
restore the source's tables, and erase deleted rows from the retained records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import changefeed as cf
from changeloom.operators import changelog as cl
from changeloom.operators import repair as rp
from changeloom.operators import snapshots as sn
from changeloom.operators import versions as vr
from changeloom.plans.changes import all_topic_records, posts_log, topic_records
from changeloom.plans.dumps import WIDE_POSTS, dump, dump_time_ms, replica_versions
from changeloom.plans.feeds import DEVICE_FEED
from changeloom.plans.streams import rebuild_generation
from changeloom.session import materialize, new_work_dir
from changeloom.sources import read_table
from changeloom.spec import DEVICES, POSTS, TAGS, TableSpec, declared_defaults, spec_from_declarations

#: Keys whose rows share one digest when a replica is compared with a dump.
KEYS_IN_RANGE = 64


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changes that bring the posts replica in line with dump 2, where no newer change has settled a row.

    They are appended to the change log, and the repaired replica is stored beside it.
    """
    work = new_work_dir(spark, "posts_repair")
    posts_log(spark, data_dir).write.parquet(f"{work}/log")
    initial = vr.snapshot_versions(dump(spark, data_dir, 1), POSTS, F.unix_millis("dumped_at"))
    captured = vr.version_rows(spark.read.parquet(f"{work}/log"), POSTS)
    sn.write_sorted(vr.winning_rows(initial.unionByName(captured), POSTS), f"{work}/winners", list(POSTS.keys))
    winners = spark.read.parquet(f"{work}/winners")

    key_range = F.floor(F.col("id") / KEYS_IN_RANGE)
    found = materialize(rp.corrections(winners, dump(spark, data_dir, 2), POSTS, dump_time_ms(spark, data_dir, 2), key_range),
                        "corrections")
    added = rp.as_log_rows(found, POSTS)
    repaired = vr.current_state(winners.unionByName(vr.version_rows(added, POSTS)), POSTS)
    sn.write_sorted(repaired, f"{work}/replica", list(POSTS.keys))
    added.write.mode("append").parquet(f"{work}/log")
    return found.select("id", "op", "ts_ms", *POSTS.log_columns())


def undo_changes(spark: SparkSession, data_dir: str, start_ms: int = 1775779200000, end_ms: int = 1775865600000) -> DataFrame:
    """Requests that take back what happened to posts from ``start_ms`` to before ``end_ms`` (by default 2026-04-10)."""
    return rp.undo_requests(replica_versions(spark, data_dir), POSTS, start_ms, end_ms)


def purge_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained posts records without the content of deleted posts.

    They form a new generation of records, from which the change log, version
    table and current state are rebuilt. Drop the old records once readers have moved.
    """
    work = new_work_dir(spark, "posts_purged")
    records = topic_records(spark, data_dir, columns=("msg_value", "msg_ts"))
    changes = materialize(cl.changelog_with_wire_op(records, POSTS, keep=("topic", "msg_value", "msg_ts")), "posts_log")
    live = vr.current_state(vr.version_rows(changes, POSTS), POSTS).select(*POSTS.keys)
    rp.purge_deleted(changes, materialize(live, "live_posts"), POSTS).write.parquet(f"{work}/records")
    purged = spark.read.parquet(f"{work}/records")
    rebuild_generation(spark, purged, POSTS, f"{work}/tables")
    return purged.select("kafka_partition", "kafka_offset", "msg_key", "msg_value", "msg_ts")


def source_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, tags and devices written anew as the source declares them; returned as one JSON object per row."""
    declared = read_table(spark, data_dir, "table_specs")

    def versions(spec: TableSpec) -> DataFrame:
        log = cl.changelog_with_wire_op(all_topic_records(spark, data_dir, spec), spec, keep=("msg_value",))
        return vr.version_rows(rp.fill_absent(log, declared_defaults(declared, spec, F.col("ts_ms") * 1000)), spec)

    initial = vr.snapshot_versions(dump(spark, data_dir, 1), WIDE_POSTS, F.unix_millis("dumped_at"))
    changed_at = cf.micros_to_ntz(F.floor(F.col("updated") / 1000))
    devices = rp.fill_absent(cf.changefeed_parse(read_table(spark, data_dir, DEVICE_FEED), DEVICES, keep=("msg_value",)),
                             declared_defaults(declared, DEVICES, changed_at), prefix="")
    states = {"posts": vr.current_state(initial.unionByName(versions(WIDE_POSTS)), WIDE_POSTS),
              "tags": vr.current_state(versions(TAGS), TAGS),
              "devices": cf.device_state(devices, DEVICES)}
    work, restored = new_work_dir(spark, "source_restored"), []
    for name, rows in states.items():
        spec = spec_from_declarations(declared, name, warehouse_times=False)
        sn.write_sorted(sn.conform_to_spec(rows, spec), f"{work}/{name}", list(spec.keys))
        restored.append(spark.read.parquet(f"{work}/{name}").select(
            F.lit(name).alias("table_name"), F.col(spec.keys[0]).cast("string").alias("row_key"),
            rp.row_as_json(spec.names).alias("row_json")))
    return reduce(DataFrame.unionByName, restored)
