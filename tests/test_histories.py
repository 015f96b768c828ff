"""Histories, capture gaps, replica lag and the device log against plain versions."""

import os

import pytest
from pyspark.sql import functions as F
from changeloom.operators import versions as vr
from changeloom.plans import dumps, feeds, topics
from changeloom.spec import DEVICES, POSTS, TAGS
from replays import as_sorted, as_tuples, rows, valid_changes

POST_COLUMNS = {"id": "int", "text": "text", "counter": "int", "state": "bool", "created_at": "int", "updated_at": "int"}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("at", [1775692800000, 1775995200000, 1 << 60])
def test_history_holds_the_state_of_any_moment(spark, small, at):
    history = dumps.posts_history(spark, small)
    then = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    want = dumps.state_as_of(spark, small, at).select(*POSTS.names)
    assert as_tuples(then.select(*POSTS.names)) == as_tuples(want)


def test_history_joins_equal_neighbours_and_leaves_gaps(spark):
    made = [(0, 1, 1, "a", 10, 0), (0, 2, 1, "a", 20, 0), (0, 3, 1, None, 30, 0), (0, 4, 1, None, 40, 1),
            (0, 5, 1, None, 50, 1), (0, 6, 1, None, 60, 0), (0, 7, 1, "x", 60, 1), (0, 7, 1, "b", 60, 0), (0, 8, 2, "z", 5, 1)]
    versions = spark.createDataFrame([(*r[:4], None, *r[4:]) for r in made],
                                     "kafka_partition int, seq long, id long, name string, created_at long, version long, deleted int")
    for hot in (2, 100):
        got = vr.history(versions, TAGS, hot_rows=hot).select("id", "name", "valid_from", "valid_to")
        assert as_tuples(got) == as_sorted([(1, "a", 10, 30), (1, None, 30, 40), (1, "b", 60, None)])


def test_capture_gaps_equal_a_sequential_replay(spark, small):
    by_lsn = {}
    changes = valid_changes(rows(small, "change_events", "topic = 'src.public.posts'"), POST_COLUMNS, ("id",))
    for c in sorted(changes, key=lambda c: (c["kafka_partition"], c["seq"])):
        lsn = (c["env"].get("source") or {}).get("lsn")
        if lsn is not None:
            by_lsn.setdefault(int(lsn), c)
    first = rows(small, "post_dumps", "dump_id = 1")
    known = {r["id"]: {c: r[c] for c in POST_COLUMNS} for r in first}
    last = {r["id"]: int(r["dumped_at"].timestamp() * 1000) for r in first}
    want = []
    for _, c in sorted(by_lsn.items()):
        before, after = c["before"], c["after"]
        if before and any(v is not None for k, v in before.items() if k != "id") and known.get(before["id"]) != before:
            want.append((c["kafka_partition"], c["seq"], before["id"], c["ts_ms"], last.get(before["id"])))
        for image in (before, after):
            if image:
                known.pop(image["id"], None)
                last[image["id"]] = c["ts_ms"]
        if after:
            known[after["id"]] = after
    assert as_tuples(dumps.capture_gaps(spark, small)) == as_sorted(want)


def test_replica_lag_equals_a_sequential_replay(spark, small):
    records = {}
    for topic, columns in (("src.public.posts", POST_COLUMNS), ("src.public.tags", {"id": "int", "name": "text", "created_at": "int"})):
        for c in valid_changes(rows(small, "change_events", f"topic = '{topic}'"), columns, ("id",)):
            records[topic, c["kafka_partition"], c["seq"]] = c["ts_ms"]
    batches = {}
    for r in rows(small, "group_offsets"):
        at = batches.setdefault((r["group_id"], r["topic"], r["kafka_partition"]), {})
        at[r["committed_at"]] = max(at.get(r["committed_at"], 0), r["committed_offset"])
    want = []
    for (group, topic, partition), commits in batches.items():
        done = -1
        for at, upto in sorted(commits.items()):
            new = [ts for (t, p, o), ts in records.items() if t == topic and p == partition and done <= o < upto]
            if new:
                ms = round(at.timestamp() * 1_000_000) // 1000
                want.append((group, topic, partition, ms, len(new), max(new), ms - max(new)))
            done = max(done, upto)
    got = topics.replica_lag(spark, small).withColumn("committed_at", F.unix_millis("committed_at"))
    assert want and as_tuples(got) == as_sorted(want)


def test_device_log_replays_to_the_device_table(spark, small):
    log = feeds.device_change_log(spark, small)
    replayed = vr.current_state(vr.version_rows(log, DEVICES, version="updated"), DEVICES)
    assert as_tuples(replayed) == as_tuples(feeds.device_state(spark, small))
    assert log.filter(F.col("ts_ms") != F.floor(F.col("updated") / 1_000_000)).count() == 0
    assert log.count() == feeds.changefeed_parse(spark, small).count()
