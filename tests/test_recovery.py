"""Repair, undo, restore and purge: their laws, and sequential versions of them."""

import json
import os

import pytest
from pyspark.sql import functions as F

from changeloom.operators import changelog as cl
from changeloom.operators import repair as rp
from changeloom.operators import snapshots as sn
from changeloom.operators import versions as vr
from changeloom.plans import changes, dumps, feeds, recovery
from changeloom.plans.dumps import replica_versions
from changeloom.spec import POSTS, TAGS
from replays import as_sorted, as_tuples, rows, valid_changes

POST_COLUMNS = {"id": "int", "text": "text", "counter": "int", "state": "bool", "created_at": "int", "updated_at": "int"}
FOLDERS = ["sf0.001", "odd"]
LOG = "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, msg_ts timestamp"


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_ranges_with_equal_digests_hide_no_difference(spark):
    made = [(i, f"n{i}", i if i % 3 else None) for i in range(400)]
    old = spark.createDataFrame(made, "id long, name string, created_at long")
    edited = {5: (5, None, 5), 6: (6, "n6", 0), 130: (130, "other", 130)}
    new = spark.createDataFrame([edited.get(r[0], r) for r in made if r[0] != 399] + [(1000, None, None)], old.schema)
    key_range, ts = F.floor(F.col("id") / 64), F.lit(1).cast("long")
    got = rp.differing_rows(old, new, TAGS, ts, key_range)
    assert as_tuples(got) == as_tuples(sn.change_capture(old, new, TAGS, ts))
    assert {r.id for r in got.collect()} == {5, 6, 130, 399, 1000}


def test_digests_tell_apart_values_that_moved_to_the_next_column(spark):
    spec = POSTS
    schema = "id long, text string, counter long, state boolean, created_at long, updated_at long"
    one = spark.createDataFrame([(1, "a", None, None, 7, None)], schema)
    two = spark.createDataFrame([(1, "a", None, None, None, 7)], schema)
    assert rp.differing_rows(one, two, spec, F.lit(1).cast("long"), F.col("id")).count() == 1


def test_corrections_repair_the_replica_and_nothing_else(spark, folder):
    found = recovery.replica_repair(spark, folder)
    repaired = vr.current_state(
        replica_versions(spark, folder).unionByName(vr.version_rows(rp.as_log_rows(found, POSTS), POSTS)), POSTS)
    before = {r.id: r[:6] for r in dumps.replica_with_initial_load(spark, folder).collect()}
    dump = {r.id: tuple(r[c] for c in POSTS.names) for r in dumps.dump(spark, folder, 2).collect()}
    after, corrected = {r.id: r[:6] for r in repaired.collect()}, {r.id for r in found.collect()}
    assert corrected
    for i in before.keys() | dump.keys() | after.keys():
        assert after.get(i) == (dump if i in corrected else before).get(i)


def test_purge_equals_a_sequential_version(spark, folder):
    seen = {(r["kafka_partition"], r["kafka_offset"]): r for r in rows(folder, "change_events", "topic = 'src.public.posts'")}
    live = {r.id for r in changes.current_state(spark, folder).select("id").collect()}
    want = {}
    for c in valid_changes(list(seen.values()), POST_COLUMNS, ("id",)):
        left = {side: c[side]["id"] for side in ("before", "after") if c[side] and c[side]["id"] in live}
        if left:
            env = c["env"] | {side: None for side in ("before", "after") if side not in left}
            want[c["kafka_partition"], c["seq"]] = ({"id": left.get("after", left.get("before"))}, env)
    got = recovery.purge_deleted(spark, folder).collect()
    assert len(got) == len(want) < len(seen)
    assert {(r.kafka_partition, r.kafka_offset): (json.loads(r.msg_key), json.loads(r.msg_value)) for r in got} == want


def test_purge_blanks_the_image_of_a_row_that_is_gone(spark):
    # Made-up changes: row 1 becomes row 2, row 3 becomes row 4 and is deleted, and row 5 is deleted.
    def record(offset, before, after, ts):
        image = lambda i: i and {"id": i, "name": f'"{i}" é', "created_at": 1e3}
        value = {"before": image(before), "after": image(after), "ts_ms": ts, "source": {"lsn": 1 << 60, "x": None}, "more": [1.50]}
        return (TAGS.topic, 0, offset, None, json.dumps(value), None)

    records = spark.createDataFrame([record(0, None, 1, 1), record(1, 1, 2, 2), record(2, 3, 4, 3), record(3, 4, None, 4),
                                     record(4, 5, None, 5), record(5, 6, 2, 6), record(6, 2, 7, 7), record(7, None, 2, 8)], LOG)
    log = cl.changelog_with_wire_op(records, TAGS, keep=("topic", "msg_value", "msg_ts"))
    state = vr.current_state(vr.version_rows(log, TAGS), TAGS)
    purged = rp.purge_deleted(log, state.select("id"), TAGS)
    found = {r.kafka_offset: (json.loads(r.msg_key)["id"], json.loads(r.msg_value)) for r in purged.collect()}
    assert {o: k for o, (k, _) in found.items()} == {1: 2, 5: 2, 6: 7, 7: 2}
    sent = {r.kafka_offset: json.loads(r.msg_value) for r in records.collect()}
    assert found[1][1] == sent[1] | {"before": None} and found[5][1] == sent[5] | {"before": None}
    assert found[6][1] == sent[6] and found[7][1] == sent[7]

    again = cl.changelog_with_wire_op(purged, TAGS, keep=("topic", "msg_value", "msg_ts"))
    replayed = vr.current_state(vr.version_rows(again, TAGS), TAGS)
    assert as_tuples(replayed) == as_tuples(state)
    assert as_tuples(rp.purge_deleted(again, replayed.select("id"), TAGS)) == as_tuples(purged)


def test_restored_tables_equal_the_replicas_but_for_defaults(spark, folder):
    restored = {}
    for r in recovery.source_restore(spark, folder).collect():
        restored.setdefault(r.table_name, {})[r.row_key] = json.loads(r.row_json)
    time = lambda c: F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    states = {
        "tags": changes.tags_current_state(spark, folder).withColumn("created_at", time(F.timestamp_micros("created_at"))),
        "devices": feeds.device_state(spark, folder).withColumns({c: time(F.col(c)) for c in ("created_at", "updated_at")})}
    for name, state in states.items():
        want = {str(r[0] if name == "tags" else r.device_id): r.asDict() for r in state.drop("version").collect()}
        assert restored[name].keys() == want.keys()
        for key, row in want.items():
            got = restored[name][key]
            assert got.keys() == row.keys()
            assert all(got[c] == v for c, v in row.items() if v is not None)
    posts = {str(r.id) for r in dumps.replica_with_initial_load(spark, folder).collect()}
    assert restored["posts"].keys() <= posts and len(posts) - len(restored["posts"]) < 5
    assert list(next(iter(restored["posts"].values()))) == [*POSTS.names, "age", "duration"]


def test_defaults_fill_only_what_was_not_sent(spark):
    # Made-up changes: the time is absent, sent as null, and sent.
    images = ['{"id":1,"name":"a"}', '{"id":2,"name":"b","created_at":null}', '{"id":3,"created_at":9}']
    records = spark.createDataFrame([(TAGS.topic, 0, n, None, f'{{"after":{i},"ts_ms":5}}', None) for n, i in enumerate(images)], LOG)
    log = cl.changelog_with_wire_op(records, TAGS, keep=("msg_value",))
    filled = rp.fill_absent(log, {"created_at": F.col("ts_ms") * 1000}).select("after_id", "after_created_at")
    assert as_tuples(filled) == as_sorted([(1, 5000), (2, None), (3, 9)])


def test_a_column_missing_from_a_table_takes_its_default(spark):
    rows_without = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    assert as_tuples(sn.conform_to_spec(rows_without, TAGS)) == [(1, "a", None), (2, None, None)]
    assert as_tuples(sn.conform_to_spec(rows_without, TAGS, {"created_at": F.lit(7)})) == [(1, "a", 7), (2, None, 7)]
