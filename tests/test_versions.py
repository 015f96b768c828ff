import random

from pyspark.sql import functions as F

from changeloom.operators import changelog as cl
from changeloom.operators import versions as vr
from changeloom.spec import POSTS
from tests.feeds import envelope, golden_values, img, records


def state_of(spark, values):
    log = cl.changelog_flatten(records(spark, values), POSTS)
    return sorted(map(tuple, vr.current_state(vr.version_rows(log, POSTS), POSTS).collect()))


def test_update_tie_keeps_live_row(spark):
    vals = [envelope("c", 1, None, img(1, "a")), envelope("u", 2, img(1, "a"), img(1, "b"))]
    assert [r[1] for r in state_of(spark, vals)] == ["b"]


def test_create_and_delete_in_one_millisecond(spark):
    vals = [envelope("c", 5, None, img(1, "a")), envelope("d", 5, img(1, "a"), None)]
    assert state_of(spark, vals) == []


def test_key_change_retires_old_key(spark):
    vals = [envelope("c", 1, None, img(1, "a")), envelope("u", 2, img(1, "a"), img(2, "a"))]
    assert [r[0] for r in state_of(spark, vals)] == [2]


def test_late_record_loses_to_newer_version(spark):
    vals = [envelope("c", 1, None, img(1, "a")), envelope("u", 9, img(1, "a"), img(1, "new")),
            envelope("u", 5, img(1, "a"), img(1, "late"))]
    assert [r[1] for r in state_of(spark, vals)] == ["new"]


def test_shuffling_and_duplicating_records_change_nothing(spark):
    vals = golden_values()
    expected = state_of(spark, vals)
    rows = list(enumerate(vals))
    rnd = random.Random(7)
    rnd.shuffle(rows)
    dup = rows + rows[:5]
    from changeloom.sources import distinct_records
    from tests.feeds import BASE, POSTS_TOPIC
    import datetime as dt
    from changeloom.sources.tables import RAW_TOPIC_SCHEMA

    raw = spark.createDataFrame([(POSTS_TOPIC, 0, 100 + i, None, v, BASE + dt.timedelta(seconds=i)) for i, v in dup],
                                RAW_TOPIC_SCHEMA)
    log = cl.changelog_flatten(distinct_records(raw), POSTS)
    got = sorted(map(tuple, vr.current_state(vr.version_rows(log, POSTS), POSTS).collect()))
    assert got == expected


def test_compaction_keeps_state_and_purges_old_markers(spark):
    log = cl.changelog_flatten(records(spark, golden_values()), POSTS)
    versions = vr.version_rows(log, POSTS)
    compacted = vr.compact_versions(versions, POSTS)
    assert sorted(map(tuple, vr.current_state(compacted, POSTS).collect())) == \
        sorted(map(tuple, vr.current_state(versions, POSTS).collect()))
    assert compacted.groupBy("id").count().filter(F.col("count") > 1).count() == 0
    purged = vr.compact_versions(versions, POSTS, purge_before=4500)
    markers = {r.id for r in purged.filter(F.col("deleted") == 1).collect()}
    assert 3 not in markers and 4 in markers


def test_snapshot_rows_lose_to_same_millisecond_change(spark):
    dump = spark.createDataFrame([(1, "old", 1, True, 1, 1)], "id long, text string, counter long, state boolean, created_at long, updated_at long")
    snap = vr.snapshot_versions(dump, POSTS, F.lit(1000).cast("bigint"))
    log = cl.changelog_flatten(records(spark, [envelope("u", 1000, img(1, "old"), img(1, "new"))]), POSTS)
    state = vr.current_state(snap.unionByName(vr.version_rows(log, POSTS)), POSTS).collect()
    assert [r.text for r in state] == ["new"]


def test_conform_not_null_fills_defaults_and_rejects_keyless(spark):
    rows = spark.createDataFrame(
        [(0, 1, None, None, None, None, None, None, 5, 0), (0, 2, 7, "x", 3, True, 1, 1, 5, 0)],
        "kafka_partition int, seq long, id long, text string, counter long, state boolean, "
        "created_at long, updated_at long, version long, deleted int")
    kept, rejected = vr.conform_not_null(rows, POSTS)
    assert rejected.count() == 1
    assert kept.first().text == "x"
    blank = spark.createDataFrame([(0, 1, 8, None, None, None, None, None, 5, 0)], rows.schema)
    r = vr.conform_not_null(blank, POSTS)[0].first()
    assert (r.text, r.counter, r.state, r.created_at) == ("", 0, False, 0)


def test_recently_changed_ranks_newest_first(spark):
    state = spark.createDataFrame([(i, "t", 1, True, 1, 1, v) for i, v in [(1, 5), (2, 9), (3, 9), (4, 1)]],
                                  "id long, text string, counter long, state boolean, created_at long, updated_at long, version long")
    got = [(r.rank, r.id) for r in vr.recently_changed(state, POSTS, 3).collect()]
    assert got == [(1, 2), (2, 3), (3, 1)]
