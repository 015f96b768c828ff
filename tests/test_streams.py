import collections
import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from changeloom.operators import changelog as cl
from changeloom.operators import charcount as cc
from changeloom.operators import images as im
from changeloom.operators import versions as vr
from changeloom.sources import distinct_records, read_topic_stream
from changeloom.spec import POSTS
from changeloom.streaming import jobs, landed
from tests.feeds import golden_values, odd_values, records
from tests.test_merges import random_feed


def feed(spark):
    vals = golden_values() + odd_values() + random_feed(seed=21, n=120)
    recs = records(spark, vals)
    # Exact repeats of some records, delivered again in a later file.
    return recs.unionByName(recs.filter(F.col("kafka_offset") % 9 == 0))


def write_parts(df, folder, parts):
    """Write the feed as numbered files, one offset range each (file order = offset order)."""
    bounds = df.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    for i in range(parts):
        part = df.filter((F.col("kafka_offset") >= lo + i * step) & (F.col("kafka_offset") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        src = glob.glob(f"{folder}/tmp{i}/*.parquet")[0]
        os.rename(src, f"{folder}/part-{i:03d}.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def stream_of(spark, folder):
    return read_topic_stream(spark, folder, max_files_per_trigger=1)


def drop_last_commit(checkpoint):
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replication_across_restarts_and_retries(spark, scratch):
    df = feed(spark)
    src, out, ck = f"{scratch}/in", f"{scratch}/tables", f"{scratch}/ck"
    write_parts(df, src, 4)
    staged = sorted(glob.glob(f"{src}/part-*.parquet"))
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    os.rename(staged[-1], f"{hidden}/{os.path.basename(staged[-1])}")
    run(jobs.replicate(stream_of(spark, src), POSTS, out, ck))
    os.rename(f"{hidden}/{os.path.basename(staged[-1])}", staged[-1])
    run(jobs.replicate(stream_of(spark, src), POSTS, out, ck))
    first = rows(jobs.read_versions(spark, out))
    drop_last_commit(ck)
    run(jobs.replicate(stream_of(spark, src), POSTS, out, ck))
    assert rows(jobs.read_versions(spark, out)) == first

    batch_log = cl.changelog_flatten(distinct_records(df), POSTS)
    want_state = rows(vr.current_state(vr.version_rows(batch_log, POSTS), POSTS))
    assert rows(jobs.current_state_of(spark, POSTS, out)) == want_state
    assert rows(jobs.read_log(spark, POSTS, out).drop("event_date")) == \
        rows(batch_log)
    assert first == rows(vr.version_rows(batch_log, POSTS))
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == cl.change_rejects(distinct_records(df), POSTS).count()


def test_char_counts_stream_equals_batch(spark, scratch):
    df = feed(spark)
    src, out, ck = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ck"
    write_parts(df, src, 3)
    base = spark.createDataFrame([("héllo",), (None,)], "text string")
    run(jobs.maintain_char_counts(stream_of(spark, src), POSTS, base, out, ck))
    drop_last_commit(ck)
    run(jobs.maintain_char_counts(stream_of(spark, src), POSTS, base, out, ck))
    got = {r.char_: r["count"] for r in jobs.read_char_counts(spark, out).collect()}
    log = cl.changelog_with_wire_op(distinct_records(df), POSTS, keep=("msg_value",))
    want = {r.char_: r["count"] for r in cc.char_counts_incremental(base, log).collect()}
    assert got == want


def test_upsert_replica_equals_replayed_state(spark, scratch):
    df = feed(spark)
    src, out, ck = f"{scratch}/in", f"{scratch}/replica", f"{scratch}/ck"
    write_parts(df, src, 3)
    dump = spark.createDataFrame([(1, "dumped", 0, True, 0, 0), (77, "only in dump", 0, True, 0, 0)],
                                 "id long, text string, counter long, state boolean, created_at long, updated_at long")
    initial = vr.snapshot_versions(dump, POSTS, F.lit(500).cast("bigint"))
    run(jobs.upsert_replica(stream_of(spark, src), POSTS, initial, out, ck, fold_every=2))
    drop_last_commit(ck)
    run(jobs.upsert_replica(stream_of(spark, src), POSTS, initial, out, ck, fold_every=2))
    versions = initial.unionByName(vr.version_rows(cl.changelog_flatten(distinct_records(df), POSTS), POSTS))
    want = rows(vr.current_state(versions, POSTS))
    assert rows(jobs.read_replica(spark, POSTS, out)) == want


def test_before_image_stream_equals_batch_across_restart(spark, scratch):
    df = feed(spark)
    src, out, ck = f"{scratch}/in", f"{scratch}/images", f"{scratch}/ck"
    write_parts(df, src, 3)
    run(jobs.before_images(stream_of(spark, src), POSTS, out, ck))
    got = rows(spark.read.parquet(f"{out}/rows").drop("batch_id"))
    log = cl.changelog_with_wire_op(distinct_records(df), POSTS, keep=("msg_ts",))
    want = rows(im.before_image(log, POSTS))
    assert got == want
    assert spark.read.parquet(f"{out}/messages").count() == len(want)


def test_landing_and_appending_land_each_record_once(spark, scratch):
    df = feed(spark)
    src = f"{scratch}/in"
    write_parts(df, src, 3)
    run(jobs.land_records(stream_of(spark, src), f"{scratch}/raw", f"{scratch}/ck1"))
    assert spark.read.parquet(f"{scratch}/raw").count() == distinct_records(df).count()
    run(jobs.append_change_log(stream_of(spark, src), POSTS, f"{scratch}/log", f"{scratch}/rej", f"{scratch}/ck2"))
    drop_last_commit(f"{scratch}/ck2")
    run(jobs.append_change_log(stream_of(spark, src), POSTS, f"{scratch}/log", f"{scratch}/rej", f"{scratch}/ck2"))
    log = spark.read.parquet(f"{scratch}/log").drop("batch_id")
    want = cl.changelog_flatten(distinct_records(df), POSTS)
    assert rows(log.drop("event_date")) == rows(want)
    assert log.filter(F.col("event_date") != F.to_date(F.timestamp_millis("ts_ms"))).count() == 0


def test_compaction_beside_a_running_replication(spark, scratch):
    df = feed(spark)
    src, out, ck = f"{scratch}/in", f"{scratch}/tables", f"{scratch}/ck"
    write_parts(df, src, 4)
    staged = sorted(glob.glob(f"{src}/part-*.parquet"))
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    os.rename(staged[-1], f"{hidden}/{os.path.basename(staged[-1])}")
    run(jobs.replicate(stream_of(spark, src), POSTS, out, ck))
    covered = jobs.compact_replication(spark, POSTS, out)
    assert covered is not None
    os.rename(f"{hidden}/{os.path.basename(staged[-1])}", staged[-1])
    run(jobs.replicate(stream_of(spark, src), POSTS, out, ck))
    batch_log = cl.changelog_flatten(distinct_records(df), POSTS)
    want = rows(vr.current_state(vr.version_rows(batch_log, POSTS), POSTS))
    assert rows(jobs.current_state_of(spark, POSTS, out)) == want
    assert jobs.compact_replication(spark, POSTS, out) > covered
    assert rows(jobs.current_state_of(spark, POSTS, out)) == want
    compacted = spark.read.parquet(f"{out}/compacted/covers={covered}")
    assert compacted.groupBy("id").count().filter(F.col("count") > 1).count() == 0


def test_widened_spec_reparses_retained_records_and_restarts(spark, scratch):
    from changeloom.plans.streams import rebuild_generation
    from changeloom.spec import POSTS_ADDED
    from tests.feeds import envelope, img

    wide = POSTS.widen(list(POSTS_ADDED))
    vals = [envelope("c", 1, None, img(1, "a")), envelope("c", 2, None, img(2, "b", age=7)),
            envelope("u", 3, img(1, "a"), img(1, "a2", age=3, duration=9)),
            envelope("c", 4, None, img(3, "c", duration="x")),
            envelope("u", 5, img(2, "b"), img(2, "b2", age=None, duration=4))]
    df = records(spark, vals)
    src, ck = f"{scratch}/in", f"{scratch}/ck"
    write_parts(df, src, 3)
    staged = sorted(glob.glob(f"{src}/part-*.parquet"))
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    os.rename(staged[-1], f"{hidden}/{os.path.basename(staged[-1])}")
    run(jobs.replicate(stream_of(spark, src), POSTS, f"{scratch}/narrow", ck))
    raw = spark.read.parquet(f"{scratch}/narrow/raw").drop("batch_id")
    folder = rebuild_generation(spark, raw, wide, f"{scratch}/wide")
    os.rename(f"{hidden}/{os.path.basename(staged[-1])}", staged[-1])
    run(jobs.replicate(stream_of(spark, src), wide, folder, ck))
    got = {r.id: (r.text, r.age, r.duration) for r in jobs.current_state_of(spark, wide, folder).collect()}
    assert got == {1: ("a2", 3, 9), 2: ("b2", None, 4)}


def test_compaction_skips_a_batch_still_being_written(spark, scratch):
    df = feed(spark)
    src, out, ck = f"{scratch}/in", f"{scratch}/tables", f"{scratch}/ck"
    write_parts(df, src, 2)
    run(jobs.replicate(stream_of(spark, src), POSTS, out, ck))
    done = jobs.compact_replication(spark, POSTS, out)
    # A later batch folder with files but no commit marker, as during a write.
    os.makedirs(f"{out}/versions/batch_id={done + 1}/_temporary")
    assert jobs.compact_replication(spark, POSTS, out) == done


def test_materialized_view_from_sql_text(spark, scratch):
    df = feed(spark)
    src = f"{scratch}/in"
    write_parts(df, src, 2)
    sql = "SELECT kafka_partition, kafka_offset FROM new_rows WHERE msg_value IS NULL OR msg_value = ''"
    run(jobs.materialized_view(stream_of(spark, src), sql, f"{scratch}/view", f"{scratch}/ck"))
    got = rows(spark.read.parquet(f"{scratch}/view").drop("batch_id"))
    want = rows(distinct_records(df).filter("msg_value IS NULL OR msg_value = ''").select("kafka_partition", "kafka_offset"))
    assert got == want and len(want) == 2


def test_repeats_in_any_later_batch_land_once_and_leave_little_state(spark, scratch):
    df = feed(spark)
    src, ck = f"{scratch}/in", f"{scratch}/ck"
    write_parts(df, src, 4)
    first = sorted(glob.glob(f"{src}/part-*.parquet"))
    for k, name in enumerate([2, 0, 3]):  # whole files again, in another order
        shutil.copy(first[name], f"{src}/part-{4 + k:03d}.parquet")
    run(jobs.land_records(stream_of(spark, src), f"{scratch}/raw", ck))
    drop_last_commit(ck)
    run(jobs.land_records(stream_of(spark, src), f"{scratch}/raw", ck))
    assert rows(spark.read.parquet(f"{scratch}/raw").drop("batch_id")) == rows(distinct_records(df))
    assert not glob.glob(f"{ck}/state/*")
    for path in glob.glob(f"{ck}/landed/*.json"):
        spans = json.load(open(path))
        assert sum(len(s) for *_, s in spans) <= landed.MOST_SPANS * len(spans)


def test_intervals_cover_all_offsets_in_few_spans():
    spans = [(10 * k, 10 * k + k % 9) for k in range(100)]
    joined = landed.join_spans(spans[::-1] + spans[3:7], most=5)
    assert len(joined) == 5 and all(any(a <= x and y <= b for a, b in joined) for x, y in spans)
    assert landed.join_spans([(4, 6), (1, 3), (9, 9)]) == [(1, 6), (9, 9)]
    assert landed.shared({("t", 0): [(1, 6), (9, 9)]}, {("t", 0): [(5, 9)], ("t", 1): [(1, 9)]}) == {("t", 0): [(5, 6), (9, 9)]}
