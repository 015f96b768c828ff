"""The link jobs against sequential replays, and transactions delivered in awkward batches."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from changeloom.operators import versions as vr
from changeloom.plans import dumps
from changeloom.plans.streams import run_to_end
from changeloom.sources import read_table, read_topic_stream
from changeloom.sources.tables import RAW_TOPIC_SCHEMA
from changeloom.spec import POST_TAGS, POSTS
from changeloom.streaming import transactions as stx
from changeloom.streaming.trends import TagTrend
from feeds import BASE
from replays import as_sorted, as_tuples, rows, valid_changes

COLUMNS = {"post_id": "int", "tag_id": "int", "weight": "int", "note": "text", "created_at": "int", "updated_at": "int"}
KEYS = ("post_id", "tag_id")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def link_changes(data_dir):
    found = {}
    for c in valid_changes(rows(data_dir, "link_events", "topic = 'src.public.post_tags'"), COLUMNS, KEYS):
        mark = c["env"].get("transaction") or {}
        if mark.get("id") is not None and mark.get("total_order") is not None:
            found[mark["id"], mark["total_order"]] = c
    return sorted(((tx, c) for (tx, _), c in found.items()), key=lambda x: x[1]["env"]["source"]["lsn"])


def key_of(image):
    return image["post_id"], image["tag_id"]


def replayed_links(data_dir, until_ms=1 << 62):
    """The links left by whole transactions that ended by ``until_ms``."""
    changes = link_changes(data_dir)
    counts = {}
    for tx, _ in changes:
        counts[tx] = counts.get(tx, 0) + 1
    whole = set()
    for r in rows(data_dir, "link_events", "topic = 'src.transaction'"):
        try:
            mark = json.loads(r["msg_value"] or "")
        except ValueError:
            continue
        if mark["status"] == "END" and counts.get(mark["id"]) == mark["event_count"] and mark["ts_ms"] <= until_ms:
            whole.add(mark["id"])
    table = {}
    for tx, c in changes:
        if tx in whole:
            if c["before"]:
                table.pop(key_of(c["before"]), None)
            if c["after"]:
                table[key_of(c["after"])] = (*c["after"].values(), tx)
    return table


def recounted_trend(spark, data_dir, first="2026-04-06", days=7):
    found = []
    versions = sorted(dumps.replica_versions(spark, data_dir).collect(), key=lambda r: (r.version, r.seq, 1 - r.deleted))
    for n in range(days):
        day = dt.date.fromisoformat(first) + dt.timedelta(n)
        end = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000) + 86_400_000 - 1
        last = {r.id: r for r in versions if r.version <= end}
        posts = {i: r.counter or 0 for i, r in last.items() if not r.deleted}
        by_tag = {}
        for post_id, tag_id in replayed_links(data_dir, end):
            by_tag.setdefault(tag_id, []).append(posts.get(post_id))
        found += [(day, tag, len(c), sum(x is not None for x in c), sum(x or 0 for x in c)) for tag, c in by_tag.items()]
    return as_sorted(found)


def test_tag_trend_is_exact_after_every_batch(spark, small, scratch):
    events = read_table(spark, small, "change_events").unionByName(read_table(spark, small, "link_events"))
    # Batches cut across both tables and all times, so most changes are late; the first batch comes again at the end.
    part = F.pmod(F.xxhash64("topic", "kafka_partition", "kafka_offset"), F.lit(2))
    read_table(spark, small, "post_dumps").write.parquet(f"{scratch}/seen/post_dumps.parquet")
    initial = vr.snapshot_versions(dumps.dump(spark, small, 1), POSTS, F.unix_millis("dumped_at"))
    trend = TagTrend(f"{scratch}/report", "2026-04-10", 3, fold_every=2)
    for n in (0, 1, 0):
        batch = events.filter(part == n)
        batch.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for table, topics in (("change_events", ["src.public.posts", "src.public.tags"]),
                              ("link_events", ["src.public.post_tags", "src.transaction"])):
            batch.filter(F.col("topic").isin(topics)).write.mode("append").parquet(f"{scratch}/seen/{table}.parquet")
        run_to_end(trend.maintain(read_topic_stream(spark, f"{scratch}/in", max_files_per_trigger=1), initial, f"{scratch}/cp"))
        assert as_tuples(trend.read(spark)) == recounted_trend(spark, f"{scratch}/seen", "2026-04-10", 3)


def test_transactions_wait_until_they_are_whole(spark, scratch):
    # Made up for the test: two transactions whose pieces arrive in several batches, out of order.
    def change(tx, order, lsn, before, after):
        image = lambda x: x and {"post_id": x[0], "tag_id": x[1], "weight": x[2]}
        return json.dumps({"before": image(before), "after": image(after), "op": "u", "ts_ms": 1,
                           "source": {"lsn": lsn, "txId": 1}, "transaction": {"id": tx, "total_order": order}})

    end = lambda tx, n: json.dumps({"status": "END", "id": tx, "event_count": n})
    offset = iter(range(100))

    def deliver(*values):
        made = [("src.transaction" if "status" in v else POST_TAGS.topic, 0, next(offset), None, v, BASE) for v in values]
        spark.createDataFrame(made, RAW_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_topic_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        run_to_end(stx.replicate_transactions(stream, POST_TAGS, f"{scratch}/out", f"{scratch}/cp", fold_every=2))
        return {(r.post_id, r.tag_id): (r.weight, r.transaction_id)
                for r in stx.read_transactional(spark, POST_TAGS, f"{scratch}/out").collect()}

    first = change("a", 1, 10, None, (1, 1, 5))
    assert deliver(first, end("b", 1)) == {}
    assert deliver(end("a", 2), first) == {}
    assert deliver(change("b", 1, 30, (1, 2, 6), (1, 3, 7))) == {(1, 3): (7, "b")}
    assert deliver(change("a", 2, 20, None, (1, 2, 6))) == {(1, 1): (5, "a"), (1, 3): (7, "b")}
    assert deliver(first, end("a", 2)) == {(1, 1): (5, "a"), (1, 3): (7, "b")}
