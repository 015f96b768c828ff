"""Property tests: replay laws over generated change feeds (made up for the tests)."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeloom.operators import changelog as cl
from changeloom.operators import charcount as cc
from changeloom.operators import versions as vr
from changeloom.sources import distinct_records
from changeloom.sources.tables import RAW_TOPIC_SCHEMA
from changeloom.spec import POSTS
from tests.feeds import BASE, POSTS_TOPIC, envelope, img

TEXT = st.one_of(st.none(), st.text(alphabet="ab é😀\t", max_size=4))
STEP = st.tuples(st.integers(1, 4), st.sampled_from(["write", "write", "delete"]), TEXT, st.integers(0, 2))


def feed(steps):
    """A valid feed from (key, action, text, time step) tuples, with the live table it leads to."""
    live, vals, ts = {}, [], 1000
    for key, action, text, dt_ in steps:
        ts += dt_
        if action == "delete" and key in live:
            vals.append(envelope("d", ts, img(key, live.pop(key)), None))
        elif key in live:
            vals.append(envelope("u", ts, img(key, live[key]), img(key, text)))
            live[key] = text
        else:
            vals.append(envelope("c", ts, None, img(key, text)))
            live[key] = text
    return vals, live


def raw(spark, vals, order, repeats):
    rows = [(POSTS_TOPIC, 0, 100 + i, None, vals[i], BASE + dt.timedelta(seconds=i)) for i in order]
    rows += [rows[j % len(rows)] for j in repeats] if rows else []
    return spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(steps=st.lists(STEP, min_size=1, max_size=25), seed=st.randoms(use_true_random=False),
       repeats=st.lists(st.integers(0, 50), max_size=5))
def test_replay_reproduces_the_table_in_any_order_with_repeats(spark, steps, seed, repeats):
    vals, live = feed(steps)
    order = list(range(len(vals)))
    seed.shuffle(order)
    recs = raw(spark, vals, order, repeats)
    log = cl.changelog_flatten(distinct_records(recs), POSTS)
    state = {r.id: r.text for r in vr.current_state(vr.version_rows(log, POSTS), POSTS).collect()}
    # Offsets stay with their records: version, then seq, decide, so neither
    # arrival order nor exact repeats change the replayed table.
    assert state == live
    compacted = vr.compact_versions(vr.version_rows(log, POSTS), POSTS)
    assert {r.id: r.text for r in vr.current_state(compacted, POSTS).collect()} == live


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(steps=st.lists(STEP, min_size=1, max_size=25))
def test_incremental_counts_equal_recount(spark, steps):
    vals, live = feed(steps)
    recs = raw(spark, vals, range(len(vals)), [])
    log = cl.changelog_with_wire_op(recs, POSTS, keep=("msg_value",))
    got = {r.char_: r["count"] for r in cc.char_counts_incremental(None, log).collect()}
    assert got == dict(collections.Counter(ch for t in live.values() if t for ch in t))
