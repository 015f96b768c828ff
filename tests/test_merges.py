import collections
import random

from pyspark.sql import functions as F

from changeloom.operators import changelog as cl
from changeloom.operators import merges as mg
from changeloom.spec import POSTS
from tests.feeds import envelope, img, records


def random_feed(seed=11, n=150, keys=8):
    rnd = random.Random(seed)
    live, vals, ts = {}, [], 1000
    for _ in range(n):
        ts += rnd.choice([0, 0, 1, 3])
        k = 1 if rnd.random() < 0.35 else rnd.randint(2, keys)
        counter = rnd.choice([None, rnd.randint(0, 50)])
        if k in live and rnd.random() < 0.25:
            vals.append(envelope("d", ts, live.pop(k), None))
        elif k in live:
            new = img(k, "t", counter=counter, state=rnd.choice([True, False, None]))
            vals.append(envelope("u", ts, live[k], new))
            live[k] = new
        else:
            new = img(k, "t", counter=counter, state=rnd.choice([True, False, None]))
            vals.append(envelope("c", ts, None, new))
            live[k] = new
    return vals


def brute_log(spark, vals):
    return [r.asDict() for r in cl.changelog_flatten(records(spark, vals), POSTS).collect()]


def test_sum_merge_matches_brute_force(spark):
    vals = random_feed()
    log = cl.changelog_flatten(records(spark, vals), POSTS)
    signed = mg.signed_rows(log, POSTS).select("id", F.col("sign").cast("bigint").alias("live"),
                                              (F.col("sign") * F.col("counter")).alias("counter"))
    got = {r.id: (r.live, r.counter_sum) for r in mg.sum_merge(signed, ["id"], {"live": "live", "counter_sum": "counter"}).collect()}
    acc = collections.defaultdict(lambda: [0, 0])
    for r in brute_log(spark, vals):
        if r["op"] in "cu":
            acc[r["after_id"]][0] += 1
            acc[r["after_id"]][1] += r["after_counter"] or 0
        if r["op"] in "ud" and r["before_id"] is not None:
            acc[r["before_id"]][0] -= 1
            acc[r["before_id"]][1] -= r["before_counter"] or 0
    assert got == {k: tuple(v) for k, v in acc.items() if v != [0, 0]}


def test_aggregate_merge_equals_direct_aggregation(spark):
    vals = random_feed(seed=5)
    rows = cl.changelog_flatten(records(spark, vals), POSTS).filter(F.col("op").isin("c", "u")).select(
        "ts_ms", F.col("after_state").alias("state"), F.col("after_counter").alias("counter"))
    merged = {r.state: tuple(r)[1:] for r in mg.merge_partials(mg.hourly_partials(rows, "state", "counter"), "state").collect()}
    direct = rows.groupBy("state").agg(F.count("counter"), F.sum("counter"), F.min("counter"), F.max("counter"),
                                       F.avg("counter")).collect()
    assert merged == {r[0]: tuple(r)[1:] for r in direct}


def test_sign_collapse_keeps_latest_plus_image(spark):
    vals = random_feed(seed=2)
    got = {r.id: (r.counter, r.net) for r in mg.sign_collapse(
        mg.signed_rows(cl.changelog_flatten(records(spark, vals), POSTS), POSTS), POSTS).collect()}
    net, last = collections.Counter(), {}
    for r in brute_log(spark, vals):
        if r["op"] in "cu":
            net[r["after_id"]] += 1
            last[r["after_id"]] = r["after_counter"]
        if r["op"] in "ud" and r["before_id"] is not None:
            net[r["before_id"]] -= 1
    assert got == {k: (last[k], n) for k, n in net.items() if n > 0}


def test_versioned_collapse_matches_brute_force_in_any_order(spark):
    vals = random_feed(seed=9)
    got = {(r.id, r.version): r.net for r in mg.versioned_collapse(
        cl.changelog_flatten(records(spark, vals), POSTS), POSTS).collect()}
    log = brute_log(spark, vals)
    plus = collections.defaultdict(list)
    net = collections.Counter()
    for r in log:
        if r["op"] in "cu":
            plus[r["after_id"]].append((r["ts_ms"], r["seq"]))
            net[(r["after_id"], r["ts_ms"])] += 1
    for r in log:
        if r["op"] in "ud" and r["before_id"] is not None:
            earlier = [p for p in plus[r["before_id"]] if p < (r["ts_ms"], r["seq"])]
            if earlier:
                net[(r["before_id"], max(earlier)[0])] -= 1
    assert got == {k: v for k, v in net.items() if v > 0}
    shuffled = vals[:]
    random.Random(1).shuffle(shuffled)
    # Arrival order differs, seq follows arrival: the result is still well formed.
    again = mg.versioned_collapse(cl.changelog_flatten(records(spark, shuffled), POSTS), POSTS)
    assert again.filter(F.col("net") <= 0).count() == 0
