import json
import re

from pyspark.sql import functions as F

from changeloom.functions.envelope import ORIGIN, decode_changes
from changeloom.operators import changelog as cl
from changeloom.operators import versions as vr
from changeloom.spec import POSTS, POSTS_ADDED
from tests.feeds import envelope, golden_values, img, odd_values, records


def test_golden_feed_log_and_ops(spark):
    log = cl.changelog_flatten(records(spark, golden_values()), POSTS)
    ops = {r.op: r.n for r in log.groupBy("op").agg(F.count("*").alias("n")).collect()}
    assert ops == {"c": 6, "u": 4, "d": 2}
    assert vr.version_rows(log, POSTS).count() == 16
    quoted = log.filter(F.col("seq") == 108).first()
    assert quoted.after_id == 5 and quoted.op == "c"


def test_golden_feed_current_state(spark):
    log = cl.changelog_flatten(records(spark, golden_values()), POSTS)
    state = {r.id: (r.text, r.version) for r in vr.current_state(vr.version_rows(log, POSTS), POSTS).collect()}
    assert state == {1: ("aA é", 2000), 2: ("a😀", 5000), 5: (None, 7000), 6: ("", 8000)}


def test_exponent_ts_and_quoted_numbers(spark):
    vals = [json.dumps({"before": None, "after": img("7", "t", counter="12"), "op": "c", "ts_ms": 1.775528338903e12})]
    row = cl.changelog_flatten(records(spark, vals), POSTS).first()
    assert (row.ts_ms, row.after_id, row.after_counter) == (1775528338903, 7, 12)


def test_rejects_cover_every_invalid_record_once(spark):
    vals = odd_values() + golden_values()
    recs = records(spark, vals)
    rejects = {r.kafka_offset: r.reason for r in cl.change_rejects(recs, POSTS).collect()}
    assert [rejects[k] for k in sorted(rejects)] == ["malformed"] * 3 + ["no_ts"] * 2 + ["no_image", "no_key", "bad_value", "bad_value"]
    log = cl.changelog_flatten(recs, POSTS)
    non_tombstone = recs.filter(F.col("msg_value").isNotNull()).count()
    assert log.count() + len(rejects) == non_tombstone
    assert set(rejects).isdisjoint({r.seq for r in log.collect()})


def test_envelope_parse_keeps_wire_op_and_image_text(spark):
    vals = [envelope("r", 5, None, {}), "{bad", json.dumps({"after": img(1, "x")})]
    rows = cl.envelope_parse(records(spark, vals), POSTS).collect()
    assert len(rows) == 1
    assert rows[0].wire_op == "r" and rows[0].before is None and json.loads(rows[0].after) == {}


def test_op_classify_counts_pairs(spark):
    log = cl.changelog_with_wire_op(records(spark, golden_values()), POSTS)
    got = {(r.wire_op, r.op): r.changes for r in cl.op_classify(log).collect()}
    assert got == {("c", "c"): 5, ("r", "c"): 1, ("u", "u"): 4, ("d", "d"): 2}


def test_typed_envelope_flattens_with_underscores(spark):
    from changeloom.functions.flatten import struct_flatten
    from changeloom.spec import POSTS_ADDED

    vals = [envelope("c", 9, None, img(1, "x", age=3), source={"ts_ms": 8, "txId": 77, "table": "posts"})]
    wide = POSTS.widen(list(POSTS_ADDED))
    flat = struct_flatten(cl.typed_envelope(records(spark, vals), wide), "envelope", ["kafka_offset"]).first()
    assert flat.after_age == 3 and flat.source_txId == 77 and flat.source_ts_ms == 8 and flat.transaction is None


def test_flatten_rejects_colliding_names(spark):
    import pytest
    from changeloom.functions.flatten import struct_flatten

    df = spark.sql("SELECT named_struct('a', named_struct('b_c', 1), 'a_b', named_struct('c', 2)) AS s")
    with pytest.raises(ValueError):
        struct_flatten(df, "s", [])


def test_decoding_stays_within_what_the_jvm_compiles(spark, capsys):
    """The JVM only interprets a method of 8,000 bytes or more, which more than doubles the time of that step."""
    spec = POSTS.widen(POSTS_ADDED)
    decode_changes(records(spark, golden_values()), spec, extra=ORIGIN).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
