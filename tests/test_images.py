import json

from pyspark.sql import functions as F

from changeloom.operators import changelog as cl
from changeloom.operators import images as im
from changeloom.spec import POST_TAGS, POSTS
from tests.feeds import envelope, img, records

NULLS = (None,) * 6


def rebuild(spark, vals):
    log = cl.changelog_with_wire_op(records(spark, vals), POSTS, keep=("msg_ts",))
    rows = im.before_image(log, POSTS).orderBy("seq").collect()
    return [(r.op, tuple(r)[4:10], tuple(r)[10:16]) for r in rows]


def test_before_image_rules(spark):
    vals = [
        envelope("c", 10, None, img(1, "a", created=5, updated=5)),        # stores stamped image
        envelope("u", 20, {"id": 1}, img(1, "b", created=5, updated=6)),   # incoming before ignored
        envelope("u", 30, None, img(2, "z")),                              # unknown key: before of NULLs
        envelope("d", 40, {"id": 1}, None),                                # stored image, stamped
        envelope("d", 50, {"id": 7}, None),                                # unknown key: id and stamp
        envelope("r", 60, None, img(1, "c", created=None)),                # snapshot read as a create
        envelope("u", 70, img(1, "c"), img(1, "d")),                       # image kept after delete
    ]
    got = rebuild(spark, vals)
    assert got[0] == ("c", NULLS, (1, "a", 1, True, 5, 10))
    assert got[1] == ("u", (1, "a", 1, True, 5, 10), (1, "b", 1, True, 5, 20))
    assert got[2] == ("u", NULLS, (2, "z", 1, True, 10, 30))
    assert got[3] == ("d", (1, "b", 1, True, 5, 40), NULLS)
    assert got[4] == ("d", (7, None, None, None, None, 50), NULLS)
    assert got[5] == ("c", NULLS, (1, "c", 1, True, None, 60))
    assert got[6][1] == (1, "c", 1, True, None, 60)


def test_hot_key_spread_over_chunks_keeps_order(spark):
    vals = [envelope("c", 0, None, img(1, "v0"))] + \
        [envelope("u", i * 1000, None, img(1, f"v{i}")) for i in range(1, 40)]
    log = cl.changelog_with_wire_op(records(spark, vals), POSTS, keep=("msg_ts",))
    for width in (7, 1000):
        rows = im.before_image(log, POSTS, width=width).orderBy("seq").collect()
        assert [r.before_text for r in rows[1:]] == [f"v{i}" for i in range(0, 39)]


def test_images_follow_offsets_where_the_broker_clock_runs_backwards(spark):
    vals = [envelope("c", 0, None, img(1, "v0"))] + \
        [envelope("u", i, None, img(1, f"v{i}")) for i in range(1, 30)]
    feed = records(spark, vals)
    turned = feed.withColumn("msg_ts", F.timestamp_seconds(10_000_000 - 7200 * F.col("kafka_offset")))
    log = cl.changelog_with_wire_op(turned, POSTS, keep=("msg_ts",))
    rows = im.before_image(log, POSTS, width=4).orderBy("seq").collect()
    assert [r.before_text for r in rows] == [None] + [f"v{i}" for i in range(0, 29)]


def test_changefeed_convert_nulls(spark):
    vals = [envelope("c", 1, None, img(1, "a")), envelope("u", 2, None, img(2, "b")), envelope("d", 3, {"id": 1}, None)]
    log = cl.changelog_with_wire_op(records(spark, vals), POSTS, keep=("msg_ts",))
    msgs = im.changefeed_messages(im.before_image(log, POSTS), POSTS).orderBy("seq").collect()
    assert [json.loads(m.msg_key) for m in msgs] == [{"id": 1}, {"id": 2}, {"id": 1}]
    assert json.loads(msgs[2].msg_value)["after"] is None
    conv = [json.loads(m.msg_value) for m in msgs]
    assert conv[0]["before"] is None and conv[0]["after"]["updated_at"] == 1
    assert conv[1]["before"] == {c: None for c in POSTS.names}
    assert conv[2]["updated"] == 3


def test_images_of_rows_with_two_key_columns_do_not_mix(spark):
    def link(post, tag, weight):
        return {"post_id": post, "tag_id": tag, "weight": weight, "note": None, "created_at": 0, "updated_at": 0}

    vals = [envelope("c", 1, None, link(1, 1, 5)), envelope("c", 2, None, link(1, 2, 6)),
            envelope("u", 3, None, link(1, 1, 7)), envelope("d", 4, {"post_id": 1, "tag_id": 2}, None),
            envelope("d", 5, {"post_id": 9, "tag_id": 2}, None)]
    images = im.before_image(cl.changelog_with_wire_op(records(spark, vals), POST_TAGS), POST_TAGS)
    found = [(r.before_post_id, r.before_tag_id, r.before_weight, r.before_updated_at) for r in images.orderBy("seq").collect()]
    assert found == [(None,) * 4, (None,) * 4, (1, 1, 5, 1), (1, 2, 6, 4), (9, 2, None, 5)]
    keys = [json.loads(m.msg_key) for m in im.changefeed_messages(images, POST_TAGS).orderBy("seq").collect()]
    assert keys[3] == {"post_id": 1, "tag_id": 2}
