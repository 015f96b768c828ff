import json

from pyspark.sql import functions as F

from changeloom.operators import changelog as cl
from changeloom.operators import topics as tp
from changeloom.sources.tables import RAW_TOPIC_SCHEMA
from changeloom.spec import POSTS
from tests.feeds import BASE, golden_values, records

T = BASE


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)


def test_tombstones_dropped_and_empty_kept(spark):
    df = raw(spark, [("t", 0, 1, None, None, T), ("t", 0, 2, None, "", T), ("t", 0, 2, None, "", T)])
    assert sorted(r.kafka_offset for r in tp.tombstone_filter(df).collect()) == [2, 2]


def test_dedupe_keeps_first_delivery_and_null_keys_match(spark):
    df = raw(spark, [("t", 1, 5, None, "v", T), ("t", 0, 9, None, "v", T), ("t", 0, 3, "k", "v", T),
                     ("t", 0, 4, "k", "v", T), ("u", 0, 1, "k", "v", T), ("t", 0, 7, "k", "v ", T)])
    got = sorted((r.topic, r.kafka_partition, r.kafka_offset) for r in tp.dedupe_records(df).collect())
    assert got == [("t", 0, 3), ("t", 0, 7), ("t", 0, 9), ("u", 0, 1)]


def test_json_topic_scan_ids(spark):
    from pyspark.sql import types as Ty
    vals = ['{"id": 5}', '{"id": "6", "note": "x"}', '{"id": null}', "{}", '{"id": 1.5}', "{bad", "[1]", '{"id": true}']
    df = raw(spark, [("ids", 0, i, None, v, T) for i, v in enumerate(vals)])
    got = [r.id for r in tp.json_topic_scan(df, Ty.StructType([Ty.StructField("id", Ty.LongType())])).orderBy("kafka_offset").collect()]
    assert got == [5, 6, None, None, None, None, None, None]


def test_route_changes_is_exact_and_case_sensitive(spark):
    src = lambda schema, table: json.dumps({"source": {"schema": schema, "table": table}, "ts_ms": 1})
    df = raw(spark, [("t", 0, 1, None, src("public", "posts"), T), ("t", 0, 2, None, src("Public", "posts"), T),
                     ("t", 0, 3, None, src("public", "tags"), T), ("t", 0, 4, None, "{bad", T)])
    got = [(r.topic, r.kafka_offset) for r in tp.route_changes(df, ["public.posts"], "pg").collect()]
    assert got == [("pg.public.posts", 1)]


def test_key_messages_laws(spark):
    log = cl.changelog_flatten(records(spark, golden_values()), POSTS)
    rows = tp.key_messages(log, 4).collect()
    part_of = {}
    for r in rows:
        assert part_of.setdefault(r.msg_key, r.out_partition) == r.out_partition
        assert 0 <= r.out_partition < 4
    for p in range(4):
        seqs = [r.seq for r in rows if r.out_partition == p]
        assert seqs == sorted(seqs)
    assert {json.loads(r.msg_key)["id"] for r in rows} == {1, 2, 3, 4, 5, 6}
    laid = tp.per_key_order(log.select(F.to_json(F.struct(F.col("after_id").alias("id"))).alias("msg_key"), "seq"))
    per_task = laid.rdd.glom().collect()
    for task in per_task:
        by_key = {}
        for r in task:
            by_key.setdefault(r.msg_key, []).append(r.seq)
        assert all(v == sorted(v) for v in by_key.values())


def test_published_messages_keep_null_fields(spark):
    df = spark.createDataFrame([(1, None, "é😀")], "id long, text string, note string")
    m = tp.publish_messages(df, ["id"], ["id", "text", "note"]).first()
    assert json.loads(m.msg_key) == {"id": 1}
    assert json.loads(m.msg_value) == {"id": 1, "text": None, "note": "é😀"}
