import json

from pyspark.sql import functions as F

from changeloom.operators import changefeed as cf
from tests.feeds import records


def dev(device_id, os_="iOS", updated_at="2026-04-06T00:01:24.498342", push=True):
    return {"created_at": "2026-04-06T00:01:24.498342", "device_id": device_id, "device_os": os_,
            "language": "en", "notification_token": "tok", "push_enabled": push, "subscriber_id": None,
            "updated_at": updated_at, "user_id": "14"}


def feed(spark, values):
    return records(spark, [json.dumps(v) if isinstance(v, dict) else v for v in values], topic="devices_feed")


def test_parse_validity_and_ops(spark):
    vals = [
        {"after": dev("a"), "before": None, "updated": "10.0000000000"},
        {"after": dev("a", "ios"), "before": dev("a"), "updated": "11.0000000001"},
        {"after": None, "before": dev("b"), "updated": "12.0000000000"},
        {"resolved": "13.0000000000"},
        {"after": dev("c", updated_at="2026-04-06T00:01:24+02:00"), "updated": "14.0000000000"},
        {"after": dev("d"), "updated": "not a number"},
        {"after": {"device_os": "x"}, "updated": "15.0000000000"},
        "{bad",
    ]
    rows = cf.changefeed_parse(feed(spark, vals)).orderBy("kafka_offset").collect()
    assert [(r.device_id, r.op, r.device_os) for r in rows] == [("a", "c", "iOS"), ("a", "u", "ios"), ("b", "d", "iOS")]
    assert str(rows[1].updated) == "11.0000000001"


def test_device_state_takes_highest_updated(spark):
    vals = [
        {"after": dev("a", "v1"), "before": None, "updated": "10.0000000000"},
        {"after": dev("a", "v3"), "before": dev("a"), "updated": "30.0000000000"},
        {"after": dev("a", "v2"), "before": dev("a"), "updated": "20.0000000000"},   # late
        {"after": dev("a", "v3"), "before": dev("a"), "updated": "30.0000000000"},   # re-emitted
        {"after": dev("b"), "before": None, "updated": "5.0000000000"},
        {"after": None, "before": dev("b"), "updated": "6.0000000000"},
    ]
    state = cf.device_state(cf.changefeed_parse(feed(spark, vals))).collect()
    assert [(r.device_id, r.device_os, str(r.version)) for r in state] == [("a", "v3", "30.0000000000")]


def test_wire_encode_round_trips_times(spark):
    vals = [{"after": dev("a"), "before": None, "updated": "1775433684498576872.0000000000"}]
    parsed = cf.changefeed_parse(feed(spark, vals))
    enc = cf.wire_encode(parsed)
    row = enc.first()
    assert row.created_at_us == 1775433684498342
    back = enc.select(cf.micros_to_ntz(F.col("created_at_us")).alias("t")).first().t
    assert back == parsed.first().created_at
    assert row.updated_double == float("1775433684498576872")
