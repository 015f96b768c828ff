"""Small change feeds built by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from changeloom.sources.tables import RAW_TOPIC_SCHEMA

POSTS_TOPIC = "src.public.posts"
BASE = dt.datetime(2026, 4, 6)


def envelope(op, ts_ms, before=None, after=None, **extra) -> str:
    env = {"before": before, "after": after, "op": op, "ts_ms": ts_ms}
    env.update(extra)
    return json.dumps(env)


def img(id_, text, counter=1, state=True, created=10, updated=10, **extra) -> dict:
    d = {"id": id_, "text": text, "counter": counter, "state": state, "created_at": created, "updated_at": updated}
    d.update(extra)
    return d


def records(spark: SparkSession, values: list, topic: str = POSTS_TOPIC, partition: int = 0,
            start: int = 100) -> DataFrame:
    """Raw topic rows: one per value, offsets start, start+1, ...; msg_ts grows with the offset."""
    rows = []
    for i, v in enumerate(values):
        part, value = (v if isinstance(v, tuple) else (partition, v))
        off = start + i
        rows.append((topic, part, off, None, value, BASE + dt.timedelta(seconds=off)))
    return spark.createDataFrame(rows, RAW_TOPIC_SCHEMA)


def golden_values() -> list:
    """The golden feed: ties, same-millisecond create and delete, key reuse, a
    snapshot read with empty text, a quoted number, two updates in one
    millisecond ending in NULL and a key change."""
    return [
        envelope("c", 1000, None, img(1, "aab")),
        envelope("c", 1000, None, img(2, "bc")),
        envelope("u", 2000, img(1, "aab"), img(1, "aA é")),
        envelope("d", 3000, img(2, "bc"), None),
        envelope("c", 4000, None, img(3, "zz")),
        envelope("d", 4000, img(3, "zz"), None),
        envelope("c", 5000, None, img(2, "a😀")),
        envelope("r", 5000, None, img(4, "")),
        envelope("c", 6000, None, img("5", "p")),
        envelope("u", 7000, img(5, "p"), img(5, "q")),
        envelope("u", 7000, img(5, "q"), img(5, None)),
        envelope("u", 8000, img(4, ""), img(6, "")),
    ]


def odd_values() -> list:
    """Invalid or unusual records, each failing one check (made up for the tests)."""
    return [
        "{bad",                                                    # malformed
        "",                                                        # malformed (empty)
        "[1, 2]",                                                  # malformed (not an object)
        json.dumps({"before": None, "after": img(9, "x")}),        # no_ts
        json.dumps({"before": None, "after": img(9, "x"), "ts_ms": "soon"}),  # no_ts
        envelope("c", 1000, None, None),                           # no_image
        envelope("c", 1000, None, {"text": "orphan"}),             # no_key
        envelope("c", 1000, None, img(9, "x", state="x")),         # bad_value
        envelope("c", 1000, None, img(9, "x", counter="many")),    # bad_value
        None,                                                      # tombstone
    ]
