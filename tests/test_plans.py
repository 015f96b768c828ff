"""Physical-plan checks: shuffles, pushdown and where Python runs."""

import os
import re

from changeloom.functions.flatten import struct_flatten
from changeloom.operators import changelog as cl
from changeloom.operators import charcount as cc
from changeloom.operators import versions as vr
from changeloom.sources import read_table
from changeloom.spec import POSTS
from tests.feeds import golden_values, records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_state_shuffles_once_on_the_key(spark):
    recs = records(spark, golden_values()).repartition(3)
    state = vr.current_state(vr.version_rows(cl.changelog_flatten(recs, POSTS), POSTS), POSTS)
    text = plan(state)
    keyed = re.findall(r"Exchange hashpartitioning\(id#\d+L?, \d+\)", text)
    assert len(keyed) == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert not any(n in text for n in PYTHON_NODES)


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "change_events")
    log = cl.changelog_flatten(raw.filter(raw.topic == POSTS.topic), POSTS)
    text = plan(log)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,src.public.posts)" in text
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "msg_key" not in read_schema and "msg_ts" not in read_schema


def test_character_counts_aggregate_before_the_shuffle(spark):
    df = spark.createDataFrame([("abc",), ("aab",)], "text string")
    text = plan(cc.char_counts(df))
    assert "partial_sum" in text
    assert not any(n in text for n in PYTHON_NODES)


def test_flattened_envelopes_are_parsed_once(spark):
    envelopes = cl.typed_envelope(records(spark, golden_values()).repartition(3), POSTS)
    flat = struct_flatten(envelopes, "envelope", ["kafka_partition", "kafka_offset"])
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
