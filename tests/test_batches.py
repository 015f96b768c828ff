"""Streaming jobs take a topic in batches of a size, however many files hold it."""

import datetime as dt
import glob
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from changeloom.plans import streams
from changeloom.spec import POSTS_ADDED
from changeloom.streaming import jobs, landed, transactions
from tests.feeds import BASE, POSTS_TOPIC, golden_values, records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Tables made up for the test, each topic in several small files."""
    root = str(tmp_path_factory.mktemp("archive"))
    mark = '{"status": "END", "id": "a", "event_count": 1}'
    device = '{"after": {"device_id": "x"}, "before": null, "updated": "1.0"}'
    topics = {"change_events": records(spark, golden_values()), "link_events": records(spark, [mark] * 3, "src.transaction"),
              "plain_events": records(spark, ['{"id": 1}', '{"id": 2}', '{"id": 3}'], "id_samples"),
              "device_changes": records(spark, [device] * 3, "devices_feed")}
    for name, rows in topics.items():
        rows.repartitionByRange(3, "kafka_offset").write.parquet(f"{root}/{name}.parquet")
    dump = "dump_id int, dumped_at timestamp, id long, text string, counter long, state boolean, created_at long, updated_at long"
    posts = spark.createDataFrame([(1, BASE - dt.timedelta(days=1), 1, "old", 1, True, 1, 1)], dump)
    posts.select("*", *[F.lit(None).cast(t).alias(c) for c, t in POSTS_ADDED]).write.parquet(f"{root}/post_dumps.parquet")
    spark.createDataFrame([("g", POSTS_TOPIC, 0, 100, BASE)], "group_id string, topic string, kafka_partition int, "
                          "committed_offset long, committed_at timestamp").write.parquet(f"{root}/group_offsets.parquet")
    columns = [("posts", "id", 1, "bigint", False, True), *[("posts", c, 2, "integer", True, False) for c, _ in POSTS_ADDED]]
    spec = "table_name string, column_name string, ordinal int, source_type string, nullable boolean, is_key boolean"
    (spark.createDataFrame(columns, spec).withColumn("default_expr", F.lit(None).cast("string"))
     .withColumn("added_at", F.lit(None).cast("timestamp")).write.parquet(f"{root}/table_specs.parquet"))
    return root


@pytest.mark.parametrize("job", [streams.replicate_stream, streams.add_columns, streams.changelog_append], ids=lambda job: job.__name__)
def test_new_records_do_not_read_the_tables_they_go_to(spark, archive, scratch, monkeypatch, job):
    """A write to a table drops what is cached of the rows read from it, and the batch would be decoded again."""
    for _ in range(2):  # made up: each record is delivered in both batches
        spark.read.parquet(f"{archive}/change_events.parquet").coalesce(1).write.mode("append").parquet(
            f"{scratch}/in/change_events.parquet")
    spark.read.parquet(f"{archive}/table_specs.parquet").write.parquet(f"{scratch}/in/table_specs.parquet")
    read, real = [], jobs.new_records

    @contextmanager
    def noted(*args):
        with real(*args) as new:
            read.append(new.inputFiles())
            yield new

    monkeypatch.setattr(jobs, "new_records", noted)
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    monkeypatch.setattr(streams, "new_work_dir", lambda _, name: f"{scratch}/{name}")
    job(spark, f"{scratch}/in").collect()
    assert len(read) > 1 and all("/checkpoint/" in f or "/in/" in f for files in read for f in files)


def test_character_counts_keep_only_the_columns_they_need(spark, archive, monkeypatch):
    """Making whole changes distinct sorts them, and keeps all their columns in memory."""
    plans, real = [], jobs.cc.signed_texts

    def noted(log, column):
        plans.append((log.columns, log._jdf.queryExecution().toString()))
        return real(log, column)

    monkeypatch.setattr(jobs.cc, "signed_texts", noted)
    streams.char_counts_stream(spark, archive).collect()
    assert plans and all("before_counter" not in columns and "SortAggregate" not in plan for columns, plan in plans)


def test_landing_shuffles_and_caches_only_ids(spark, scratch):
    stored = lambda: spark.createDataFrame([], "topic string, kafka_partition int, kafka_offset long, batch_id int")
    with landed.new_records(records(spark, golden_values()), 0, f"{scratch}/checkpoint", stored) as new:
        assert new.count() == len(golden_values())
        plan = new._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "InMemory" not in plan


def test_a_rebuild_decodes_records_once(spark, archive, scratch, monkeypatch):
    plans, real = [], streams.sinks.overwrite_partitions

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        real(df, *args)

    monkeypatch.setattr(streams.sinks, "overwrite_partitions", noted)
    streams.rebuild_generation(spark, spark.read.parquet(f"{archive}/change_events.parquet"), streams.POSTS, scratch)
    assert plans and all("InMemoryTableScan" in plan for plan in plans)


def test_end_marks_are_parsed_once(spark):
    marks = transactions.tx.end_marks(records(spark, ['{"status": "END", "id": "a", "event_count": 1}'], "src.transaction"))
    assert marks.count() == 1
    assert marks._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
