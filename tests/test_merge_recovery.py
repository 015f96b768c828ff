"""Keyed merges and stored logs after crashes and on empty topics."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from changeloom.functions.keyed import latest_per_key
from changeloom.plans.streams import rebuild_generation
from changeloom.spec import POSTS
from changeloom.streaming import jobs, merge, sinks
from tests.feeds import records
from tests.test_streams import run, stream_of

SCHEMA = "id long, v long, text string"
KEYS, PAYLOAD = ["id"], ["v", "text"]


def order():
    return [F.col("v")]


def batch(spark, n):
    """Batch ``n`` changes every third key; one row is older than what the table holds."""
    return spark.createDataFrame([(i, n + 1, f"b{n}") for i in range(n % 3, 30, 3)] + [(0, -5, "old")], SCHEMA)


def initial(spark):
    return spark.createDataFrame([(i, 0, "first") for i in range(40)], SCHEMA)


def expected(spark, batches):
    all_rows = initial(spark)
    for n in range(batches):
        all_rows = all_rows.unionByName(batch(spark, n))
    return sorted(map(tuple, latest_per_key(all_rows, KEYS, order(), PAYLOAD).collect()))


def stored(spark, root):
    return sorted(map(tuple, merge.read_merged(spark, root, KEYS, order(), PAYLOAD).select("id", *PAYLOAD).collect()))


def test_initial_load_is_repeated_after_a_crash(spark, scratch):
    root = f"{scratch}/table"
    initial(spark).filter("id < 3").write.parquet(f"{root}/base/covers=-1")
    os.remove(f"{root}/base/covers=-1/_SUCCESS")  # the first attempt died half-way
    merge.init_target(spark, initial(spark), root)
    assert stored(spark, root) == expected(spark, 0)
    merge.init_target(spark, initial(spark).limit(0), root)
    assert stored(spark, root) == expected(spark, 0)


@pytest.mark.parametrize("folder", ["changes/batch_id=3", "base/covers=3"])
def test_no_row_is_lost_when_a_merge_dies(spark, scratch, folder):
    root = f"{scratch}/table"
    merge.init_target(spark, initial(spark), root)
    for n in range(4):
        merge.merge_batch(spark, batch(spark, n), root, n, KEYS, order(), PAYLOAD, fold_every=2)
        assert stored(spark, root) == expected(spark, n + 1)
    # The same table as if the last write of batch 3 had stopped with half of its files.
    died = f"{scratch}/died"
    shutil.copytree(root, died)
    os.remove(f"{died}/{folder}/_SUCCESS")
    if folder.startswith("changes"):
        os.remove(f"{died}/base/covers=3/_SUCCESS")
        assert stored(spark, died) == expected(spark, 3)
    else:
        assert stored(spark, died) == expected(spark, 4)
    merge.merge_batch(spark, batch(spark, 3), died, 3, KEYS, order(), PAYLOAD, fold_every=2)
    assert stored(spark, died) == expected(spark, 4)


def test_empty_topics_give_empty_tables(spark, scratch):
    none = records(spark, [None]).limit(0)
    none.coalesce(1).write.parquet(f"{scratch}/in")
    run(jobs.append_change_log(stream_of(spark, f"{scratch}/in"), POSTS, f"{scratch}/log", f"{scratch}/rej",
                               f"{scratch}/ck"))
    log = jobs.read_change_log(spark, POSTS, f"{scratch}/log")
    assert log.count() == 0 and "after_text" in log.columns
    folder = rebuild_generation(spark, none, POSTS, f"{scratch}/rebuilt")
    assert spark.read.parquet(f"{folder}/current").count() == 0
    run(jobs.replicate(stream_of(spark, f"{scratch}/in"), POSTS, f"{scratch}/tables", f"{scratch}/ck2"))
    assert jobs.current_state_of(spark, POSTS, f"{scratch}/tables").count() == 0


def test_a_large_date_is_written_by_many_tasks(spark, scratch):
    rows = spark.range(0, 40_000, 1, 4).select(F.lit("2026-04-06").alias("day"), "id")
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the tasks of so few rows
    before = spark.conf.get(small)
    spark.conf.set(small, "false")
    try:
        sinks.overwrite_partitions(rows, f"{scratch}/t", ["day"], ["id"])
    finally:
        spark.conf.set(small, before)
    assert len([f for f in os.listdir(f"{scratch}/t/day=2026-04-06") if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(f"{scratch}/t").count() == 40_000
