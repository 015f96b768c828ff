"""Jobs over the device changefeed and the before-image rebuild of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.operators import changefeed as cf
from changeloom.operators import changelog as cl
from changeloom.operators import images as im
from changeloom.operators import versions as vr
from changeloom.operators.topics import write_messages
from changeloom.plans.changes import topic_records
from changeloom.session import materialize, new_work_dir
from changeloom.sources import distinct_records, read_table
from changeloom.spec import DEVICES, POSTS

DEVICE_FEED = "device_changes"


def device_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.changefeed_parse(distinct_records(read_table(spark, data_dir, DEVICE_FEED), ("msg_value",)), DEVICES)


def changefeed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_changes(spark, data_dir)


def device_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device changes in the shape of the posts change log.

    The job that replays the posts log also replays this one; the device table it gives is stored beside the log.
    """
    records = distinct_records(read_table(spark, data_dir, DEVICE_FEED), ("msg_value",))
    log = materialize(cf.changefeed_log(records, DEVICES), "devices_log")
    materialize(vr.current_state(vr.version_rows(log, DEVICES, version="updated"), DEVICES), "devices_replayed")
    return log


def device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.device_state(device_changes(spark, data_dir), DEVICES)


def wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.wire_encode(device_changes(spark, data_dir), DEVICES)


def posts_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    records = topic_records(spark, data_dir, columns=("msg_value",))
    log = materialize(cl.changelog_with_wire_op(records, POSTS), "posts_log")
    return im.before_image(log, POSTS)


def before_image(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_before_images(spark, data_dir)


def changefeed_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts changes published as changefeed messages keyed by id; the result is
    read back from the published topic folder."""
    target = new_work_dir(spark, "posts_changefeed") + "/messages"
    write_messages(im.changefeed_messages(posts_before_images(spark, data_dir), POSTS), target)
    value = F.from_json("msg_value", "before STRING, after STRING, updated BIGINT")
    return spark.read.parquet(target).select("kafka_partition", "seq", value["before"].alias("before"),
                                             value["after"].alias("after"), value["updated"].alias("updated"))
