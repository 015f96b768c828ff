"""Jobs over the posts and tags change topics: the change log, its rejects,
version rows and current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators import changelog as cl
from changeloom.operators import versions as vr
from changeloom.session import materialize, new_work_dir
from changeloom.sources import distinct_records, read_topic
from changeloom.spec import POSTS, TAGS, TableSpec

CHANGES = "change_events"


def topic_records(spark: SparkSession, data_dir: str, spec: TableSpec = POSTS,
                  columns: tuple[str, ...] = ("msg_value",)) -> DataFrame:
    """Each record of the spec's topic once (exact repeats removed), with ``columns``."""
    return distinct_records(read_topic(spark, data_dir, CHANGES, spec.topic), columns)


def all_topic_records(spark: SparkSession, data_dir: str, spec: TableSpec = POSTS) -> DataFrame:
    """Every delivered record of the topic, repeats included.

    Jobs whose result is a maximum per key (current state, replicas, winners)
    are unchanged by exact repeats, so they skip the deduplicating shuffle.
    """
    return read_topic(spark, data_dir, CHANGES, spec.topic)


def posts_log(spark: SparkSession, data_dir: str, spec: TableSpec = POSTS) -> DataFrame:
    return cl.changelog_flatten(topic_records(spark, data_dir, spec), spec)


def posts_versions(spark: SparkSession, data_dir: str, spec: TableSpec = POSTS, distinct: bool = True) -> DataFrame:
    """Version rows of the topic; ``distinct=False`` keeps repeats (for max-per-key readers)."""
    records = topic_records(spark, data_dir, spec) if distinct else all_topic_records(spark, data_dir, spec)
    return vr.version_rows(cl.changelog_flatten(records, spec), spec)


def changelog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts change records -> the flat, typed change log."""
    return posts_log(spark, data_dir)


def tags_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat, typed change log of the tags topic (same rules as posts)."""
    return posts_log(spark, data_dir, TAGS)


def change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid posts change records with the first check each failed, written to a quarantine table."""
    return materialize(cl.change_rejects(topic_records(spark, data_dir), POSTS), "posts_quarantine")


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts envelopes decoded to image JSON text, capture time and wire op."""
    return cl.envelope_parse(topic_records(spark, data_dir), POSTS)


def op_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts changes counted by wire op and by the op derived from images."""
    return cl.op_classify(cl.changelog_with_wire_op(topic_records(spark, data_dir), POSTS))


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return vr.upsert_rows(posts_log(spark, data_dir), POSTS)


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return vr.delete_rows(posts_log(spark, data_dir), POSTS)


def version_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_versions(spark, data_dir)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table as it stands now, replayed from its change topic."""
    return vr.current_state(posts_versions(spark, data_dir, distinct=False), POSTS)


def tags_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags table replayed from its own topic with the same rules as posts."""
    return vr.current_state(posts_versions(spark, data_dir, TAGS, distinct=False), TAGS)


def recently_changed(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return vr.recently_changed(current_state(spark, data_dir), POSTS, n)


def conform_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version rows with type defaults in place of NULLs; keyless rows go to a quarantine table."""
    kept, rejected = vr.conform_not_null(posts_versions(spark, data_dir), POSTS)
    rejected.write.parquet(new_work_dir(spark, "versions_without_key") + "/quarantine")
    return kept
