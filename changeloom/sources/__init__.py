"""Readers for topic archives, table dumps and column declarations."""

from changeloom.sources.tables import (
    RAW_TOPIC_SCHEMA,
    distinct_records,
    read_table,
    read_topic,
    read_topic_stream,
    table_path,
)
