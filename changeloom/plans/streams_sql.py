"""DuckDB statements of the final tables the streaming jobs in ``streams`` leave.

A drained stream must leave exactly what the batch job computes, so most of
these are the batch statements.
"""

from changeloom.plans import changes_sql, dumps_sql, feeds_sql, topics_sql
from changeloom.plans.log_sql import change_log_ctes, log_select, versions_cte, winners_cte
from changeloom.spec import POSTS, POSTS_ADDED

REPLICATE_STREAM_SQL = changes_sql.CURRENT_STATE_SQL
REBUILD_TABLES_SQL = changes_sql.CURRENT_STATE_SQL
CHAR_COUNTS_STREAM_SQL = dumps_sql.CHAR_COUNTS_INCREMENTAL_SQL
UPSERT_REPLICA_SQL = dumps_sql.REPLICA_WITH_INITIAL_LOAD_SQL
DEVICE_SYNC_STREAM_SQL = feeds_sql.DEVICE_STATE_SQL
BEFORE_IMAGE_STREAM_SQL = feeds_sql.BEFORE_IMAGE_SQL

CHANGELOG_APPEND_SQL = (f"WITH {change_log_ctes(POSTS)} SELECT {log_select(POSTS)}, "
                        "CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date FROM log")

CHANGE_STREAM_SQL = "SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value, msg_ts FROM change_events"

TOPIC_TO_TABLE_SQL = (f"WITH s AS ({topics_sql.JSON_TOPIC_SCAN_SQL}) "
                      "SELECT id, kafka_partition, kafka_offset, msg_ts FROM s WHERE id IS NOT NULL")

RESUME_STREAM_SQL = """WITH pos AS (
  SELECT group_id, topic, kafka_partition, committed_offset AS position FROM group_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                             ORDER BY committed_at DESC, committed_offset DESC) = 1
), recs AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM (
    SELECT topic, kafka_partition, kafka_offset FROM change_events
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM device_changes
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM plain_events)
)
SELECT p.group_id, r.topic, r.kafka_partition, r.kafka_offset
FROM pos p JOIN recs r ON r.topic = p.topic AND r.kafka_partition = p.kafka_partition AND r.kafka_offset >= p.position"""

_WIDE = POSTS.widen(list(POSTS_ADDED))

ADD_COLUMNS_SQL = (f"WITH {change_log_ctes(_WIDE)}, {versions_cte(_WIDE)}, {winners_cte(_WIDE)} "
                   f"SELECT {', '.join(POSTS.names)}, version, age, duration FROM winners WHERE deleted = 0")
