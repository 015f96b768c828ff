"""DuckDB statements of what the topic and monitoring jobs in ``topics`` return."""

from changeloom.plans.changes_sql import CURRENT_STATE_SQL
from changeloom.plans.log_sql import change_log_ctes, typed_sql
from changeloom.spec import POSTS, POSTS_ADDED, TAGS

_LOG = change_log_ctes(POSTS)
_KEY = "CASE WHEN op = 'd' THEN before_id ELSE after_id END"
_INT = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS BIGINT) END"

TOMBSTONE_FILTER_SQL = "SELECT * FROM change_events WHERE msg_value IS NOT NULL"

DEDUPE_RECORDS_SQL = """
SELECT topic, kafka_partition, kafka_offset, msg_key, msg_value, msg_ts FROM change_events
WHERE msg_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_key, msg_value ORDER BY kafka_partition, kafka_offset) = 1"""

JSON_TOPIC_SCAN_SQL = f"""WITH rec AS (SELECT DISTINCT kafka_partition, kafka_offset, msg_key, msg_value, msg_ts FROM plain_events),
j AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value ELSE 'null' END AS jv FROM rec)
SELECT kafka_partition, kafka_offset, msg_key, msg_ts,
       CASE WHEN json_type(jv) = 'OBJECT' THEN {_INT.format("json_extract_string(jv, '$.id')")} END AS id
FROM j"""

ROUTE_CHANGES_SQL = """WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value FROM change_events
                      WHERE msg_value IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value ELSE 'null' END AS jv FROM rec),
q AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN json_extract_string(jv, '$.source.schema') || '.' ||
                     json_extract_string(jv, '$.source.table') END AS qualified FROM j)
SELECT 'pg.' || qualified AS topic, kafka_partition, kafka_offset, msg_key, msg_value FROM q
WHERE qualified IN ('public.posts')"""

HOT_KEYS_TOPK_SQL = f"""WITH {_LOG}, c AS (SELECT {_KEY} AS id, count(*) AS changes FROM log GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id ASC) AS INTEGER) AS rank, id, changes FROM c
QUALIFY rank <= 10"""

CHANGE_VOLUME_SQL = f"""WITH {change_log_ctes(POSTS, p='p_')}, {change_log_ctes(TAGS, p='t_')},
both_logs AS (SELECT '{POSTS.topic}' AS topic, ts_ms, op FROM p_log UNION ALL SELECT '{TAGS.topic}', ts_ms, op FROM t_log)
SELECT topic, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS hour, op, count(*) AS changes
FROM both_logs GROUP BY ALL"""

_LAGS = f"""{_LOG}, lags AS (
  SELECT kafka_partition, ts_ms,
         epoch_us(msg_ts) // 1000 - TRY_CAST(round(CAST(json_extract(msg_value, '$.source.ts_ms') AS DOUBLE)) AS BIGINT) AS lag_ms
  FROM log
  WHERE json_type(msg_value, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
)"""

CAPTURE_LATENCY_SQL = f"""WITH {_LAGS}, ranked AS (
  SELECT kafka_partition, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, lag_ms,
         row_number() OVER (PARTITION BY kafka_partition, CAST(make_timestamp(ts_ms * 1000) AS DATE) ORDER BY lag_ms) AS rn,
         count(*) OVER (PARTITION BY kafka_partition, CAST(make_timestamp(ts_ms * 1000) AS DATE)) AS n
  FROM lags
)
SELECT kafka_partition, day, CAST(max(n) AS BIGINT) AS records,
       min(CASE WHEN rn * 100 >= n * 50 THEN lag_ms END) AS p50_ms,
       min(CASE WHEN rn * 100 >= n * 99 THEN lag_ms END) AS p99_ms, max(lag_ms) AS max_ms
FROM ranked GROUP BY kafka_partition, day"""

LATE_ARRIVALS_SQL = f"""WITH {_LOG}, k AS (
  SELECT kafka_partition, seq, {_KEY} AS id, ts_ms,
         max(ts_ms) OVER (PARTITION BY {_KEY}, kafka_partition ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM log
)
SELECT kafka_partition, seq, id, ts_ms, prev_max - ts_ms AS behind_ms FROM k WHERE prev_max > ts_ms"""

CONSUMER_LAG_SQL = """WITH pos AS (
  SELECT group_id, topic, kafka_partition, committed_offset AS position FROM group_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                             ORDER BY committed_at DESC, committed_offset DESC) = 1
), recs AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset FROM (
    SELECT topic, kafka_partition, kafka_offset FROM change_events
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM device_changes
    UNION ALL SELECT topic, kafka_partition, kafka_offset FROM plain_events)
)
SELECT p.group_id, p.topic, p.kafka_partition, p.position,
       (SELECT count(*) FROM recs r WHERE r.topic = p.topic AND r.kafka_partition = p.kafka_partition
                                      AND r.kafka_offset >= p.position) AS pending,
       (SELECT max(kafka_offset) FROM recs r WHERE r.topic = p.topic AND r.kafka_partition = p.kafka_partition) AS last_offset
FROM pos p"""

SCHEMA_PROFILE_SQL = f"""WITH {_LOG}, envs AS (
  SELECT ts_ms,
         list_distinct(list_concat(coalesce(CASE WHEN json_type(jv, '$.before') = 'OBJECT' THEN json_keys(json_extract(jv, '$.before')) END, []),
                                   coalesce(CASE WHEN json_type(jv, '$.after') = 'OBJECT' THEN json_keys(json_extract(jv, '$.after')) END, []))) AS fields
  FROM env WHERE is_obj AND ts_ms IS NOT NULL
), f AS (SELECT unnest(fields) AS field, ts_ms FROM envs)
SELECT field, min(ts_ms) AS first_ts_ms, count(*) AS records,
       field IN (SELECT column_name FROM table_specs WHERE table_name = 'posts') AS declared
FROM f GROUP BY field"""

REJECT_SUMMARY_SQL = f"""WITH {change_log_ctes(POSTS, p='p_')}, {change_log_ctes(TAGS, p='t_')},
rejects AS (
  SELECT '{POSTS.topic}' AS topic, msg_ts, reason FROM p_dec WHERE reason IS NOT NULL
  UNION ALL SELECT '{TAGS.topic}', msg_ts, reason FROM t_dec WHERE reason IS NOT NULL
)
SELECT topic, CAST(timezone('UTC', msg_ts) AS DATE) AS day, reason, count(*) AS records FROM rejects GROUP BY ALL"""

TABLE_GROWTH_SQL = f"""WITH {change_log_ctes(POSTS, p='p_')}, {change_log_ctes(TAGS, p='t_')},
both_logs AS (SELECT '{POSTS.topic}' AS topic, ts_ms, op FROM p_log UNION ALL SELECT '{TAGS.topic}', ts_ms, op FROM t_log)
SELECT topic, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day,
       CAST(sum(CASE WHEN op = 'c' THEN 1 ELSE 0 END) AS BIGINT) AS creates,
       CAST(sum(CASE WHEN op = 'u' THEN 1 ELSE 0 END) AS BIGINT) AS updates,
       CAST(sum(CASE WHEN op = 'd' THEN 1 ELSE 0 END) AS BIGINT) AS deletes,
       CAST(sum(CASE WHEN op = 'c' THEN 1 WHEN op = 'd' THEN -1 ELSE 0 END) AS BIGINT) AS net_rows
FROM both_logs GROUP BY ALL"""

JSON_TOPIC_SINK_SQL = f"""WITH cur AS ({CURRENT_STATE_SQL})
SELECT json_object('id', id)::VARCHAR AS msg_key,
       json_object('id', id, 'text', text, 'counter', counter, 'state', state, 'created_at', created_at,
                   'updated_at', updated_at, 'version', version)::VARCHAR AS msg_value
FROM cur"""

_WIDE = POSTS.widen(list(POSTS_ADDED))
_SOURCE = [("version", "s"), ("connector", "s"), ("name", "s"), ("ts_ms", "n"), ("snapshot", "s"), ("db", "s"),
           ("sequence", "s"), ("schema", "s"), ("table", "s"), ("txId", "n"), ("lsn", "n"), ("xmin", "n")]


def _image_leaf(side: str, col: str, dtype) -> str:
    text = f"json_extract_string(jv, '$.{side}.{col}')"
    return (f"CASE WHEN json_type(jv, '$.{side}') = 'OBJECT' THEN {typed_sql(text, dtype)} END "
            f"AS {side}_{col}")


def _source_leaf(name: str, kind: str) -> str:
    text = f"json_extract_string(jv, '$.source.\"{name}\"')"
    value = (f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS BIGINT) END"
             if kind == "n" else text)
    return f"CASE WHEN json_type(jv, '$.source') = 'OBJECT' THEN {value} END AS source_{name}"


STRUCT_FLATTEN_SQL = f"""WITH {change_log_ctes(POSTS)}
SELECT kafka_partition, seq AS kafka_offset,
       {', '.join(_image_leaf(side, c, t) for side in ('before', 'after') for c, t in _WIDE.columns)},
       {', '.join(_source_leaf(n, k) for n, k in _SOURCE)},
       wire_op AS op, ts_ms, json_extract_string(jv, '$.transaction') AS transaction
FROM dec WHERE reason IS NULL"""
