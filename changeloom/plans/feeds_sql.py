"""DuckDB statements of what the changefeed and before-image jobs in ``feeds`` return."""

from changeloom.plans.log_sql import change_log_ctes
from changeloom.spec import POSTS

_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$'"
_DEV_TEXT = ["device_os", "language", "notification_token", "subscriber_id", "user_id"]


def _times_ok(img: str) -> str:
    checks = [f"(json_extract_string({img}, '$.{c}') IS NULL OR (regexp_matches(json_extract_string({img}, '$.{c}'), {_ISO}) "
              f"AND TRY_CAST(json_extract_string({img}, '$.{c}') AS TIMESTAMP) IS NOT NULL))"
              for c in ("created_at", "updated_at")]
    return f"({img} IS NULL OR ({' AND '.join(checks)}))"


_PARSED = f"""rec AS (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM device_changes WHERE msg_value IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value ELSE 'null' END AS jv FROM rec),
e AS (
  SELECT kafka_partition, kafka_offset, json_type(jv) = 'OBJECT' AS is_obj,
         CASE WHEN json_type(jv) = 'OBJECT' THEN TRY_CAST(json_extract_string(jv, '$.updated') AS DECIMAL(38, 10)) END AS updated,
         CASE WHEN json_type(jv, '$.before') = 'OBJECT' THEN json_extract(jv, '$.before') END AS b,
         CASE WHEN json_type(jv, '$.after') = 'OBJECT' THEN json_extract(jv, '$.after') END AS a
  FROM j
), parsed AS (
  SELECT kafka_partition, kafka_offset, updated,
         CASE WHEN b IS NULL THEN 'c' WHEN a IS NULL THEN 'd' ELSE 'u' END AS op,
         coalesce(a, b) AS img
  FROM e
  WHERE is_obj AND updated IS NOT NULL
    AND ((b IS NOT NULL AND json_extract_string(b, '$.device_id') IS NOT NULL)
         OR (a IS NOT NULL AND json_extract_string(a, '$.device_id') IS NOT NULL))
    AND {_times_ok('b')} AND {_times_ok('a')}
), typed AS (
  SELECT kafka_partition, kafka_offset, updated, op,
         json_extract_string(img, '$.device_id') AS device_id,
         CAST(json_extract_string(img, '$.created_at') AS TIMESTAMP) AS created_at,
         CAST(json_extract_string(img, '$.updated_at') AS TIMESTAMP) AS updated_at,
         json_extract_string(img, '$.device_os') AS device_os, json_extract_string(img, '$.language') AS language,
         json_extract_string(img, '$.notification_token') AS notification_token,
         CASE WHEN lower(trim(json_extract_string(img, '$.push_enabled'))) IN ('t', 'true', 'y', 'yes', '1') THEN true
              WHEN lower(trim(json_extract_string(img, '$.push_enabled'))) IN ('f', 'false', 'n', 'no', '0') THEN false
         END AS push_enabled,
         json_extract_string(img, '$.subscriber_id') AS subscriber_id, json_extract_string(img, '$.user_id') AS user_id
  FROM parsed
)"""

_DEVICE_COLS = ("device_id, created_at, updated_at, device_os, language, notification_token, push_enabled, "
                "subscriber_id, user_id")

CHANGEFEED_PARSE_SQL = f"WITH {_PARSED} SELECT * FROM typed"

DEVICE_STATE_SQL = f"""WITH {_PARSED}, won AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY updated DESC, kafka_offset DESC, kafka_partition DESC) = 1
)
SELECT {_DEVICE_COLS}, updated AS version FROM won WHERE op <> 'd'"""

WIRE_ENCODE_SQL = f"""WITH {_PARSED}
SELECT kafka_partition, kafka_offset, device_id, epoch_us(created_at) AS created_at_us,
       epoch_us(updated_at) AS updated_at_us, CAST(updated AS DOUBLE) AS updated_double
FROM typed"""

_NAMES = POSTS.names

BEFORE_IMAGE_SQL = f"""WITH {change_log_ctes(POSTS)}, x AS (
  SELECT *, CASE wire_op WHEN 'r' THEN 'c' WHEN 'c' THEN 'c' WHEN 'u' THEN 'u' WHEN 'd' THEN 'd' END AS eop FROM log
), k AS (
  SELECT *, CASE WHEN eop = 'd' THEN before_id ELSE after_id END AS lk,
         CASE WHEN eop IN ('c', 'u') THEN {{{', '.join(f"'{c}': " + ('ts_ms' if c == 'updated_at' else f'after_{c}') for c in _NAMES)}}} END AS stamped
  FROM x WHERE eop IS NOT NULL
), s AS (
  SELECT *, last_value(stamped IGNORE NULLS) OVER (PARTITION BY lk ORDER BY seq, kafka_partition
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM k
)
SELECT kafka_partition, seq, ts_ms, eop AS op,
       {', '.join(f"CASE WHEN eop = 'u' THEN stored.{c} WHEN eop = 'd' THEN " + ("ts_ms" if c == 'updated_at' else (f"coalesce(stored.{c}, before_id)" if c == 'id' else f"stored.{c}")) + f" END AS before_{c}" for c in _NAMES)},
       {', '.join(f"CASE WHEN eop <> 'd' THEN " + ('ts_ms' if c == 'updated_at' else f'after_{c}') + f" END AS after_{c}" for c in _NAMES)}
FROM s"""

CHANGEFEED_CONVERT_SQL = f"""WITH images AS ({BEFORE_IMAGE_SQL})
SELECT kafka_partition, seq,
       CASE WHEN op <> 'c' THEN json_object({', '.join(f"'{c}', before_{c}" for c in _NAMES)})::VARCHAR END AS before,
       CASE WHEN op <> 'd' THEN json_object({', '.join(f"'{c}', after_{c}" for c in _NAMES)})::VARCHAR END AS after,
       ts_ms AS updated
FROM images"""
