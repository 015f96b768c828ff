"""DuckDB statements of what the change-topic jobs in ``changes`` return."""

from changeloom.plans.log_sql import change_log_ctes, current_select, log_select, versions_cte, winners_cte
from changeloom.spec import POSTS, TAGS

_LOG = change_log_ctes(POSTS)
_STATE = f"WITH {_LOG}, {versions_cte(POSTS)}, {winners_cte(POSTS)}"

CHANGELOG_FLATTEN_SQL = f"WITH {_LOG} SELECT {log_select(POSTS)} FROM log"

TAGS_CHANGELOG_SQL = f"WITH {change_log_ctes(TAGS)} SELECT {log_select(TAGS)} FROM log"

CHANGE_REJECTS_SQL = f"""WITH {_LOG}
SELECT kafka_partition, seq AS kafka_offset, msg_value, reason FROM dec WHERE reason IS NOT NULL"""

ENVELOPE_PARSE_SQL = f"""WITH {_LOG}
SELECT kafka_partition, seq, ts_ms, wire_op,
       CASE WHEN json_type(jv, '$.before') <> 'NULL' THEN json_extract(jv, '$.before')::VARCHAR END AS before,
       CASE WHEN json_type(jv, '$.after') <> 'NULL' THEN json_extract(jv, '$.after')::VARCHAR END AS after
FROM dec WHERE is_obj AND ts_ms IS NOT NULL"""

OP_CLASSIFY_SQL = f"WITH {_LOG} SELECT wire_op, op, count(*) AS changes FROM log GROUP BY wire_op, op"

UPSERT_ROWS_SQL = f"""WITH {_LOG}
SELECT kafka_partition, seq, {', '.join(f'after_{c} AS {c}' for c in POSTS.names)}, ts_ms AS version, 0 AS deleted
FROM log WHERE op IN ('c', 'u')"""

DELETE_ROWS_SQL = f"""WITH {_LOG}
SELECT kafka_partition, seq, {', '.join(f'before_{c} AS {c}' for c in POSTS.names)}, ts_ms AS version, 1 AS deleted
FROM log WHERE op IN ('d', 'u') AND before_id IS NOT NULL"""

VERSION_ROWS_SQL = f"WITH {_LOG}, {versions_cte(POSTS)} SELECT * FROM versions"

CURRENT_STATE_SQL = f"{_STATE} {current_select(POSTS)}"

TAGS_CURRENT_STATE_SQL = (f"WITH {change_log_ctes(TAGS)}, {versions_cte(TAGS)}, {winners_cte(TAGS)} "
                          f"{current_select(TAGS)}")

RECENTLY_CHANGED_SQL = f"""{_STATE}, cur AS ({current_select(POSTS)})
SELECT CAST(row_number() OVER (ORDER BY version DESC, id ASC) AS INTEGER) AS rank, {', '.join(POSTS.names)}, version
FROM cur QUALIFY rank <= 100"""

CONFORM_NOT_NULL_SQL = f"""WITH {_LOG}, {versions_cte(POSTS)}
SELECT kafka_partition, seq, id, coalesce(text, '') AS text, coalesce(counter, 0) AS counter,
       coalesce(state, false) AS state, coalesce(created_at, 0) AS created_at,
       coalesce(updated_at, 0) AS updated_at, version, deleted
FROM versions WHERE id IS NOT NULL"""
