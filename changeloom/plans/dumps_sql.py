"""DuckDB statements of what the dump-based jobs in ``dumps`` return."""

from changeloom.plans.log_sql import change_log_ctes, current_select, versions_cte, winners_cte
from changeloom.spec import POSTS

_LOG = change_log_ctes(POSTS)
_COLS = ", ".join(POSTS.names)
_WIDE = ["id", "text", "counter", "state", "created_at", "updated_at", "age", "duration"]
DUMP2_MS = "(SELECT max(epoch_us(dumped_at)) // 1000 FROM post_dumps WHERE dump_id = 2)"

CHAR_EXPLODE_SQL = """
SELECT id, CAST(generate_subscripts(string_split(text, ''), 1) AS INTEGER) AS pos,
       unnest(string_split(text, '')) AS char_
FROM post_dumps WHERE dump_id = 2 AND text <> ''"""

CHAR_COUNTS_SQL = """
SELECT char_, count(*) AS count
FROM (SELECT unnest(string_split(text, '')) AS char_ FROM post_dumps WHERE dump_id = 2 AND text <> '')
GROUP BY char_"""


def _incremental(where: str = "") -> str:
    return f"""WITH {_LOG}, once AS (
  SELECT * FROM log {where} QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY kafka_partition, seq) = 1
), signed AS (
  SELECT text, 1 AS sign FROM post_dumps WHERE dump_id = 1
  UNION ALL SELECT after_text, 1 FROM once WHERE op IN ('c', 'u')
  UNION ALL SELECT before_text, -1 FROM once WHERE op IN ('u', 'd')
)
SELECT char_, CAST(sum(sign) AS BIGINT) AS count
FROM (SELECT unnest(string_split(text, '')) AS char_, sign FROM signed WHERE text <> '')
GROUP BY char_ HAVING sum(sign) <> 0"""


CHAR_COUNTS_INCREMENTAL_SQL = _incremental()

CHAR_COUNTS_CHECK_SQL = f"""WITH e AS ({CHAR_COUNTS_SQL}), a AS (SELECT * FROM ({_incremental(f"WHERE ts_ms <= {DUMP2_MS}")}))
SELECT coalesce(e.char_, a.char_) AS char_, CAST(coalesce(e.count, 0) AS BIGINT) AS expected,
       CAST(coalesce(a.count, 0) AS BIGINT) AS actual
FROM e FULL OUTER JOIN a ON e.char_ = a.char_
WHERE coalesce(e.count, 0) <> coalesce(a.count, 0)"""

SNAPSHOT_LOAD_SQL = f"""
SELECT CAST(NULL AS INTEGER) AS kafka_partition, CAST(-1 AS BIGINT) AS seq,
       epoch_us(dumped_at) // 1000 AS ts_ms, 'c' AS op,
       {', '.join(f'CAST(NULL AS {t}) AS before_{c}' for c, t in [('id', 'BIGINT'), ('text', 'VARCHAR'), ('counter', 'BIGINT'), ('state', 'BOOLEAN'), ('created_at', 'BIGINT'), ('updated_at', 'BIGINT')])},
       {', '.join(f'{c} AS after_{c}' for c in POSTS.names)}
FROM post_dumps WHERE dump_id = 1"""

REPLICA_VERSIONS = f"""{versions_cte(POSTS)}, all_versions AS (
  SELECT CAST(NULL AS INTEGER) AS kafka_partition, CAST(-1 AS BIGINT) AS seq, {_COLS},
         epoch_us(dumped_at) // 1000 AS version, 0 AS deleted
  FROM post_dumps WHERE dump_id = 1
  UNION ALL SELECT * FROM versions
)"""

REPLICA_WITH_INITIAL_LOAD_SQL = (f"WITH {_LOG}, {REPLICA_VERSIONS}, {winners_cte(POSTS, 'all_versions')} "
                                 f"{current_select(POSTS)}")

STATE_AS_OF_SQL = (f"WITH {_LOG}, {REPLICA_VERSIONS}, as_of AS (SELECT * FROM all_versions WHERE version <= {DUMP2_MS}), "
                   f"{winners_cte(POSTS, 'as_of')} {current_select(POSTS)}")

RECONCILE_SQL = f"""WITH {_LOG}, {REPLICA_VERSIONS}, as_of AS (SELECT * FROM all_versions WHERE version <= {DUMP2_MS}),
{winners_cte(POSTS, 'as_of')}, actual AS ({current_select(POSTS)}),
expected AS (SELECT {_COLS} FROM post_dumps WHERE dump_id = 2)
SELECT coalesce(e.id, a.id) AS id,
       CASE WHEN a.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra' ELSE 'changed' END AS status
FROM expected e FULL OUTER JOIN actual a ON e.id = a.id
WHERE e.id IS NULL OR a.id IS NULL OR NOT ({' AND '.join(f'e.{c} IS NOT DISTINCT FROM a.{c}' for c in POSTS.names)})"""

CHANGE_CAPTURE_SQL = f"""WITH o AS (SELECT * FROM post_dumps WHERE dump_id = 1), n AS (SELECT * FROM post_dumps WHERE dump_id = 2)
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       {DUMP2_MS} AS ts_ms,
       {', '.join(f'o.{c} AS before_{c}' for c in _WIDE)},
       {', '.join(f'n.{c} AS after_{c}' for c in _WIDE)}
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR NOT ({' AND '.join(f'o.{c} IS NOT DISTINCT FROM n.{c}' for c in _WIDE)})"""

TABLE_WRITE_SQL = """
SELECT id, text, counter, state, make_timestamp(created_at) AS created_at, make_timestamp(updated_at) AS updated_at,
       age, duration
FROM post_dumps WHERE dump_id = 2 AND id IS NOT NULL"""

COMPACT_VERSIONS_SQL = (f"WITH {_LOG}, {versions_cte(POSTS)}, {winners_cte(POSTS)} "
                        "SELECT * FROM winners WHERE deleted = 0 OR version >= 1775692800000")

_SIGNED = """signed AS (
  SELECT kafka_partition, seq, ts_ms, after_id AS id, after_text AS text, after_counter AS counter, after_state AS state,
         after_created_at AS created_at, after_updated_at AS updated_at, 1 AS sign
  FROM log WHERE op IN ('c', 'u')
  UNION ALL
  SELECT kafka_partition, seq, ts_ms, before_id, before_text, before_counter, before_state, before_created_at,
         before_updated_at, -1
  FROM log WHERE op IN ('u', 'd') AND before_id IS NOT NULL
)"""

SUM_MERGE_SQL = f"""WITH {_LOG}, {_SIGNED}
SELECT id, CAST(sum(sign) AS BIGINT) AS live, CAST(sum(sign * coalesce(counter, 0)) AS BIGINT) AS counter_sum
FROM signed GROUP BY id HAVING sum(sign) <> 0 OR sum(sign * coalesce(counter, 0)) <> 0"""

AGGREGATE_MERGE_SQL = f"""WITH {_LOG}, partials AS (
  SELECT ts_ms // 3600000 AS hour, after_state AS state, count(after_counter) AS n, sum(after_counter) AS total,
         min(after_counter) AS mn, max(after_counter) AS mx
  FROM log WHERE op IN ('c', 'u') GROUP BY hour, state
)
SELECT state, CAST(sum(n) AS BIGINT) AS n, CAST(sum(total) AS BIGINT) AS total, min(mn) AS min_counter,
       max(mx) AS max_counter, CASE WHEN sum(n) > 0 THEN CAST(sum(total) AS DOUBLE) / sum(n) END AS avg_counter
FROM partials GROUP BY state"""

SIGN_COLLAPSE_SQL = f"""WITH {_LOG}, {_SIGNED}, net AS (
  SELECT id, CAST(sum(sign) AS BIGINT) AS net FROM signed GROUP BY id HAVING sum(sign) > 0
), latest AS (
  SELECT * FROM signed WHERE sign = 1
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, kafka_partition DESC) = 1
)
SELECT l.id, l.text, l.counter, l.state, l.created_at, l.updated_at, n.net FROM net n JOIN latest l USING (id)"""

VERSIONED_COLLAPSE_SQL = f"""WITH {_LOG}, {_SIGNED}, scan AS (
  SELECT *, CASE WHEN sign = 1 THEN ts_ms END AS pv, CASE WHEN sign = 1 THEN 1 ELSE 0 END AS kind FROM signed
), carried AS (
  SELECT *, last_value(pv IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts_ms, seq, kind, kafka_partition
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cancels
  FROM scan
), rows AS (
  SELECT id, CASE WHEN sign = 1 THEN pv ELSE cancels END AS version, sign, seq, kafka_partition,
         text, counter, state, created_at, updated_at
  FROM carried WHERE sign = 1 OR cancels IS NOT NULL
), net AS (
  SELECT id, version, CAST(sum(sign) AS BIGINT) AS net FROM rows GROUP BY id, version HAVING sum(sign) > 0
), latest AS (
  SELECT * FROM rows WHERE sign = 1
  QUALIFY row_number() OVER (PARTITION BY id, version ORDER BY seq DESC, kafka_partition DESC) = 1
)
SELECT l.id, l.text, l.counter, l.state, l.created_at, l.updated_at, n.version, n.net
FROM net n JOIN latest l USING (id, version)"""
