"""DuckDB statements of what the jobs in ``recovery`` return."""

from changeloom.plans.dumps_sql import DUMP2_MS, REPLICA_VERSIONS
from changeloom.plans.log_sql import change_log_ctes, winners_cte
from changeloom.spec import POSTS

_LOG = change_log_ctes(POSTS)
_COLS = POSTS.names


def _same(a: str, b: str) -> str:
    """Whether two joined rows, either of which may be absent, are equal."""
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in _COLS)


REPLICA_REPAIR_SQL = f"""WITH {_LOG}, {REPLICA_VERSIONS}, {winners_cte(POSTS, 'all_versions')},
settled AS (SELECT id FROM versions WHERE version >= {DUMP2_MS}),
r AS (SELECT * FROM winners WHERE deleted = 0), d AS (SELECT * FROM post_dumps WHERE dump_id = 2)
SELECT coalesce(d.id, r.id) AS id, CASE WHEN r.id IS NULL THEN 'c' WHEN d.id IS NULL THEN 'd' ELSE 'u' END AS op,
       {DUMP2_MS} AS ts_ms, {', '.join(f'r.{c} AS before_{c}' for c in _COLS)}, {', '.join(f'd.{c} AS after_{c}' for c in _COLS)}
FROM r FULL OUTER JOIN d ON r.id = d.id
WHERE NOT ({_same('r', 'd')}) AND coalesce(d.id, r.id) NOT IN (SELECT id FROM settled)"""


def _state(name: str, where: str) -> str:
    return f"""{name}_versions AS (SELECT * FROM all_versions WHERE {where}), {winners_cte(POSTS, f'{name}_versions', f'{name}_won')},
{name} AS (SELECT * FROM {name}_won WHERE deleted = 0)"""


def _object(row: str) -> str:
    return "json_object(" + ", ".join(f"'{c}', {row}.{c}" for c in _COLS) + ")"


_CHANGED = ", ".join(f"""CASE WHEN o.{c} IS DISTINCT FROM b.{c} THEN '"{c}":' || coalesce(CAST(to_json(o.{c}) AS VARCHAR), 'null') END"""
                     for c in _COLS)

UNDO_CHANGES_SQL = f"""WITH {_LOG}, {REPLICA_VERSIONS}, {_state('old', 'version < 1775779200000')},
{_state('bad', 'version < 1775865600000')}, {_state('present', 'true')}, found AS (
  SELECT coalesce(o.id, b.id) AS id,
         CASE WHEN NOT ({_same('n', 'b')}) THEN 'conflict' WHEN b.id IS NULL THEN 'insert' WHEN o.id IS NULL THEN 'delete'
              ELSE 'update' END AS action,
         {_object('n')} AS whole_now, {_object('o')} AS whole_old, '{{' || concat_ws(',', {_CHANGED}) || '}}' AS changed
  FROM old o FULL OUTER JOIN bad b ON o.id = b.id LEFT JOIN present n ON n.id = coalesce(o.id, b.id)
  WHERE NOT ({_same('o', 'b')})
)
SELECT id, action, CASE WHEN action IN ('update', 'delete') THEN CAST(whole_now AS VARCHAR) END AS where_json,
       CASE action WHEN 'insert' THEN CAST(whole_old AS VARCHAR) WHEN 'update' THEN changed END AS values_json
FROM found"""
