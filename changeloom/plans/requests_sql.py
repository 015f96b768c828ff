"""DuckDB statements of what the request jobs in ``requests`` return.

Only the requests that do not depend on each other's effects have one; the
ordered application is checked against a sequential replay in the tests.
"""

_WIDE = [("id", "n"), ("text", "s"), ("counter", "n"), ("state", "b"), ("created_at", "n"),
         ("updated_at", "n"), ("age", "n"), ("duration", "n")]
_COLS = ", ".join(c for c, _ in _WIDE)


def _term(col: str, kind: str) -> str:
    v = f"json_extract_string(r.w, '$.\"{col}\"')"
    if kind == "n":
        eq = f"TRY_CAST({v} AS DECIMAL(38, 9)) = CAST(t.{col} AS DECIMAL(38, 9))"
    elif kind == "b":
        eq = (f"(CASE WHEN lower(trim({v})) IN ('t', 'true', 'y', 'yes', '1') THEN true "
              f"WHEN lower(trim({v})) IN ('f', 'false', 'n', 'no', '0') THEN false END) = t.{col}")
    else:
        eq = f"{v} = t.{col}"
    return f"WHEN '{col}' THEN CASE WHEN json_type(r.w, '$.\"{col}\"') = 'NULL' THEN t.{col} IS NULL ELSE coalesce({eq}, false) END"


_MATCH = f"""NOT EXISTS (
  SELECT 1 FROM (SELECT unnest(json_keys(r.w)) AS k) ks
  WHERE NOT (CASE ks.k {' '.join(_term(c, k) for c, k in _WIDE)} ELSE false END))"""


def _matches(action: str) -> str:
    return f"""reqs AS (
  SELECT req_id, coalesce(where_json, '{{}}') AS w FROM dml_requests
  WHERE target = 'posts' AND action = '{action}' AND json_valid(w) AND json_type(w) = 'OBJECT'
), t AS (SELECT {_COLS} FROM post_dumps WHERE dump_id = 2),
hits AS (SELECT r.req_id, t.* FROM reqs r, t WHERE {_MATCH})"""


SELECT_WHERE_SQL = f"WITH {_matches('select')} SELECT req_id, {_COLS} FROM hits"

ROW_EXISTS_SQL = f"""WITH {_matches('exists')}
SELECT d.req_id, d.req_id IN (SELECT req_id FROM hits) AS found
FROM dml_requests d WHERE d.target = 'posts' AND d.action = 'exists'"""

TABLE_DELETE_SQL = f"""WITH {_matches('delete')}
SELECT * FROM t WHERE id NOT IN (SELECT id FROM hits)"""

_INS_VALUE = {"n": "CASE WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') THEN TRY_CAST(trim({v}) AS {t}) END",
              "s": "{v}",
              "b": "CASE WHEN lower(trim({v})) IN ('t', 'true', 'y', 'yes', '1') THEN true "
                   "WHEN lower(trim({v})) IN ('f', 'false', 'n', 'no', '0') THEN false END"}
_INT_COLS = {"age", "duration"}

TABLE_INSERT_SQL = f"""WITH t AS (SELECT {_COLS} FROM post_dumps WHERE dump_id = 2),
ins AS (
  SELECT req_id, issued_at,
         {', '.join(_INS_VALUE[k].format(v=f"json_extract_string(values_json, '$.{c}')", t='INTEGER' if c in _INT_COLS else 'BIGINT') + f' AS {c}' for c, k in _WIDE)}
  FROM dml_requests WHERE target = 'posts' AND action = 'insert'
), firsts AS (
  SELECT * FROM ins WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY issued_at, req_id) = 1
)
SELECT * FROM t
UNION ALL
SELECT {_COLS} FROM firsts WHERE id NOT IN (SELECT id FROM t)"""
