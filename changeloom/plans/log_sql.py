"""DuckDB SQL for the change log, used as an independent statement of what
the Spark jobs return (tests run both and compare).

``change_log_ctes`` yields the common table expressions ``rec`` (each record
once), ``dec`` (decoded envelope, image fields as text, reason) and ``log``
(valid changes with typed images) for one topic and table spec.
"""

from __future__ import annotations

from pyspark.sql import types as T

from changeloom.spec import TableSpec

_NUMERIC_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"


def sql_type(t: T.DataType) -> str:
    return {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.StringType: "VARCHAR",
            T.BooleanType: "BOOLEAN"}[type(t)]


def typed_sql(text: str, t: T.DataType) -> str:
    """Cast JSON text the way the jobs do: integers must be whole numbers,
    booleans accept t/true/y/yes/1 and f/false/n/no/0."""
    if isinstance(t, (T.LongType, T.IntegerType)):
        return (f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') "
                f"THEN TRY_CAST(trim({text}) AS {sql_type(t)}) END")
    if isinstance(t, T.BooleanType):
        return (f"CASE WHEN lower(trim({text})) IN ('t', 'true', 'y', 'yes', '1') THEN true "
                f"WHEN lower(trim({text})) IN ('f', 'false', 'n', 'no', '0') THEN false END")
    return text


def change_log_ctes(spec: TableSpec, table: str = "change_events", p: str = "") -> str:
    cols = spec.names
    texts = ",\n    ".join(
        f"json_extract_string(b, '$.{c}') AS b_{c}, json_extract_string(a, '$.{c}') AS a_{c}" for c in cols)
    bad = " OR ".join(
        f"(b_{c} IS NOT NULL AND ({typed_sql(f'b_{c}', t)}) IS NULL) OR "
        f"(a_{c} IS NOT NULL AND ({typed_sql(f'a_{c}', t)}) IS NULL)"
        for c, t in spec.columns if not isinstance(t, T.StringType)) or "false"
    nokey = " OR ".join(f"(b IS NOT NULL AND b_{k} IS NULL) OR (a IS NOT NULL AND a_{k} IS NULL)" for k in spec.keys)
    typed = ",\n    ".join(
        f"{typed_sql(f'b_{c}', t)} AS before_{c}" for c, t in spec.columns) + ",\n    " + ",\n    ".join(
        f"{typed_sql(f'a_{c}', t)} AS after_{c}" for c, t in spec.columns)
    return f"""{p}rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, msg_value, msg_ts
  FROM {table} WHERE topic = '{spec.topic}' AND msg_value IS NOT NULL
), {p}obj AS (
  SELECT *, json_type(jv) = 'OBJECT' AS is_obj
  FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value ELSE 'null' END AS jv FROM {p}rec)
), {p}env AS (
  SELECT kafka_partition, kafka_offset AS seq, msg_value, jv, msg_ts, is_obj,
    CASE WHEN is_obj AND json_type(jv, '$.ts_ms') IN {_NUMERIC_JSON}
         THEN TRY_CAST(round(CAST(json_extract(jv, '$.ts_ms') AS DOUBLE)) AS BIGINT) END AS ts_ms,
    CASE WHEN is_obj THEN json_extract_string(jv, '$.op') END AS wire_op,
    CASE WHEN is_obj AND json_type(jv, '$.before') = 'OBJECT' THEN json_extract(jv, '$.before') END AS b,
    CASE WHEN is_obj AND json_type(jv, '$.after') = 'OBJECT' THEN json_extract(jv, '$.after') END AS a
  FROM {p}obj
), {p}fields AS (
  SELECT *,
    {texts}
  FROM {p}env
), {p}dec AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed'
         WHEN ts_ms IS NULL THEN 'no_ts'
         WHEN b IS NULL AND a IS NULL THEN 'no_image'
         WHEN {nokey} THEN 'no_key'
         WHEN {bad} THEN 'bad_value' END AS reason
  FROM {p}fields
), {p}log AS (
  SELECT kafka_partition, seq, ts_ms,
    CASE WHEN b IS NULL THEN 'c' WHEN a IS NULL THEN 'd' ELSE 'u' END AS op,
    {typed},
    wire_op, msg_value, msg_ts
  FROM {p}dec WHERE reason IS NULL
)"""


def log_select(spec: TableSpec) -> str:
    return "kafka_partition, seq, ts_ms, op, " + ", ".join(
        [f"before_{c}" for c in spec.names] + [f"after_{c}" for c in spec.names])


def versions_cte(spec: TableSpec) -> str:
    live = ", ".join(f"after_{c} AS {c}" for c in spec.names)
    marker = ", ".join(f"before_{c} AS {c}" for c in spec.names)
    keyed = " AND ".join(f"before_{k} IS NOT NULL" for k in spec.keys)
    return f"""versions AS (
  SELECT kafka_partition, seq, {live}, ts_ms AS version, 0 AS deleted FROM log WHERE op IN ('c', 'u')
  UNION ALL
  SELECT kafka_partition, seq, {marker}, ts_ms AS version, 1 AS deleted FROM log WHERE op IN ('d', 'u') AND {keyed}
)"""


def winners_cte(spec: TableSpec, source: str = "versions", name: str = "winners") -> str:
    keys = ", ".join(spec.keys)
    return f"""{name} AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY {keys}
                             ORDER BY version DESC, seq DESC, deleted ASC, kafka_partition DESC NULLS LAST) = 1
)"""


def current_select(spec: TableSpec, source: str = "winners") -> str:
    return f"SELECT {', '.join(spec.names)}, version FROM {source} WHERE deleted = 0"
