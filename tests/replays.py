"""Plain sequential versions of jobs, to compare the distributed ones with on small tables."""

from __future__ import annotations

import json
import os

import duckdb

INT_MAX = {"weight": 1 << 31}


def rows(data_dir: str, table: str, where: str = "true", order: str = "ALL") -> list[dict]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    path = f"{data_dir}/{table}.parquet"
    files = f"{path}/*.parquet" if os.path.isdir(path) else path
    found = con.sql(f"SELECT * FROM '{files}' WHERE {where} ORDER BY {order}")
    return [dict(zip(found.columns, r)) for r in found.fetchall()]


def whole_number(value, limit: int = 1 << 63) -> int | None:
    try:
        number = float(value)
        exact = int(value) if not isinstance(value, float) else int(number)
    except (TypeError, ValueError):
        return None
    return exact if exact == number and -limit <= exact < limit else None


def valid_changes(records: list[dict], columns: dict[str, str], keys: tuple[str, ...]) -> list[dict]:
    """Envelopes with typed images; ``columns`` maps a name to ``int``, ``text`` or ``bool``."""
    found = []
    for r in records:
        try:
            env = json.loads(r["msg_value"] or "")
        except ValueError:
            continue
        if not isinstance(env, dict) or not isinstance(env.get("ts_ms"), (int, float)):
            continue
        images, ok = {}, False
        for side in ("before", "after"):
            image = env.get(side)
            if image is None:
                images[side] = None
                continue
            typed = {c: whole_number(image.get(c), INT_MAX.get(c, 1 << 63)) if kind == "int" else image.get(c)
                     for c, kind in columns.items()}
            ok = all(typed[k] is not None for k in keys) and all(
                typed[c] is not None and (columns[c] != "bool" or typed[c] in (True, False))
                for c in columns if image.get(c) is not None)
            if not ok:
                break
            images[side] = typed
        if ok:
            found.append({"topic": r["topic"], "kafka_partition": r["kafka_partition"], "seq": r["kafka_offset"],
                          "ts_ms": round(env["ts_ms"]), "env": env, **images})
    return found


def as_tuples(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def as_sorted(found: list[tuple]) -> list[tuple]:
    return sorted(found, key=repr)
