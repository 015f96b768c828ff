"""Flattening nested records into one column per leaf."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_columns(schema: T.StructType, base: Column | None = None, prefix: str = "",
                 delimiter: str = "_") -> list[Column]:
    """One column per leaf of ``schema``, named by its path joined with ``delimiter``.

    Raises if two paths map to the same name (``a.b_c`` and ``a_b.c``, say).
    """
    out: list[tuple[str, Column]] = []

    def walk(st: T.StructType, parent: Column | None, path: str) -> None:
        for f in st.fields:
            c = F.col(f.name) if parent is None else parent[f.name]
            name = f"{path}{delimiter}{f.name}" if path else f.name
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, c, name)
            else:
                out.append((name, c))

    walk(schema, base, prefix)
    seen: dict[str, int] = {}
    for name, _ in out:
        seen[name] = seen.get(name, 0) + 1
    clashes = sorted(n for n, k in seen.items() if k > 1)
    if clashes:
        raise ValueError(f"flattened names collide: {clashes}")
    return [c.alias(n) for n, c in out]


def struct_flatten(df: DataFrame, column: str, keep: list[str], delimiter: str = "_") -> DataFrame:
    """Replace struct ``column`` by its leaves (its own name is not a prefix)."""
    st = df.schema[column].dataType
    return df.select(*keep, *leaf_columns(st, F.col(column), "", delimiter))
