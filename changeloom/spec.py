"""Table specs: the single source of the envelope, log and version schemas.

A ``TableSpec`` names a source table, its columns with Spark types, and its key.
Every operator derives what it needs from it: the JSON image schema (all leaves
read as text, then cast, so quoted numbers still cast), the flat change-log
columns ``before_<col>`` / ``after_<col>``, and the version-row columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...]
    topic: str | None = None
    added: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    def image_text_schema(self) -> T.StructType:
        """Row image as JSON with every leaf read as text."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.names])

    def row_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.columns])

    def log_columns(self) -> list[str]:
        return [f"{side}_{c}" for side in ("before", "after") for c in self.names]

    def widen(self, extra: list[tuple[str, T.DataType]]) -> "TableSpec":
        """Add nullable columns; existing columns are never dropped or retyped."""
        have = dict(self.columns)
        for name, dtype in extra:
            if name in have and have[name] != dtype:
                raise ValueError(f"column {name} would change type {have[name]} -> {dtype}")
        new = [(n, t) for n, t in extra if n not in have]
        return TableSpec(self.name, self.columns + tuple(new), self.keys, self.topic,
                         self.added + tuple(n for n, _ in new))


# The source posts table as first declared: key id, then text, counter, state and
# two timestamps carried as epoch microseconds.
POSTS = TableSpec(
    "posts",
    (("id", T.LongType()), ("text", T.StringType()), ("counter", T.LongType()),
     ("state", T.BooleanType()), ("created_at", T.LongType()), ("updated_at", T.LongType())),
    ("id",),
    topic="src.public.posts",
)

# The two nullable columns later added to posts.
POSTS_ADDED = (("age", T.IntegerType()), ("duration", T.IntegerType()))

TAGS = TableSpec(
    "tags",
    (("id", T.LongType()), ("name", T.StringType()), ("created_at", T.LongType())),
    ("id",),
    topic="src.public.tags",
)

# Links between posts and tags, keyed by both.
POST_TAGS = TableSpec(
    "post_tags",
    (("post_id", T.LongType()), ("tag_id", T.LongType()), ("weight", T.IntegerType()), ("note", T.StringType()),
     ("created_at", T.LongType()), ("updated_at", T.LongType())),
    ("post_id", "tag_id"),
    topic="src.public.post_tags",
)

# Device rows as published by the second changefeed format; times are ISO text.
DEVICES = TableSpec(
    "devices",
    (("device_id", T.StringType()), ("created_at", T.TimestampNTZType()),
     ("updated_at", T.TimestampNTZType()), ("device_os", T.StringType()),
     ("language", T.StringType()), ("notification_token", T.StringType()),
     ("push_enabled", T.BooleanType()), ("subscriber_id", T.StringType()),
     ("user_id", T.StringType())),
    ("device_id",),
    topic="devices_feed",
)

SPECS = {s.topic: s for s in (POSTS, TAGS)}


def source_type_to_spark(source_type: str, is_key: bool, added: bool, warehouse_times: bool = True) -> T.DataType:
    """Map a declared source type to the Spark type used downstream.

    Integers of the original columns widen to BIGINT, as the warehouse stores
    them; integers added later stay INT. Timestamps are epoch microseconds
    (BIGINT) in the change log, or TIMESTAMP when ``warehouse_times`` is False.
    """
    st = source_type.lower().strip()
    if st.startswith("int") or st in ("bigint", "smallint"):
        return T.IntegerType() if (added and not is_key) else T.LongType()
    if st.startswith("varchar") or st in ("text", "string", "char"):
        return T.StringType()
    if st.startswith("bool"):
        return T.BooleanType()
    if st.startswith("timestamp"):
        return T.LongType() if warehouse_times else T.TimestampType()
    if st.startswith("numeric") or st.startswith("decimal"):
        return T.DoubleType()
    raise ValueError(f"unsupported source type {source_type!r}")


def spec_from_declarations(declarations: DataFrame, table: str, as_of: datetime | None = None,
                           topic: str | None = None, warehouse_times: bool = True) -> TableSpec:
    """Build a spec from a ``table_specs``-shaped declaration table.

    Column declarations are metadata (a handful of rows per table), so they are
    brought to the driver. ``as_of`` keeps only columns added by that time;
    None keeps every declared column.
    """
    rows = (declarations.filter(declarations.table_name == table)
            .select("column_name", "ordinal", "source_type", "is_key", "added_at")
            .dropDuplicates(["column_name"]).orderBy("ordinal").collect())
    if not rows:
        raise ValueError(f"no declared columns for {table}")
    cols, keys, added = [], [], []
    for r in rows:
        if as_of is not None and r.added_at is not None and r.added_at > as_of:
            continue
        is_added = r.added_at is not None
        cols.append((r.column_name, source_type_to_spark(r.source_type, bool(r.is_key), is_added, warehouse_times)))
        if r.is_key:
            keys.append(r.column_name)
        if is_added:
            added.append(r.column_name)
    return TableSpec(table, tuple(cols), tuple(keys), topic, tuple(added))


def declared_defaults(declarations: DataFrame, spec: TableSpec, now: Column) -> dict[str, Column]:
    """The declared default of each column of ``spec`` that has one, typed as in ``spec``.

    ``now()`` becomes ``now``, which must have the type that ``spec`` gives to times. Any other default is a literal.
    """
    rows = (declarations.filter((declarations.table_name == spec.name) & declarations.default_expr.isNotNull())
            .select("column_name", "default_expr").distinct().collect())
    return {r.column_name: now if r.default_expr == "now()" else F.lit(r.default_expr.strip("'")).cast(spec.type_of(r.column_name))
            for r in rows if r.column_name in spec.names}
