from pyspark.sql import functions as F

from changeloom.operators import snapshots as sn
from changeloom.spec import POSTS, POSTS_ADDED

WIDE = POSTS.widen(list(POSTS_ADDED))
SCHEMA = "id long, text string, counter long, state boolean, created_at long, updated_at long, age int, duration int"


def test_change_capture_applied_to_old_gives_new(spark):
    old = spark.createDataFrame([(1, "a", 1, True, 1, 1, None, None), (2, "b", 2, None, 1, 1, None, None),
                                 (3, "c", 3, False, 1, 1, None, None)], SCHEMA)
    new = spark.createDataFrame([(1, "a", 1, True, 1, 1, None, None), (2, "b", 2, False, 1, 1, None, None),
                                 (4, None, None, None, 2, 2, 5, 6)], SCHEMA)
    ch = sn.change_capture(old, new, WIDE, F.lit(99).cast("bigint"))
    got = {r.id: r.op for r in ch.collect()}
    assert got == {2: "u", 3: "d", 4: "c"}
    kept = old.join(ch.select("id"), "id", "left_anti")
    applied = kept.unionByName(ch.filter(F.col("op") != "d").select(*[F.col(f"after_{c}").alias(c) for c in WIDE.names]))
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))


def test_reconcile_labels(spark):
    e = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, text string")
    a = spark.createDataFrame([(1, "a"), (3, "c"), (4, "d")], "id long, text string")
    got = {r.id: r.status for r in sn.reconcile(e, a, ["id"], ["id", "text"]).collect()}
    assert got == {2: "missing", 3: "changed", 4: "extra"}


def test_conform_to_spec_types_and_order(spark):
    from pyspark.sql import types as T
    from changeloom.spec import TableSpec

    spec = TableSpec("posts", (("id", T.LongType()), ("created_at", T.TimestampType()), ("age", T.IntegerType())), ("id",))
    rows = spark.createDataFrame([(5, 1_000_000, 3), (None, 0, 1)], "id long, created_at long, age int")
    out = sn.conform_to_spec(rows, spec)
    assert out.schema["created_at"].dataType == T.TimestampType()
    assert out.count() == 1
