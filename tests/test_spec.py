import datetime as dt
import os

from pyspark.sql import types as T

from changeloom.spec import POSTS, POSTS_ADDED, TAGS, spec_from_declarations

DECL = "table_name string, column_name string, ordinal int, source_type string, nullable boolean, is_key boolean, default_expr string, added_at timestamp"


def declarations(spark):
    added = dt.datetime(2026, 4, 11)
    rows = [("posts", "id", 1, "integer", False, True, None, None), ("posts", "text", 2, "varchar(100)", True, False, None, None),
            ("posts", "counter", 3, "integer", True, False, None, None), ("posts", "state", 4, "boolean", True, False, None, None),
            ("posts", "created_at", 5, "timestamp", True, False, "now()", None),
            ("posts", "updated_at", 6, "timestamp", True, False, "now()", None),
            ("posts", "age", 7, "integer", True, False, None, added), ("posts", "duration", 8, "integer", True, False, None, added),
            ("tags", "id", 1, "integer", False, True, None, None), ("tags", "name", 2, "varchar(40)", True, False, None, None),
            ("tags", "created_at", 3, "timestamp", True, False, "now()", None)]
    return spark.createDataFrame(rows, DECL)


def test_declared_specs_match_the_built_in_ones(spark):
    decl = declarations(spark)
    original = spec_from_declarations(decl, "posts", as_of=dt.datetime(2026, 4, 10))
    assert original.columns == POSTS.columns and original.keys == POSTS.keys
    wide = spec_from_declarations(decl, "posts")
    assert wide.columns == POSTS.widen(list(POSTS_ADDED)).columns
    assert spec_from_declarations(decl, "tags").columns == TAGS.columns
    typed = spec_from_declarations(decl, "posts", warehouse_times=False)
    assert typed.type_of("created_at") == T.TimestampType() and typed.type_of("age") == T.IntegerType()


def test_widen_refuses_retyping():
    import pytest

    with pytest.raises(ValueError):
        POSTS.widen([("counter", T.StringType())])
    assert POSTS.widen([("counter", T.LongType())]).columns == POSTS.columns


def test_declarations_in_the_data_match(spark, data_root):
    decl = spark.read.parquet(os.path.join(data_root, "sf0.001", "table_specs.parquet"))
    assert spec_from_declarations(decl, "posts").columns == POSTS.widen(list(POSTS_ADDED)).columns
