"""Helpers for functions that map Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructType, _parse_datatype_string

from changeloom.session import materialize

#: Rows handed to a function at once, so that lists of long texts stay small.
ROWS = 256


def map_rows(df: DataFrame, schema: str | StructType, make: Callable[[], Callable[[dict[str, list]], dict[str, list]]],
             rows: int = ROWS) -> DataFrame:
    """Map small groups of rows, as lists by column, to new rows.

    ``make`` runs once per task and returns the function for each group, so it
    can hold counters or load a model.
    """
    kind = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = work(batch.slice(at, rows).to_pydict())
                yield pa.RecordBatch.from_pydict({f.name: pa.array(out[f.name], type=f.type) for f in arrow},
                                                 schema=arrow)

    return df.mapInArrow(run, kind)


def add_found(docs: DataFrame, schema: str, make: Callable[[], Callable[[list[str | None]], dict[str, list]]],
              rows: int = ROWS) -> DataFrame:
    """Add what a function finds in the texts of ``docs`` beside its rows.

    Returns the whole row as the struct ``row``, so that no column can clash,
    and the columns of ``schema``. The rows pass through Python unconverted.
    """
    nested = docs.select(F.struct("*").alias("row"))
    out = StructType([*nested.schema, *_parse_datatype_string(schema)])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                row = batch.column(0).slice(at, rows)
                found = work(row.field("text").to_pylist())
                yield pa.RecordBatch.from_arrays([row.cast(arrow[0].type), *(pa.array(found[f.name], type=f.type)
                                                                            for f in list(arrow)[1:])], schema=arrow)

    return nested.mapInArrow(run, out)


def number_rows(df: DataFrame, key: str, to: str, name: str) -> DataFrame:
    """Number the rows of each value of the integer column ``key`` gaplessly from 0.

    No value is gathered in one task: each task numbers the rows it holds, the
    numbered rows are written once, and the counts per task and value, summed
    over the tasks before, shift them. The written table fixes which task held
    which row, so a lost executor changes nothing.
    """
    schema = StructType(list(df.schema)).add("_part", IntegerType()).add("_at", LongType())
    arrow = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            keys = pd.Series(batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False))
            at = keys.groupby(keys).cumcount() + keys.map(seen).fillna(0).astype("int64")
            for value, n in keys.value_counts().items():
                seen[value] = seen.get(value, 0) + int(n)
            yield pa.RecordBatch.from_arrays(
                [*(c.cast(f.type) for c, f in zip(batch.columns, arrow)),
                 pa.array([part] * batch.num_rows, pa.int32()), pa.array(at.to_numpy(), pa.int64())], schema=arrow)

    rows = materialize(df.mapInArrow(count, schema), name)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (rows.groupBy(key, "_part").agg((F.max("_at") + 1).alias("_n"))
             .select(key, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    return (rows.join(shift, [key, "_part"])
            .withColumn(to, F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift"))
