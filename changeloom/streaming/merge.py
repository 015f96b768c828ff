"""A keyed table that takes in micro-batches and survives a crash at any point.

The table is a *base* with one row per key plus the change sets merged since:
each batch is reduced to one winning row per key and written as a change set of
its own, so a batch writes as much as it changed, not the whole table. Readers
merge base and change sets by the same fixed order, and every few batches the
merged rows become a new base. Nothing that readers use is ever overwritten:

    base/covers=N       all batches up to N, one row per key (-1: the initial rows)
    changes/batch_id=N  the winners of batch N

A folder counts once its write has committed, so a retry after a crash finds
the table as it was before the batch. Delete markers stay in the table (hidden
from readers) so that a late, older change can never bring a deleted key back.
The table and the stream's checkpoint belong together: start both afresh or
neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeloom.functions.keyed import latest_per_key
from changeloom.streaming.sinks import committed_numbers, latest_numbered, overwrite_batch, path_exists


def init_target(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Write the initial rows, unless a table is there whose first write has committed."""
    if not path_exists(spark, f"{root}/base/covers=-1/_SUCCESS"):
        rows.write.mode("overwrite").parquet(f"{root}/base/covers=-1")


def read_merged(spark: SparkSession, root: str, keys: list[str], order: list[Column], payload: list[str],
                upto: int | None = None, schema: StructType | None = None) -> DataFrame:
    """One row per key, delete markers included, after the last batch (or after batch ``upto``).

    ``schema`` may have columns that were added later; rows from before have NULL there.
    """
    below = None if upto is None else upto + 1
    covers = latest_numbered(spark, f"{root}/base", "covers", below=below)
    base = (spark.read.schema(schema) if schema else spark.read).parquet(f"{root}/base/covers={covers}")
    later = [n for n in committed_numbers(spark, f"{root}/changes", "batch_id")
             if n > covers and (upto is None or n <= upto)]
    if not later:
        return base
    changes = spark.read.schema(base.schema).parquet(*[f"{root}/changes/batch_id={n}" for n in later])
    return latest_per_key(base.unionByName(changes), keys, order, payload)


def merge_batch(spark: SparkSession, rows: DataFrame, root: str, batch_id: int, keys: list[str], order: list[Column],
                payload: list[str], fold_every: int, schema: StructType | None = None) -> None:
    """Merge the rows of one batch into the table; a batch merged before changes nothing."""
    if not path_exists(spark, f"{root}/changes/batch_id={batch_id}/_SUCCESS"):
        overwrite_batch(latest_per_key(rows, keys, order, payload), f"{root}/changes", batch_id)
    if (batch_id + 1) % fold_every == 0 and not path_exists(spark, f"{root}/base/covers={batch_id}/_SUCCESS"):
        (read_merged(spark, root, keys, order, payload, upto=batch_id, schema=schema)
         .write.mode("overwrite").parquet(f"{root}/base/covers={batch_id}"))
