"""A replica that shows each source transaction as a whole or not at all.

Every batch joins the changes and end marks that still wait. Transactions that
are whole by then enter the keyed table in one committed change set; the rest
goes on waiting:

    pieces/batch_id=N   new and waiting pieces, marked ``whole`` or not
    table/              the keyed table (see ``streaming.merge``)

Copies of changes whose transaction has been applied wait for good, or are
applied again, which changes nothing, since a row only gives way to later changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeloom.operators import transactions as tx
from changeloom.spec import TableSpec
from changeloom.streaming import merge as mg
from changeloom.streaming import sinks

PLACE = ["transaction_id", "lsn", "total_order"]


def _payload(spec: TableSpec) -> list[str]:
    return [c for c in spec.names if c not in spec.keys] + PLACE + ["deleted"]


def completed_changes(batch: DataFrame, batch_id: int, spec: TableSpec, root: str) -> DataFrame:
    """The changes of all transactions that this batch makes whole; the others wait under ``root``."""
    spark = batch.sparkSession
    pieces = tx.transaction_changes(batch, spec).unionByName(tx.end_marks(batch), allowMissingColumns=True)
    last = sinks.latest_numbered(spark, root, "batch_id", below=batch_id)
    if last is not None:
        waiting = spark.read.parquet(f"{root}/batch_id={last}").filter(~F.col("whole")).drop("whole")
        pieces = pieces.unionByName(waiting)
    # They are read twice, to count each transaction's changes and to mark them, but parsed once.
    pieces = tx.distinct_pieces(pieces).persist()
    try:
        sinks.overwrite_batch(tx.with_whole(pieces), root, batch_id)
    finally:
        pieces.unpersist()
    return spark.read.parquet(f"{root}/batch_id={batch_id}").filter("whole AND total_order IS NOT NULL")


def replicate_transactions(stream: DataFrame, spec: TableSpec, root: str, checkpoint: str,
                           fold_every: int = 10, available_now: bool = True) -> StreamingQuery:
    """Keep the table of ``spec`` from a stream with its changes and the transaction marks."""
    spark = stream.sparkSession
    keys, payload = list(spec.keys), _payload(spec)
    own = {"transaction_id": T.StringType(), "lsn": T.LongType(), "total_order": T.LongType(), "deleted": T.IntegerType()}
    schema = T.StructType([T.StructField(c, own.get(c) or spec.type_of(c)) for c in [*keys, *payload]])
    mg.init_target(spark, spark.createDataFrame([], schema), f"{root}/table")

    def run(batch: DataFrame, batch_id: int) -> None:
        whole = completed_changes(batch, batch_id, spec, f"{root}/pieces")
        mg.merge_batch(spark, tx.touched_rows(whole, spec, PLACE), f"{root}/table", batch_id, keys,
                       tx.touch_order(), payload, fold_every)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_transactional(spark: SparkSession, spec: TableSpec, root: str) -> DataFrame:
    """The rows left by all whole transactions, each with the transaction that wrote it."""
    rows = mg.read_merged(spark, f"{root}/table", list(spec.keys), tx.touch_order(), _payload(spec))
    return rows.filter(F.col("deleted") == 0).select(*spec.names, "transaction_id")
