"""Which records of a topic have landed, kept as a few intervals of offsets.

A source may deliver a record again, at any later time. Remembering every id would
grow with the topic, and so would the cost of each batch. Instead each topic partition
has a few intervals that cover all offsets landed so far. A record outside them is new.
One inside may be a repeat, or one that was late, and only such records are looked
up in the table that the stream writes anyway, within the offsets in question. A stream
that delivers in order never looks anything up.

Intervals are written per batch under the stream's checkpoint folder. A batch that runs
again starts from those of the batch before it, so it decides alike.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.sources.tables import RECORD_ID
from changeloom.streaming import sinks

#: Topic partition to its intervals (first and last offset), in order and apart from each other.
Spans = dict[tuple[str, int], list[tuple[int, int]]]

#: Intervals of a topic partition. Where there are more, those with the least between them become one.
MOST_SPANS = 16


def join_spans(spans: list[tuple[int, int]], most: int = MOST_SPANS) -> list[tuple[int, int]]:
    """At most ``most`` intervals that cover ``spans``."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    while len(joined) > most:
        k = min(range(1, len(joined)), key=lambda k: joined[k][0] - joined[k - 1][1])
        joined[k - 1:k + 1] = [(joined[k - 1][0], joined[k][1])]
    return joined


def covered(rows: DataFrame) -> Spans:
    """The offsets from the first to the last of each topic partition; there are few partitions."""
    ends = rows.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset"), F.max("kafka_offset"))
    return {(topic, partition): [(first, last)] for topic, partition, first, last in ends.collect()}


def shared(a: Spans, b: Spans) -> Spans:
    """The offsets that both cover."""
    both = {p: [(max(x[0], y[0]), min(x[1], y[1])) for x in a[p] for y in b.get(p, [])] for p in a}
    return {p: found for p, spans in both.items() if (found := [s for s in spans if s[0] <= s[1]])}


def _write(spark: SparkSession, path: str, spans: Spans) -> None:
    sinks.write_text(spark, path, json.dumps([[*p, s] for p, s in spans.items()]))


def _read(spark: SparkSession, path: str) -> Spans:
    return {(topic, partition): [tuple(s) for s in spans]
            for topic, partition, spans in json.loads(sinks.read_text(spark, path))}


def _by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` whose id is in ``ids`` (``left_semi``) or isn't (``left_anti``)."""
    ids = ids.select(*[F.col(c).alias(f"_{c}") for c in RECORD_ID])
    return rows.join(ids, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_ID]), how)


@contextmanager
def new_records(batch: DataFrame, batch_id: int, checkpoint: str, stored: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """The records of ``batch`` that no earlier batch has landed, each once.

    ``stored()`` gives the ids of all landed records (``RECORD_ID``) and their batch_id.
    Only ids are shuffled and cached. Whole records are read from the source again instead,
    without the few that came before or come twice; one copy of each of the latter is stored on its own.
    """
    spark, folder = batch.sparkSession, f"{checkpoint}/landed"
    ids = batch.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        own = covered(ids)
        before = f"{folder}/{batch_id - 1}.json"
        earlier = lambda: stored().filter(F.col("batch_id") < batch_id)
        # Without a batch before it, the table may still hold records: those it was built from.
        known = _read(spark, before) if sinks.path_exists(spark, before) else covered(earlier())
        repeats = ids.filter("n > 1").select(*RECORD_ID, F.lit(False).alias("landed"))
        if again := shared(own, known):
            within = reduce(lambda a, b: a | b, [
                (F.col("topic") == topic) & (F.col("kafka_partition") == partition) & F.col("kafka_offset").between(*span)
                for (topic, partition), spans in again.items() for span in spans])
            landed = ids.join(earlier().filter(within).select(*RECORD_ID), RECORD_ID, "left_semi")
            repeats = repeats.unionByName(landed.select(*RECORD_ID, F.lit(True).alias("landed")))
        # Stored, since Spark then knows how few they are, and writes to the stream's table don't touch them.
        sinks.overwrite_batch(repeats.groupBy(*RECORD_ID).agg(F.max("landed").alias("landed")), f"{folder}/repeats", batch_id)
        repeats, new = spark.read.parquet(f"{folder}/repeats/batch_id={batch_id}"), batch
        if not repeats.isEmpty():
            copies = _by_id(batch, repeats.filter("NOT landed"), "left_semi").dropDuplicates(RECORD_ID)
            sinks.overwrite_batch(copies, f"{folder}/copies", batch_id)
            new = _by_id(batch, repeats, "left_anti").unionByName(spark.read.parquet(f"{folder}/copies/batch_id={batch_id}"))
        yield new
        _write(spark, f"{folder}/{batch_id}.json",
               {p: join_spans(own.get(p, []) + known.get(p, [])) for p in {*own, *known}})
    finally:
        ids.unpersist()
