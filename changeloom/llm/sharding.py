"""Deals documents to shards of near-equal size, equal texts kept together.

Longest-processing-time scheduling: groups, largest first, each go to the
least-loaded shard, found through a heap. The few heaviest groups are scheduled
first and together; there can be no more of them than ``shards * HEAVY``. The
others are dealt out to buckets, and each bucket runs the same schedule on its
own groups, starting from its share of the loads so far, so it fills up what the
heavy groups left uneven.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.batches import number_rows
from changeloom.session import materialize

#: A group is heavy if it holds more than one part in so many of a shard's mean size.
HEAVY = 64

#: Groups scheduled in one task.
BUCKET_GROUPS = 100_000


def schedule(weights: list[int], loads: list[float]) -> list[int]:
    """The shard of each group, given its weight and the shards' loads so far."""
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    out = [0] * len(weights)
    for k in sorted(range(len(weights)), key=lambda k: -weights[k]):
        load, shard = heap[0]
        out[k] = shard
        heapq.heapreplace(heap, (load + weights[k], shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (``bytes``),
    shard, slot (place in the shard, gapless from 0) and grown_shard (null: this
    law does not keep documents in place when shards are added). A null text
    counts as empty and goes with the empty ones; repeated rows and rows without
    a doc_id are dealt like any other; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("_group")), "sizes")
    groups = materialize(rows.groupBy("_group").agg(F.sum("size").alias("_weight")), "groups")
    n, total = groups.agg(F.count("*"), F.coalesce(F.sum("_weight"), F.lit(0))).first()
    limit = total / (shards * HEAVY)

    heavy = groups.filter(F.col("_weight") > limit).orderBy(F.desc("_weight"), "_group").collect()
    loads = [0] * shards
    placed = schedule([g["_weight"] for g in heavy], loads)
    for g, shard in zip(heavy, placed):
        loads[shard] += g["_weight"]
    rest = max(total - sum(loads), 1)

    def deal(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["_weight", "_group"], ascending=[False, True])
        share = float(bucket["_weight"].sum()) / rest
        return pd.DataFrame({"_group": bucket["_group"],
                             "shard": schedule(bucket["_weight"].tolist(), [share * x for x in loads])})

    buckets = -(-n // BUCKET_GROUPS) or 1
    light = (groups.filter(F.col("_weight") <= limit)
             .groupBy(F.pmod(F.xxhash64("_group"), F.lit(buckets)).alias("_bucket"))
             .applyInPandas(deal, "_group binary, shard int"))
    # At most shards * HEAVY rows: small enough to send to every task.
    few = F.broadcast(docs.sparkSession.createDataFrame(
        [(bytes(g["_group"]), shard) for g, shard in zip(heavy, placed)], "_group binary, shard int"))
    dealt = rows.join(few, "_group").unionByName(rows.join(few, "_group", "left_anti").join(light, "_group"))
    return number_rows(dealt.drop("_group"), "shard", "slot", "shards").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
