"""Stores token ids as compressed planes and reads documents back from them.

A stored corpus is a folder with one table, ``chunks``. Documents follow one
another in ascending doc_id, each shard holding a range of them. The ids of a
shard are cut into chunks of a fixed number of ids. A chunk is transposed into
its 4 byte planes (or 32 bit planes), so that the rarely changing high planes
come together and compress to almost nothing, and each plane is compressed with
zstandard. The other columns of a row are the chunk index: where the chunk lies
in the shard and which documents it holds, read without touching the planes.
"""

from __future__ import annotations

import zlib

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

import pyarrow as pa

from changeloom.llm.batches import ROWS, map_rows
from changeloom.llm.tokens import encode_documents

#: doc_ids and doc_starts name the documents with ids in the chunk; starts count from the shard's first id.
CHUNKS = ("shard int, chunk int, first long, n_ids int, doc_ids array<long>, doc_starts array<long>, "
          "doc_ends array<long>, planes array<binary>")

CHUNK_IDS = 1 << 16


def to_planes(ids: np.ndarray, bits: bool = False, level: int = 3) -> list[bytes]:
    """Transpose little-endian unsigned 32-bit ids into compressed byte or bit planes, lowest first."""
    planes = np.ascontiguousarray(np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        planes = np.concatenate([np.packbits(p[None, :] >> np.arange(8, dtype=np.uint8)[:, None] & 1, axis=1)
                                 for p in planes])
    pack = zstandard.ZstdCompressor(level=level)
    return [pack.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a chunk; 4 planes are byte planes, 32 are bit planes."""
    unpack = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(unpack.decompress(p), dtype=np.uint8) for p in planes]
    if len(raw) == 32:
        bits = np.stack([np.unpackbits(p, count=n_ids) for p in raw]).reshape(4, 8, n_ids)
        raw = (bits << np.arange(8, dtype=np.uint8)[None, :, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(np.stack(raw).T).view("<u4").ravel()


def write_ids(docs: DataFrame, path: str, tokenizer: str, chunk_ids: int = CHUNK_IDS, bits: bool = False) -> None:
    """Tokenize ``docs`` (doc_id, text) and store their ids under ``path`` in ascending doc_id order.

    A null text counts as empty, so it is stored as the end id alone. Repeated
    rows are stored each; rows without a doc_id come first.
    """
    arrow = to_arrow_schema(_parse_datatype_string(CHUNKS))

    def run(batches):
        shard, chunk, first, held = TaskContext.get().partitionId(), 0, 0, np.zeros(0, dtype="<u4")
        docs_in: list[tuple[int | None, int, int]] = []
        end = 0

        def row(ids):
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": chunk, "first": first, "n_ids": len(ids),
                "doc_ids": [d for d, _, _ in docs_in], "doc_starts": [a for _, a, _ in docs_in],
                "doc_ends": [b for _, _, b in docs_in], "planes": to_planes(ids, bits)}], schema=arrow)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS).to_pydict()
                texts = encode_documents(tokenizer, part["text"])
                new = []
                for doc_id, ids in zip(part["doc_id"], texts):
                    new.append((doc_id, end, end + len(ids)))
                    end += len(ids)
                held = np.concatenate([held, *texts])
                waiting = docs_in + new
                while len(held) >= chunk_ids:
                    docs_in = [d for d in waiting if d[1] < first + chunk_ids]
                    yield row(held[:chunk_ids])
                    held, first, chunk = held[chunk_ids:], first + chunk_ids, chunk + 1
                    waiting = [d for d in waiting if d[2] > first]
                docs_in = waiting
        if len(held):
            yield row(held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, CHUNKS).write.option("compression", "uncompressed").parquet(f"{path}/chunks")


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read a stored corpus: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids.

    Chunks are decoded independently of one another. A document inside one
    chunk is digested there; only the parts of documents that cross a chunk's
    edge travel on, to be joined in order.
    """
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    ends = chunks.groupBy("shard").agg(F.max(F.col("first") + F.col("n_ids")).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = ends.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def make():
        def work(rows):
            out = {k: [] for k in ("shard", "doc_id", "doc_start", "n_tokens", "at", "crc", "part")}
            for k, planes in enumerate(rows["planes"]):
                ids, first = from_planes(planes, rows["n_ids"][k]), rows["first"][k]
                for doc_id, a, b in zip(rows["doc_ids"][k], rows["doc_starts"][k], rows["doc_ends"][k]):
                    raw = ids[max(a - first, 0):b - first].tobytes()
                    whole = a >= first and b <= first + len(ids)
                    for name, value in zip(out, (rows["shard"][k], doc_id, a, b - a, max(a, first),
                                                 zlib.crc32(raw) if whole else None,
                                                 raw if with_ids or not whole else None)):
                        out[name].append(value)
            return out
        return work

    parts = map_rows(chunks, "shard int, doc_id long, doc_start long, n_tokens long, at long, crc long, part binary",
                     make, rows=16)
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("at", "part"))), F.lit(b""),
                         lambda done, x: F.concat(done, F.coalesce(x["part"], F.lit(b""))))
    found = (parts.groupBy("shard", "doc_start")
             .agg(F.first("doc_id").alias("doc_id"), F.first("n_tokens").alias("n_tokens"),
                  F.max("crc").alias("crc"), joined.alias("ids"))
             .join(shards, "shard"))
    return found.select("doc_id", (F.col("shard_start") + F.col("doc_start")).alias("start"), "n_tokens",
                        F.coalesce("crc", F.crc32("ids")).alias("ids_crc32"), *(["ids"] if with_ids else []))
