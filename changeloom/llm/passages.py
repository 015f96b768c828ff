"""Finds passages that repeat across documents, by content-defined anchors.

An anchor is the stretch of ``WIDTH`` bytes with the least hash among
``WIDTH`` neighbours. It depends on what stands there and not on where, so an
insertion moves the anchors after it without changing them. Each text of
``2 * WIDTH - 1`` bytes holds an anchor, and so does each passage of that
length, alike in all its copies. Anchors with equal digests are copies; all but
the first are repeats. Next to one another they join to runs, and each run is
extended byte by byte as far as the text equals that around its first place.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.batches import add_found, map_rows
from changeloom.session import materialize

#: Bytes of an anchor, and neighbours of which one is chosen; a power of two.
WIDTH = 64

#: Bytes compared on each side of a run. A longer copy has further anchors.
CONTEXT = 4 * WIDTH

#: Characters of the shortest passage reported.
LEAST_PASSAGE = 80

_BYTES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)
_ODD = 0x9E3779B97F4A7C15


def find_anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Digest and start (in bytes of UTF-8) of each anchor of a text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(raw) < WIDTH:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    steps = [1 << k for k in range(WIDTH.bit_length() - 1)]  # each step doubles the bytes that are covered
    digests = _BYTES[raw]
    for step in steps:
        digests = digests[:-step] * np.uint64(pow(_ODD, step, 1 << 64)) + digests[step:]
    order = (digests >> np.uint64(32)).astype(np.uint32)
    least = np.concatenate([np.full(WIDTH - 1, 0xFFFFFFFF, dtype=np.uint32), order,
                            np.full(WIDTH - 1, 0xFFFFFFFF, dtype=np.uint32)])
    for step in steps:
        least = np.minimum(least[:-step], least[step:])
    if len(order) >= WIDTH:  # neighbours beyond the text's ends do not count
        least[:WIDTH - 1], least[len(order):] = 0, 0
    else:
        least[:] = order.min()
    for step in steps:
        least = np.maximum(least[:-step], least[step:])
    starts = np.flatnonzero(order == least)
    digests = digests[starts]
    # Where a text repeats a short pattern, equal anchors crowd; enough of them stay to touch one another.
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (digests[1:] != digests[:-1]) | (np.diff(starts) > WIDTH)
    block = (starts - np.maximum.accumulate(np.where(new, starts, 0))) // (WIDTH // 2)
    kept = new | np.append(new[1:], True)
    kept[1:] |= block[1:] != block[:-1]
    return digests[kept].view(np.int64), starts[kept]


def join_anchors(repeats: list[dict]) -> list[list[int]]:
    """Runs (start, end, first document, start there) of a document's repeated anchors, given in order."""
    runs, last = [], {}
    for r in repeats:
        key = r["first_doc"], r["start"] - r["first_start"]
        if key in last and r["start"] <= last[key][1]:
            last[key][1] = r["start"] + WIDTH
        else:
            last[key] = [r["start"], r["start"] + WIDTH, r["first_doc"], r["first_start"]]
            runs.append(last[key])
    return runs


def _characters(raw: bytes) -> int:
    """The number of characters that begin in UTF-8 bytes."""
    return sum(b & 0xC0 != 0x80 for b in raw)


def extend_run(own: dict, first: dict) -> tuple[int, int]:
    """Start and end (code points) of a run, as far as the text around it equals that around its first place."""
    left = len(commonprefix([own["before"][::-1], first["before"][::-1]]))
    right = len(commonprefix([own["after"][:CONTEXT], first["after"][:CONTEXT]]))
    start = own["start_point"] - _characters(own["before"][len(own["before"]) - left:])
    split = own["after"][right:right + 1]
    return start, own["end_point"] + _characters(own["after"][:right]) - (bool(split) and not _characters(split))


def _surroundings(places: DataFrame, docs: DataFrame) -> DataFrame:
    """The text around each of ``places`` (doc_id, start, end in bytes), and their code points, as ``around``."""
    asked = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("places"))
    # The places grow with the corpus, so they are never broadcast, however few they are now.
    texts = (docs.join(asked.hint("merge"), "doc_id").groupBy("doc_id")
             .agg(F.max("text").alias("text"), F.any_value("places").alias("places")))

    def make():
        def work(rows):
            out = {k: [] for k in ("doc_id", "start", "end", "around")}
            for doc_id, text, places in zip(rows["doc_id"], rows["text"], rows["places"]):
                data = text.encode("utf-8", "surrogatepass")
                points = np.concatenate([[0], np.cumsum(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)])
                for a, b in ((p["start"], p["end"]) for p in places):
                    around = {"before": data[max(a - CONTEXT, 0):a], "after": data[b:b + CONTEXT + 1],
                              "start_point": int(points[a]), "end_point": int(points[b])}
                    for name, value in zip(out, (doc_id, a, b, around)):
                        out[name].append(value)
            return out
        return work

    return map_rows(texts, "doc_id long, start int, end int, "
                           "around struct<before:binary,after:binary,start_point:int,end_point:int>", make)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that stand in an earlier place already.

    The first place is the one with the least doc_id, then the least start.
    Returns one row per passage: doc_id, start and end (code points, end
    exclusive), and first_doc_id, the document that has its beginning first.
    Every repeated passage of ``2 * WIDTH - 1`` bytes or more is found, and most
    of those from ``LEAST_PASSAGE`` characters on; removing these spans leaves
    one copy of each. A document without repeats has no row. Null and empty
    texts have no passages; rows repeated with their doc_id count as one
    document; rows without a doc_id take no part. An empty table gives an empty
    result.
    """
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")

    def find():
        def work(texts):
            found = [find_anchors(t) for t in texts]
            return {"digest": [d for d, _ in found], "start": [s for _, s in found]}
        return work

    found = add_found(docs, "digest array<long>, start array<int>", find)
    anchors = materialize(found.select(F.col("row.doc_id").alias("doc_id"),
                                       F.explode(F.arrays_zip("digest", "start")).alias("anchor"))
                          .select("doc_id", "anchor.*"), "anchors")
    firsts = (anchors.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
              .filter("n > 1").drop("n"))
    repeats = anchors.join(firsts, "digest").filter(F.struct("doc_id", "start") > F.col("first"))
    by_doc = repeats.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
        "start", F.col("first.doc_id").alias("first_doc"), F.col("first.start").alias("first_start")))).alias("repeats"))

    def join():
        def work(rows):
            runs = [(doc_id, *run) for doc_id, own in zip(rows["doc_id"], rows["repeats"]) for run in join_anchors(own)]
            return {name: [r[k] for r in runs]
                    for k, name in enumerate(("doc_id", "start", "end", "first_doc", "first_start"))}
        return work

    runs = materialize(map_rows(by_doc, "doc_id long, start int, end int, first_doc long, first_start int", join)
                       .withColumn("first_end", F.expr("first_start + end - start")), "runs")
    firsts = runs.select(F.col("first_doc").alias("doc_id"), F.col("first_start").alias("start"),
                         F.col("first_end").alias("end"))
    around = materialize(_surroundings(runs.select("doc_id", "start", "end").union(firsts), docs), "surroundings")
    both = (runs.join(around.withColumnRenamed("around", "own"), ["doc_id", "start", "end"])
            .join(around.toDF("first_doc", "first_start", "first_end", "first"), ["first_doc", "first_start", "first_end"]))

    def extend():
        def work(rows):
            spans = [extend_run(own, first) for own, first in zip(rows["own"], rows["first"])]
            return {"doc_id": rows["doc_id"], "start": [a for a, _ in spans], "end": [b for _, b in spans],
                    "first": rows["first_doc"]}
        return work

    spans = map_rows(both.select("doc_id", "first_doc", "own", "first"),
                     "doc_id long, start int, end int, first long", extend)
    by_doc = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "first", "end"))).alias("spans"))

    def merge():
        def work(rows):
            out = {k: [] for k in ("doc_id", "start", "end", "first_doc_id")}
            for doc_id, parts in zip(rows["doc_id"], rows["spans"]):
                merged: list[list[int]] = []
                for part in parts:
                    if merged and part["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], part["end"])
                    else:
                        merged.append([part["start"], part["end"], part["first"]])
                for start, end, first in merged:
                    if end - start >= LEAST_PASSAGE:
                        for name, value in zip(out, (doc_id, start, end, first)):
                            out[name].append(value)
            return out
        return work

    return map_rows(by_doc, "doc_id long, start int, end int, first_doc_id long", merge)
