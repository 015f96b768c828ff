"""Finds passages of benchmark items in training documents.

The documents are indexed and the benchmark is the query. Each shard of
documents gets a full-text index (see ``fmindex``) of the runs that a benchmark
phrase could lie in: words that no item has cannot be part of a match, so they
end a run, and runs shorter than every phrase are left out. All phrases are then
searched at once, and their places are merged into spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.batches import add_found, map_rows
from changeloom.llm.fmindex import FmIndex

#: Words in a row that make a match; an item of fewer words is one phrase.
PHRASE = 10

#: Documents indexed together.
SHARD_ROWS = 2048

#: Phrases searched in one pass over the documents; larger benchmarks take several passes.
BLOCK_PHRASES = 1_000_000

#: Words as byte strings: A-Z lower-cased; letters, digits and all non-ASCII characters belong to words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


class Phrases:
    """A block of benchmark phrases, numbered words and the items that each phrase stands in."""

    def __init__(self):
        self.words: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = {}

    def add(self, item_id: object, words: list[bytes]) -> None:
        ids = [self.words.setdefault(w, len(self.words) + 1) for w in words]
        for at in range(max(len(ids) - PHRASE, 0) + 1 if ids else 0):
            items = self.items.setdefault(tuple(ids[at:at + PHRASE]), set())
            if item_id is not None:
                items.add(str(item_id))

    def by_length(self) -> list[tuple[np.ndarray, list[list[str]]]]:
        """The phrases as tables of word numbers, one for each length."""
        lengths = sorted({len(p) for p in self.items})
        return [(np.array([p for p in self.items if len(p) == n], dtype=np.int64),
                 [sorted(i) for p, i in self.items.items() if len(p) == n]) for n in lengths]


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """Read the benchmark in blocks of bounded size, of which the driver holds one at a time."""
    block = Phrases()
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.add(row["item_id"], split_words(row["text"]))
        if len(block.items) >= BLOCK_PHRASES:
            yield block
            block = Phrases()
    yield block


def search_shard(texts: list[list[bytes]], numbers: dict[bytes, int],
                 tables: list[tuple[np.ndarray, list[list[str]]]]) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Merged spans of words in each text that are covered by phrases, and the items found there."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    n = int(starts[-1])
    result: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in texts]
    if not n or not tables:
        return result
    ids = np.fromiter(map(numbers.get, chain.from_iterable(texts), repeat(0)), dtype=np.int64, count=n)
    begins = np.zeros(n, dtype=bool)
    begins[starts[:-1][sizes > 0]] = True
    begins[1:] |= ids[:-1] == 0
    known = np.flatnonzero(ids)
    run_at = np.flatnonzero(begins[known])
    lengths = np.diff(np.append(run_at, len(known)))
    kept = np.repeat(lengths >= tables[0][0].shape[1], lengths)
    known = known[kept]
    if not len(known):
        return result
    index = FmIndex(ids[known], np.flatnonzero(begins[known]))

    cover = np.zeros(n + 1, dtype=np.int64)
    for table, items in tables:
        low, high = index.search(table)
        count = high - low
        phrase = np.repeat(np.arange(len(table)), count)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        at = known[index.locate(rows)]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + table.shape[1], -1)
        doc = np.searchsorted(starts, at, side="right") - 1
        for d, p in np.unique(np.stack([doc, phrase], axis=1), axis=0).tolist():
            result[d][1].update(items[p])
    hit = np.concatenate([[0], np.cumsum(cover)[:n] > 0, [0]]).astype(np.int8)
    hit_at, hit_end = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    for a, b in zip(hit_at.tolist(), hit_end.tolist()):
        first, last = np.searchsorted(starts, [a, b - 1], side="right") - 1
        for d in range(first, last + 1):  # a span that touches a text's end may go on in the next text
            low, high = max(a, starts[d]) - starts[d], min(b, starts[d + 1]) - starts[d]
            if high > low:
                result[d][0].append((int(low), int(high)))
    return result


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` as the struct ``row`` with n_words, the spans of hit words and the items found."""
    schema = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
    out = None
    for block in phrase_blocks(benchmark):
        numbers, tables = block.words, block.by_length()

        def make(numbers=numbers, tables=tables):
            def work(texts):
                words = [split_words(t) for t in texts]
                found = search_shard(words, numbers, tables)
                return {"n_words": [len(w) for w in words],
                        "spans": [[{"start": a, "end": b} for a, b in s] for s, _ in found],
                        "items": [sorted(i) for _, i in found]}
            return work

        if out is None:
            out = add_found(docs, schema, make, rows=SHARD_ROWS)
        else:
            last = out.select(F.col("row").alias("doc"), "spans", "items", F.col("row.text").alias("text"))
            out = add_found(last, schema, make, rows=SHARD_ROWS).select(
                F.col("row.doc").alias("row"), "n_words", F.concat("row.spans", "spans").alias("spans"),
                F.array_union("row.items", "items").alias("items"))
    return out


def match_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Match every row of ``docs`` (doc_id, text) with the items of ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence of a phrase),
    n_items and items_sha256 (the items with such phrases: their number, and the
    digest of their sorted, comma-joined ids), contaminated, and spans (merged
    spans to remove, in words). Null and empty texts have no words and match
    nothing, on either side; repeated rows get equal results; an item without an
    id still marks words. Empty tables give empty results, or no matches.
    """
    def make():
        def work(rows):
            spans = [merge_spans([(s["start"], s["end"]) for s in x]) for x in rows["spans"]]
            items = [sorted(x) for x in rows["items"]]
            return {"doc_id": rows["doc_id"], "n_words": rows["n_words"],
                    "n_hit": [sum(b - a for a, b in s) for s in spans], "n_items": [len(x) for x in items],
                    "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items],
                    "contaminated": [bool(s) for s in spans],
                    "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]}
        return work

    found = _found(docs.select("doc_id", "text"), benchmark).select("row.doc_id", "n_words", "spans", "items")
    return map_rows(found, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                           "contaminated boolean, spans array<struct<start:int,end:int>>", make, rows=10_000)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any phrase of the benchmark, with their columns as they were."""
    return _found(docs, benchmark).filter(F.size("spans") == 0).select("row.*")
