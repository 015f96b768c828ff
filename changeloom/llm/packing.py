"""Packs tokenized documents into as few fixed-length training sequences as it can.

Only lengths matter for packing, and there are at most ``capacity`` of them. So
the search runs on the histogram of lengths, whatever the corpus holds: a
bin-completion branch and bound fills the sequence of the longest document with
undominated sets of others, prunes by the waste a better packing may still
have, and starts from the best-fit-decreasing packing. Its answer is a short
list of fillings with a number of copies each. Documents are numbered within
their length, and the number says which copy and place a document takes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.batches import map_rows, number_rows
from changeloom.llm.tokens import encode_documents

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"

#: Fillings tried before the search settles for the best packing so far, and the most tried at one place.
NODE_LIMIT = 2_000
BRANCHES = 16

Filling = dict[int, int]


def best_fit(lengths: Filling, capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit-decreasing packing of a histogram, as fillings with their number of copies."""
    open_bins: dict[int, list[tuple[Filling, int]]] = {}
    for size in sorted(lengths, reverse=True):
        left = lengths[size]
        while left:
            room = min((r for r in open_bins if r >= size), default=capacity)
            filling, bins = open_bins[room].pop() if room in open_bins else ({}, left)
            if room in open_bins and not open_bins[room]:
                del open_bins[room]
            each = min(left, room // size)
            used = min(bins, left // each)
            if filling and used < bins:
                open_bins.setdefault(room, []).append((filling, bins - used))
            open_bins.setdefault(room - each * size, []).append(({**filling, size: each}, used))
            left -= each * used
    return [one for bins in open_bins.values() for one in bins]


def fewest(lengths: Filling, capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    count = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in lengths.items():
        count[size] = n
    rows, ids = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    least = -(-int(ids[-1]) // capacity)
    for small in range(capacity // 2 + 1):
        # Sizes over capacity - small stand alone; those over half share with smaller ones only.
        alone, half = int(rows[-1] - rows[capacity - small]), capacity // 2
        large = int(rows[capacity - small] - rows[half])
        room = large * capacity - int(ids[capacity - small] - ids[half])
        rest = int(ids[half] - (ids[small - 1] if small else 0))
        least = max(least, alone + large + max(0, -(-(rest - room) // capacity)))
    return least


def completions(left: Filling, capacity: int, waste: int) -> Iterator[Filling]:
    """Undominated fillings around the largest size left that waste no more than ``waste``, fullest first."""
    largest = max(left)
    room = capacity - largest
    others = {**left, largest: left[largest] - 1}
    sizes = sorted((s for s, n in others.items() if n and s <= room), reverse=True)
    if not sizes:
        yield {largest: 1}
        return
    if room in others and others[room]:
        yield {largest: 1 + (room == largest), **({room: 1} if room != largest else {})}
        return  # one document that fills the room dominates every other set
    full = (2 << room) - 1
    reach = [1] * (len(sizes) + 1)  # bit t: the sizes from here on can sum to t
    for k in range(len(sizes) - 1, -1, -1):
        reach[k], copies, step = reach[k + 1], min(others[sizes[k]], room // sizes[k]), 1
        while copies:  # 1, 2, 4, ... copies at once make up every number of them
            step = min(step, copies)
            reach[k] |= reach[k] << step * sizes[k] & full
            copies, step = copies - step, 2 * step

    def fill(first: int, total: int) -> Iterator[Filling]:
        for k in range(first, len(sizes)):
            for n in range(min(others[sizes[k]], total // sizes[k]), 0, -1):
                rest = total - n * sizes[k]
                if not rest:
                    yield {sizes[k]: n}
                elif reach[k + 1] >> rest & 1:
                    yield from ({sizes[k]: n, **more} for more in fill(k + 1, rest))

    for unused in range(min(waste, room) + 1):
        if reach[0] >> (room - unused) & 1 and room > unused:
            for chosen in fill(0, room - unused):
                # Dominated: a larger document that is not in the set fits in place of one that is.
                if not any(s < t <= s + unused and others[t] > chosen.get(t, 0) for s in chosen for t in sizes):
                    yield {**chosen, largest: chosen.get(largest, 0) + 1}


def pack_lengths(lengths: Filling, capacity: int, node_limit: int = NODE_LIMIT) -> list[tuple[Filling, int]]:
    """Pack a histogram of lengths; returns fillings (length -> number) with their copies.

    The packing is the best that the search finds within ``node_limit`` steps,
    never worse than best-fit decreasing. Every document is
    placed in either case.
    """
    lengths = {s: n for s, n in lengths.items() if n}
    if not lengths:
        return []
    best, floor = best_fit(lengths, capacity), fewest(lengths, capacity)
    bins, total = sum(n for _, n in best), sum(s * n for s, n in lengths.items())
    left, path, wasted, nodes = dict(lengths), [], 0, 0

    def choices(spare: int) -> Iterator[tuple[Filling, int]]:
        for filling in list(islice(completions(left, capacity, spare), BRANCHES)):
            most = min(left[s] // n for s, n in filling.items())
            yield filling, most
            if most > 1:
                yield filling, 1

    stack = [choices((bins - 1) * capacity - total)]
    while stack and bins > floor and nodes < node_limit:
        spare = (bins - 1) * capacity - total - wasted
        filling, copies = next(stack[-1], (None, 0))
        if filling is None:
            stack.pop()
            if path:
                filling, copies, waste = path.pop()
                wasted -= waste
                for s, n in filling.items():
                    left[s] = left.get(s, 0) + n * copies
            continue
        nodes += 1
        waste = copies * (capacity - sum(s * n for s, n in filling.items()))
        if waste > spare:
            continue
        path.append((filling, copies, waste))
        wasted += waste
        for s, n in filling.items():
            left[s] -= n * copies
            if not left[s]:
                del left[s]
        if left:
            stack.append(choices(spare - waste))
        else:
            best, bins = [(f, n) for f, n, _ in path], sum(n for _, n, _ in path)
            stack.append(iter(()))
    return best


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those over ``capacity`` ids into full pieces, the first of them shorter."""

    def make():
        def work(rows):
            out = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            for doc_id, ids in zip(rows["doc_id"], encode_documents(tokenizer, rows["text"])):
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    raw = ids[a:b].tobytes()
                    for name, value in zip(out, (doc_id, piece, a, b - a, zlib.crc32(raw), raw)):
                        out[name].append(value)
            return out
        return work

    return map_rows(docs.select("doc_id", "text"), PIECES + (", ids binary" if with_ids else ""), make)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece, start (ids of the document before
    it), length, ids_crc32, sequence_id and offset (its place there), and the
    ids themselves (little-endian unsigned 32-bit) if ``with_ids``. A null text
    counts as empty and takes one id; repeated rows and rows without a doc_id
    are placed like any other; an empty table gives an empty result. Other
    columns of ``docs`` are ignored.
    """
    rows = number_rows(cut_documents(docs, tokenizer, capacity, with_ids), "length", "_rank", "packing")
    lengths = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}

    keys, firsts, sequences, each, offsets = [], [], [], [], []
    taken, sequence = dict.fromkeys(lengths, 0), 0
    for filling, copies in pack_lengths(lengths, capacity):
        offset = 0
        for size, n in filling.items():
            for to, value in ((keys, (size << 44) + taken[size]), (firsts, taken[size]), (sequences, sequence),
                              (each, n), (offsets, offset)):
                to.append(value)
            taken[size] += n * copies
            offset += n * size
        sequence += copies
    order = np.argsort(np.array(keys, dtype=np.int64))
    keys, firsts, sequences, each, offsets = (np.array(x, dtype=np.int64)[order]
                                              for x in (keys, firsts, sequences, each, offsets))

    names = [c for c in rows.columns if c != "_rank"]

    def make():
        def work(data):
            size, rank = np.array(data["length"], dtype=np.int64), np.array(data["_rank"], dtype=np.int64)
            at = np.searchsorted(keys, (size << 44) + rank, side="right") - 1
            copy, place = np.divmod(rank - firsts[at], each[at])
            return {**data, "sequence_id": sequences[at] + copy, "offset": offsets[at] + place * size}
        return work

    schema = PIECES.replace("length int", "length long") + (", ids binary" if with_ids else "")
    return map_rows(rows.select(*names, "_rank"), schema + ", sequence_id long, offset long", make, rows=10_000)
