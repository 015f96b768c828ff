"""Groups near-duplicate documents by the similarity of their five-word shingles.

Documents with equal shingle sets form a class, and one stands for all. Each
class has a MinHash signature and is posted under every pair of signature
coordinate and value. Two similar sets agree in at least ``least_matches``
coordinates (all but a few in a million pairs at the threshold, fewer above it),
so they also meet in the prefix of each signature that is left when one
coordinate less than that is dropped. The most common values are dropped, so a passage that
many documents share brings nothing together.

A posting list is not expanded into pairs. Its most central member is its hub,
and members are compared with the hub alone: what matters is where their
shingles differ from the hub's. Similarity between any two members follows
from these differences exactly, and each group returns only the links that
join it together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.batches import add_found
from changeloom.llm.components import connected_components
from changeloom.session import materialize

#: Words of a shingle.
SHINGLE = 5

#: Documents are linked if their sets share at least so many hundredths of their union, unless told otherwise.
SIMILARITY = 85

#: Coordinates of a signature, and the share of links at the threshold that they may miss.
COORDINATES = 32
MISSED = 4e-6

#: Members of a hub compared in one task; larger groups are compared block by block.
BLOCK = 20_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(5).integers(1 << 63, size=(2, COORDINATES), dtype=np.uint64) | np.uint64(1)
_BYTES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


_POWERS = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """The powers of the odd base, modulo 2^64."""
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * n, _ODD)]), dtype=np.uint64)
    return _POWERS[:n]


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle, a blank one none.

    The hash of each shingle comes from one running sum over the words joined by
    single blanks, so words are not hashed one by one.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_FOLD).split(b" ") if text else []
    joined = b" ".join(filter(None, words)) + b" "
    if len(joined) == 1:
        return np.zeros(0, dtype=np.uint64)
    raw = np.frombuffer(joined, dtype=np.uint8)
    ends = np.flatnonzero(raw == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[raw] * _powers(len(raw)), dtype=np.uint64)])
    size = min(SHINGLE, len(ends))
    first, last = starts[:len(ends) - size + 1], ends[size - 1:]
    # Multiplying by the power that is left to the longest text puts equal shingles at one place.
    length = (last - first).astype(np.uint64)
    value = (sums[last] - sums[first]) * _INVERSE.at(first)
    return np.unique(_mix(value + length * _SEEDS[0, 0]))


class _Inverse:
    """Powers of the base's inverse modulo 2^64, made as long as needed."""

    def __init__(self):
        self.base, self.powers = np.uint64(pow(int(_ODD), -1, 1 << 64)), np.ones(1, dtype=np.uint64)

    def at(self, places: np.ndarray) -> np.ndarray:
        if len(self.powers) <= places[-1]:
            self.powers = np.multiply.accumulate(
                np.concatenate([[np.uint64(1)], np.full(2 * int(places[-1]) + 1, self.base)]), dtype=np.uint64)
        return self.powers[places]


_INVERSE = _Inverse()


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash function over a set, with the coordinate mixed in."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 4096):
        mixed = hashes[at:at + 4096, None] * _SEEDS[0] + _SEEDS[1]
        least = np.minimum(least, (mixed ^ mixed >> np.uint64(29)).min(axis=0))
    return _mix(least + np.arange(COORDINATES, dtype=np.uint64) * _ODD)


def sign_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (as ``row``) with n_shingles, the digest of the shingle set and its signature."""
    def make():
        def work(texts):
            sets = [shingles(t) for t in texts]
            return {"n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "signature": [signature(s).view(np.int64) if len(s) else None for s in sets]}
        return work

    return add_found(docs, "n_shingles long, digest binary, signature array<long>", make)


def least_matches(similarity: int) -> int:
    """Coordinates that the signatures of similar documents have in common, but for a share of ``MISSED``."""
    p, below = similarity / 100, 0.0
    for n in range(COORDINATES):
        below += math.comb(COORDINATES, n) * p**n * (1 - p)**(COORDINATES - n)
        if below > MISSED:
            return max(n, 1)
    return COORDINATES


def hub_members(classes: DataFrame, similarity: int) -> DataFrame:
    """Pairs of hub and member from the posting lists of ``classes`` (rep, signature)."""
    postings = classes.select("rep", F.explode("signature").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("size")).filter("size > 1")
    # Values of one document alone come first in its prefix, and bring nothing together.
    own = (postings.join(lists, "value").groupBy("rep")
           .agg(F.sort_array(F.collect_list(F.struct("size", "value"))).alias("shared"), F.sum("size").alias("central"))
           .withColumn("left", F.size("shared") - (least_matches(similarity) - 1)).filter("left > 0"))
    prefix = own.select("rep", "central", F.explode(F.slice("shared", 1, F.col("left"))["value"]).alias("value"))
    hubs = (prefix.groupBy("value").agg(F.max(F.struct("central", (-F.col("rep")).alias("rep"))).alias("best"),
                                        F.count("*").alias("size"))
            .filter("size > 1").select("value", (-F.col("best.rep")).alias("hub")))
    return prefix.join(hubs, "value").select("hub", F.col("rep").alias("member")).distinct()


def differences(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """For each pair of hub and member: the member's set size, and the shingles that only one of them has."""
    left = pairs.join(texts.select(F.col("rep").alias("member"), F.col("text").alias("member_text")), "member")
    both = left.join(texts.select(F.col("rep").alias("hub"), F.col("text").alias("hub_text")), "hub")

    def run(batches):
        last, hub_set = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, sizes, found = batch.slice(at, 256).to_pydict(), [], []
                for hub, hub_text, text in zip(rows["hub"], rows["hub_text"], rows["member_text"]):
                    if hub != last:
                        last, hub_set = hub, shingles(hub_text)
                    own = shingles(text)
                    sizes.append(len(own))
                    found.append(np.setxor1d(own, hub_set, assume_unique=True).view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "hub": pa.array(rows["hub"], pa.int64()), "member": pa.array(rows["member"], pa.int64()),
                    "size": pa.array(sizes, pa.int64()), "differs": pa.array(found, pa.list_(pa.int64()))})

    return both.select("hub", "member", "hub_text", "member_text").mapInArrow(
        run, "hub long, member long, size long, differs array<long>")


def link_members(group: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links that join together the similar members of one hub, from their differences to it.

    Two members differ by what only one of them has against the hub. Every pair
    of members in different groups so far is compared, by counting how often the
    shingles of one occur with each other member.
    """
    group = group.drop_duplicates("member").reset_index(drop=True)
    order = np.argsort(group["differs"].map(len).to_numpy(), kind="stable")
    members, sizes = group["member"].to_numpy()[order], group["size"].to_numpy()[order]
    sets = [np.asarray(group["differs"][k], dtype=np.int64) for k in order]
    lengths = np.array([len(s) for s in sets])
    flat, owner = np.concatenate([*sets, np.zeros(0, dtype=np.int64)]), np.repeat(np.arange(len(sets)), lengths)
    by_value = np.argsort(flat, kind="stable")
    values, owners = flat[by_value], owner[by_value]
    label, links = np.arange(len(sets)), []
    for k, own in enumerate(sets):
        if k and label[k] == label[0]:
            continue  # compared with the others when their turn comes
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        shared = np.zeros(len(sets), dtype=np.int64)
        if len(own):
            shared = np.bincount(np.concatenate([owners[a:b] for a, b in zip(low, high)]), minlength=len(sets))
        apart = lengths[k] + lengths - 2 * shared
        common = (sizes[k] + sizes - apart) // 2
        near = np.flatnonzero((100 * common >= similarity * (common + apart)) & (label != label[k]))
        for other in np.unique(label[near], return_index=True)[1]:
            links.append((members[k], members[near[other]]))
        label[np.isin(label, label[near])] = label[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def similar_links(members: DataFrame, similarity: int) -> DataFrame:
    """Links between the members of each hub (a, b); see ``link_members``."""
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).alias("own")
    dealt = (members.join(blocks, "hub").select("*", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    return (dealt.select("hub", "low", "high", "member", "size", "differs").groupBy("hub", "low", "high")
            .applyInPandas(lambda group: link_members(group, similarity), "a long, b long"))


def _grouped(docs: DataFrame, similarity: int) -> DataFrame:
    """The rows of ``docs`` (as ``row``) with n_shingles and the component of their class."""
    signed = materialize(sign_documents(docs).select(F.col("row.doc_id").alias("doc_id"), "n_shingles", "digest",
                                                     "signature"), "signatures")
    classes = materialize(signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
                          .agg(F.min("doc_id").alias("rep"), F.any_value("signature").alias("signature")), "classes")
    pairs = materialize(hub_members(classes, similarity), "hubs")
    involved = pairs.select(F.col("member").alias("doc_id")).distinct()
    # The ids grow with the corpus, so they are never broadcast, however few they are now.
    texts = materialize(docs.select("doc_id", "text").join(involved.hint("merge"), "doc_id").groupBy(F.col("doc_id").alias("rep"))
                        .agg(F.max("text").alias("text")), "texts")
    links = similar_links(differences(pairs, texts), similarity)
    components = connected_components(links).withColumnRenamed("node", "rep")
    named = (classes.select("digest", "rep").join(components, "rep", "left")
             .select("digest", F.coalesce("component", "rep").alias("component_id")))
    return signed.drop("signature").join(named, "digest", "left")


def group_documents(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into near-duplicates.

    Two documents are linked if their shingle sets share at least ``similarity``
    hundredths of their union.

    Returns doc_id, n_shingles, component_id (the least doc_id that can be
    reached over links) and kept (true for that document). Null, empty and blank
    texts have no shingles and are linked with nothing. Repeated rows get equal
    results. A row without a doc_id takes no part: it has no component and is
    kept. An empty table gives an empty result.
    """
    found = _grouped(docs.select("doc_id", "text"), similarity)
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
                        ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, and its columns as they were.

    Repeated rows of the document that stays are reduced to one as well.
    """
    gone = group_documents(docs, similarity).filter("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    left = rows.join(gone, F.col("row.doc_id") == F.col("_gone"), "left_anti")
    spread = F.when(F.col("row.doc_id").isNull(), F.xxhash64("row.text"))  # rows without an id all stay
    number = F.row_number().over(Window.partitionBy("row.doc_id", spread).orderBy(F.xxhash64("row.text")))
    return (left.withColumn("_n", number).filter("_n = 1 OR row.doc_id IS NULL").select("row.*"))
