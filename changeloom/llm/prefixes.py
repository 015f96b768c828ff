"""The tree of prefixes that conversations have in common.

A node stands for a sequence of turns, and its members are the conversations that
begin with it. Sharing a node's work, one forward pass over a common system prompt,
say, saves the tokens of its last turn for all members but one.

Most prefixes belong to one conversation alone. A count-min sketch of the digests of
all prefixes proves that for nearly all of them: an estimate of one is never too
low. Their nodes are written where they stand, and only prefixes that may be
shared are shuffled and grouped exactly. Texts take part as digests.

Sums over a subtree need no walk over the tree: each node belongs to its member with
the least id, and a conversation passes what it owns, or saves, on to all the nodes
of its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm import screen
from changeloom.session import materialize

#: Cells in a row of the sketch at most. Beyond it more prefixes are grouped exactly, and the result is the same.
MOST_CELLS = 1 << 24

#: A node with more than this share of all rows is joined by itself, so there are at most so many of them.
HOT_SHARE = 1000

NODE = ["depth", "p1", "p2"]
DIGESTS = pa.schema({"node": pa.string(), "_digest": pa.string()})


class PrefixTree(NamedTuple):
    """``nodes``: one row per node. ``ends``: conv_id, the node it ends at, and whether it is surely ``alone`` there."""

    nodes: DataFrame
    ends: DataFrame


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: the digest of its prefix and of the one before, and the last turn's length.

    Each turn has a digest of its place, role and text. A prefix is the exclusive
    or of those of its turns, in two independent halves, which a window adds up.
    """
    text = F.coalesce("text", F.lit(""))
    own = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("_kind"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.md5(text.cast("binary")).alias("_text"), F.char_length(text).cast("long").alias("chars"))
    root = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.lit(0).alias("_kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit("").alias("role"), F.lit("").alias("_text"), F.lit(0).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy("_kind", "turn", "role", "_text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (own.unionByName(root).withColumn("depth", F.row_number().over(order) - 1)
              .withColumn("last", F.lead("_kind").over(order).isNull()))
    halves = [F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(h) for h in (
        F.xxhash64("depth", "role", "_text"), F.xxhash64("_text", F.lit("/"), "role", -F.col("depth")))]
    summed = placed.select("conv_id", "depth", "last", "chars", "role", "_text", "turn", "_kind",
                           *[F.bit_xor(h).over(so_far).alias(p) for h, p in zip(halves, ("p1", "p2"))])
    before = [F.coalesce(F.lag(p).over(order), F.lit(0).cast("long")).alias(q) for p, q in (("p1", "q1"), ("p2", "q2"))]
    return summed.select("conv_id", "depth", "last", "chars", "p1", "p2", *before)


def _look_up(rows: DataFrame, nodes: DataFrame, hot: DataFrame, on: list[str], take: list[str]) -> DataFrame:
    """``rows`` with columns ``take`` of their node, whose key stands in the columns ``on`` of ``rows``.

    The rows of a hot node stay where they are: there are at most ``HOT_SHARE`` such nodes, so they are broadcast.
    """
    keys = [F.col(k).alias(f"_{k}") for k in NODE]
    same = [F.col(a) == F.col(f"_{b}") for a, b in zip(on, NODE)]
    few = F.broadcast(hot.select(*keys, *[F.col(t).alias(f"_{t}") for t in take]))
    near = rows.join(few, same, "inner").select(*rows.columns, *[F.col(f"_{t}").alias(t) for t in take])
    rest = rows.join(F.broadcast(hot.select(*keys)), same, "left_anti")
    far = rest.join(nodes.select(*keys, *take).hint("merge"), same, "inner").select(*rows.columns, *take)
    return near.unionByName(far)


def _node_id(depth: Column, p1: Column, p2: Column) -> Column:
    return F.concat_ws("-", depth, F.hex(p1), F.hex(p2))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> PrefixTree:
    """The tree of all sequences of turns with which a conversation of ``turns`` (conv_id, turn, role, text) begins.

    ``conversations`` (conv_id) names conversations that may have no turns; they end at the root.

    Nodes: node (an id), depth, conv_id (the least member), parent_conv_id (that of
    the parent, null for the root), n_convs, n_children, n_ends (members that end
    there), n_leaves (nodes without children in the subtree, itself included) and
    saved_chars: summed over the subtree, the code points of each node's last text
    times its members but one.

    Turns go by their number, those without one first and equal ones by role and a
    digest of the text; repeated rows are repeated turns. Null roles and texts count
    as empty. Rows without a conv_id take no part. An empty table has no nodes.
    """
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.select("conv_id"))).distinct()
    steps = materialize(_steps(turns, ids), "prefixes")
    total = steps.count()
    sketch = screen.count_keys(steps.select("p1"), screen.width_for(total, most_cells))
    screened = screen.add_estimates(steps, sketch, {"p1": "alone", "q1": "parent_alone"})
    # The root is never written where it stands, so that every path ends in a node that is grouped.
    screened = materialize(screened.withColumn("alone", F.col("alone") & (F.col("depth") > 0))
                           .withColumn("parent_alone", F.col("parent_alone") & (F.col("depth") > 1))
                           .withColumn("up", F.col("depth") - 1), "screened")
    tails, maybe = screened.filter("alone"), screened.filter("NOT alone")

    grouped = materialize(maybe.groupBy(*NODE).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.max("up").alias("up"), F.max("q1").alias("q1"), F.max("q2").alias("q2"),
        F.bool_or("parent_alone").alias("parent_alone")), "shared-prefixes")
    hot = grouped.filter(F.col("n_convs") > total / HOT_SHARE)
    parent = ["up", "q1", "q2"]

    # What each conversation adds to all nodes of its path: a leaf that it owns, and texts that others own.
    placed = _look_up(maybe, grouped, hot, NODE, ["first", "n_convs", "n_ends"])
    path = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owned_leaf = (F.col("conv_id") == F.col("first")) & (F.col("n_convs") == F.col("n_ends")) | ~F.col("last")
    deepest = F.row_number().over(path) == 1
    added = placed.select(
        *NODE, F.sum(F.when(F.col("conv_id") != F.col("first"), F.col("chars")).otherwise(0)).over(path).alias("saved"),
        F.max(F.when(deepest, owned_leaf.cast("long"))).over(path).alias("leaf"))
    sums = added.groupBy(*NODE).agg(F.sum("saved").alias("saved_chars"), F.sum("leaf").alias("n_leaves"))

    heads = tails.filter("NOT parent_alone").select("conv_id", *NODE, *parent, "last")
    children = (grouped.select(*parent).unionByName(heads.select(*parent)).groupBy(*parent)
                .agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children"))
    named = _look_up(grouped.filter("depth > 0 AND NOT parent_alone").select(*NODE, *parent), grouped, hot, parent,
                     ["first"]).select(*NODE, F.col("first").alias("parent_conv_id"))
    # A parent seen once has the same only member.
    named = named.unionByName(grouped.filter("parent_alone").select(*NODE, F.col("first").alias("parent_conv_id")))
    whole = (grouped.drop(*parent).join(sums, NODE).join(children, NODE, "left").join(named, NODE, "left").select(
        _node_id(*map(F.col, NODE)).alias("node"), "depth", F.col("first").alias("conv_id"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_ends", "n_leaves", "saved_chars"))

    def single(rows: DataFrame, parent_id: str) -> DataFrame:
        one, ends = F.lit(1).cast("long"), F.col("last").cast("long")
        return rows.select(_node_id(*map(F.col, NODE)).alias("node"), "depth", "conv_id",
                           F.col(parent_id).alias("parent_conv_id"), one.alias("n_convs"), (1 - ends).alias("n_children"),
                           ends.alias("n_ends"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_chars"))

    nodes = (whole.unionByName(single(tails.filter("parent_alone"), "conv_id"))
             .unionByName(single(_look_up(heads, grouped, hot, parent, ["first"]), "first")))
    return PrefixTree(nodes, screened.filter("last").select(_node_id(*map(F.col, NODE)).alias("node"), "conv_id", "alone"))


def digest_ends(tree: PrefixTree) -> DataFrame:
    """The nodes of ``tree`` with ends_sha256, the digest of the ids that end there: ascending, joined by commas.

    A node may hold any number of ids. They are joined in runs of neighbouring
    ids first, and each digest is then fed run by run.
    """
    near = F.shiftright("conv_id", 12)  # at most 4096 ids
    runs = (tree.ends.filter("NOT alone").groupBy("node", near.alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = {"node": [], "_digest": []}
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done["node"].append(node)
                        done["_digest"].append(state.hexdigest())
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict(done, schema=DIGESTS)
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "_digest": [state.hexdigest()]}, schema=DIGESTS)

    found = (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
             .mapInArrow(digest, "node string, _digest string"))
    shared = tree.nodes.filter("n_convs > 1").join(found, "node", "left")
    own = F.when(F.col("n_ends") > 0, F.col("conv_id").cast("string")).otherwise(F.lit(""))
    return (shared.withColumn("ends_sha256", F.coalesce("_digest", F.sha2(F.lit("").cast("binary"), 256))).drop("_digest")
            .unionByName(tree.nodes.filter("n_convs = 1").withColumn("ends_sha256", F.sha2(own.cast("binary"), 256))))
