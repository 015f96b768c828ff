"""Mines hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Both searches, for positives and for negatives, are threshold joins between the
anchors and all vectors. The rows of a tile are indexed by blocks of dimensions.
As long as the norm of a row's first blocks, times that of the largest anchor, stays
below the threshold, these blocks alone bring no pair up to it, so they are left
out of the index. Partial scores are added up over the indexed blocks. A pair
stays only if the norms of what is left could still lift it to the threshold, and only
those pairs get their exact score.

The threshold starts high and is lowered until every window of an anchor is full,
or its lower end is reached. What earlier rows have put into a window raises the
threshold again, so later rows are pruned harder. Scores are whole numbers and
exact, so the result does not depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeloom.session import materialize, new_work_dir

#: Anchors searched for in one pass over the vectors. A pass holds its anchors in every task.
ANCHORS = 1 << 15

#: Rows and anchors compared at once, and dimensions indexed together.
TILE_ROWS, TILE_ANCHORS, DIMENSIONS = 2048, 256, 8

#: Components are kept within this bound, so that scores stay exact.
LARGEST = 1 << 20

FOUND = "anchor_id long, slot int, vec_id long, score long"


class Windows(NamedTuple):
    """What is searched for: the best ``keep`` rows of each window.

    ``anchor`` is the window's row in the anchors' matrix, ``slot`` its number there, and its scores lie from ``low``
    to ``high``. ``same`` says whether rows must have the anchor's label, or another one.
    """

    anchor: np.ndarray
    slot: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keep: int
    same: bool


class Tile:
    """Some rows, indexed by blocks of dimensions."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], DIMENSIONS), axis=1)
        #: Norm of the first n blocks of each row.
        self.norms = np.sqrt(np.concatenate([np.zeros((len(rows), 1)), np.cumsum(squares, axis=1)], axis=1))

    def join(self, anchors: np.ndarray, norms: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs (row, anchor, score) that reach the anchor's ``least`` score; ``norms`` are those of the anchors' blocks."""
        blocks = self.norms.shape[1] - 1
        # Blocks of each row that can be left out: the least threshold is out of reach with them alone.
        left_out = (self.norms[:, 1:] * norms[:, -1].max() < least.min()).sum(axis=1)
        order = np.argsort(left_out, kind="stable")
        starts = np.searchsorted(left_out[order], np.arange(blocks + 1), "right")
        rows, partial = self.rows[order], np.zeros((len(order), len(anchors)))
        for k in range(blocks):
            if starts[k]:
                at = slice(k * DIMENSIONS, (k + 1) * DIMENSIONS)
                partial[:starts[k]] += rows[:starts[k], at] @ anchors[:, at].T
        left_out = left_out[order]
        # A little slack, since norms are rounded.
        bound = partial + self.norms[order, left_out][:, None] * norms[:, left_out].T * (1 + 1e-9) + 1e-3
        row, anchor = np.nonzero(bound >= least)
        score = partial[row, anchor]
        for n in np.unique(left_out[row]):
            if n:
                own, end = np.flatnonzero(left_out[row] == n), n * DIMENSIONS
                score[own] += np.einsum("ij,ij->i", rows[row[own], :end], anchors[anchor[own], :end])
        kept = score >= least[anchor]
        return order[row[kept]], anchor[kept], score[kept]


class Search:
    """Fills the windows of a set of anchors from rows that are given tile by tile."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, windows: Windows):
        self.ids, self.labels, self.windows = ids, labels, windows
        # Small dimensions first: more blocks can then be left out.
        self.order = np.argsort((anchors ** 2).sum(axis=0), kind="stable")
        self.anchors = anchors[:, self.order]
        self.norms = Tile(self.anchors).norms
        #: The best rows so far by window, best first. Free places have a score of minus infinity.
        self.scores = np.full((len(windows.anchor), windows.keep), -np.inf)
        self.found = np.zeros((len(windows.anchor), windows.keep), dtype=np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        tile = Tile(rows[:, self.order])
        for at in range(0, len(self.anchors), TILE_ANCHORS):
            self._add(tile, ids, labels, at, min(at + TILE_ANCHORS, len(self.anchors)))

    def _add(self, tile: Tile, ids: np.ndarray, labels: np.ndarray, start: int, end: int) -> None:
        w = self.windows
        first, last = np.searchsorted(w.anchor, [start, end])
        open_windows = np.arange(first, last)
        # No score lies above the product of the norms.
        top = np.minimum(w.high[open_windows], self.norms[w.anchor[open_windows], -1] * tile.norms[:, -1].max())
        level = 0.5
        while len(open_windows):
            floor = np.maximum(w.low[open_windows], self.scores[open_windows, -1])
            least = np.maximum(floor, top * level if level > 0.05 else -np.inf)
            owner = w.anchor[open_windows]
            anchors, group = np.unique(owner, return_inverse=True)
            lowest = np.full(len(anchors), np.inf)
            np.minimum.at(lowest, group, least)
            row, anchor, score = tile.join(self.anchors[anchors], self.norms[anchors], lowest)
            fits = (labels[row] == self.labels[anchors[anchor]]) == w.same
            if w.same:
                fits &= ids[row] != self.ids[anchors[anchor]]
            row, anchor, score = row[fits], anchor[fits], score[fits]
            by_anchor = np.argsort(anchor, kind="stable")
            spans = np.searchsorted(anchor[by_anchor], np.arange(len(anchors) + 1))
            sizes = np.diff(spans)[group]
            # Every window gets its anchor's pairs: their window, and their place among the pairs.
            window = np.repeat(np.arange(len(open_windows)), sizes)
            pair = by_anchor[np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes - spans[group], sizes)]
            inside = (score[pair] >= least[window]) & (score[pair] <= w.high[open_windows][window])
            window, pair = window[inside], pair[inside]
            # Where a window is not full yet, the next round tries a lower threshold.
            again = (least > floor) & (np.bincount(window, minlength=len(open_windows)) < w.keep)
            done = ~again[window]
            self._keep_best(open_windows[window[done]], score[pair[done]], ids[row[pair[done]]])
            open_windows, top, level = open_windows[again], top[again], level * 0.6

    def _keep_best(self, window: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        """Merge new rows into their windows."""
        keep, changed = self.windows.keep, np.unique(window)
        window = np.concatenate([window, np.repeat(changed, keep)])
        score = np.concatenate([score, self.scores[changed].ravel()])
        found = np.concatenate([found, self.found[changed].ravel()])
        order = np.lexsort((found, -score, window))
        starts = np.searchsorted(window[order], changed)
        best = order[starts[:, None] + np.arange(keep)]
        self.scores[changed], self.found[changed] = score[best], found[best]

    def result(self) -> pa.RecordBatch:
        window, place = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_pydict({
            "anchor_id": pa.array(self.ids[self.windows.anchor[window]], pa.int64()),
            "slot": pa.array(self.windows.slot[window], pa.int32()),
            "vec_id": pa.array(self.found[window, place], pa.int64()),
            "score": pa.array(self.scores[window, place].astype(np.int64), pa.int64())})


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.float64)


def _best(vectors: DataFrame, dimensions: int, anchors: tuple[np.ndarray, ...], windows: Windows) -> DataFrame:
    """The best rows of ``vectors`` for each window: ``FOUND`` and their rank from 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*anchors, windows)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                ids, labels, rows = batch.slice(at, TILE_ROWS).columns
                search.add(ids.to_numpy(), labels.to_numpy(), _matrix(rows, dimensions))
        yield search.result()

    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return vectors.mapInArrow(run, FOUND).withColumn("rank", rank).filter(F.col("rank") <= windows.keep)


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """The usable rows of ``vectors`` (vec_id, embedding, label), their components times ``scale`` as whole numbers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def mine_negatives(vectors: DataFrame, anchors: Column, scale: float = 256, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives from ``vectors`` (vec_id, embedding, label) for the rows where ``anchors`` holds.

    A score is the inner product of two vectors, whose components are first
    multiplied by ``scale`` and rounded down. Higher scores come first, and equal
    ones by vec_id. An anchor's positives are its first ``positives`` other rows of
    the same label. For each of them, the negatives are the first ``negatives`` rows
    of another label with a score of ``least`` to ``most`` hundredths of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. An anchor without positives, or a positive without negatives,
    gives no rows; a positive with a score below zero has none.

    Rows take no part if their id, label or vector is null, or if a component is null,
    not finite or, when scaled, ``LARGEST`` or more. Shorter vectors count as if
    filled up with zeros. Ids are taken to be unique. An empty table gives an empty result.

    Each pass over the vectors serves ``ANCHORS`` anchors, which are held in every
    task and on the driver. More of them take more passes, not more memory.
    """
    spark = vectors.sparkSession
    rows = materialize(whole_vectors(vectors, scale), "vectors")
    size, total = rows.agg(F.max(F.size("vector")), F.count_if(anchors)).first()
    dimensions, passes = max(size or 0, 1), max(-(-total // ANCHORS), 1)
    rows = rows.withColumn("vector", F.when(F.size("vector") == dimensions, F.col("vector")).otherwise(
        F.concat("vector", F.array_repeat(F.lit(0), dimensions - F.size("vector")))))
    target = new_work_dir(spark, "negatives") + "/table"
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], schema).write.parquet(target)
    for k in range(passes):
        # Dealt by a hash, a pass gets its share of the anchors, give or take a few in a hundred.
        own = rows.filter(anchors & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k)).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        own = own.combine_chunks()
        ids = own["vec_id"].to_numpy()
        known = (ids, own["label"].to_numpy(), _matrix(own["vector"].combine_chunks(), dimensions))
        every = np.arange(len(ids))
        near = _best(rows, dimensions, known, Windows(every, every * 0, np.full(len(ids), -np.inf), np.full(len(ids), np.inf),
                                                      positives, same=True))
        # A few for each anchor of the pass.
        near = near.filter("score >= 0").orderBy("anchor_id", "rank").toPandas()
        if near.empty:
            continue
        score = near["score"].to_numpy().astype(np.float64)
        hard = _best(rows, dimensions, known, Windows(
            np.searchsorted(ids, near["anchor_id"].to_numpy()), near["rank"].to_numpy(), np.ceil(least * score / 100),
            np.floor(most * score / 100), negatives, same=False))
        positive = spark.createDataFrame(near[["anchor_id", "rank", "vec_id", "score"]],
                                         "anchor_id long, slot int, positive_id long, positive_score long")
        (hard.join(positive, ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(target))
    return spark.read.schema(schema).parquet(target)
