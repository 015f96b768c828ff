"""Vectors in these tests are made up."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeloom.llm import negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def plain_search(rows, every):
    """Hard negatives by scoring every pair."""
    size = max(len(v) for _, v, *_ in rows)
    whole = {i: (np.floor(256 * np.array(v + [0.0] * (size - len(v)), dtype=np.float32).astype(float)), label)
             for i, v, label, _ in rows}
    found = Counter()
    for a, (vector, label) in whole.items():
        if a % every:
            continue
        scored = sorted((-int(v @ vector), i) for i, (v, _) in whole.items())
        for p, i in [(-s, i) for s, i in scored if i != a and whole[i][1] == label][:5]:
            fit = [(-s, n) for s, n in scored if whole[n][1] != label and 30 * p <= -100 * s <= 90 * p][:10]
            found.update((a, i, rank, n, p, s) for rank, (s, n) in enumerate(fit, 1))
    return found


@pytest.mark.parametrize("anchors", [negatives.ANCHORS, 7])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(6, 20))
    rows = [(k, (centres[k % 6] + pick.normal(size=20) * (k % 4)).round(1).tolist(), int(pick.integers(4)), "x")
            for k in range(-20, 300)]
    rows += [(1000 + k, rows[0][1], k % 4, None) for k in range(40)]  # equal vectors
    rows += [(2000, rows[3][1][:7], 1, None)]
    odd = [(3000, None, 1, None), (3001, [1.0] * 20, None, None), (3002, [float("nan")] * 20, 1, None),
           (3003, [float("inf")] + [0.0] * 19, 1, None), (3004, [None] + [1.0] * 19, 1, None), (None, [1.0] * 20, 1, None)]
    found = negatives.mine_negatives(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 10 == 0)
    assert Counter(tuple(r) for r in found.collect()) == plain_search(rows, 10)


def test_without_anchors_or_rows_nothing_is_found(spark):
    rows = [(1, [1.0], 1, None), (2, [1.0], 2, None), (3, [], 2, None)]
    for given in (rows, []):
        assert negatives.mine_negatives(spark.createDataFrame(given, VECTORS), F.col("vec_id") == 5).count() == 0
    assert negatives.mine_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 1).count() == 0


def test_blocks_left_out_of_the_index_lose_no_pair():
    pick = np.random.default_rng(5)
    rows = np.floor(pick.normal(size=(500, 40)) * 50 * np.linspace(0.1, 2, 40))
    anchors, least = rows[:30] + 1, np.full(30, 60_000.0)
    tile = negatives.Tile(rows)
    norms = negatives.Tile(anchors).norms
    row, anchor, score = tile.join(anchors, norms, least)
    every = rows @ anchors.T
    assert {*zip(row.tolist(), anchor.tolist())} == {*zip(*(x.tolist() for x in np.nonzero(every >= 60_000)))}
    assert (score == every[row, anchor]).all()
    assert (tile.norms[:, 1] * norms[:, -1].max() < 60_000).any()
