"""Conversations in these tests are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from changeloom.llm import prefixes, screen

TURNS = "conv_id long, turn int, role string, text string"


def plain_tree(rows, ids):
    """All nodes by listing every prefix of every conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).hexdigest(), text or ""))
    paths = {c: tuple((t[2], t[4]) for t in sorted(turns[c])) for c in {*turns, *ids}}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        children[path[:-1]] += path != ()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1]) if path else 0
    nodes = Counter()
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(path))
        nodes[min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path],
              saved[path], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return nodes


def found_tree(spark, rows, ids, most_cells):
    turns, named = spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long")
    nodes = prefixes.digest_ends(prefixes.prefix_tree(turns, named, most_cells))
    return Counter(tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                  "saved_chars", "ends_sha256").collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_all_nodes_equal_those_of_a_plain_walk(spark, seed):
    pick, rows = random.Random(seed), []
    for conv in range(-5, 60):
        for turn in range(pick.choice([1, 2, 5, 9])):
            rows.append((conv, turn, pick.choice(["user", "assistant"]), pick.choice(["", "a", "b é"])))
    rows += [(100, None, None, None), (100, None, None, None), (100, 0, "user", "a"), (None, 0, "user", "a")]
    assert found_tree(spark, rows, [100, 200, 201], prefixes.MOST_CELLS) == plain_tree(rows, [100, 200, 201])


def test_a_full_sketch_changes_no_node(spark, monkeypatch):
    rows = [(conv, turn, "user", f"{conv % 7 if turn < 2 else conv}") for conv in range(50) for turn in range(4)]
    monkeypatch.setattr(screen.Sketch, "estimate", lambda self, keys: np.where(keys % np.uint64(3) == 0, 1, 2)
                        * np.where(self.cells[self._places(keys)].min(axis=0) == 1, 1, 2))
    assert found_tree(spark, rows, [], screen.BLOCK) == plain_tree(rows, [])


def test_an_empty_table_has_no_nodes(spark):
    assert not found_tree(spark, [], [], prefixes.MOST_CELLS)


def test_the_sketch_never_counts_too_low():
    pick = np.random.default_rng(3)
    keys = pick.integers(1 << 63, size=30_000, dtype=np.uint64)
    sketch = screen.Sketch(screen.BLOCK)
    for part in (keys, keys[:500]):
        sketch.add(part)
    assert (sketch.estimate(keys[:500]) == 2).all() and (sketch.estimate(keys) >= 1).all()
    assert (sketch.estimate(keys[500:]) == 1).mean() > 0.9
