"""Texts in these tests are made up."""

import random

import pytest

from changeloom.llm import fingerprints, jobs

ROWS = "doc_id long, text string, edited_text string, next_text string"


def words(n, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(100_000)}" for _ in range(n)]


def shingle_set(text):
    split = text.lower().split()
    return {tuple(split[k:k + 5]) for k in range(max(len(split) - 4, 1))} if split else set()


def test_likeness_is_close_to_that_of_the_whole_sets(spark):
    base = words(6000, 0)
    texts = [" ".join(base[:n] + words(6000 - n, n)) for n in (0, 1500, 3000, 4500, 6000)]
    rows = [(k, " ".join(base), t, " ".join(base)) for k, t in enumerate(texts)]
    for r in jobs.compared_fingerprints(spark.createDataFrame(rows, ROWS)).collect():
        a, b = shingle_set(rows[r.doc_id][1]), shingle_set(rows[r.doc_id][2])
        assert r.near_edited == pytest.approx(len(a & b) / len(a | b), abs=0.06)
        assert r.near_next == 1


def test_containment_survives_very_unequal_lengths_and_merging(spark):
    part, rest = words(2000, 1), words(60_000, 2)
    rows = [("short", " ".join(part)), ("long", " ".join(rest[:30_000] + part + rest[30_000:])), ("other", " ".join(words(500, 3)))]
    found = fingerprints.add_sketches(spark.createDataFrame(rows, "name string, text string"), {"text": "sketch"})
    both = found.alias("a").crossJoin(found.alias("b")).select(
        "a.name", "b.name", fingerprints.containment("a.sketch", "b.sketch")).collect()
    shares = {(a, b): c for a, b, c in both}
    assert shares["short", "long"] > 0.98 and shares["long", "short"] < 0.06 and shares["other", "long"] == 0
    groups = fingerprints.merge_sketches(found.filter("name <> 'short'").selectExpr("'corpus' AS part", "sketch"), ["part"], "sketch")
    inside = {r.name: r.contained for r in fingerprints.group_containment(found, "sketch", groups, "name", "part").collect()}
    assert inside["short"] > 0.98 and inside["other"] == inside["long"] == 1


def test_merged_fingerprints_equal_that_of_all_shingles():
    texts = [" ".join(words(900, k)) for k in range(4)]
    alone = set().union(*(fingerprints.sketch(t).tolist() for t in texts))
    joined = set(fingerprints.sketch(" ".join(texts)).tolist())
    assert alone <= joined and len(joined - alone) <= 12  # only shingles across two texts are new


def test_odd_texts(spark):
    rows = [(1, None, None, None), (2, "", " \n", "a"), (3, "a", "A", "b"), (3, "a", "A", "b"), (None, "x " * 100_000, "x", "")]
    found = jobs.compared_fingerprints(spark.createDataFrame(rows, ROWS)).collect()
    assert [(r.doc_id, r.near_edited, r.near_next) for r in found] == [(1, 1, 1), (2, 1, 0), (3, 1, 0), (3, 1, 0), (None, 0, 0)]
    assert found[2] == found[3] and found[1].fingerprint == ""
    assert jobs.compared_fingerprints(spark.createDataFrame([], ROWS)).count() == 0
