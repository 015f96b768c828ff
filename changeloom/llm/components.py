"""Connected components of large graphs, without gathering one component in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.session import materialize


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours (``a`` sees ``b``) at the least node that ``a`` sees, itself included."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    seen = edges.join(least, "a")
    if larger_only:
        return seen.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (seen.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.filter("a <> least").select("a", F.col("least").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node in ``edges`` (a, b): columns node and component, its least node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least one, then its smaller neighbours and itself. Both
    keep the components and flatten them towards stars within a few rounds.
    Each round is written once, which also cuts the lineage.
    """
    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(ordered, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_least(both, larger_only=True)
        down = large.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = materialize(_point_to_least(down.distinct(), larger_only=False).distinct(), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
