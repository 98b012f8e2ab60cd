"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.tables import stored

MAX_ROUNDS = 60


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return stored(links.groupBy("a").agg(F.min("b").alias("low")), "neighbours")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_smallest_neighbour(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them; links run from large to small."""
    joined = links.join(_smallest_neighbour(links), "a")
    ends = F.explode(F.array("a", "b"))
    return joined.select(ends.alias("a"), F.col("low").alias("b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates the two star operations until the links form one star per
    component, which takes a number of rounds logarithmic in the longest path.
    Links of a node to itself are ignored, and nodes without other links are
    absent from the result. Memory per task does not depend on how many links
    one node has.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    for _ in range(MAX_ROUNDS):
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        large = stored(_large_star(links).distinct(), "links")
        links = stored(_small_star(large).distinct(), "links")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
