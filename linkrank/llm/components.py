"""Connected components of a graph given by its edges, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.scratch import drop, save


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node among them and itself."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = edges.join(smallest, "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b"))
        )
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of edges ``a``, ``b``.

    Each round links nodes to smaller ones until every component is a star. The
    number of rounds grows with the logarithm of the longest path. A node with
    very many neighbours is never gathered in one row.
    """
    stars = save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    state = None
    while True:
        row = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        before, stars = stars, save(_to_smallest(_to_smallest(both, True), False), "edges")
        drop(before)
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
