"""Connected groups of pages, whichever way their links point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import both_ways, numbered
from linkrank.sources.workspace import Workspace


def _renamed(links: DataFrame, parents: DataFrame) -> DataFrame:
    """The links between the parents of linked pages."""
    for end in ("a", "b"):
        up = parents.select(F.col("id").alias(end), F.col("parent").alias(f"{end}_parent"))
        links = links.join(up, end)
    return links.select(F.col("a_parent").alias("a"), F.col("b_parent").alias("b")).where("a <> b")


def connected(pages: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """``id`` and ``root`` for every page; pages have one root if links connect them.

    Each round, every page points at its smallest neighbour, or at itself if it is smaller,
    and then at what that page points at. Links are redrawn between the pages pointed at. At
    most half of the linked pages are left each time, far fewer as a rule, so even a chain of
    millions of pages ends after a few rounds and the later ones are small. A page with very
    many links is a key of a partial sum and of a join that Spark splits, never one row.
    """
    roots = work.save(pages.select("id", F.col("id").alias("root")))
    links = work.save(both_ways(links))
    while not links.isEmpty():
        first = work.save(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("parent")).withColumnRenamed("a", "id"))
        above = first.select(F.col("id").alias("parent"), F.col("parent").alias("above"))
        parents = work.save(first.join(above, "parent").select("id", F.col("above").alias("parent")))
        up = parents.select(F.col("id").alias("root"), "parent")
        old_roots, old_links = roots, links
        roots = work.save(roots.join(up, "root", "left").select("id", F.coalesce("parent", "root").alias("root")))
        links = work.save(_renamed(links, parents).distinct())
        work.drop(old_roots, old_links, first, parents)
    return roots


def islands(edges: DataFrame) -> DataFrame:
    """Every page with the smallest page of its island, and the island's number of pages.

    An island holds all pages that a chain of links joins, each followed in either direction.
    Returns ``node``, ``island`` and ``pages``; names compare by code point.
    """
    with Workspace(edges.sparkSession) as work:
        pages, links = numbered(edges, work)
        named = connected(pages, links, work).join(pages, "id").select("node", "root")
        sizes = named.groupBy("root").agg(F.min("node").alias("island"), F.count("*").alias("pages"))
        return work.result(named.join(sizes, "root").select("node", "island", "pages"))
