"""Closed groups of pages that link only among themselves, in which rank collects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import BELOW_ALL, numbered
from linkrank.sources.workspace import Workspace


def lowest_reached(labels: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """The lowest label of all pages that each page leads to, its own included.

    ``labels``: ``id``, ``label``, where a label is the id of a page that can be reached or
    lies below all ids. ``links``: ``a``, ``b``. Each round, pages hear the labels of the
    pages they link to if those have just changed, and the label of the page that their own
    label names. The second step makes the distance that a label covers grow with every
    round, so a cycle or chain needs far fewer rounds than it has links.
    """
    state = work.save(labels.select("id", "label", F.lit(True).alias("changed")))
    while not state.where("changed").isEmpty():
        news = state.where("changed").select(F.col("id").alias("b"), F.col("label").alias("heard"))
        heard = links.join(news, "b").groupBy(F.col("a").alias("id")).agg(F.min("heard").alias("heard"))
        further = state.select(F.col("id").alias("label"), F.col("label").alias("further"))
        lowest = F.least("label", "heard", "further")  # nulls are passed over
        after = state.join(heard, "id", "left").join(further, "label", "left")
        after = work.save(after.select("id", lowest.alias("label"), (lowest < F.col("label")).alias("changed")))
        work.drop(state)
        state = after
    return state.select("id", "label")


def rank_traps(edges: DataFrame) -> DataFrame:
    """Every page in a trap: a closed group in which each page leads to every other.

    Returns ``node``, ``trap`` (its smallest page by code point), ``pages`` (how many it has)
    and ``entries`` (distinct links into it from outside). A page that links only to itself is
    a trap, one without links is not.

    A page that leads to a dead end is in no trap; most pages of a crawl are ruled out so.
    Among the others, all pages of a trap lead to the same smallest page, and that page leads
    to all of them. Spreading the smallest id along the links and then against them finds
    exactly the groups with both properties; those that a link leaves are no traps.
    """
    with Workspace(edges.sparkSession) as work:
        pages, links = numbered(edges, work)
        sources = links.select(F.col("a").alias("id"), F.lit(True).alias("links_on")).distinct()
        start = pages.join(sources, "id", "left").select("id", F.when(F.col("links_on"), F.col("id")).otherwise(BELOW_ALL).alias("label"))
        onward = work.save(lowest_reached(start, links, work).where(F.col("label") != BELOW_ALL))

        # Links between pages with one smallest page ahead of them, turned round.
        a, b = (onward.select(F.col("id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("a", "b"))
        inner = links.join(a, "a").join(b, "b").where("a_label = b_label")
        inner = work.save(inner.select(F.col("b").alias("a"), F.col("a").alias("b")))
        back = lowest_reached(onward.select("id", F.col("id").alias("label")), inner, work)
        groups = work.save(back.join(onward, ["id", "label"]).select("id", F.col("label").alias("group")))

        a, b = (groups.select(F.col("id").alias(end), F.col("group").alias(f"{end}_group")) for end in ("a", "b"))
        leaving = links.join(a, "a").join(b, "b", "left").where("b_group is null or b_group <> a_group")
        closed = groups.join(leaving.select(F.col("a_group").alias("group")), "group", "left_anti")
        entering = links.join(b, "b").join(a, "a", "left").where("a_group is null or a_group <> b_group")
        entries = entering.groupBy(F.col("b_group").alias("group")).agg(F.count("*").alias("entries"))

        named = closed.join(pages, "id").select("group", "node")
        traps = named.groupBy("group").agg(F.min("node").alias("trap"), F.count("*").alias("pages"))
        found = named.join(traps, "group").join(entries, "group", "left")
        return work.result(found.select("node", "trap", "pages", F.coalesce("entries", F.lit(0)).cast("long").alias("entries")))
