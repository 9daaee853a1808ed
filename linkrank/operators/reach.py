"""How far pages lie from others along links, and how many pages lead to them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import numbered
from linkrank.sources.workspace import Workspace

#: Size of a page's sketch: 2 ** 10 cells estimate a count within about 3%, in at most 1 KB.
SKETCH_BITS = 10


def click_depth(edges: DataFrame, start: Iterable[str]) -> DataFrame:
    """Links to follow from the nearest ``start`` page to each page: ``node``, ``clicks``.

    Pages that no start page leads to have null; a start page on no edge gives no row. Each
    round follows the links of the pages just reached, and of no others.
    """
    spark = edges.sparkSession
    with Workspace(spark) as work:
        pages, links = numbered(edges, work)
        names = spark.createDataFrame([(name,) for name in set(start)], "node string")
        newest = work.save(pages.join(names, "node").select("id", F.lit(0).alias("clicks")))
        reached = newest
        clicks = 0
        while not newest.isEmpty():
            clicks += 1
            ahead = links.join(newest.select(F.col("id").alias("a")), "a").select(F.col("b").alias("id")).distinct()
            newest = work.save(ahead.join(reached.select("id"), "id", "left_anti").withColumn("clicks", F.lit(clicks)))
            reached = reached.unionByName(newest)
            if clicks % 20 == 0:  # long paths would otherwise pile up a table per round
                reached = work.save(reached)
        return work.result(pages.join(reached, "id", "left").select("node", "clicks"))


def supporters(edges: DataFrame, links_away: int = 3) -> DataFrame:
    """Estimate how many pages lead to each page within ``links_away`` links, itself included.

    Returns ``node``, ``supporters``. Every page keeps a sketch of the set of its supporters.
    A round sends it along the page's links, where sketches merge before and after the
    shuffle; sets are never held, and a page with very many links in costs one sketch a task.
    Small counts are exact. Larger ones are within 10% for nearly all pages.
    """
    with Workspace(edges.sparkSession) as work:
        pages, links = numbered(edges, work)
        own = pages.groupBy("id").agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"))
        sketches = work.save(own)
        for _ in range(links_away):
            passed = links.where("a <> b").join(sketches.withColumnRenamed("id", "a"), "a").select(F.col("b").alias("id"), "sketch")
            merged = passed.unionByName(sketches).groupBy("id").agg(F.hll_union_agg("sketch").alias("sketch"))
            before, sketches = sketches, work.save(merged)
            work.drop(before)
        return work.result(pages.join(sketches, "id").select("node", F.hll_sketch_estimate("sketch").alias("supporters")))
