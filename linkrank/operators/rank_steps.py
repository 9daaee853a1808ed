"""The single steps of a PageRank iteration, as separate DataFrame operators.

These spell out one iteration the way it is usually described: start ranks,
join them to the graph, split each rank over the out-edges, sum what each
node receives and damp it.  :mod:`linkrank.plans.pagerank` fuses the same
steps into a loop that keeps the edges in place; these operators are for
inspecting or testing one step at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.edges import node_set
from linkrank.plans.pagerank import DAMPING, damp


def rank_init_sources(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every node with an out-edge: ``(node, rank)``."""
    return edges.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))


def rank_init_all(edges: DataFrame) -> DataFrame:
    """Rank 1.0 for every node at either end of an edge: ``(node, rank)``."""
    return node_set(edges).withColumn("rank", F.lit(1.0))


def join_adjacency_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Attach each source's rank to its neighbour list: ``(src, neighbors, rank)``."""
    return adjacency.join(ranks.withColumnRenamed("node", "src"), "src")


def join_degree_ranks(degrees: DataFrame, ranks: DataFrame) -> DataFrame:
    """Pair out-degree with rank: ``(src, out_degree, rank)``; unranked sources drop."""
    return degrees.join(ranks.withColumnRenamed("node", "src"), "src")


def _join_on_source(edges: DataFrame, params: DataFrame, degree: str) -> DataFrame:
    """Attach ``params``, one row per source, to its edges, with hub sources split among tasks.

    A source whose ``degree`` exceeds a fair partition share of the edges is a hub. There are
    fewer hubs than partitions, so their table is safe to broadcast. It tells into how many
    parts each hub's edges are dealt, and the hub's row is repeated for each part.
    """
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.ceil(params.select(F.sum(degree)).scalar() / F.lit(partitions))
    parts = F.ceil(F.col(degree) / share).cast("int")
    hubs = params.where(F.col(degree) > share).select("src", parts.alias("_parts"))
    dealt = edges.select("src", "dst").join(F.broadcast(hubs), "src", "left")
    part = F.pmod(F.xxhash64("dst"), F.coalesce(F.col("_parts"), F.lit(1)))
    repeated = params.select("*", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)).alias("_part"))
    return (
        dealt.select("src", "dst", part.alias("_part"))
        .join(repeated.withColumn("_part", F.col("_part").cast("long")), ["src", "_part"]).drop("_part")
    )


def join_edge_params(edges: DataFrame, params: DataFrame) -> DataFrame:
    """Attach the source's ``out_degree`` and rank to every edge row; hubs are split."""
    return _join_on_source(edges, params, "out_degree")


def contrib_explode(adjacency_ranks: DataFrame) -> DataFrame:
    """Split each source's rank evenly over its neighbours, one row each.

    ``(src, neighbors, rank)`` to ``(src, node, contribution)`` with
    ``contribution = rank / size(neighbors)``.
    """
    return adjacency_ranks.select(
        "src",
        F.explode("neighbors").alias("node"),
        (F.col("rank") / F.size("neighbors")).alias("contribution"),
    )


def contrib_split(distinct: DataFrame, ranks: DataFrame) -> DataFrame:
    """Split each ranked source's rank evenly over its distinct out-edges.

    The same rows as :func:`contrib_explode`, built without neighbour
    arrays: the degree is a partial aggregate per source, and the edges meet
    the node-sized ``(src, deg, rank)`` table in one join that splits hub sources.
    """
    degrees = distinct.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    params = degrees.join(ranks.withColumnRenamed("node", "src"), "src")
    return _join_on_source(distinct, params, "_deg").select(
        "src",
        F.col("dst").alias("node"),
        (F.col("rank") / F.col("_deg")).alias("contribution"),
    )


def contrib_per_edge(edge_params: DataFrame) -> DataFrame:
    """The share carried by each edge row: ``rank / out_degree`` to its target."""
    return edge_params.select(
        "src",
        F.col("dst").alias("node"),
        (F.col("rank") / F.col("out_degree")).alias("contribution"),
    )


def contrib_sum(contributions: DataFrame) -> DataFrame:
    """Sum incoming contributions per node (partial, then final aggregation)."""
    return contributions.groupBy("node").agg(F.sum("contribution").alias("total"))


def rank_damping(totals: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(node, total)`` to ``(node, total, rank)``, rank = total * d + 1 - d."""
    return damp(totals, damping)
