"""Ranks of a growing graph at the end of every week, from edges stamped with their first week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.times import utc_day
from linkrank.operators.edges import edges_from_lines
from linkrank.plans.pagerank import (
    DAMPING,
    DEFAULT_CHECKPOINT_EVERY,
    DEFAULT_ITERATIONS,
    RankGraph,
    along_edges,
    arrange,
)
from linkrank.sources.workspace import Workspace

#: Weeks ranked together. Each iteration then reads the edges once for all of them.
WEEKS_AT_ONCE = 8


def _week_step(graph: RankGraph, ranks: DataFrame, weeks: range, damping: float) -> DataFrame:
    """One iteration for several weeks: column ``r<i>`` holds a node's rank in week ``i``."""
    shares = ranks.withColumnRenamed("node", "src").join(graph.sources.hint("shuffle_hash"), "src")
    shares = shares.select("src", "hot", *[F.try_divide(f"r{i}", f"d{i}").alias(f"s{i}") for i in weeks])
    passed = along_edges(graph, shares).groupBy(F.col("dst").alias("node")).agg(
        *[F.sum(F.when(F.col("first_week") <= i, F.col(f"s{i}"))).alias(f"t{i}") for i in weeks]
    )
    damped = [(F.col(f"t{i}") * F.lit(damping) + F.lit(1.0) - F.lit(damping)).alias(f"r{i}") for i in weeks]
    return passed.select("node", *damped)


def _week_ranks(stamped: DataFrame, weeks: range, iterations: int, damping: float) -> DataFrame:
    known = stamped.where(F.col("first_week") <= weeks[-1])
    degrees = {f"d{i}": F.count(F.when(F.col("first_week") <= i, 1)) for i in weeks}
    with arrange(known, degrees, cache=True) as graph:
        start: list[Column] = [F.when(F.col(f"d{i}") > 0, F.lit(1.0)).alias(f"r{i}") for i in weeks]
        ranks = graph.sources.select(F.col("src").alias("node"), *start)
        for k in range(1, iterations + 1):
            ranks = _week_step(graph, ranks, weeks, damping)
            if graph.hot_edges is not None or k % DEFAULT_CHECKPOINT_EVERY == 0 or k == iterations:
                ranks = ranks.checkpoint(eager=True)
    return ranks


def weekly_ranks(
    lines: DataFrame, output_path: str, iterations: int = DEFAULT_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Rank the graph known at the end of each crawl week and write the history as Parquet.

    ``lines`` has ``value`` and ``crawled_at``. Weeks are UTC, Monday to Sunday; each one in
    which an edge line was crawled counts, and its graph holds the distinct edges of all lines
    up to its end. The lines are parsed once, whatever the number of weeks. Replaces what
    ``output_path`` held and returns it read back: ``week`` (its Monday), ``node``, ``rank`` and
    ``previous_rank``, the node's rank in the counted week before.
    """
    spark = lines.sparkSession
    with Workspace(spark) as work:
        week = F.trunc(utc_day("crawled_at"), "week")
        edges = work.save(edges_from_lines(lines.select("value", week.alias("week"))).select("src", "dst", "week").distinct())
        mondays = sorted(r.week for r in edges.select("week").distinct().collect())
        number = reduce(lambda so_far, m: so_far + (F.col("week") > F.lit(m)).cast("int"), mondays, F.lit(0))
        stamped = work.save(edges.groupBy("src", "dst").agg(F.min("week").alias("week")).select("src", "dst", number.alias("first_week")))
        history = spark.createDataFrame([], "week date, node string, rank double, previous_rank double")
        for start in range(0, len(mondays), WEEKS_AT_ONCE):
            # The week before is ranked again, for the previous ranks of the first.
            weeks = range(max(0, start - 1), min(len(mondays), start + WEEKS_AT_ONCE))
            ranks = _week_ranks(stamped, weeks, iterations, damping)
            rows = [
                F.struct(
                    F.lit(mondays[i]).alias("week"), F.col(f"r{i}").alias("rank"),
                    (F.col(f"r{i - 1}") if i > weeks[0] else F.lit(None).cast("double")).alias("previous_rank"),
                )
                for i in weeks if i >= start
            ]
            found = ranks.select("node", F.inline(F.array(*rows))).where("rank is not null")
            history = history.unionByName(found)
        history.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
