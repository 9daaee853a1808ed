"""Approximate counts and quantiles for sizing a graph before ranking.

Global distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
fixed-size buffer per task, so they cost one pass and no shuffle of the data.
Per-file distinct counts are exact instead: files are small groups, where a
per-group sketch buffer would cost more memory than Spark's two-phase
distinct aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++: 1%, so a 3% error
# bound is three standard deviations away; finer settings cost more time per
# row than an exact count at this size.
DISTINCT_RSD = 0.01

# Quantile accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_node_count(edges: DataFrame) -> DataFrame:
    """One row: ``nodes``, an estimate of the distinct endpoints."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.agg(F.approx_count_distinct("node", DISTINCT_RSD).cast("double").alias("nodes"))


def approx_distinct_edge_count(edges: DataFrame) -> DataFrame:
    """One row: exact ``edge_lines`` and estimated ``distinct_edges``.

    Tokens hold no whitespace, so ``src dst`` joined by a space names an edge
    unambiguously.
    """
    return edges.agg(
        F.count(F.lit(1)).alias("edge_lines"),
        F.approx_count_distinct(F.concat_ws(" ", "src", "dst"), DISTINCT_RSD)
        .cast("double")
        .alias("distinct_edges"),
    )


def distinct_edges_per_file(edges: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: the number of distinct edges (0 for a file without edges).

    ``files`` lists every file (one ``file`` column), so files whose lines
    give no edge still get a row.
    """
    counts = edges.groupBy("file").agg(
        F.count_distinct("src", "dst").cast("double").alias("distinct_edges")
    )
    return (
        files.distinct()
        .join(counts, "file", "left")
        .select("file", F.coalesce("distinct_edges", F.lit(0.0)).alias("distinct_edges"))
    )


def top_in_edges(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` targets named by the most edge rows, with their counts.

    Counts are exact: a partial aggregation per task absorbs hot targets, and
    the top ``k`` is a distributed top-k.
    """
    counts = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_edges"))
    return counts.orderBy(F.desc("in_edges"), F.asc("node")).limit(k)


def approx_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per probability ``q`` with an approximate ``column`` quantile."""
    qs = [float(q) for q in probabilities]
    values = df.agg(
        F.percentile_approx(column, qs, accuracy).alias("_v")
    )
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias(column)))
        .alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col(f"_z.{column}").cast("double").alias(column))
