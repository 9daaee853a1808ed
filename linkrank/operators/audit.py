"""Line validation: per-file line-class counts and a quarantine of rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.tokens import BLANK, COMMENT, EDGE, LINE_KINDS, ONE_TOKEN
from linkrank.operators.edges import classify_lines

AUDIT_COLUMNS = (
    "file", "lines", "blank_lines", "comment_lines", "one_token_lines",
    "edge_lines", "distinct_edges",
)


def line_audit(lines: DataFrame, group: str = "file") -> DataFrame:
    """Per ``group``: all lines, each line class, and distinct edges.

    Lines are classified once and then dealt out by their edge, other lines by their place,
    before any are counted. A task so holds the distinct edges of one partition, however many
    lines it reads, and a large file never becomes one task's whole input.
    """
    kind = F.col("kind")
    place = F.when(kind != EDGE, F.monotonically_increasing_id()).alias("_place")
    key = [group, "src", "dst", "_place"]
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = classify_lines(lines).select(group, "kind", "src", "dst", place).repartition(partitions, *key)
    counted = dealt.groupBy(*key, "kind").agg(F.count(F.lit(1)).alias("_n"))

    def lines_of(*kinds: str) -> Column:
        return F.coalesce(F.sum(F.when(kind.isin(*kinds), F.col("_n"))), F.lit(0).cast("long"))

    return counted.groupBy(group).agg(
        lines_of(*LINE_KINDS).alias("lines"),
        lines_of(BLANK).alias("blank_lines"),
        lines_of(COMMENT).alias("comment_lines"),
        lines_of(ONE_TOKEN).alias("one_token_lines"),
        lines_of(EDGE).alias("edge_lines"),
        F.count(F.when(kind == EDGE, 1)).alias("distinct_edges"),
    )


def split_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify lines into (edges, quarantine).

    ``edges``: ``src, dst`` for every edge line (repeats kept).
    ``quarantine``: every other line with its ``reason`` (blank, comment or
    one_token) and its original ``value``.  Each line lands in exactly one.
    """
    classified = classify_lines(lines)
    edges = classified.where(F.col("kind") == EDGE).drop("kind")
    quarantine = (
        classified.where(F.col("kind") != EDGE)
        .withColumnRenamed("kind", "reason")
        .drop("src", "dst")
    )
    return edges, quarantine
