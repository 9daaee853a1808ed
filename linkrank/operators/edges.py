"""Edge-list parsing and graph-shape operators.

Every function takes and returns a DataFrame.  Lines carry a ``value`` column
(plus whatever else the caller keeps, such as ``file`` and ``line_no``); edges
carry ``src`` and ``dst`` strings.  Node ids are exact strings: nothing is
trimmed, cased or cast, so ``007`` and ``7`` are different nodes.

Parsing computes each line's token array once, in its own projection, and
reaches the edges through a generator, which the optimizer does not copy
filters through; the string work therefore runs once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.tokens import is_edge_line, leading_tokens, line_kind

_PAIR = "array<struct<src:string,dst:string>>"


def _tokenised(lines: DataFrame, value: str) -> tuple[DataFrame, list[str]]:
    keep = [c for c in lines.columns if c != value]
    return lines.select(*keep, leading_tokens(value).alias("_tok")), keep


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``kind`` (blank, comment, one_token or edge) and the edge's tokens.

    ``src`` and ``dst`` are set only for edge lines; tokens after the second
    are ignored.  The ``value`` column is kept.
    """
    tok = lines.withColumn("_tok", leading_tokens(value))
    edge = is_edge_line(F.col("_tok"))
    return tok.select(
        *lines.columns,
        line_kind(F.col("_tok")).alias("kind"),
        F.when(edge, F.get("_tok", 0)).alias("src"),
        F.when(edge, F.get("_tok", 1)).alias("dst"),
    )


def parse_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """Turn each non-blank line into a ``(src, dst)`` pair.

    A line with two or more tokens whose first token is not exactly ``#``
    gives ``(first, second)``.  A comment or one-token line gives a null
    ``src`` and its first token as ``dst``.  Blank lines give no row.  The
    ``value`` column is replaced by ``src`` and ``dst``.
    """
    tok, keep = _tokenised(lines, value)
    t = F.col("_tok")
    pair = F.struct(
        F.when(is_edge_line(t), F.get(t, 0)).alias("src"),
        F.when(is_edge_line(t), F.get(t, 1)).otherwise(F.get(t, 0)).alias("dst"),
    )
    rows = F.when(F.get(t, 0) != "", F.array(pair)).otherwise(F.array().cast(_PAIR))
    return tok.select(*keep, F.inline(rows))


def edges_from_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One ``(src, dst)`` row per edge-giving line (other columns kept)."""
    tok, keep = _tokenised(lines, value)
    t = F.col("_tok")
    pair = F.struct(F.get(t, 0).alias("src"), F.get(t, 1).alias("dst"))
    rows = F.when(is_edge_line(t), F.array(pair)).otherwise(F.array().cast(_PAIR))
    return tok.select(*keep, F.inline(rows))


def filter_edges(parsed: DataFrame) -> DataFrame:
    """Keep the rows of :func:`parse_edges` that give an edge."""
    return parsed.where(F.col("src").isNotNull())


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The set of distinct ``(src, dst)`` pairs (map-side de-duplication first)."""
    return edges.select("src", "dst").distinct()


def repeated_edges(edges: DataFrame) -> DataFrame:
    """Edges given by two or more lines, with ``occurrences``."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def adjacency_list(distinct: DataFrame) -> DataFrame:
    """Group already distinct edges by source: ``(src, neighbors)``.

    The list is built with partial aggregation, so a hub source is merged
    from per-partition pieces rather than shuffled edge by edge.
    """
    return distinct.groupBy("src").agg(F.collect_list("dst").alias("neighbors"))


def adjacency_set(edges: DataFrame) -> DataFrame:
    """Group raw edges by source, removing repeated targets within each group."""
    return edges.groupBy("src").agg(F.collect_set("dst").alias("neighbors"))


def out_degree(edges: DataFrame) -> DataFrame:
    """Number of edge rows leaving each source, repeats included."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Number of distinct sources linking to each target."""
    return (
        distinct_edges(edges)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def node_set(edges: DataFrame) -> DataFrame:
    """Every distinct string that is the source or target of an edge."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.distinct()


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Targets that are the source of no edge; their rank is never passed on.

    One aggregation over both ends: a node is dangling when it occurs as a
    target and never as a source.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(True).alias("is_src")),
                F.struct(F.col("dst").alias("node"), F.lit(False).alias("is_src")),
            )
        ).alias("end")
    ).select("end.node", "end.is_src")
    return (
        ends.groupBy("node")
        .agg(F.max(F.col("is_src").cast("int")).alias("_src"))
        .where(F.col("_src") == 0)
        .select("node")
    )
