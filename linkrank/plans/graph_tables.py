"""Graph queries over the line tables, as ``(spark, tables_dir)`` functions.

``web_lines`` holds lines of crawled web-graph edge files and ``wiki_lines``
lines of article-link files (``file, line_no, value, crawled_at``).  Every
function reads its table from ``tables_dir`` and returns a DataFrame; the
work is all Spark (scans with column pruning, aggregations, joins).

Beside each query is its expected-result SQL (DuckDB dialect, over views named like
the tables), stating the same result independently: tokens come from a
regular expression there, from ``translate``/``split`` here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.tokens import TOKEN_PATTERN
from linkrank.operators.numbering import publish_numbered
from linkrank.operators import audit, edges as E, rank_steps as R, sketches
from linkrank.plans import reports
from linkrank.plans.history import weekly_ranks
from linkrank.plans.jobs import explained_rank_job, ingest_with_quarantine
from linkrank.plans.pagerank import (
    DEFAULT_ITERATIONS,
    pagerank as rank_edges,
    prepare_graph,
)
from linkrank.plans.tables import WEB_LINES, WIKI_LINES, read_table
from linkrank.sources import fs
from linkrank.sources.csv import format_ranks, read_rank_csv, write_rank_csv

# Iterations of the article ranking.
WIKI_ITERATIONS = 3

# Probabilities reported by the rank-quantile query.
RANK_QUANTILES = (0.5, 0.9, 0.99, 0.999)


# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------

def lines(spark: SparkSession, tables_dir: str, table: str = WEB_LINES) -> DataFrame:
    """The lines of a line table: ``file, line_no, value``."""
    return read_table(spark, tables_dir, table, "file", "line_no", "value")


def edge_lines(spark: SparkSession, tables_dir: str, table: str = WEB_LINES) -> DataFrame:
    """One ``(src, dst)`` row per edge line (``file``, ``line_no`` kept)."""
    return E.edges_from_lines(lines(spark, tables_dir, table))


def ranks_of(
    spark: SparkSession,
    tables_dir: str,
    table: str = WEB_LINES,
    iterations: int = DEFAULT_ITERATIONS,
    multigraph: bool = False,
) -> DataFrame:
    """The rank vector of a line table's graph after ``iterations`` steps."""
    raw = lines(spark, tables_dir, table)
    return rank_edges(
        E.edges_from_lines(raw).select("src", "dst"),
        iterations,
        multigraph=multigraph,
    )


# Expected-result SQL building blocks: tokens by regular expression, lists 1-based.
def _edges_cte(table: str) -> str:
    return (
        f"tok AS (SELECT file, line_no, value, "
        f"regexp_extract_all(value, '{TOKEN_PATTERN}') AS t FROM {table}), "
        f"edges AS (SELECT file, line_no, t[1] AS src, t[2] AS dst FROM tok "
        f"WHERE len(t) >= 2 AND t[1] <> '#')"
    )


def _with_edges(table: str, body: str) -> str:
    return f"WITH {_edges_cte(table)} {body}"


def _ranks_sql(table: str, iterations: int, multigraph: bool = False, tail: str = "") -> str:
    bag = "SELECT src, dst FROM edges" if multigraph else "SELECT DISTINCT src, dst FROM edges"
    return (
        f"WITH RECURSIVE {_edges_cte(table)}, "
        f"e AS ({bag}), "
        f"d AS (SELECT src, count(*) AS deg FROM e GROUP BY src), "
        f"r(i, node, rank) AS ("
        f"SELECT 0, src, 1.0::DOUBLE FROM d "
        f"UNION ALL "
        f"SELECT r.i + 1, e.dst, "
        f"sum(r.rank / d.deg) * 0.85::DOUBLE + 1.0::DOUBLE - 0.85::DOUBLE "
        f"FROM r JOIN e ON e.src = r.node JOIN d ON d.src = e.src "
        f"WHERE r.i < {iterations} GROUP BY r.i, e.dst) "
        + (tail or f"SELECT node, rank FROM r WHERE i = {iterations}")
    )


# --------------------------------------------------------------------------
# Parsing and graph shape
# --------------------------------------------------------------------------

def edge_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank web line as ``(file, line_no, src, dst)``; src null if no edge."""
    return E.parse_edges(lines(spark, tables_dir))


EDGE_PARSE_SQL = (
    f"WITH tok AS (SELECT file, line_no, regexp_extract_all(value, '{TOKEN_PATTERN}') AS t "
    f"FROM web_lines) "
    f"SELECT file, line_no, "
    f"CASE WHEN len(t) >= 2 AND t[1] <> '#' THEN t[1] END AS src, "
    f"CASE WHEN len(t) >= 2 AND t[1] <> '#' THEN t[2] ELSE t[1] END AS dst "
    f"FROM tok WHERE len(t) >= 1"
)


def edge_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web lines that give an edge: ``file, line_no, src, dst``."""
    return edge_lines(spark, tables_dir)


EDGE_FILTER_SQL = _with_edges(WEB_LINES, "SELECT file, line_no, src, dst FROM edges")


def edge_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of distinct web edges."""
    return E.distinct_edges(edge_lines(spark, tables_dir))


EDGE_DISTINCT_SQL = _with_edges(WEB_LINES, "SELECT DISTINCT src, dst FROM edges")


def repeated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web edges given by more than one line, with how many lines give each."""
    return E.repeated_edges(edge_lines(spark, tables_dir))


REPEATED_EDGES_SQL = _with_edges(
    WEB_LINES,
    "SELECT src, dst, count(*) AS occurrences FROM edges GROUP BY src, dst HAVING count(*) > 1",
)


def adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted neighbour list per web source, over the distinct edges."""
    adj = E.adjacency_list(E.distinct_edges(edge_lines(spark, tables_dir)))
    return adj.select("src", "neighbors")


ADJACENCY_LIST_SQL = _with_edges(
    WEB_LINES,
    "SELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM edges GROUP BY src",
)


def adjacency_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted neighbour set per web source, de-duplicated inside each group."""
    adj = E.adjacency_set(edge_lines(spark, tables_dir))
    return adj.select("src", "neighbors")


ADJACENCY_SET_SQL = ADJACENCY_LIST_SQL


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines leaving each web node, repeats included."""
    return E.out_degree(edge_lines(spark, tables_dir))


OUT_DEGREE_SQL = _with_edges(
    WEB_LINES, "SELECT src, count(*) AS out_degree FROM edges GROUP BY src"
)


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct web pages linking to each page."""
    return E.in_degree(edge_lines(spark, tables_dir))


IN_DEGREE_SQL = _with_edges(
    WEB_LINES, "SELECT dst AS node, count(DISTINCT src) AS in_degree FROM edges GROUP BY dst"
)


def node_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct web node at either end of an edge."""
    return E.node_set(edge_lines(spark, tables_dir))


NODE_SET_SQL = _with_edges(
    WEB_LINES, "SELECT src AS node FROM edges UNION SELECT dst AS node FROM edges"
)


def wiki_node_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct article node at either end of an article-link edge."""
    return E.node_set(edge_lines(spark, tables_dir, WIKI_LINES))


WIKI_NODE_SET_SQL = _with_edges(
    WIKI_LINES, "SELECT src AS node FROM edges UNION SELECT dst AS node FROM edges"
)


def dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages that receive links but link nowhere."""
    return E.dangling_nodes(edge_lines(spark, tables_dir))


DANGLING_NODES_SQL = _with_edges(
    WEB_LINES,
    "SELECT DISTINCT dst AS node FROM edges WHERE dst NOT IN (SELECT src FROM edges)",
)


def wiki_dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article pages that are linked to but link nowhere."""
    return E.dangling_nodes(edge_lines(spark, tables_dir, WIKI_LINES))


WIKI_DANGLING_NODES_SQL = _with_edges(
    WIKI_LINES,
    "SELECT DISTINCT dst AS node FROM edges WHERE dst NOT IN (SELECT src FROM edges)",
)


# --------------------------------------------------------------------------
# The steps of the first iteration
# --------------------------------------------------------------------------

def rank_init_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting rank 1.0 for every web node with an out-edge."""
    return R.rank_init_sources(edge_lines(spark, tables_dir))


RANK_INIT_SOURCES_SQL = _with_edges(
    WEB_LINES, "SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM edges"
)


def rank_init_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting rank 1.0 for every web node at either end of an edge."""
    return R.rank_init_all(edge_lines(spark, tables_dir))


RANK_INIT_ALL_SQL = _with_edges(
    WEB_LINES,
    "SELECT node, 1.0::DOUBLE AS rank FROM "
    "(SELECT src AS node FROM edges UNION SELECT dst AS node FROM edges)",
)


def join_adjacency_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web source's sorted neighbour list with its starting rank."""
    edges = edge_lines(spark, tables_dir)
    adj = E.adjacency_list(E.distinct_edges(edges))
    joined = R.join_adjacency_ranks(adj, R.rank_init_sources(edges))
    return joined.select("src", "neighbors", "rank")


JOIN_ADJACENCY_RANKS_SQL = _with_edges(
    WEB_LINES,
    "SELECT src, list_sort(list(DISTINCT dst)) AS neighbors, 1.0::DOUBLE AS rank "
    "FROM edges GROUP BY src",
)


def join_degree_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web source's out-degree (repeats counted) with its starting rank."""
    edges = edge_lines(spark, tables_dir)
    return R.join_degree_ranks(E.out_degree(edges), R.rank_init_all(edges))


JOIN_DEGREE_RANKS_SQL = _with_edges(
    WEB_LINES,
    "SELECT src, count(*) AS out_degree, 1.0::DOUBLE AS rank FROM edges GROUP BY src",
)


def join_edge_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web edge line with its source's out-degree and starting rank."""
    edges = edge_lines(spark, tables_dir)
    params = R.join_degree_ranks(E.out_degree(edges), R.rank_init_all(edges))
    return R.join_edge_params(edges, params)


JOIN_EDGE_PARAMS_SQL = _with_edges(
    WEB_LINES,
    "SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree, 1.0::DOUBLE AS rank "
    "FROM edges",
)


def contrib_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web source's starting rank split evenly over its distinct targets.

    Built from the distinct edges and a per-source degree, never from
    neighbour arrays, so a hub source is not gathered into one row.
    """
    edges = edge_lines(spark, tables_dir)
    return R.contrib_split(E.distinct_edges(edges), R.rank_init_sources(edges))


CONTRIB_EXPLODE_SQL = _with_edges(
    WEB_LINES,
    ", e AS (SELECT DISTINCT src, dst FROM edges) "
    "SELECT src, dst AS node, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS contribution "
    "FROM e",
)


def contrib_per_edge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of rank 1.0 carried by each web edge line, repeats counted."""
    edges = edge_lines(spark, tables_dir)
    params = R.join_degree_ranks(E.out_degree(edges), R.rank_init_all(edges))
    return R.contrib_per_edge(R.join_edge_params(edges, params))


CONTRIB_PER_EDGE_SQL = _with_edges(
    WEB_LINES,
    "SELECT src, dst AS node, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS contribution "
    "FROM edges",
)


def contrib_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-iteration contributions summed per receiving web node."""
    return R.contrib_sum(contrib_explode(spark, tables_dir))


CONTRIB_SUM_SQL = _with_edges(
    WEB_LINES,
    ", e AS (SELECT DISTINCT src, dst FROM edges), "
    "c AS (SELECT dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS x FROM e) "
    "SELECT dst AS node, sum(x) AS total FROM c GROUP BY dst",
)


def rank_damping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-iteration sums and damped ranks per web node."""
    return R.rank_damping(contrib_sum(spark, tables_dir))


RANK_DAMPING_SQL = _with_edges(
    WEB_LINES,
    ", e AS (SELECT DISTINCT src, dst FROM edges), "
    "c AS (SELECT dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS x FROM e), "
    "s AS (SELECT dst AS node, sum(x) AS total FROM c GROUP BY dst) "
    "SELECT node, total, total * 0.85::DOUBLE + 1.0::DOUBLE - 0.85::DOUBLE AS rank FROM s",
)


# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------

def pagerank(spark: SparkSession, tables_dir: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Web ranks over distinct edges after ``iterations`` fixed steps."""
    return ranks_of(spark, tables_dir, WEB_LINES, iterations)


PAGERANK_SQL = _ranks_sql(WEB_LINES, DEFAULT_ITERATIONS)


def pagerank_multigraph(
    spark: SparkSession, tables_dir: str, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Web ranks after ``iterations`` steps, every repeated edge line counted."""
    return ranks_of(spark, tables_dir, WEB_LINES, iterations, multigraph=True)


PAGERANK_MULTIGRAPH_SQL = _ranks_sql(WEB_LINES, DEFAULT_ITERATIONS, multigraph=True)


def rank_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-iteration web ranks as output text: ``node``, ``rank`` (string)."""
    return format_ranks(pagerank(spark, tables_dir))


def rank_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` web pages ranked highest after 10 iterations."""
    return reports.top_ranked(pagerank(spark, tables_dir), k)


RANK_TOP_K_SQL = _ranks_sql(
    WEB_LINES,
    DEFAULT_ITERATIONS,
    tail=(
        f"SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS pos, node, rank "
        f"FROM r WHERE i = {DEFAULT_ITERATIONS} ORDER BY rank DESC, node LIMIT 20"
    ),
)


def wiki_rank_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` articles ranked highest after 3 iterations."""
    return reports.top_ranked(ranks_of(spark, tables_dir, WIKI_LINES, WIKI_ITERATIONS), k)


WIKI_RANK_TOP_K_SQL = _ranks_sql(
    WIKI_LINES,
    WIKI_ITERATIONS,
    tail=(
        f"SELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS pos, node, rank "
        f"FROM r WHERE i = {WIKI_ITERATIONS} ORDER BY rank DESC, node LIMIT 20"
    ),
)


def rank_flavour_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web node's 10-iteration rank with repeats ignored and counted."""
    return reports.flavour_diff(
        pagerank(spark, tables_dir), pagerank_multigraph(spark, tables_dir)
    )


RANK_FLAVOUR_DIFF_SQL = (
    f"WITH RECURSIVE {_edges_cte(WEB_LINES)}, "
    "es AS (SELECT DISTINCT src, dst FROM edges), "
    "ds AS (SELECT src, count(*) AS deg FROM es GROUP BY src), "
    "db AS (SELECT src, count(*) AS deg FROM edges GROUP BY src), "
    "rs(i, node, rank) AS (SELECT 0, src, 1.0::DOUBLE FROM ds UNION ALL "
    "SELECT rs.i + 1, es.dst, sum(rs.rank / ds.deg) * 0.85::DOUBLE + 1.0::DOUBLE - 0.85::DOUBLE "
    f"FROM rs JOIN es ON es.src = rs.node JOIN ds ON ds.src = es.src "
    f"WHERE rs.i < {DEFAULT_ITERATIONS} GROUP BY rs.i, es.dst), "
    "rb(i, node, rank) AS (SELECT 0, src, 1.0::DOUBLE FROM db UNION ALL "
    "SELECT rb.i + 1, edges.dst, sum(rb.rank / db.deg) * 0.85::DOUBLE + 1.0::DOUBLE - 0.85::DOUBLE "
    f"FROM rb JOIN edges ON edges.src = rb.node JOIN db ON db.src = edges.src "
    f"WHERE rb.i < {DEFAULT_ITERATIONS} GROUP BY rb.i, edges.dst) "
    "SELECT coalesce(a.node, b.node) AS node, a.rank AS rank_distinct, b.rank AS rank_multigraph "
    f"FROM (SELECT node, rank FROM rs WHERE i = {DEFAULT_ITERATIONS}) a FULL OUTER JOIN "
    f"(SELECT node, rank FROM rb WHERE i = {DEFAULT_ITERATIONS}) b ON a.node = b.node"
)


def rank_iteration_trace(
    spark: SparkSession, tables_dir: str, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Per iteration 0..n of the web ranking: count, sum, max, largest change."""
    raw = lines(spark, tables_dir)
    with prepare_graph(E.edges_from_lines(raw), cache=True) as graph:
        return reports.iteration_trace(graph, iterations).checkpoint(eager=True)


RANK_ITERATION_TRACE_SQL = _ranks_sql(
    WEB_LINES,
    DEFAULT_ITERATIONS,
    tail=(
        "SELECT g.i::INTEGER AS iteration, coalesce(s.n, 0) AS ranked_nodes, "
        "coalesce(s.total, 0.0) AS rank_sum, s.top AS rank_max, c.change AS max_change "
        f"FROM range({DEFAULT_ITERATIONS + 1}) g(i) "
        "LEFT JOIN (SELECT i, count(*) AS n, sum(rank) AS total, max(rank) AS top "
        "FROM r GROUP BY i) s ON s.i = g.i "
        "LEFT JOIN (SELECT a.i, max(abs(a.rank - b.rank)) AS change FROM r a "
        "JOIN r b ON a.node = b.node AND b.i = a.i - 1 GROUP BY a.i) c ON c.i = g.i"
    ),
)


def rank_convergence(
    spark: SparkSession, tables_dir: str, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Per iteration of the web ranking: L1 change and nodes dropped or appeared."""
    raw = lines(spark, tables_dir)
    with prepare_graph(E.edges_from_lines(raw), cache=True) as graph:
        return reports.convergence(graph, iterations).checkpoint(eager=True)


RANK_CONVERGENCE_SQL = _ranks_sql(
    WEB_LINES,
    DEFAULT_ITERATIONS,
    tail=(
        "SELECT g.i::INTEGER AS iteration, "
        "coalesce(sum(abs(x.cr - x.pr)), 0.0) AS l1_change, "
        "count(x.pn) FILTER (WHERE x.cn IS NULL) AS dropped, "
        "count(x.cn) FILTER (WHERE x.pn IS NULL) AS appeared "
        f"FROM range(1, {DEFAULT_ITERATIONS + 1}) g(i) LEFT JOIN ("
        "SELECT coalesce(c.i, p.i + 1) AS it, c.node AS cn, p.node AS pn, "
        "c.rank AS cr, p.rank AS pr "
        "FROM (SELECT i, node, rank FROM r) c FULL OUTER JOIN (SELECT i, node, rank FROM r) p "
        "ON c.node = p.node AND c.i = p.i + 1) x ON x.it = g.i "
        "GROUP BY g.i"
    ),
)


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the 10-iteration web ranks."""
    return sketches.approx_quantiles(pagerank(spark, tables_dir), "rank", RANK_QUANTILES)


# --------------------------------------------------------------------------
# Sizing estimates
# --------------------------------------------------------------------------

def approx_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct web nodes."""
    return sketches.approx_node_count(edge_lines(spark, tables_dir))


APPROX_NODE_COUNT_SQL = _with_edges(
    WEB_LINES,
    "SELECT count(*)::DOUBLE AS nodes FROM "
    "(SELECT src AS node FROM edges UNION SELECT dst FROM edges)",
)


def approx_wiki_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct article nodes."""
    return sketches.approx_node_count(edge_lines(spark, tables_dir, WIKI_LINES))


APPROX_WIKI_NODE_COUNT_SQL = _with_edges(
    WIKI_LINES,
    "SELECT count(*)::DOUBLE AS nodes FROM "
    "(SELECT src AS node FROM edges UNION SELECT dst FROM edges)",
)


def approx_distinct_edge_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact web edge lines and the estimated number of distinct edges."""
    return sketches.approx_distinct_edge_count(edge_lines(spark, tables_dir))


APPROX_DISTINCT_EDGE_COUNT_SQL = _with_edges(
    WEB_LINES,
    "SELECT count(*) AS edge_lines, count(DISTINCT (src, dst))::DOUBLE AS distinct_edges "
    "FROM edges",
)


def approx_distinct_edges_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct web edges in each file (0 for a file without edges)."""
    raw = lines(spark, tables_dir)
    return sketches.distinct_edges_per_file(E.edges_from_lines(raw), raw.select("file"))


APPROX_DISTINCT_EDGES_PER_FILE_SQL = _with_edges(
    WEB_LINES,
    "SELECT f.file, coalesce(c.n, 0)::DOUBLE AS distinct_edges "
    "FROM (SELECT DISTINCT file FROM web_lines) f LEFT JOIN "
    "(SELECT file, count(DISTINCT (src, dst)) AS n FROM edges GROUP BY file) c USING (file)",
)


def approx_top_in_degree(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` web pages named as target by the most edge lines."""
    return sketches.top_in_edges(edge_lines(spark, tables_dir), k)


APPROX_TOP_IN_DEGREE_SQL = _with_edges(
    WEB_LINES,
    "SELECT dst AS node, count(*) AS in_edges FROM edges GROUP BY dst "
    "ORDER BY in_edges DESC, node LIMIT 20",
)


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------

def _audit_sql(table: str) -> str:
    return (
        f"WITH tok AS (SELECT file, regexp_extract_all(value, '{TOKEN_PATTERN}') AS t "
        f"FROM {table}) "
        "SELECT file, count(*) AS lines, "
        "count(*) FILTER (WHERE len(t) = 0) AS blank_lines, "
        "count(*) FILTER (WHERE len(t) >= 1 AND t[1] = '#') AS comment_lines, "
        "count(*) FILTER (WHERE len(t) = 1 AND t[1] <> '#') AS one_token_lines, "
        "count(*) FILTER (WHERE len(t) >= 2 AND t[1] <> '#') AS edge_lines, "
        "count(DISTINCT CASE WHEN len(t) >= 2 AND t[1] <> '#' THEN (t[1], t[2]) END) "
        "AS distinct_edges "
        "FROM tok GROUP BY file"
    )


def edge_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web file: line-class counts and distinct edges."""
    return audit.line_audit(lines(spark, tables_dir))


EDGE_LINE_AUDIT_SQL = _audit_sql(WEB_LINES)


def wiki_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article file: line-class counts and distinct edges."""
    return audit.line_audit(lines(spark, tables_dir, WIKI_LINES))


WIKI_LINE_AUDIT_SQL = _audit_sql(WIKI_LINES)


def edge_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load web lines into a distinct-edge table; return the rejected lines.

    Both tables lie under the session's shared checkpoint folder; a rerun replaces them.
    """
    root = fs.output_folder(spark, "edge-ingest")
    return ingest_with_quarantine(
        lines(spark, tables_dir), f"{root}/edges", f"{root}/quarantine"
    )


EDGE_INGEST_QUARANTINE_SQL = (
    f"WITH tok AS (SELECT file, line_no, value, "
    f"regexp_extract_all(value, '{TOKEN_PATTERN}') AS t FROM web_lines) "
    "SELECT file, line_no, value, CASE WHEN len(t) = 0 THEN 'blank' "
    "WHEN t[1] = '#' THEN 'comment' ELSE 'one_token' END AS reason "
    "FROM tok WHERE NOT (len(t) >= 2 AND t[1] <> '#')"
)


def rank_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 10-iteration web ranks as ``node,rank`` CSV and read it back."""
    out = fs.output_folder(spark, "ranks")
    write_rank_csv(pagerank(spark, tables_dir), out)
    return read_rank_csv(spark, out, as_double=False)


def hub_sources(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` web sources with the most edge lines and their share of all lines.

    A skew report: a source whose share exceeds ``1 / partitions`` would
    overload one task of a plain source-partitioned join, and is what the
    ranking splits off as a hot source.
    """
    degrees = E.out_degree(edge_lines(spark, tables_dir))
    total = degrees.select(F.sum("out_degree")).scalar()
    top = degrees.orderBy(F.desc("out_degree"), F.asc("src")).limit(k)
    return top.select(
        "src", "out_degree", (F.col("out_degree") / total).alias("share")
    )


HUB_SOURCES_SQL = _with_edges(
    WEB_LINES,
    ", d AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src) "
    "SELECT src, out_degree, out_degree / (SELECT sum(out_degree) FROM d) AS share "
    "FROM d ORDER BY out_degree DESC, src LIMIT 20",
)


def rank_convergence_long(spark: SparkSession, tables_dir: str, iterations: int = 30) -> DataFrame:
    """How much the ranks of the web and article graphs still change in each iteration."""
    found = []
    for name, table in (("web", WEB_LINES), ("wiki", WIKI_LINES)):
        with prepare_graph(edge_lines(spark, tables_dir, table), cache=True) as graph:
            found.append(reports.settling(graph, iterations).select(F.lit(name).alias("graph"), "*"))
    return found[0].unionByName(found[1])


def _settling_sql(name: str, table: str) -> str:
    return _ranks_sql(table, 30, tail=(
        f"SELECT '{name}' AS graph, g.i::INTEGER AS iteration, "
        "(SELECT coalesce(sum(abs(c.rank - p.rank)), 0.0) FROM r c JOIN r p USING (node) "
        "WHERE c.i = g.i AND p.i = g.i - 1) AS rank_change, "
        "(SELECT count(*) FROM r c WHERE c.i = g.i AND c.node NOT IN "
        "(SELECT node FROM r p WHERE p.i = g.i - 1)) AS appeared, "
        "(SELECT count(*) FROM r p WHERE p.i = g.i - 1 AND p.node NOT IN "
        "(SELECT node FROM r c WHERE c.i = g.i)) AS dropped FROM range(1, 31) g(i)"
    ))


RANK_CONVERGENCE_LONG_SQL = (
    f"SELECT * FROM ({_settling_sql('web', WEB_LINES)}) UNION ALL SELECT * FROM ({_settling_sql('wiki', WIKI_LINES)})"
)


def weekly_rank_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web ranks as of the end of each crawl week, to follow how every page's rank moves."""
    table = read_table(spark, tables_dir, WEB_LINES, "value", "crawled_at")
    return weekly_ranks(table, fs.output_folder(spark, "weekly-ranks"))


WEEKLY_RANK_HISTORY_JOB_SQL = (
    f"WITH RECURSIVE tok AS (SELECT date_trunc('week', timezone('UTC', crawled_at))::DATE AS week, "
    f"regexp_extract_all(value, '{TOKEN_PATTERN}') AS t FROM web_lines), "
    "l AS (SELECT week, t[1] AS src, t[2] AS dst FROM tok WHERE len(t) >= 2 AND t[1] <> '#'), "
    "w AS (SELECT DISTINCT week FROM l), "
    "e AS (SELECT DISTINCT w.week, src, dst FROM w JOIN l ON l.week <= w.week), "
    "d AS (SELECT week, src, count(*) AS deg FROM e GROUP BY ALL), "
    "r(i, week, node, rank) AS (SELECT 0, week, src, 1.0::DOUBLE FROM d UNION ALL "
    "SELECT r.i + 1, r.week, e.dst, sum(r.rank / d.deg) * 0.85::DOUBLE + 1.0::DOUBLE - 0.85::DOUBLE "
    "FROM r JOIN e ON e.src = r.node AND e.week = r.week JOIN d ON d.src = e.src AND d.week = e.week "
    f"WHERE r.i < {DEFAULT_ITERATIONS} GROUP BY r.i, r.week, e.dst), "
    "n AS (SELECT week, lag(week) OVER (ORDER BY week) AS before FROM w) "
    "SELECT r.week, r.node, r.rank, p.rank AS previous_rank FROM r JOIN n USING (week) "
    f"LEFT JOIN r p ON p.i = r.i AND p.week = n.before AND p.node = r.node WHERE r.i = {DEFAULT_ITERATIONS}"
)


def web_rank_explained_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's rank with how many pages give it, and which gives the most."""
    return explained_rank_job(edge_lines(spark, tables_dir), fs.output_folder(spark, "explained-ranks"))


# The top giver is left out: any of several equal ones is right.
WEB_RANK_EXPLAINED_JOB_SQL = _ranks_sql(
    WEB_LINES,
    DEFAULT_ITERATIONS,
    tail=(
        "SELECT e.dst AS node, sum(r.rank / d.deg) * 0.85::DOUBLE + 1.0::DOUBLE - 0.85::DOUBLE AS rank, "
        "count(*) AS givers, max(r.rank / d.deg) / sum(r.rank / d.deg) AS top_share "
        f"FROM r JOIN e ON e.src = r.node JOIN d ON d.src = e.src WHERE r.i = {DEFAULT_ITERATIONS - 1} GROUP BY e.dst"
    ),
)


def web_graph_numbering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the web graph in the numbered form that graph tools load; returns its pages."""
    root = fs.output_folder(spark, "numbered-graph")
    return publish_numbered(edge_lines(spark, tables_dir), f"{root}/pages", f"{root}/links")


WEB_GRAPH_NUMBERING_JOB_SQL = _with_edges(
    WEB_LINES,
    ", e AS (SELECT DISTINCT src, dst FROM edges), "
    "n AS (SELECT src AS node FROM e UNION SELECT dst FROM e), "
    "c AS (SELECT node, (SELECT count(*) FROM e WHERE src = node) AS links FROM n) "
    "SELECT node, row_number() OVER (ORDER BY node) - 1 AS id, links, "
    "(sum(links) OVER (ORDER BY node) - links)::BIGINT AS first_link FROM c",
)
