"""Table queries against their expected-result SQL (DuckDB) on the test tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duckdb_result
from linkrank.plans import export_tables as X
from linkrank.plans import graph_tables as G
from linkrank.sources import fs

EXACT = [
    "edge_parse", "edge_filter", "edge_distinct", "repeated_edges", "adjacency_list",
    "adjacency_set", "out_degree", "in_degree", "node_set", "wiki_node_set",
    "dangling_nodes", "rank_init_sources", "rank_init_all", "join_adjacency_ranks",
    "join_degree_ranks", "join_edge_params", "contrib_explode", "contrib_per_edge",
    "contrib_sum", "rank_damping", "approx_distinct_edges_per_file",
    "approx_top_in_degree", "edge_line_audit", "wiki_line_audit", "edge_ingest_quarantine",
    "hub_sources", "wiki_dangling_nodes",
]
RANKINGS = ["pagerank", "pagerank_multigraph", "rank_top_k", "wiki_rank_top_k", "rank_iteration_trace",
            "rank_convergence"]


@pytest.mark.parametrize("name", EXACT)
def test_exact_queries(spark, sf01, name):
    assert_same(getattr(G, name)(spark, sf01), duckdb_result(getattr(G, name.upper() + "_SQL"), sf01))


@pytest.mark.parametrize("name", RANKINGS)
def test_rankings(spark, sf001, name):
    assert_same(getattr(G, name)(spark, sf001), duckdb_result(getattr(G, name.upper() + "_SQL"), sf001))


@pytest.mark.parametrize(
    "name,bound", [("approx_node_count", 0.03), ("approx_wiki_node_count", 0.03),
                   ("approx_distinct_edge_count", 0.03)],
)
def test_estimates_within_bound(spark, sf01, name, bound):
    got = getattr(G, name)(spark, sf01).first()
    want = duckdb_result(getattr(G, name.upper() + "_SQL"), sf01).iloc[0]
    col = "nodes" if "node" in name else "distinct_edges"
    assert abs(got[col] - want[col]) <= bound * want[col]
    if col == "distinct_edges":
        assert got["edge_lines"] == want["edge_lines"]


def test_rank_quantiles(spark, sf001):
    ranks = sorted(r.rank for r in G.pagerank(spark, sf001).collect())
    for row in G.approx_rank_quantiles(spark, sf001).collect():
        share = sum(1 for r in ranks if r <= row.rank) / len(ranks)
        assert abs(share - row.q) <= 0.005 + 1.0 / len(ranks)


def test_written_tables(spark, sf001):
    distinct = {r.node: r.rank for r in G.pagerank(spark, sf001).collect()}
    for _ in range(2):  # a rerun replaces the output
        assert {r.node: float(r.rank) for r in G.rank_csv_sink(spark, sf001).collect()} == pytest.approx(distinct)
        G.edge_ingest_quarantine(spark, sf001)
    edges = spark.read.parquet(f"{fs.output_folder(spark, 'edge-ingest')}/edges")
    assert_same(edges, duckdb_result(G.EDGE_DISTINCT_SQL, sf001))


def test_sort_preview(spark, sf01):
    assert_same(X.export_sort_preview(spark, sf01), duckdb_result(X.EXPORT_SORT_PREVIEW_SQL, sf01))


def test_flavour_diff_and_format(spark, sf001):
    assert_same(G.rank_flavour_diff(spark, sf001), duckdb_result(G.RANK_FLAVOUR_DIFF_SQL, sf001))
    diff = {r.node: (r.rank_distinct, r.rank_multigraph) for r in G.rank_flavour_diff(spark, sf001).collect()}
    distinct = {r.node: r.rank for r in G.pagerank(spark, sf001).collect()}
    assert {k for k, v in diff.items() if v[0] is not None} == distinct.keys()
    text = {r.node: float(r.rank) for r in G.rank_format(spark, sf001).collect()}
    assert text == distinct


def _sorted_keys(df):
    return [(r.cca2, r.timestamp) for r in df.orderBy("pos").collect()]


def test_sorts_follow_key_order(spark, sf01):
    exp = duckdb_result(X.SORT_MULTI_KEY_SQL, sf01).sort_values("pos")
    want = [(None if c != c else c, None if t != t else t) for c, t in zip(exp.cca2, exp.timestamp)]
    got = X.sort_multi_key(spark, sf01)
    assert _sorted_keys(got) == want
    assert [r.pos for r in got.orderBy("pos").select("pos").collect()] == list(range(1, len(want) + 1))
    assert _sorted_keys(X.sort_top_k(spark, sf01)) == want[:20]
