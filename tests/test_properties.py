"""Property checks against brute-force versions on random small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.operators.edges import adjacency_list, adjacency_set, distinct_edges
from linkrank.plans.pagerank import iterate, pagerank, prepare_graph


def brute_force(edges, iterations, multigraph):
    """The ranking rules, step by step, in plain Python."""
    bag = list(edges) if multigraph else sorted(set(edges))
    deg = defaultdict(int)
    for u, _ in bag:
        deg[u] += 1
    ranks = {u: 1.0 for u in deg}
    for _ in range(iterations):
        sums = {}
        for u, v in bag:
            if u in ranks:
                sums[v] = sums.get(v, 0.0) + ranks[u] / deg[u]
        ranks = {v: s * 0.85 + 1 - 0.85 for v, s in sums.items()}
    return ranks


def random_graph(seed, nodes=12, lines=60):
    rng = random.Random(seed)
    names = [str(i) for i in range(nodes)] + ["07", "7 ", "A", "a"][:2]
    out = []
    for _ in range(lines):
        u = rng.choice(names[: nodes // 2] + ["0", "0", "0"])  # "0" is a hub
        v = rng.choice(names)
        out.append((u, v))
    out += out[: lines // 5]  # repeated edges
    out.append(("3", "3"))  # a self-loop
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("multigraph", [False, True])
def test_matches_brute_force(spark, seed, multigraph):
    rows = random_graph(seed)
    df = spark.createDataFrame(rows, "src string, dst string")
    for n in (1, 3, 6):
        want = brute_force(rows, n, multigraph)
        got = {r.node: r.rank for r in pagerank(df, n, multigraph=multigraph).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)
    # Hot-source splitting and caching give the same ranks.
    graph = prepare_graph(df, multigraph=multigraph, partitions=16, cache=True)
    with graph:
        split = {r.node: r.rank for r in iterate(graph, 6).collect()}
    want = brute_force(rows, 6, multigraph)
    assert split.keys() == want.keys()
    assert all(abs(split[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)


def test_adjacency_set_equals_distinct_then_list(spark):
    df = spark.createDataFrame(random_graph(5), "src string, dst string")
    as_set = adjacency_set(df).select("src", F.array_sort("neighbors").alias("n"))
    as_list = adjacency_list(distinct_edges(df)).select("src", F.array_sort("neighbors").alias("n"))
    assert sorted(map(tuple, as_set.collect())) == sorted(map(tuple, as_list.collect()))
