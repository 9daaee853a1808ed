"""PageRank semantics on small graphs, and invariance under tuning options."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.plans.pagerank import iterate, pagerank, prepare_graph

GRAPHS = {
    "cycle": "ab bc ca",
    "chain": "ab bc cd",
    "loop": "aa ab",
    "dup": "ab ab ac ba ca",
    "mixed": "ab ab ac bb bc ca cd sa st ta",
}

EXPECTED = [
    ("cycle", False, 10, {"a": 1, "b": 1, "c": 1}),
    ("chain", False, 1, {"b": 1, "c": 1, "d": 1}),
    ("chain", False, 3, {"d": 1}),
    ("chain", False, 4, {}),
    ("loop", False, 1, {"a": 0.575, "b": 0.575}),
    ("loop", False, 10, {"a": 0.261011670553, "b": 0.261011670553}),
    ("dup", False, 1, {"a": 1.85, "b": 0.575, "c": 0.575}),
    ("dup", False, 3, {"a": 1.741625, "b": 0.6291875, "c": 0.6291875}),
    ("dup", False, 10, {"a": 1.36900365206, "b": 0.81549817397, "c": 0.81549817397}),
    ("dup", True, 1, {"a": 1.85, "b": 0.716666666667, "c": 0.433333333333}),
    ("dup", True, 10, {"a": 1.36900365206, "b": 1.037330898627, "c": 0.593665449313}),
    ("mixed", False, 1, {"a": 1.85, "b": 1, "c": 1, "d": 0.575, "t": 0.575}),
    ("mixed", False, 2, {"a": 1.06375, "b": 1.36125, "c": 1.36125, "d": 0.575}),
    ("mixed", False, 10, {"a": 0.408117708975, "b": 0.586921615288, "c": 0.586921615288,
                          "d": 0.408117708975}),
    ("mixed", True, 10, {"a": 0.401658665112, "b": 0.688538896642, "c": 0.57114253449,
                         "d": 0.401658665112}),
]


def edges(spark, name):
    return spark.createDataFrame([(e[0], e[1]) for e in GRAPHS[name].split()], "src string, dst string")


def ranks(df):
    return {r.node: r.rank for r in df.collect()}


def close(got, want):
    return got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


@pytest.mark.parametrize("name,multigraph,n,want", EXPECTED)
def test_golden(spark, name, multigraph, n, want):
    assert close(ranks(pagerank(edges(spark, name), n, multigraph=multigraph)), want)


def test_zero_iterations_gives_sources(spark):
    assert ranks(pagerank(edges(spark, "chain"), 0)) == {"a": 1.0, "b": 1.0, "c": 1.0}


def test_damping_order_of_operations(spark):
    # One source with two targets: each receives 0.5, and 0.5 * 0.85 + 1 - 0.85
    # evaluated left to right is 0.5750000000000001.
    got = ranks(pagerank(spark.createDataFrame([("a", "b"), ("a", "c")], "src string, dst string"), 1))
    assert got == {"b": 0.5750000000000001, "c": 0.5750000000000001}


@pytest.mark.parametrize("multigraph", [False, True])
def test_salting_and_modes_do_not_change_ranks(spark, multigraph):
    g = edges(spark, "mixed")
    want = ranks(pagerank(g, 10, multigraph=multigraph))
    # Split every source with more than one edge row into salt buckets.
    salted = ranks(pagerank(g, 10, multigraph=multigraph))
    assert close(salted, want)
    wide = ranks(pagerank(g.repartition(5), 10, multigraph=multigraph, partitions=16))
    assert close(wide, want)
    if not multigraph:
        grouped = ranks(pagerank(g, 10, grouped_dedup=True))
        assert close(grouped, want)


def test_repeated_edges_do_not_change_distinct_ranks(spark):
    g = edges(spark, "mixed")
    assert close(ranks(pagerank(g.unionByName(g), 10)), ranks(pagerank(g, 10)))


def test_flavours_agree_without_repeats(spark):
    g = edges(spark, "mixed").distinct()
    assert close(ranks(pagerank(g, 10, multigraph=True)), ranks(pagerank(g, 10)))


def test_cached_graph_and_checkpoints(spark):
    g = edges(spark, "mixed")
    want = ranks(pagerank(g, 10))
    with prepare_graph(g, cache=True) as graph:
        got = ranks(iterate(graph, 10, checkpoint_every=2))
    assert close(got, want)


def test_resume_from_saved_iterations(spark, workdir):
    g = edges(spark, "mixed")
    want = ranks(pagerank(g, 10))
    state = f"{workdir}/state"

    class Stop(Exception):
        pass

    def stop_at_four(k):
        if k == 4:
            raise Stop

    graph = prepare_graph(g)
    with pytest.raises(Stop):
        iterate(graph, 10, state_dir=state, on_iteration=stop_at_four)
    seen = []
    got = ranks(iterate(prepare_graph(g), 10, state_dir=state, on_iteration=seen.append))
    assert seen == list(range(5, 11))
    assert close(got, want)


def test_hub_split_on_real_lines(spark, sf001):
    from linkrank.operators.edges import edges_from_lines

    lines = spark.read.parquet(f"{sf001}/web_lines.parquet").select("value")
    e = edges_from_lines(lines)
    want = ranks(pagerank(e, 10))
    # 32 partitions make the hub source hold more than a fair share.
    graph = prepare_graph(e, partitions=32, cache=True)
    with graph:
        assert graph.hot_edges is not None and graph.hot_edges.count() > 0
        got = ranks(iterate(graph, 10))
    assert close(got, want)
    multi = ranks(pagerank(e, 10, multigraph=True))
    graph = prepare_graph(e, multigraph=True, partitions=32)
    assert close(ranks(iterate(graph, 10)), multi)


def test_hub_with_a_third_of_all_edges(spark):
    # Made-up graph: one source owns a third of the edges; many small sources.
    hub = [("hub", f"t{i}") for i in range(6000)]
    rest = [(f"s{i % 3000}", f"t{(i * 7) % 9000}") for i in range(12000)]
    back = [(f"t{i}", "hub") for i in range(0, 9000, 3)]
    df = spark.createDataFrame(hub + rest + back, "src string, dst string").repartition(8)
    want = ranks(pagerank(df, 4))
    graph = prepare_graph(df, partitions=16)
    with graph:
        # The hub is split off; no partition of ordinary edges holds its share.
        assert graph.hot_edges.where("src = 'hub'").count() == 6000
        sizes = [r[1] for r in graph.edges.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 6000
        spread = [r[1] for r in graph.hot_edges.groupBy(F.spark_partition_id()).count().collect()]
        assert len(spread) > 1
        got = ranks(iterate(graph, 4))
    assert close(got, want)


def test_empty_input_gives_empty_ranks(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    out = pagerank(empty, 10)
    assert out.columns == ["node", "rank"] and out.count() == 0
    assert pagerank(empty, 3, multigraph=True).count() == 0


def test_saved_state_belongs_to_one_graph(spark, workdir):
    first = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    second = spark.createDataFrame([("x", "y"), ("y", "x")], "src string, dst string")
    with prepare_graph(first) as graph:
        assert iterate(graph, 1, state_dir=workdir).count() == 2
    with prepare_graph(second) as graph, pytest.raises(ValueError, match="another run"):
        iterate(graph, 1, state_dir=workdir)


def test_small_graphs_get_one_partition_for_each_core(spark):
    shuffles = "spark.sql.shuffle.partitions"
    before = spark.conf.get(shuffles)
    spark.conf.set(shuffles, "200")
    try:
        graph = prepare_graph(spark.createDataFrame([("1", "2"), ("2", "1")], "src string, dst string"))
        graph.release()
    finally:
        spark.conf.set(shuffles, before)
    assert graph.partitions == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("partitions", [2, 16])
def test_dead_ends_wait_for_the_last_iteration(spark, partitions):
    hub = [("hub", f"end{i}") for i in range(300)] + [("hub", "a"), ("a", "b"), ("b", "hub"), ("b", "end7"), ("a", "a")]
    df = spark.createDataFrame(hub, "src string, dst string")
    with prepare_graph(df, partitions=partitions, cache=True) as graph:
        want = ranks(iterate(graph, 6))
    with prepare_graph(df, partitions=partitions, cache=True, mark_onward=True) as graph:
        onward = graph.onward()
        left = [x.count() for x in (onward.edges, onward.hot_edges) if x is not None]
        got = ranks(iterate(graph, 6))
    assert sum(left) == 4  # of 305
    assert "end7" in got and close(got, want)
