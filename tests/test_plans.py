"""Physical-plan properties: no Python evaluation, edges stay in place."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from linkrank.operators.audit import line_audit
from linkrank.operators.edges import edges_from_lines
from linkrank.operators.rank_steps import contrib_split, rank_init_sources
from linkrank.plans.pagerank import iterate, prepare_graph, rank_step


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _outer_plan(text):
    """The final plan's lines, without the plans of cached relations."""
    text = text.split("== Initial Plan ==")[0]
    kept, skip_below = [], None
    for line in text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-|"))
        if skip_below is not None and depth > skip_below:
            continue
        skip_below = None
        kept.append(line)
        if "InMemoryRelation" in line:
            skip_below = depth
    return "\n".join(kept)


def test_rank_loop_keeps_edges_in_place(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/web_lines.parquet").select("value")
    with prepare_graph(edges_from_lines(lines), cache=True) as graph:
        ranks = iterate(graph, 3)
        ranks.collect()
        plan = _outer_plan(_plan(ranks))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Each iteration shuffles only its contribution sums; the rank vector meets
    # the cached edges and degrees where they already are.
    sums = re.findall(r"Exchange hashpartitioning\(dst#\d+", plan)
    # (The arranged edges' own REPARTITION_BY_NUM exchange runs once, at caching.)
    by_source = re.findall(r"Exchange hashpartitioning\(src#\d+, \d+\), ENSURE_REQUIREMENTS", plan)
    assert "InMemoryTableScan" in plan
    assert len(sums) == 3, plan
    assert not by_source, plan


def test_parse_scans_only_value(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/web_lines.parquet")
    plan = edges_from_lines(lines.select("value"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_sort_has_no_single_partition_exchange(spark, sf001):
    from linkrank.operators.sorting import sort_rows, top_k

    export = spark.read.parquet(f"{sf001}/device_export.parquet")
    plan = sort_rows(export, ["cca2", "timestamp"])._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "SinglePartition" not in plan
    best = top_k(export, ["cca2", "timestamp"], 20)._jdf.queryExecution().executedPlan().toString()
    # Only the k selected rows meet in one place, after a distributed top-k.
    assert "TakeOrderedAndProject" in best


def test_rank_vectors_stay_in_place_beside_a_hub(spark):
    hub = [("hub", str(i)) for i in range(400)] + [(str(i), "hub") for i in range(400)]
    edges = spark.createDataFrame(hub + [(str(i), str(i * 7 % 400)) for i in range(400)], "src string, dst string")
    with prepare_graph(edges, partitions=11, cache=True) as graph:
        assert graph.hot_edges is not None
        ranks = rank_step(graph, iterate(graph, 2).checkpoint())
        assert ranks.rdd.getNumPartitions() == 11
        # The checkpointed vector meets the edges and degrees where it lies.
        plan = _outer_plan(_plan(ranks))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, 11\), ENSURE_REQUIREMENTS", plan) == ["dst"], plan


def test_step_joins_split_a_hub(spark):
    hub = [("hub", str(i)) for i in range(4000)] + [(str(i), "hub") for i in range(1000)]
    edges = spark.createDataFrame(hub, "src string, dst string")
    shares = contrib_split(edges, rank_init_sources(edges))
    assert {r.contribution for r in shares.where("src = 'hub'").collect()} == {1 / 4000}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        shares = contrib_split(edges, rank_init_sources(edges))
        sizes = [r["count"] for r in shares.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 5000 and max(sizes) < 2500


def test_audit_deals_lines_out_before_counting(spark, sf001):
    plan = _plan(line_audit(spark.read.parquet(f"{sf001}/web_lines.parquet"))).split("== Initial Plan ==")[0]
    # Read from the scan upwards, lines meet an exchange before any aggregate.
    steps = re.findall(r"(Exchange|HashAggregate|Scan parquet)", plan)
    assert steps[-2:] == ["Exchange", "Scan parquet"], plan


def test_hot_edges_have_no_more_tasks_than_the_others(spark):
    hub = [("hub", str(i)) for i in range(400)] + [(str(i), "hub") for i in range(400)]
    edges = spark.createDataFrame(hub, "src string, dst string").repartition(40)
    with prepare_graph(edges, partitions=3, grouped_dedup=True, cache=True) as graph:
        assert graph.hot_edges.rdd.getNumPartitions() <= 3
