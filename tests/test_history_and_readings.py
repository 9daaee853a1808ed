"""Rank history, explained ranks, the numbered graph and device readings, against SQL and by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_result
from linkrank.plans import export_tables as X
from linkrank.plans import graph_tables as G
from linkrank.plans import history, jobs
from linkrank.plans.tables import EXPORT_SCHEMA
from linkrank.sources import fs
from linkrank.streaming.ranking import read_csv_stream
from linkrank.streaming.readings import latest_reading_updates, read_latest_readings


@pytest.mark.parametrize("at_once", [1, 8])
def test_weekly_history(spark, sf001, monkeypatch, at_once):
    monkeypatch.setattr(history, "WEEKS_AT_ONCE", at_once)
    want = duckdb_result(G.WEEKLY_RANK_HISTORY_JOB_SQL, sf001)
    for _ in range(2 if at_once == 8 else 1):  # a rerun replaces the history
        assert_same(G.weekly_rank_history_job(spark, sf001), want)


def test_weeks_of_repeated_edges_count(spark, tmp_path):
    at = lambda day: datetime.datetime(2024, 1, day, 23, 30, tzinfo=datetime.timezone.utc)
    rows = [("a b", at(7)), ("b a", at(8)), ("a b", at(21)), ("# x", at(30))]
    lines = spark.createDataFrame(rows, "value string, crawled_at timestamp")
    got = history.weekly_ranks(lines, str(tmp_path / "out"), iterations=1).collect()
    assert sorted((r.week.day, r.node, round(r.rank, 9), r.previous_rank) for r in got) == [
        (1, "b", 1.0, None), (8, "a", 1.0, None), (8, "b", 1.0, 1.0), (15, "a", 1.0, 1.0), (15, "b", 1.0, 1.0)]


def test_long_convergence(spark, sf001):
    assert_same(G.rank_convergence_long(spark, sf001), duckdb_result(G.RANK_CONVERGENCE_LONG_SQL, sf001))


def test_explained_ranks(spark, sf001):
    got = G.web_rank_explained_job(spark, sf001)
    assert_same(got, duckdb_result(G.WEB_RANK_EXPLAINED_JOB_SQL, sf001), columns=["node", "rank", "givers", "top_share"])
    edges = G.edge_lines(spark, sf001).select(F.col("dst").alias("node"), F.col("src").alias("top_giver")).distinct()
    assert got.join(edges, ["node", "top_giver"]).count() == got.count()


def test_numbered_graph(spark, sf001):
    pages = G.web_graph_numbering_job(spark, sf001)
    assert_same(pages, duckdb_result(G.WEB_GRAPH_NUMBERING_JOB_SQL, sf001))
    links = spark.read.parquet(f"{fs.output_folder(spark, 'numbered-graph')}/links").orderBy("position").collect()
    assert [r.position for r in links] == list(range(len(links)))
    assert [(r.source_id, r.target_id) for r in links] == sorted((r.source_id, r.target_id) for r in links)
    names = {r.id: r for r in pages.collect()}
    edges = {(r.src, r.dst) for r in G.edge_lines(spark, sf001).collect()}
    assert {(names[r.source_id].node, names[r.target_id].node) for r in links} == edges
    assert all(names[r.source_id].first_link <= r.position < names[r.source_id].first_link + names[r.source_id].links for r in links)


@pytest.mark.parametrize("name", ["device_readings_load_job", "device_red_periods"])
def test_device_queries(spark, sf01, name):
    assert_same(getattr(X, name)(spark, sf01), duckdb_result(getattr(X, name.upper() + "_SQL"), sf01))


def _reading(**values):
    row = dict.fromkeys(c.split()[0] for c in EXPORT_SCHEMA.split(", ")) | {"device_id": "7"} | values
    return tuple(row.values())


def test_loading_twice_keeps_one_copy_and_all_rejects(spark, tmp_path):
    rows = [
        _reading(timestamp=" 1700000000000 ", temp=" -999", humidity="5.0", cca2=" na ", latitude="-1.50"),
        _reading(timestamp="1700000000", temp="-999.0", cca2="NA", latitude="-1.5", humidity="1e3"),
        _reading(timestamp="2023-11-14T22:13:20.000Z", cca2="NA", latitude="-01.5"),
        _reading(timestamp="2023-13-14T22:13:20.000Z"), _reading(timestamp="17000000000"), _reading(), _reading(),
    ]
    paths = str(tmp_path / "readings"), str(tmp_path / "rejects")
    for _ in range(2):
        (row,) = jobs.load_readings(spark.createDataFrame(rows, EXPORT_SCHEMA), *paths).collect()
        assert (row.cca2, row.latitude, row.temp, row.humidity) == ("NA", -1.5, None, None)
        assert spark.read.parquet(paths[1]).count() == 4


def test_latest_readings_survive_late_files_and_a_restart(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / d) for d in ("in", "out", "checkpoint"))

    def land(*rows):
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").option("header", True).csv(folder)
        stream = read_csv_stream(spark, folder, EXPORT_SCHEMA)
        latest_reading_updates(stream, out, checkpoint, available_now=True).awaitTermination()
        return {r.device_id: (r.read_at.timestamp(), r.temp, r.status) for r in read_latest_readings(spark, out).collect()}

    assert land(_reading(timestamp="1700000000", temp="1", status="red"), _reading(timestamp="soon")) == {"7": (1.7e9, "1", "red")}
    assert land(_reading(timestamp="1600000000", temp="2", status="green")) == {"7": (1.7e9, "1", "red")}
    later = land(_reading(timestamp="1800000000000", status="green"), _reading(device_id="8", timestamp="1500000000", temp="3"))
    assert later == {"7": (1.8e9, None, "green"), "8": (1.5e9, "3", None)}
