"""Streaming queries: results equal the batch answer, and survive a restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from linkrank.operators.edges import edges_from_lines
from linkrank.streaming import edges as S
from linkrank.streaming import ranking, sinks

# Made-up crawl files: (file, line_no, value, crawled_at); file c is late.
FILES = {
    "a": [(1, "1 2", "2026-02-01 10:00:00"), (2, "1 3", "2026-02-01 10:00:00"),
          (3, "# note", "2026-02-01 10:00:00")],
    "b": [(1, "2 1", "2026-02-03 09:00:00"), (2, "1 2", "2026-02-03 09:00:00"),
          (3, "solo", "2026-02-03 09:00:00"), (4, "", "2026-02-03 09:00:00")],
    "c": [(1, "3 1", "2026-01-30 23:59:59"), (2, "1 2", "2026-01-30 23:59:59")],
}


def _land(spark, folder, names):
    for name in names:
        rows = [(name, n, v, t) for n, v, t in FILES[name]]
        df = spark.createDataFrame(rows, "file string, line_no long, value string, crawled_at string")
        df = df.withColumn("crawled_at", F.to_timestamp("crawled_at"))
        tmp = os.path.join(folder + "-tmp", name)
        df.coalesce(1).write.parquet(tmp)
        for part in os.listdir(tmp):
            if part.endswith(".parquet"):
                shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_and_degrees_resume(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(workdir, "edges"), os.path.join(workdir, "ckpt")
    deg, dckpt = os.path.join(workdir, "deg"), os.path.join(workdir, "dckpt")
    _land(spark, landing, ["a", "b"])
    _run(S.ingest_distinct_edges(S.read_landing(spark, landing), out, ckpt, available_now=True))
    _run(S.out_degree_updates(S.read_landing(spark, landing), deg, dckpt, available_now=True))
    _land(spark, landing, ["c"])
    _run(S.ingest_distinct_edges(S.read_landing(spark, landing), out, ckpt, available_now=True))
    _run(S.out_degree_updates(S.read_landing(spark, landing), deg, dckpt, available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("1", "2"), ("1", "3"), ("2", "1"), ("3", "1")]
    degrees = {r.src: r.out_degree for r in sinks.read_latest(spark, deg, ["src"]).collect()}
    assert degrees == {"1": 2, "2": 1, "3": 1}


def test_first_seen_daily_and_audit(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b", "c"])
    seen, daily, audit = (os.path.join(workdir, x) for x in ("seen", "daily", "audit"))
    _run(S.first_seen_updates(S.read_landing(spark, landing), seen, seen + "-ck", True))
    _run(S.daily_edge_updates(S.read_landing(spark, landing), daily, daily + "-ck", True))
    _run(S.line_audit_updates(S.read_landing(spark, landing), audit, audit + "-ck", True))
    first = {r.node: str(r.first_seen) for r in sinks.read_latest(spark, seen, ["node"]).collect()}
    assert first == {"1": "2026-01-30 23:59:59", "2": "2026-01-30 23:59:59", "3": "2026-01-30 23:59:59"}
    days = {str(r.day): (r.edge_lines, r.distinct_edges) for r in S.read_daily_counts(spark, daily).collect()}
    assert days == {"2026-02-01": (2, 2), "2026-02-03": (2, 2), "2026-01-30": (2, 2)}
    rows = {r.file: tuple(r)[1:] for r in S.read_line_audit(spark, audit).collect()}
    assert rows["b"] == (4, 1, 0, 1, 2, 2)
    assert rows["a"] == (3, 0, 1, 0, 2, 2)


def test_files_that_landed_together_are_audited_in_one_batch(spark, workdir):
    landing, audit = os.path.join(workdir, "landing"), os.path.join(workdir, "audit")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b"])
    _run(S.line_audit_updates(S.read_landing(spark, landing), audit, audit + "-ck", True))
    _land(spark, landing, ["c"])
    _run(S.line_audit_updates(S.read_landing(spark, landing), audit, audit + "-ck", True))
    found = {r.file: r.batch for r in sinks.read_batches(spark, audit).collect()}
    assert found == {"a": 0, "b": 0, "c": 1}


def test_edges_seen_are_kept_off_the_heap(spark, workdir):
    landing, out = os.path.join(workdir, "landing"), os.path.join(workdir, "edges")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b", "c"])
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    query = S.ingest_distinct_edges(S.read_landing(spark, landing), out, out + "-ck", True)
    _run(query)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [9]
    assert any(name.startswith("rocksdb") for name in query.lastProgress.stateOperators[0].customMetrics)
    assert spark.conf.get(provider) == before


def _batches(folder):
    return sorted(name for name in os.listdir(folder) if name.startswith("batch="))


def test_days_of_files_that_landed_together_are_counted_in_one_batch(spark, workdir):
    landing, daily = os.path.join(workdir, "landing"), os.path.join(workdir, "daily")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b", "c"])
    _run(S.daily_edge_updates(S.read_landing(spark, landing), daily, daily + "-ck", True))
    assert _batches(daily) == ["batch=000000000000"]
    days = {str(r.day): r.edge_lines for r in S.read_daily_counts(spark, daily).collect()}
    assert days == {"2026-02-01": 2, "2026-02-03": 2, "2026-01-30": 2}


def test_degrees_of_files_that_landed_together_are_one_batch(spark, workdir):
    landing, degrees = os.path.join(workdir, "landing"), os.path.join(workdir, "degrees")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b", "c"])
    _run(S.out_degree_updates(S.read_landing(spark, landing), degrees, degrees + "-ck", True))
    assert _batches(degrees) == ["batch=000000000000"]
    found = {r.src: r.out_degree for r in sinks.read_latest(spark, degrees, ["src"]).collect()}
    assert found == {"1": 2, "2": 1, "3": 1}


def test_first_seen_of_files_that_landed_together_is_one_batch(spark, workdir):
    landing, seen = os.path.join(workdir, "landing"), os.path.join(workdir, "seen")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b"])
    _run(S.first_seen_updates(S.read_landing(spark, landing), seen, seen + "-ck", True))
    assert _batches(seen) == ["batch=000000000000"]
    first = {r.node: str(r.first_seen) for r in sinks.read_latest(spark, seen, ["node"]).collect()}
    assert first == {node: "2026-02-01 10:00:00" for node in ("1", "2", "3")}


def test_files_that_landed_together_are_ranked_once(spark, workdir):
    landing, store = os.path.join(workdir, "landing"), os.path.join(workdir, "store")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b", "c"])
    lines = S.read_landing(spark, landing)
    _run(ranking.rank_refresh(lines, store, store + "-out", store + "-ck", iterations=1, available_now=True))
    assert _batches(store) == ["batch=000000000000"]


def test_rank_refresh_equals_batch(spark, workdir):
    from linkrank.plans.pagerank import pagerank
    from linkrank.sources.csv import read_rank_csv

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    _land(spark, landing, ["a", "b", "c"])
    store, pub, ck = (os.path.join(workdir, x) for x in ("store", "pub", "ck"))
    _run(ranking.rank_refresh(S.read_landing(spark, landing), store, pub, ck, available_now=True))
    got = {r.node: r.rank for r in read_rank_csv(spark, pub).collect()}
    lines = spark.read.parquet(landing)
    want = {r.node: r.rank for r in pagerank(edges_from_lines(lines).select("src", "dst")).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_restart_mid_stream_matches_one_run(spark, workdir):
    """Stop after two files, land the third, restart: same as one full run."""
    from linkrank.plans.pagerank import pagerank
    from linkrank.sources.csv import read_rank_csv

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    paths = {x: os.path.join(workdir, x) for x in ("seen", "daily", "audit", "store", "pub")}
    ck = {x: p + "-ck" for x, p in paths.items()}

    def run_all():
        lines = lambda: S.read_landing(spark, landing)
        _run(S.first_seen_updates(lines(), paths["seen"], ck["seen"], True))
        _run(S.daily_edge_updates(lines(), paths["daily"], ck["daily"], True))
        _run(S.line_audit_updates(lines(), paths["audit"], ck["audit"], True))
        _run(ranking.rank_refresh(lines(), paths["store"], paths["pub"], ck["store"], available_now=True))

    _land(spark, landing, ["a", "b"])
    run_all()
    _land(spark, landing, ["c"])
    run_all()
    first = {r.node: str(r.first_seen) for r in sinks.read_latest(spark, paths["seen"], ["node"]).collect()}
    assert first["1"] == "2026-01-30 23:59:59"
    days = {str(r.day): (r.edge_lines, r.distinct_edges)
            for r in S.read_daily_counts(spark, paths["daily"]).collect()}
    assert days == {"2026-02-01": (2, 2), "2026-02-03": (2, 2), "2026-01-30": (2, 2)}
    audit = S.read_line_audit(spark, paths["audit"])
    assert sorted(r.file for r in audit.collect()) == ["a", "b", "c"]
    got = {r.node: r.rank for r in read_rank_csv(spark, paths["pub"]).collect()}
    lines = spark.read.parquet(landing)
    want = {r.node: r.rank for r in pagerank(edges_from_lines(lines).select("src", "dst")).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_running_top_k_restart(spark, workdir):
    from linkrank.sources.csv import write_csv_table

    landing = os.path.join(workdir, "csv")
    os.makedirs(landing)
    rows = [(str(i), c, t) for i, (c, t) in enumerate(
        [("US", "5"), (None, "9"), ("AR", "1"), ("US", "10"), ("us", "0"), (" US", "3"), ("AR", None)]
    )]
    schema = "id string, cca2 string, timestamp string"
    state, ck = os.path.join(workdir, "state"), os.path.join(workdir, "ck")

    def land(part, chunk):
        tmp = os.path.join(workdir, f"tmp{part}")
        write_csv_table(spark.createDataFrame(chunk, schema).coalesce(1), tmp, header=True, keep_spaces=True)
        for f in os.listdir(tmp):
            if f.endswith(".csv"):
                shutil.copy(os.path.join(tmp, f), os.path.join(landing, f"p{part}.csv"))

    def run():
        rows_stream = ranking.read_csv_stream(spark, landing, schema)
        _run(ranking.running_top_k(rows_stream, ["cca2", "timestamp"], state, ck, k=4, available_now=True))

    land(0, rows[:3])
    run()
    land(1, rows[3:5])
    land(2, rows[5:])
    run()  # restarted from the checkpoint: only the two new files are read
    got = [(r.cca2, r.timestamp, r.pos) for r in ranking.read_top_k(spark, state, ["cca2", "timestamp"], 4)
           .orderBy("pos").collect()]
    assert got == [(None, "9", 1), (" US", "3", 2), ("AR", None, 3), ("AR", "1", 4)]
    assert len(os.listdir(state)) == 3


def test_upserts_read_the_same_from_full_tables(spark, workdir):
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v long")
    write = sinks.upsert_writer(workdir, ["k"], full_every=2)
    batches = [rows(("a", 1), ("b", 1)), rows(("a", 2)), rows(("c", 3)), rows(("b", 4), ("c", 4)), rows(("d", 5))]
    want = {}
    for k, batch in enumerate(batches):
        write(batch, k)
        write(batch, k)  # replayed after a failure
        want |= {r.k: r.v for r in batch.collect()}
        assert {r.k: r.v for r in sinks.read_latest(spark, workdir, ["k"]).collect()} == want
    assert sorted(os.listdir(workdir))[-2:] == ["full=000000000001", "full=000000000003"]


def test_days_are_counted_without_state(spark, workdir):
    landing, daily = os.path.join(workdir, "landing"), os.path.join(workdir, "daily")
    os.makedirs(landing)
    for names in ("ab", "c"):
        _land(spark, landing, names)
        query = S.daily_edge_updates(S.read_landing(spark, landing), daily, daily + "-ck", True)
        _run(query)
        assert query.lastProgress.stateOperators == []
    days = {str(r.day): (r.edge_lines, r.distinct_edges) for r in S.read_daily_counts(spark, daily).collect()}
    assert days == {"2026-02-01": (2, 2), "2026-02-03": (2, 2), "2026-01-30": (2, 2)}


def test_counts_and_minima_of_all_batches_are_combined(spark, workdir):
    write = sinks.upsert_writer(workdir, ["k"], full_every=2)
    want = {}
    for batch, (k, n) in enumerate([("a", 5), ("b", 3), ("a", 7), ("b", 1), ("a", 2)]):
        row = spark.createDataFrame([(k, n, n, n)], "k string, total long, least long, newest long")
        row = row.select(
            "k", F.col("total").alias("total", metadata=sinks.SUMMED),
            F.col("least").alias("least", metadata=sinks.SMALLEST), "newest",
        )
        write(row, batch)
        write(row, batch)  # replayed after a failure
        total, least, _ = want.get(k, (0, n, n))
        want[k] = total + n, min(least, n), n
        found = sinks.read_latest(spark, workdir, ["k"]).collect()
        assert {r.k: (r.total, r.least, r.newest) for r in found} == want


def test_first_seen_times_need_no_state_to_keep_the_earliest(spark, workdir):
    landing, seen = os.path.join(workdir, "landing"), os.path.join(workdir, "seen")
    os.makedirs(landing)
    for name in ("c", "a"):
        _land(spark, landing, [name])
        query = S.first_seen_updates(S.read_landing(spark, landing), seen, seen + "-ck", True)
        _run(query)
        assert query.lastProgress.stateOperators == []
    first = {r.node: str(r.first_seen) for r in sinks.read_latest(spark, seen, ["node"]).collect()}
    assert first == {node: "2026-01-30 23:59:59" for node in ("1", "2", "3")}


def test_only_the_edges_seen_are_state_of_the_degrees(spark, workdir):
    landing, degrees = os.path.join(workdir, "landing"), os.path.join(workdir, "degrees")
    os.makedirs(landing)
    for name in ("a", "b", "c"):
        _land(spark, landing, [name])
        query = S.out_degree_updates(S.read_landing(spark, landing), degrees, degrees + "-ck", True)
        _run(query)
        assert [s.operatorName for s in query.lastProgress.stateOperators] == ["dedupe"]
    found = {r.src: r.out_degree for r in sinks.read_latest(spark, degrees, ["src"]).collect()}
    assert found == {"1": 2, "2": 1, "3": 1}
