"""The CSV sort job, sink behaviour, positions and top-k."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.sorting import pin, positions_in_file_order, sort_rows, top_k, with_positions
from linkrank.plans.jobs import export_sort_job
from linkrank.sources.csv import read_csv_table

# A small export; row 5's note has a space on each side, row 8's note is "".
EXPORT = '''id,cca2,note,timestamp
1,US,plain,9
2,US,"a,b",10
3,,no country,5
4,DE,no time,
5,DE, padded ,7
6,us,lower,1
7,US,tie,10
8,NA,"",3
'''


def _write(workdir):
    folder = os.path.join(workdir, "export")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.csv"), "w") as f:
        f.write(EXPORT)
    return folder


def test_sort_job_order_trim_and_guard(spark, workdir):
    src, out = _write(workdir), os.path.join(workdir, "sorted")
    result = export_sort_job(spark, src, out, keys=("cca2", "timestamp"))
    ids = [r.id for r in result.orderBy("pos").collect()]
    assert ids[:4] == ["3", "4", "5", "8"] and set(ids[4:6]) == {"2", "7"} and ids[6:] == ["1", "6"]
    assert result.where("id = '5'").first().note == " padded "
    with pytest.raises(FileExistsError):
        export_sort_job(spark, src, out, keys=("cca2", "timestamp"))
    back = positions_in_file_order(
        read_csv_table(spark, out, header=False, schema="id string, cca2 string, note string, timestamp string")
    )
    rows = back.orderBy("pos").collect()
    assert [r.id for r in rows][:4] == ["3", "4", "5", "8"]
    assert [r.pos for r in rows] == list(range(1, 9))
    assert next(r for r in rows if r.id == "5").note == "padded"
    assert next(r for r in rows if r.id == "8").cca2 == "NA"


def test_sort_job_needs_key_columns(spark, workdir):
    folder = os.path.join(workdir, "no-time")
    os.makedirs(folder)
    with open(os.path.join(folder, "e.csv"), "w") as f:
        f.write("id,cca2\n1,US\n")
    with pytest.raises(ValueError, match="timestamp"):
        export_sort_job(spark, folder, os.path.join(workdir, "o"))


def test_positions_across_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 97 as string) as k", "id").repartition(13)
    got = with_positions(pin(sort_rows(df, ["k", "id"]))).orderBy("pos").collect()
    want = sorted(df.collect(), key=lambda r: (r.k, r.id))
    assert [(r.k, r.id) for r in got] == [(r.k, r.id) for r in want]
    assert [r.pos for r in got] == list(range(1, 5001))


def test_top_k_nulls_first(spark):
    df = spark.createDataFrame([("b", "2"), (None, "9"), ("a", None), ("a", "1")], "c string, t string")
    got = [(r.c, r.t, r.pos) for r in top_k(df, ["c", "t"], 3).orderBy("pos").collect()]
    assert got == [(None, "9", 1), ("a", None, 2), ("a", "1", 3)]


def test_tied_rows_spread_over_partitions(spark):
    # 90% of the rows share both keys; the sort must still use many partitions.
    df = spark.range(0, 20000).selectExpr(
        "case when id % 10 = 0 then cast(id as string) else 'X' end as cca2",
        "'1' as timestamp",
        "id",
    ).repartition(8)
    # Small data: keep AQE from merging the range partitions back into one.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sorted_df = pin(sort_rows(df, ["cca2", "timestamp"]))
    finally:
        spark.conf.set(key, before)
    sizes = [r[1] for r in sorted_df.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 2 and max(sizes) < 0.6 * 20000
    keys = [(r.cca2, r.timestamp) for r in with_positions(sorted_df).orderBy("pos").collect()]
    assert keys == sorted(keys)


def test_sort_job_on_header_only_csv(spark, workdir):
    folder = os.path.join(workdir, "empty")
    os.makedirs(folder)
    with open(os.path.join(folder, "e.csv"), "w") as f:
        f.write("id,cca2,timestamp\n")
    result = export_sort_job(spark, folder, os.path.join(workdir, "out"))
    assert result.count() == 0 and result.columns == ["id", "cca2", "timestamp", "pos"]
