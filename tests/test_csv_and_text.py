"""Rank CSV output, CSV table round trips and text reading."""

from __future__ import annotations

import os

from linkrank.sources.csv import read_csv_table, read_rank_csv, write_csv_table, write_rank_csv
from linkrank.sources.text import read_lines


def test_rank_csv_replaces_and_round_trips(spark, workdir):
    out = os.path.join(workdir, "ranks")
    spark.createDataFrame([("old", "1")], "node string, rank string").write.csv(out)
    values = [("a", 1.0e7), ("b", 0.5750000000000001), ("c", 1.23456789012345e-5), ("d", 0.15)]
    write_rank_csv(spark.createDataFrame(values, "node string, rank double"), out)
    back = {r.node: r.rank for r in read_rank_csv(spark, out).collect()}
    assert back == dict(values)
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]) as f:
        assert f.readline().strip() == "node,rank"


def test_csv_table_keeps_spaces_quotes_and_newlines(spark, workdir):
    # Made-up device rows with awkward values.
    rows = [("1", ' a, "b" ', "x\ny"), ("2", None, "  "), ("2", None, "  ")]
    df = spark.createDataFrame(rows, "id string, name string, note string")
    out = os.path.join(workdir, "t")
    write_csv_table(df, out, header=True, keep_spaces=True)
    back = sorted(tuple(r) for r in read_csv_table(spark, out).collect())
    assert back == sorted(rows)


def test_read_lines_keeps_blank_lines(spark, workdir):
    folder = os.path.join(workdir, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "f1.txt"), "w") as f:
        f.write("1 2\n\n  \n# c\n")
    with open(os.path.join(folder, "f2.txt"), "w") as f:
        f.write("3\t4\r\n")
    got = sorted(r.value for r in read_lines(spark, folder, partitions=3).collect())
    assert got == sorted(["1 2", "", "  ", "# c", "3\t4"])


def test_csv_sink_refuses_an_existing_folder(spark, workdir):
    import pytest

    out = os.path.join(workdir, "sink")
    first = spark.createDataFrame([(" a ", "x"), ("b", None)], "c1 string, c2 string")
    write_csv_table(first, out)
    before = sorted(os.listdir(out))
    with pytest.raises(Exception, match="(?i)already exists"):
        write_csv_table(spark.createDataFrame([("z", "z")], "c1 string, c2 string"), out)
    assert sorted(os.listdir(out)) == before
    back = sorted(tuple(r) for r in read_csv_table(spark, out, header=False, schema="c1 string, c2 string").collect())
    assert back == [("a", "x"), ("b", None)]
