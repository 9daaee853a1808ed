"""Edge-list line parsing: separators, comments, one-token and blank lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.operators.edges import classify_lines, edges_from_lines, parse_edges

# (line, expected edge or None, expected kind)
CASES = [
    ("1\t2", ("1", "2"), "edge"),
    ("1 2", ("1", "2"), "edge"),
    ("  1   3  ", ("1", "3"), "edge"),
    ("a\u00a0b", ("a", "b"), "edge"),
    ("x\u2003y", ("x", "y"), "edge"),
    ("p\u3000q", ("p", "q"), "edge"),
    ("m \tn\r", ("m", "n"), "edge"),
    ("New York\tBoston", ("New", "York"), "edge"),
    ("007 7", ("007", "7"), "edge"),
    ("A a", ("A", "a"), "edge"),
    ("# a comment", None, "comment"),
    ("#", None, "comment"),
    ("solo", None, "one_token"),
    ("#x y", ("#x", "y"), "edge"),
    ("q #", ("q", "#"), "edge"),
    ("", None, "blank"),
    ("   ", None, "blank"),
    ("\t\r", None, "blank"),
    ("z z", ("z", "z"), "edge"),
    ("u\u0085v", ("u", "v"), "edge"),
    ("r\u001cs", ("r", "s"), "edge"),
    ("k\u200bl", None, "one_token"),
]


def _lines(spark):
    rows = [(i, line) for i, (line, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_no long, value string")


def test_edges_from_lines(spark):
    got = {r.line_no: (r.src, r.dst) for r in edges_from_lines(_lines(spark)).collect()}
    want = {i: edge for i, (_, edge, _) in enumerate(CASES) if edge is not None}
    assert got == want


def test_parse_edges_marks_rejects(spark):
    got = {r.line_no: (r.src, r.dst) for r in parse_edges(_lines(spark)).collect()}
    for i, (line, edge, kind) in enumerate(CASES):
        if kind == "blank":
            assert i not in got
        elif edge is None:
            assert got[i] == (None, line.split()[0])
        else:
            assert got[i] == edge


def test_classify_lines(spark):
    got = {r.line_no: r.kind for r in classify_lines(_lines(spark)).collect()}
    assert got == {i: kind for i, (_, _, kind) in enumerate(CASES)}


def test_tokens_match_python_split(spark):
    # Every separator Python's str.split() knows, between two tokens.
    seps = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    rows = [(i, f"a{s}b") for i, s in enumerate(seps)]
    df = spark.createDataFrame(rows, "line_no long, value string")
    got = edges_from_lines(df).where(F.col("dst") == "b").count()
    assert got == len(seps)
