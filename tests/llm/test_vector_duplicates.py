"""Linked vectors against a comparison of all pairs, over vectors drawn for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linkrank.llm import vector_duplicates as V

SCHEMA = "vec_id long, embedding array<double>, label int"
ANGLE = math.acos(0.93)


def _at_angle(draw, x, angle):
    other = draw.standard_normal(len(x))
    other -= other @ x * x
    return math.cos(angle) * x + math.sin(angle) * other / np.linalg.norm(other)


def _unit(draw, size=24):
    x = draw.standard_normal(size)
    return x / np.linalg.norm(x)


def _expected(rows):
    vectors = [None if v is None else np.array([np.nan if c is None else c for c in v], float) for _, v, _ in rows]
    usable = [v is not None and len(v) > 0 and np.isfinite(v).all() and v.any() and g is not None for v, (_, _, g) in zip(vectors, rows)]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and rows[i][2] == rows[j][2] and len(vectors[i]) == len(vectors[j]):
                if vectors[i] @ vectors[j] / np.linalg.norm(vectors[i]) / np.linalg.norm(vectors[j]) >= 0.93:
                    links[i] += 1
                    links[j] += 1
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None]
        smallest = min(ids, default=None)
        out.append((vec_id, links[i], smallest, vec_id == smallest))
    return sorted(out, key=repr)


def _got(spark, tmp_path, rows):
    path = tmp_path / "embeddings.parquet"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(path))
    return sorted(map(tuple, V.linked_embeddings(spark, str(tmp_path)).collect()), key=repr)


@pytest.fixture
def rows():
    draw = np.random.default_rng(11)
    vectors = [(_unit(draw), i % 3) for i in range(150)]
    centre = _unit(draw)
    # Near copies of one vector, and of another at the threshold from it: some pairs are linked, some not.
    vectors += [(_at_angle(draw, centre, 0.004 * draw.random()), 0) for _ in range(60)]
    edge = _at_angle(draw, centre, ANGLE)
    vectors += [(_at_angle(draw, edge, 0.004 * draw.random()), 0) for _ in range(40)]
    # A chain whose ends are far apart, and looser copies.
    step = _unit(draw)
    for _ in range(6):
        vectors.append((step, 1))
        step = _at_angle(draw, step, ANGLE * 0.6)
    vectors += [(5 * _at_angle(draw, vectors[3][0], 0.2 * draw.random()), 0) for _ in range(10)]
    rows = [(1000 - i, v.tolist(), g) for i, (v, g) in enumerate(vectors)]
    odd = [(1, None, 0), (2, [], 0), (3, [0.0] * 24, 0), (4, [None] * 24, 0), (5, [math.nan] * 24, 0),
           (6, rows[0][1], None), (7, [1.0, 0.0], 0), (8, [1.0, 0.1], 0), (None, rows[5][1], 2)]
    return [*rows, *odd, rows[9]]


def test_links_equal_a_comparison_of_all_pairs(spark, tmp_path, rows):
    assert _got(spark, tmp_path, rows) == _expected(rows)


def test_blocks_lose_no_link(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(V, "BLOCK", 7)
    assert _got(spark, tmp_path, rows) == _expected(rows)


def test_tables_without_links(spark, tmp_path):
    assert _got(spark, tmp_path / "empty", []) == []
    assert _got(spark, tmp_path / "one", [(4, [1.0], 0)]) == [(4, 0, 4, True)]
