"""Graph structure against plain Python on random graphs, a long cycle and chain, and a hub."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from linkrank.operators import islands, reach, traps
from linkrank.plans.graph_tables import edge_lines


def _random_graph(seed: int) -> list[tuple[str, str]]:
    draw = random.Random(seed)
    edges = [(str(draw.randrange(120)), str(draw.randrange(120))) for _ in range(draw.choice([90, 160, 500]))]
    edges += [("hub", str(i)) for i in range(100)] + [(str(i), "hub") for i in range(0, 100, 7)]
    cycle = [f"c{draw.random()}" for _ in range(60)]
    edges += list(zip(cycle, cycle[1:] + cycle[:1])) + [("5", cycle[9]), ("6", cycle[9]), ("5", cycle[40])]
    chain = [f"k{i:03}" for i in range(60)]
    edges += list(zip(chain, chain[1:])) + [("self", "self"), ("7", "self"), ("pair", "pair2"), ("pair2", "pair"), ("pair", "pair")]
    return edges + draw.choices(edges, k=50)


@pytest.fixture(scope="module", params=[1, 2, "table"])
def graph(request, spark, sf001):
    if request.param == "table":
        frame = edge_lines(spark, sf001).select("src", "dst")
        return frame, [tuple(r) for r in frame.collect()]
    edges = _random_graph(request.param)
    return spark.createDataFrame(edges, "src string, dst string").repartition(5), edges


def _sides(edges):
    out, back = defaultdict(set), defaultdict(set)
    for a, b in edges:
        out[a].add(b), back[b].add(a)
    return out, back, {x for e in edges for x in e}


def _from(start, links, most=None):
    seen, queue = {x: 0 for x in start}, deque(start)
    while queue:
        x = queue.popleft()
        if most is None or seen[x] < most:
            for y in links.get(x, ()):
                if y not in seen:
                    seen[y] = seen[x] + 1
                    queue.append(y)
    return seen


def _near(edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b), near[b].add(a)
    return near


def test_islands(graph):
    frame, edges = graph
    _, _, nodes = _sides(edges)
    near, want, left = _near(edges), set(), set(nodes)
    while left:
        island = set(_from([next(iter(left))], near))
        left -= island
        want |= {(x, min(island), len(island)) for x in island}
    assert set(map(tuple, islands.islands(frame).collect())) == want


def test_traps(graph):
    frame, edges = graph
    out, _, nodes = _sides(edges)
    ahead = {x: frozenset(_from([x], out)) for x in nodes}
    want = set()
    for x in nodes:
        group = ahead[x]
        if out.get(x) and all(ahead[y] == group for y in group):
            entries = sum(1 for a, b in set(edges) if b in group and a not in group)
            want.add((x, min(group), len(group), entries))
    assert set(map(tuple, traps.rank_traps(frame).collect())) == want


def test_click_depth(graph):
    frame, edges = graph
    out, _, nodes = _sides(edges)
    start = ["100", "5", "not a page"]
    depth = _from([s for s in start if s in nodes], out)
    assert dict(map(tuple, reach.click_depth(frame, start).collect())) == {x: depth.get(x) for x in nodes}


def test_supporters_are_within_the_stated_error(graph):
    frame, edges = graph
    _, back, nodes = _sides(edges)
    got = dict(map(tuple, reach.supporters(frame, 3).collect()))
    exact = {x: len(_from([x], back, 3)) for x in nodes}
    assert got.keys() == exact.keys()
    assert sum(abs(got[x] - n) > max(1, 0.1 * n) for x, n in exact.items()) <= 0.01 * len(nodes)
    assert all(abs(got[x] - n) <= max(2, 0.3 * n) for x, n in exact.items())
