"""Communities against a plain Louvain search that moves one node after another."""

import random
from collections import defaultdict

import pytest

from linkrank.operators.communities import communities

EDGE = "graph_id bigint, src bigint, dst bigint, weight double"


def adjacency(cells):
    near = defaultdict(lambda: defaultdict(float))
    for a, b, w in cells:
        if w:
            near[a][b] += abs(w)
            near[b][a] += abs(w)
    return near


def modularity(near, of):
    degree = {i: sum(row.values()) for i, row in near.items()}
    mass = sum(degree.values())
    total = defaultdict(float)
    for i, k in degree.items():
        total[of[i]] += k
    inside = sum(w for i, row in near.items() for j, w in row.items() if of[i] == of[j])
    return inside / mass - sum((k / mass) ** 2 for k in total.values())


def louvain(near):
    """Modularity of the split found."""
    degree = {i: sum(row.values()) for i, row in near.items()}
    mass, of, total = sum(degree.values()), {i: i for i in near}, dict(degree)
    moving = True
    while moving:
        moving = False
        for i in near:
            links = defaultdict(float)
            for j, w in near[i].items():
                if j != i:
                    links[of[j]] += w
            total[of[i]] -= degree[i]
            best = max([of[i], *links], key=lambda c: links[c] - degree[i] * total[c] / mass + 1e-9 * (c == of[i]))
            moving |= best != of[i]
            of[i] = best
            total[best] += degree[i]
    if len(set(of.values())) == len(near):
        return modularity(near, of)
    joined = defaultdict(lambda: defaultdict(float))
    for i, row in near.items():
        for j, w in row.items():
            joined[of[i]][of[j]] += w
    return louvain(joined)


def check(rows, graphs, nodes):
    found = defaultdict(dict)
    for r in rows:
        found[r.graph_id][r.id] = r
    for g, ids in nodes.items():
        rows, near = found[g], adjacency(graphs.get(g, []))
        assert set(rows) == set(ids)
        of = {i: r.community for i, r in rows.items()}
        for i, r in rows.items():
            group = [j for j in of if of[j] == of[i]]
            assert (r.community, r.size) == (min(group), len(group))
            assert r.modularity == (pytest.approx(modularity(near, of), abs=1e-9) if near else None)
            if not set(near.get(i, ())) - {i}:
                assert r.size == 1
        if near:
            assert modularity(near, of) >= louvain(near) - 0.02


def test_communities(spark):
    turn = random.Random(4)
    graphs = {
        1: [(a, b, turn.choice([1.0, -2.0])) for a in range(60) for b in range(60) if turn.random() < (0.3 if a % 4 == b % 4 else 0.02)],
        # Two triangles with a bridge, a loop on a node of its own, and a cell without weight.
        2: [(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 4, 0.5), (4, 5, 1.0), (5, 6, 1.0), (6, 4, 1.0), (9, 9, 1.0), (8, 1, 0.0)],
        3: [(0, i, 1.0) for i in range(1, 50)],
        4: [(i, i + 1, 1.0) for i in range(40)],
        5: [(1, 2, 0.0)],
    }
    nodes = {1: range(61), 2: range(1, 10), 3: range(50), 4: range(41), 5: range(3), 6: [7]}
    edges = spark.createDataFrame([(g, *cell) for g, cells in graphs.items() for cell in cells], EDGE)
    node_set = spark.createDataFrame([(g, i) for g, ids in nodes.items() for i in ids], "graph_id bigint, id bigint")
    check(communities(edges, node_set).collect(), graphs, nodes)
    alone = communities(edges.limit(0), node_set.where("graph_id = 5")).collect()
    assert {tuple(r) for r in alone} == {(5, i, i, 1, None) for i in range(3)}
