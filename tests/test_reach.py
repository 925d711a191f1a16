"""Strong groups, regions and distances against plain searches of small random graphs."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from linkrank import session
from linkrank.operators import whole_graphs
from linkrank.operators.reach import bow_tie, harmonic_centrality

EDGE = "graph_id bigint, src bigint, dst bigint, weight double"


@pytest.fixture(scope="module")
def graphs():
    """Sparse random graphs with ids of both signs, a long chain into a cycle, and a graph without cells."""
    turn = random.Random(5)
    nodes = {1: range(-20, 40), 2: range(25), 3: range(60), 4: range(3)}
    cells = {(1, turn.randrange(-20, 40), turn.randrange(-20, 40)) for _ in range(75)} | {(2, turn.randrange(25), turn.randrange(25)) for _ in range(30)}
    cells |= {(3, i, i - 1) for i in range(1, 60)} | {(3, 0, 4), (3, 30, 30)}
    return nodes, sorted(cells)


@pytest.fixture(scope="module")
def tables(spark, graphs):
    nodes, cells = graphs
    edges = spark.createDataFrame([(*c, 0.0) for c in cells], EDGE)
    return edges, spark.createDataFrame([(g, i) for g, ids in nodes.items() for i in ids], "graph_id bigint, id bigint")


@pytest.fixture(scope="module")
def distances(graphs):
    """Of every node, the nodes that it leads to, with their distance."""
    nodes, cells = graphs
    after = defaultdict(list)
    for g, a, b in cells:
        after[g, a].append(b)
    found = {}
    for g, ids in nodes.items():
        for start in ids:
            far, now = {start: 0}, [start]
            for a in now:
                for b in after[g, a]:
                    if b not in far:
                        far[b] = far[a] + 1
                        now.append(b)
            found |= {(g, start, b): n for b, n in far.items()}
    return found


def test_bow_tie(graphs, tables, distances, monkeypatch):
    # So few rows that some keys count as hot.
    monkeypatch.setattr(session, "HOT_ROWS", 6)
    want = {}
    for g, ids in graphs[0].items():
        groups = {i: [j for j in ids if (g, i, j) in distances and (g, j, i) in distances] for i in ids}
        core = min(groups.values(), key=lambda group: (-len(group), min(group)))
        for i in ids:
            leads, led = (g, i, core[0]) in distances, (g, core[0], i) in distances
            region = "core" if i in core else "in" if leads else "out" if led else "other"
            want[g, i] = min(groups[i]), len(groups[i]), region
    assert {(r.graph_id, r.id): (r.component, r.size, r.region) for r in bow_tie(*tables).collect()} == want


def test_harmonic_centrality(graphs, tables, distances):
    want = {(g, i): 0.0 for g, ids in graphs[0].items() for i in ids}
    for (g, _, j), far in distances.items():
        want[g, j] += 1 / far if far else 0
    assert {(r.graph_id, r.id): r.harmonic for r in harmonic_centrality(*tables).collect()} == pytest.approx(want)


def test_graphs_without_cells(tables):
    edges, nodes = tables
    alone = nodes.where("graph_id = 4")
    assert {tuple(r) for r in bow_tie(edges.limit(0), alone).collect()} == {(4, i, i, 1, "other" if i else "core") for i in range(3)}
    assert {tuple(r) for r in harmonic_centrality(edges.limit(0), alone).collect()} == {(4, i, 0.0) for i in range(3)}


def test_large_graphs_are_spread(tables, monkeypatch):
    whole = [{tuple(r) for r in job(*tables).collect()} for job in (bow_tie, harmonic_centrality)]
    monkeypatch.setattr(whole_graphs, "WHOLE_GRAPH", 125)  # only graph 1 is above it
    assert {tuple(r) for r in bow_tie(*tables).collect()} == whole[0]
    spread = {(r.graph_id, r.id): r.harmonic for r in harmonic_centrality(*tables).collect()}
    assert spread == pytest.approx({(g, i): value for g, i, value in whole[1]})


def test_steps_along_a_long_chain_need_no_jobs_of_their_own(spark):
    chain = spark.range(1500).selectExpr("1L as graph_id", "id as src", "id + 1 as dst", "1D as weight")
    nodes = spark.range(1501).selectExpr("1L as graph_id", "id")
    regions = {tuple(r) for r in bow_tie(chain, nodes).collect()}
    assert regions == {(1, i, i, 1, "out" if i else "core") for i in range(1501)}
    want, total = {0: 0.0}, 0.0
    for i in range(1, 1501):
        total += 1 / i
        want[i] = total
    assert {r.id: r.harmonic for r in harmonic_centrality(chain, nodes).collect()} == pytest.approx(want)
