"""Components, hubs and authorities, preferred nodes, consensus positions and releases."""

import numpy as np
import pytest

from linkrank.operators.components import connected_components
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.operators.positions import borda_consensus
from linkrank.operators.ranking import preference_shares, rank_params, run_pagerank
from linkrank.plans.publish import publish_ranking

EDGE = "graph_id bigint, src bigint, dst bigint, weight double"
VECTOR = "graph_id bigint, id bigint, value double"
CELLS = [(0, 1, 1.0), (0, 2, 3.0), (1, 2, -2.0), (2, 0, 1.0), (2, 3, 1.0), (4, 4, 1.0)]


def _nodes(spark, graphs):
    return spark.createDataFrame([(g, i) for g, n in graphs.items() for i in range(n)], "graph_id bigint, id bigint")


def test_components_of_long_chains_and_stars(spark):
    chain = [(1, (i * 37) % 101, ((i + 1) * 37) % 101, 0.0) for i in range(100)]
    star = [(2, 5, i, 1.0) for i in range(6, 40)] + [(2, 0, 1, 1.0), (2, 3, 3, 1.0)]
    found = connected_components(spark.createDataFrame(chain + star, EDGE), _nodes(spark, {1: 102, 2: 40})).collect()
    expected = {(1, i): (0, 101) for i in range(101)} | {(1, 101): (101, 1)}
    expected |= {(2, i): (5, 35) for i in range(5, 40)} | {(2, 0): (0, 2), (2, 1): (0, 2)} | {(2, i): (i, 1) for i in (2, 3, 4)}
    assert {(r.graph_id, r.id): (r.component, r["size"]) for r in found} == expected


@pytest.mark.parametrize("most", [100, 4])
def test_hubs_and_authorities(spark, most):
    edges = spark.createDataFrame([(1, *c) for c in CELLS] + [(2, 0, 1, 0.0)], EDGE)
    found = hubs_and_authorities(edges, _nodes(spark, {1: 6, 2: 2}), max_iter=most).toPandas().sort_values("id")
    weights = np.zeros((6, 6))
    for src, dst, weight in CELLS:
        weights[src, dst] = abs(weight)
    hub, authority = np.full(6, 1 / 6), np.zeros(6)
    for step in range(1, most + 1):
        before = hub, authority
        authority = weights.T @ hub / (weights.T @ hub).sum()
        hub = weights @ authority / (weights @ authority).sum()
        if step % 3 == 0 and abs(hub - before[0]).sum() + abs(authority - before[1]).sum() < 1e-6:
            break
    assert set(found.graph_id) == {1} and set(found.iterations) == {step}
    assert found.hub.to_numpy() == pytest.approx(hub, abs=1e-12)
    assert found.authority.to_numpy() == pytest.approx(authority, abs=1e-12)


def test_teleporting_rank_follows_preferences(spark):
    nodes = _nodes(spark, {1: 4, 2: 3})
    wanted = [(1, 0, 2.0), (1, 3, 6.0), (1, 1, -5.0), (1, 2, float("nan")), (1, 99, 7.0), (2, 0, None)]
    shares = preference_shares(spark.createDataFrame(wanted, VECTOR), nodes)
    assert {(r.graph_id, r.id): r.value for r in shares.collect()} == {(1, 0): 0.25, (1, 3): 0.75}
    edges = spark.createDataFrame([(1, 0, 1, 1.0), (1, 1, 2, 1.0)], EDGE)
    run = run_pagerank(edges, nodes, rank_params(shares, max_iter=2, tol=None), shares=shares)
    ranks, share = np.full(4, 0.25), np.array([0.25, 0, 0, 0.75])
    for _ in range(2):
        sent = np.array([0, ranks[0], ranks[1], 0])
        ranks = 0.85 * sent + (0.85 * (ranks[2] + ranks[3]) + 0.15) * share
    assert [r["rank"] for r in sorted(run.ranks.collect(), key=lambda r: r.id)] == pytest.approx(ranks, abs=1e-15)


def test_consensus_positions(spark):
    values = {
        "first": {0: 3.0, 1: 3.0000000001, 2: float("inf"), 3: -1.0, 9: 5.0},
        "second": {0: 1.0, 2: 4.0, 3: None},
    }
    rankings = {n: spark.createDataFrame([(1, i, v) for i, v in vs.items()], VECTOR) for n, vs in values.items()}
    found = {r.id: tuple(r)[2:] for r in borda_consensus(rankings, _nodes(spark, {1: 5, 2: 2})).where("graph_id = 1").collect()}
    # By the first ranking 3 < (2, 4) < (0, 1), by the second (1, 3, 4) < 0 < 2.
    assert found == {
        0: (3.5, 3.0, 6.5, 1), 1: (3.5, 1.0, 4.5, 3), 2: (1.5, 4.0, 5.5, 2), 3: (0.0, 1.0, 1.0, 5), 4: (1.5, 1.0, 2.5, 4),
    }


def test_a_release_has_labels_and_changes(spark, tmp_path):
    nodes = spark.createDataFrame([(1, 0, " a "), (1, 0, " a "), (1, 1, None), (2, 0, "b")], "graph_id bigint, node_id bigint, label string")
    graphs = spark.createDataFrame([(1, 0.85, 5, None, 1, 1), (2, 1.5, 5, None, 1, 1)], "graph_id bigint, alpha double, max_iter int, tol double, check_every int, block_size int")
    nodes_set = nodes.selectExpr("graph_id", "node_id as id").distinct()
    edges = spark.createDataFrame([(1, 0, 1, 1.0), (1, 1, 0, 1.0)], EDGE)
    for previous in (0.25, 0.75):
        before = spark.createDataFrame([(1, 0, previous)], VECTOR)
        release = publish_ranking(edges, nodes, nodes_set, graphs, before, str(tmp_path))
        rows = sorted(map(tuple, release.collect()))
        assert rows == [(1, 0, "a", 0.5, 5, previous, 0.5 - previous), (1, 1, None, 0.5, 5, None, None)]
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejected_graphs").collect()} == {(2, False, "alpha")}
