"""PageRank on small hand-built graphs against exact fixed points and worked steps."""

from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F

from linkrank.operators import ranking as R

ALPHA = 0.85

WEIGHTED = [(0, 1, 1.0), (0, 2, 3.0), (1, 2, 2.0), (2, 0, 1.0), (2, 3, 1.0)]

# name: (N, edges, exact ranks in id order)
FIXED_POINTS = {
    "cycle": (4, [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 0, 1.0)], [Q(1, 4)] * 4),
    "weighted": (4, WEIGHTED, [Q(1429, 5818), Q(1651, 11636), Q(4269, 11636), Q(1429, 5818)]),
    "chain": (4, [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0)],
              [Q(8000, 68873), Q(14800, 68873), Q(2940, 9839), Q(25493, 68873)]),
    "sink_block": (4, [(0, 1, 1.0), (0, 2, 1.0), (1, 0, 1.0), (1, 3, 1.0)], [Q(1, 4)] * 4),
    "source_block": (4, [(0, 2, 1.0), (1, 3, 1.0), (2, 3, 1.0), (3, 2, 1.0)],
                     [Q(3, 80), Q(3, 80), Q(37, 80), Q(37, 80)]),
    "ragged": (5, [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0), (4, 0, 1.0)], [Q(1, 5)] * 5),
    "isolated": (3, [(0, 0, 1.0), (0, 1, 1.0), (1, 0, 1.0)], [Q(1480, 2451), Q(800, 2451), Q(3, 43)]),
    "zero_weight": (2, [(0, 1, 1.0), (1, 0, 0.0)], [Q(20, 57), Q(37, 57)]),
    "negative": (3, [(0, 1, 3.0), (0, 2, -1.0), (1, 0, 1.0), (2, 0, 1.0)],
                 [Q(108, 511), Q(472, 2555), Q(13, 2555)]),
    "no_edges": (3, [], [Q(1, 3)] * 3),
}


def _graph(spark, gid, n, edges):
    e = spark.createDataFrame([(gid, s, d, w) for s, d, w in edges], "graph_id bigint, src bigint, dst bigint, weight double")
    nodes = spark.createDataFrame([(gid, i) for i in range(n)], "graph_id bigint, id bigint")
    return e, nodes


def _all_graphs(spark):
    edges, nodes = None, None
    for gid, (name, (n, es, _)) in enumerate(FIXED_POINTS.items()):
        e, ns = _graph(spark, gid, n, es)
        edges = e if edges is None else edges.unionByName(e)
        nodes = ns if nodes is None else nodes.unionByName(ns)
    return edges, nodes


def test_all_fixed_points_in_one_run(spark):
    edges, nodes = _all_graphs(spark)
    tol = 1e-10
    params = R.rank_params(nodes, alpha=ALPHA, max_iter=400, tol=tol, check_every=1)
    ranks = {(r.graph_id, r.id): r.rank for r in R.run_pagerank(edges, nodes, params).ranks.collect()}
    bound = tol * ALPHA / (1 - ALPHA) + 1e-12
    for gid, (name, (n, _, exact)) in enumerate(FIXED_POINTS.items()):
        got = [ranks[(gid, i)] for i in range(n)]
        err = sum(abs(g - float(x)) for g, x in zip(got, exact))
        assert err <= bound, (name, got, [float(x) for x in exact])


def test_worked_example_steps_and_trace(spark):
    e, n = _graph(spark, 7, 4, WEIGHTED)
    params = R.rank_params(n, alpha=ALPHA, max_iter=3, tol=None)
    run = R.run_pagerank(e, n, params)
    ranks = sorted((r.id, r.rank) for r in run.ranks.collect())
    expected = [0.23511669921875, 0.1547568359375, 0.375009765625, 0.23511669921875]
    assert [r for _, r in ranks] == pytest.approx(expected, abs=1e-15)
    trace = sorted((t.iteration, t.residual, t.dangling_mass) for t in run.trace.collect())
    assert [t[0] for t in trace] == [1, 2, 3]
    assert [t[1] for t in trace] == pytest.approx([0.425, 0.31609375, 0.163126953125], abs=1e-15)
    assert [t[2] for t in trace] == pytest.approx([0.196875, 0.2758984375, 0.23511669921875], abs=1e-15)


@pytest.mark.parametrize("tol,check_every,stop", [(1e-6, 3, 18), (1e-6, 1, 17), (1e-4, 10, 20)])
def test_stopping_iteration(spark, tol, check_every, stop):
    e, n = _graph(spark, 1, 4, WEIGHTED)
    params = R.rank_params(n, alpha=ALPHA, max_iter=100, tol=tol, check_every=check_every)
    its = {r.iterations for r in R.run_pagerank(e, n, params).ranks.collect()}
    assert its == {stop}


def test_graphs_stop_independently_and_snapshots(spark):
    edges, nodes = _all_graphs(spark)
    params = R.rank_params(nodes, alpha=ALPHA, max_iter=30, tol=1e-6, check_every=3)
    run = R.run_pagerank(edges, nodes, params, keep_snapshots=True)
    its = {r.graph_id: r.iterations for r in run.ranks.select("graph_id", "iterations").distinct().collect()}
    names = list(FIXED_POINTS)
    assert its[names.index("no_edges")] == 3
    assert its[names.index("cycle")] == 3
    trace = run.trace.groupBy("graph_id").agg(F.max("iteration").alias("m")).collect()
    assert {r.graph_id: r.m for r in trace} == its
    snaps = run.snapshots.groupBy("graph_id", "iteration").count().collect()
    for r in snaps:
        assert r.iteration % 3 == 0 and r.iteration <= its[r.graph_id]


def test_restart_gives_same_ranks(spark, tmp_path):
    e, n = _graph(spark, 1, 4, WEIGHTED)
    params = R.rank_params(n, alpha=ALPHA, max_iter=100, tol=1e-6, check_every=3)
    straight = {r.id: (r.rank, r.iterations) for r in R.run_pagerank(e, n, params).ranks.collect()}
    save = str(tmp_path / "save")
    first = R.run_pagerank(e, n, params, save_dir=save, stop_after=7)
    assert not first.complete
    second = R.run_pagerank(e, n, params, save_dir=save)
    assert second.complete
    resumed = {r.id: (r.rank, r.iterations) for r in second.ranks.collect()}
    assert resumed.keys() == straight.keys()
    for k in straight:
        assert resumed[k][1] == straight[k][1]
        assert resumed[k][0] == pytest.approx(straight[k][0], abs=1e-15)
    steps = sorted(t.iteration for t in second.trace.collect())
    assert steps == list(range(1, straight[0][1] + 1))


def test_warm_start_from_fixed_point_stops_at_first_check(spark):
    e, n = _graph(spark, 1, 4, WEIGHTED)
    exact = FIXED_POINTS["weighted"][2]
    start = spark.createDataFrame([(1, i, float(x)) for i, x in enumerate(exact)], "graph_id bigint, id bigint, value double")
    params = R.rank_params(n, alpha=ALPHA, max_iter=100, tol=1e-6, check_every=3)
    its = {r.iterations for r in R.run_pagerank(e, n, params, start=start).ranks.collect()}
    assert its == {3}


def test_relabelling_permutes_ranks(spark):
    n, es, _ = FIXED_POINTS["weighted"]
    perm = {0: 30, 1: 10, 2: 20, 3: 0}
    e1, n1 = _graph(spark, 1, n, es)
    e2 = spark.createDataFrame([(2, perm[s], perm[d], w) for s, d, w in es], "graph_id bigint, src bigint, dst bigint, weight double")
    n2 = spark.createDataFrame([(2, perm[i]) for i in range(n)], "graph_id bigint, id bigint")
    params = R.rank_params(n1.unionByName(n2), alpha=ALPHA, max_iter=20, tol=None)
    ranks = {(r.graph_id, r.id): r.rank for r in R.run_pagerank(e1.unionByName(e2), n1.unionByName(n2), params).ranks.collect()}
    for i in range(n):
        assert ranks[(2, perm[i])] == pytest.approx(ranks[(1, i)], abs=1e-15)


def test_hot_source_is_salted_and_ranks_unchanged(spark):
    import numpy as np

    n = 300
    star = [(0, j, float(1 + j % 5)) for j in range(1, n)]
    rest = [(j, (j * 7) % n, 1.0) for j in range(1, n, 3)]
    es = star + rest
    e, nodes = _graph(spark, 4, n, es)
    prepared = R.prepare_graph(e, nodes)
    try:
        assert [r.src for r in prepared.matrix.hot.collect()] == [0]
        salts = {r.salt for r in prepared.matrix.cells.where("src = 0").select("salt").distinct().collect()}
        assert len(salts) > 1
    finally:
        prepared.release()
    params = R.rank_params(nodes, alpha=ALPHA, max_iter=30, tol=None)
    got = {r.id: r.rank for r in R.run_pagerank(e, nodes, params).ranks.collect()}
    p = np.zeros((n, n))
    out = {}
    for s, d, w in es:
        out[s] = out.get(s, 0.0) + abs(w)
    for s, d, w in es:
        p[s, d] += w / out[s]
    dangling = np.array([i not in out for i in range(n)])
    r = np.full(n, 1.0 / n)
    for _ in range(30):
        r = ALPHA * (p.T @ r) + (ALPHA * r[dangling].sum() + 1 - ALPHA) / n
    assert max(abs(got[i] - r[i]) for i in range(n)) < 1e-14
