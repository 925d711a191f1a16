"""Single ranking steps worked by hand, hot keys, and whole rankings against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank import session
from linkrank.operators import edges as E
from linkrank.operators import matrix as M
from linkrank.operators import ranking as R
from linkrank.plans import jobs

EDGE = "graph_id bigint, src bigint, dst bigint, weight double"
VECTOR = "graph_id bigint, id bigint, value double"
CELLS = [(1, 0, 1, 1.0), (1, 0, 2, 3.0), (1, 1, 2, 2.0), (1, 2, 0, 1.0), (1, 2, 3, 1.0)]
# From 1/4 each: node 3 dangles, so every node gets (0.85 / 4 + 0.15) / 4 = 0.090625.
RECEIVED = {0: 0.125, 1: 0.0625, 2: 0.4375, 3: 0.125}
AFTER_ONE_STEP = {0: 0.196875, 1: 0.14375, 2: 0.4625, 3: 0.196875}
HUB = 300


@pytest.fixture
def small(spark):
    nodes = spark.createDataFrame([(1, i) for i in range(4)], "graph_id bigint, id bigint")
    return R.prepare_graph(spark.createDataFrame(CELLS, EDGE), nodes, persist=False), R.rank_params(nodes)


@pytest.fixture
def hub(spark, monkeypatch):
    """Node 0 sends to and receives from every other node, and counts as hot."""
    monkeypatch.setattr(session, "HOT_ROWS", 2)
    cells = [(1, 0, i, float(i)) for i in range(1, HUB)] + [(1, i, 0, 2.0) for i in range(1, HUB)]
    return spark.createDataFrame(cells, EDGE).repartition(8)


@pytest.mark.parametrize("most_broadcast", [session.MAX_BROADCAST_GRAPHS, 0])
def test_one_step(small, monkeypatch, most_broadcast):
    monkeypatch.setattr(session, "MAX_BROADCAST_GRAPHS", most_broadcast)
    ranks = {r.id: r["rank"] for r in R.pagerank_step(*small).collect()}
    assert ranks == pytest.approx(AFTER_ONE_STEP)


def test_apply_damping(spark, small):
    received = spark.createDataFrame([(1, i, v) for i, v in RECEIVED.items()], VECTOR)
    ranks = spark.createDataFrame([(1, i, 0.25) for i in range(4)], VECTOR)
    damped = R.apply_damping(received, ranks, *small)
    assert {r.id: r.value for r in damped.collect()} == pytest.approx(AFTER_ONE_STEP)


def test_hot_source_is_normalised_over_several_tasks(hub):
    rows = M.transition_matrix(hub).withColumn("task", F.spark_partition_id()).collect()
    total = HUB * (HUB - 1) / 2
    expected = {(0, i): i / total for i in range(1, HUB)} | {(i, 0): 1.0 for i in range(1, HUB)}
    assert len(rows) == len(expected)
    assert {(r.src, r.dst): r.weight for r in rows} == pytest.approx(expected)
    assert len({r.task for r in rows if r.src == 0}) > 1


def test_hot_target_in_products_and_endpoint_checks(spark, hub):
    x = spark.createDataFrame([(1, 0, 3.0), (1, 5, 1.0)], VECTOR)
    product = {r.id: r.value for r in M.matvec(hub, x).collect()}
    assert product == {0: 5.0} | {i: 6.0 for i in range(1, HUB)}
    divided = {(r.src, r.dst): r.weight for r in M.divide_rows(hub, x).collect()}
    assert len(divided) == 2 * (HUB - 1)
    assert (divided[0, 6], divided[5, 0], divided[6, 0]) == (2.0, 2.0, 2.0)
    nodes = spark.createDataFrame([(1, i) for i in range(HUB) if i != 7], "graph_id bigint, id bigint")
    rows = E.mark_known_endpoints(hub, nodes).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 2 * (HUB - 1)
    assert {(r.src, r.dst) for r in rows if not r.known} == {(0, 7), (7, 0)}


def _ranks(cells, ids):
    """Ranks after 300 dense products."""
    place = {node: i for i, node in enumerate(ids)}
    weights = np.zeros((len(ids), len(ids)))
    for src, dst, weight in cells:
        weights[place[src], place[dst]] = weight
    sums = np.abs(weights).sum(1)
    sent = np.divide(weights, sums[:, None], out=np.zeros_like(weights), where=sums[:, None] > 0)
    ranks = np.full(len(ids), 1 / len(ids))
    for _ in range(300):
        ranks = 0.85 * ranks @ sent + (0.85 * ranks[sums == 0].sum() + 0.15) / len(ids)
    return dict(zip(ids, ranks))


def test_ranks_after_updates(spark, tables_dir):
    found = jobs.pagerank_after_updates(spark, tables_dir).toPandas()
    merged = jobs.merge_cell_updates(spark, tables_dir).toPandas()
    assert len(found)
    for graph, ranks in found.groupby("graph_id"):
        cells = merged[merged.graph_id == graph][["src", "dst", "weight"]].itertuples(index=False)
        expected = _ranks(cells, ranks["id"].tolist())
        assert sum(abs(expected[i] - r) for i, r in zip(ranks["id"], ranks["rank"])) < 10 * jobs.REFRESH_TOL


def test_supply_ranks(spark, tables_dir):
    found = jobs.supply_rank(spark, tables_dir).toPandas()
    lines = spark.read.parquet(f"{tables_dir}/lineitem.parquet").select("l_partkey", "l_suppkey", "l_quantity").toPandas()
    parts = spark.read.parquet(f"{tables_dir}/part.parquet").count()
    sums = lines.astype({"l_quantity": float}).groupby(["l_partkey", "l_suppkey"]).l_quantity.sum()
    cells = [(part, parts + supplier, quantity) for (part, supplier), quantity in sums.items()]
    expected = _ranks(cells, found["id"].tolist())
    assert sum(abs(expected[i] - r) for i, r in zip(found["id"], found["rank"])) < 1e-5


def test_a_step_shuffles_contributions_only(spark, monkeypatch):
    nodes = spark.range(400).selectExpr("id % 2 as graph_id", "id")
    edges = nodes.selectExpr("graph_id", "id as src", "(id * 7 + 2) % 400 as dst", "1D as weight")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        prepared = R.prepare_graph(edges, nodes)
        graphs = R.rank_params(nodes).join(prepared.sizes, "graph_id")
        state = R._resident(R.start_state(prepared, graphs))
        held = R._held_by_dangling(state).cache()
        new = R._advance(prepared.matrix, state, graphs.cache(), held, 2)
        new.count()
        plan = new._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        prepared.release()
    shuffles = [line for line in plan.split("\n") if " Exchange " in line]
    assert len([line for line in shuffles if "graph_id" in line and ", id" in line]) == 1, plan


def test_steps_prepare_only_the_graphs_asked_for(spark, monkeypatch):
    nodes = spark.createDataFrame([(g, i) for g in (1, 2) for i in range(3)], "graph_id long, id long")
    edges = spark.createDataFrame([(1, 0, 1, 2.0), (2, 0, 1, 2.0), (2, 1, 2, 1.0)], EDGE)
    monkeypatch.setattr(jobs, "_edges", lambda *_: edges)
    monkeypatch.setattr(jobs, "_nodes_set", lambda *_: nodes)
    prepared = jobs._prepared(spark, "", R.rank_params(nodes.where("graph_id = 2")))
    assert {r.graph_id for r in prepared.nodes.collect()} == {2} and prepared.nodes.count() == 3
    assert sorted((r.src, r.dst, r.weight) for r in prepared.matrix.cells.collect()) == [(0, 1, 1.0), (1, 2, 1.0)]
