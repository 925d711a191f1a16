"""Rankings of graphs that one task takes whole, against those spread over all tasks."""

import pytest

from linkrank.operators import ranking as R
from linkrank.operators import whole_graphs as W
from linkrank.operators.components import connected_components
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.operators.numbering import number_nodes, renumber_edges

NODES = "graph_id bigint, id bigint"
CELLS = [(1, i, (i * i + 1) % 30, 1.0 + i % 3) for i in range(25)] + [(2, 0, 1, 2.0), (2, 1, 0, -1.0), (2, 1, 2, 0.0)]


@pytest.fixture
def graphs(spark):
    nodes = spark.createDataFrame([(1, i) for i in range(30)] + [(2, i) for i in range(4)] + [(3, 7)], NODES)
    return spark.createDataFrame(CELLS, "graph_id bigint, src bigint, dst bigint, weight double"), nodes


def _found(run):
    tables = (run.ranks, run.trace, run.snapshots)
    keys = (["graph_id", "id", "iterations"], ["graph_id", "iteration"], ["graph_id", "iteration", "id"])
    return [{tuple(r[k] for k in key): [v for c, v in r.asDict().items() if c not in key] for r in table.collect()} for table, key in zip(tables, keys)]


def test_whole_and_spread_graphs_agree(graphs, monkeypatch):
    params = R.rank_params(graphs[1], tol=1e-3)
    whole = _found(R.run_pagerank(*graphs, params, keep_snapshots=True))
    monkeypatch.setattr(W, "WHOLE_GRAPH", 10)  # graph 1 is above it, the others are not
    mixed = _found(R.run_pagerank(*graphs, params, keep_snapshots=True))
    for one, other in zip(whole, mixed):
        assert one.keys() == other.keys()
        assert [one[k] for k in one] == [pytest.approx(other[k], abs=1e-14) for k in one]


def test_many_steps_take_few_jobs(spark, graphs):
    context = spark.sparkContext
    context.setJobGroup("ranking-of-small-graphs", "")
    try:
        run = R.run_pagerank(*graphs, R.rank_params(graphs[1], tol=None))
        jobs = len(context.statusTracker().getJobIdsForGroup("ranking-of-small-graphs"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert run.steps == 100 and run.trace.count() == 300
    assert jobs < 100


def test_rounds_leave_the_cells_in_place(graphs, monkeypatch):
    plans, add = [], W.Rounds.add

    def planned(rounds, rows, step):
        if step:
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return add(rounds, rows, step)

    monkeypatch.setattr(W.Rounds, "add", planned)
    R.run_pagerank(*graphs, R.rank_params(graphs[1]), keep_snapshots=True)
    assert plans
    for plan in plans:
        above_cells, _ = plan.split("InMemoryRelation", 1)
        assert "Exchange" not in above_cells


def test_renumbered_cells_move_once(spark, graphs, monkeypatch):
    """Ids 10 apart; a cell to no node drops out."""
    nodes = graphs[1].selectExpr("graph_id", "id * 10 - 50 as id")
    cells = graphs[0].selectExpr("graph_id", "src * 10 - 50 as src", "dst * 10 - 50 as dst", "weight")
    cells = cells.unionByName(spark.createDataFrame([(2, -50, 3, 1.0), (4, 1, 1, 1.0)], cells.schema))
    numbers = number_nodes(nodes)
    whole = renumber_edges(cells, numbers)
    assert "Join" not in whole._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, whole.collect())) == sorted(CELLS)
    monkeypatch.setattr(W, "WHOLE_GRAPH", 10)
    assert sorted(map(tuple, renumber_edges(cells, numbers).collect())) == sorted(CELLS)


def test_components_take_few_jobs(spark):
    """A chain whose ids jump about."""
    chain = spark.range(3000).selectExpr("1L as graph_id", "id * 7919 % 3001 as src", "(id + 1) * 7919 % 3001 as dst", "0D as weight")
    context = spark.sparkContext
    context.setJobGroup("components-of-a-chain", "")
    try:
        found = connected_components(chain, spark.range(3001).selectExpr("1L as graph_id", "id")).collect()
        jobs = len(context.statusTracker().getJobIdsForGroup("components-of-a-chain"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.component, r.size) for r in found} == {(0, 3001)}
    assert jobs < 20


def test_more_steps_take_no_more_jobs(spark, graphs):
    context = spark.sparkContext

    def jobs_of(steps):
        context.setJobGroup(f"steps-{steps}", "ranking")
        R.run_pagerank(*graphs, R.rank_params(graphs[1], max_iter=steps, tol=None)).ranks.collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(f"steps-{steps}"))

    assert jobs_of(60) == jobs_of(6) > 0
