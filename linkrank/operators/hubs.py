"""Hub and authority scores (HITS) of many graphs at once.

With ``u(i, j) = |w(i, j)|``, a step sets ``authority(j) = sum_i u(i, j) hub(i)`` and then
``hub(i) = sum_j u(i, j) authority(j)``, each divided by its total in the graph.  Scaling a
vector scales all that follows, so for graphs that are spread over all tasks the division waits
until the next check of convergence, and the steps up to it run as one plan.  Graphs of up to
``WHOLE_GRAPH`` nodes and cells are taken whole, each by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ScratchTables, join_per_graph
from .matrix import transpose
from .products import spread_matrix
from .ranking import CHECK_EVERY, MAX_ITER, TOL
from .whole_graphs import by_size

SCORED = "graph_id bigint, id bigint, hub double, authority double, iterations int"
SCORES = ["authority", "hub", "authority_before", "hub_before"]


def _side_by_side(vectors: dict[str, DataFrame]) -> DataFrame:
    """One row per ``graph_id, id`` with each vector's value in a column of its name, 0 if absent."""
    rows = None
    for name, vector in vectors.items():
        one = vector.select("graph_id", "id", *[F.col("value").alias(n) if n == name else F.lit(0.0).alias(n) for n in vectors])
        rows = one if rows is None else rows.unionByName(one)
    return rows.groupBy("graph_id", "id").agg(*[F.sum(n).alias(n) for n in vectors])


def _scored(nodes: pa.Table, cells: pa.Table, max_iter: int, tol: float, check_every: int) -> pa.Table:
    """Scores of a whole graph."""
    ids = np.sort(nodes["id"].to_numpy())
    src, dst = (np.searchsorted(ids, cells[end].to_numpy()) for end in ("src", "dst"))
    weight = cells["weight"].to_numpy() / cells["weight"].to_numpy().max()
    hub, authority, step, change = np.full(len(ids), 1 / len(ids)), np.zeros(len(ids)), 0, np.inf
    while step < max_iter and not (step % check_every == 0 and change < tol):
        step, before = step + 1, (hub, authority)
        authority = np.bincount(dst, weight * hub[src], len(ids))
        authority /= authority.sum()
        hub = np.bincount(src, weight * authority[dst], len(ids))
        hub /= hub.sum()
        change = np.abs(hub - before[0]).sum() + np.abs(authority - before[1]).sum()
    steps = pa.array(np.full(len(ids), step, np.int32))
    return pa.table({"graph_id": pa.repeat(nodes["graph_id"][0], len(ids)), "id": ids, "hub": hub, "authority": authority, "iterations": steps})


def hubs_and_authorities(
    edges: DataFrame, nodes_set: DataFrame, *, max_iter: int = MAX_ITER, tol: float = TOL, check_every: int = CHECK_EVERY
) -> DataFrame:
    """``graph_id, id, hub, authority, iterations`` of all nodes of graphs with a non-zero cell.

    A graph stops after the first step divisible by ``check_every`` whose changes of both
    scores sum to less than ``tol``, or after ``max_iter`` steps.
    """
    scratch = ScratchTables(edges.sparkSession, "hubs")
    cells = edges.where("weight != 0").withColumn("weight", F.abs("weight"))
    with_cells = scratch.put(cells.select("graph_id").distinct())
    graph_count = with_cells.count()
    nodes_set = join_per_graph(nodes_set, with_cells, graph_count, "left_semi")
    whole, spread = by_size(scratch, nodes_set, cells)
    nodes_of_whole, cells_of_whole = (join_per_graph(rows, whole, graph_count, "left_semi") for rows in (nodes_set, cells))
    scores_of_whole = scratch.put(
        nodes_of_whole.groupBy("graph_id")
        .cogroup(cells_of_whole.groupBy("graph_id"))
        .applyInArrow(lambda nodes, cells: _scored(nodes, cells, max_iter, tol, check_every), SCORED)
    )
    if spread.isEmpty():
        return scores_of_whole
    nodes_set, cells = (join_per_graph(rows, spread, graph_count, "left_semi") for rows in (nodes_set, cells))
    largest = scratch.put(cells.groupBy("graph_id").agg(F.max("weight").alias("_largest")))
    graph_count = active = largest.count()
    # Weights of at most 1 keep the undivided scores between two checks within range.
    cells = join_per_graph(cells, largest, graph_count).selectExpr("graph_id", "src", "dst", "weight / _largest as weight")
    to_targets = spread_matrix(cells)
    to_sources = spread_matrix(transpose(cells))
    hub = nodes_set.select("graph_id", "id", F.lit(1.0).alias("value"))
    step, finished = 0, []
    while active:
        steps = min(check_every, max_iter - step)
        step += steps
        authority, in_memory = None, []
        for _ in range(steps):
            before = authority, hub
            authority = to_targets.product(hub).persist(StorageLevel.MEMORY_AND_DISK)
            hub = to_sources.product(authority).persist(StorageLevel.MEMORY_AND_DISK)
            in_memory += [authority, hub]
        vectors = [authority, hub, before[0] if steps > 1 else authority, before[1] if steps > 1 else hub]
        scores = scratch.put(_side_by_side(dict(zip(SCORES, vectors))))
        for kept in in_memory:
            kept.unpersist()
        totals = scratch.put(scores.groupBy("graph_id").agg(*[F.sum(n).alias(f"_{n}") for n in SCORES]))
        scores = join_per_graph(scores, totals, graph_count).select("graph_id", "id", *[F.expr(f"{n} / _{n}").alias(n) for n in SCORES])
        change = F.expr("sum(abs(authority - authority_before) + abs(hub - hub_before))")
        # With a single step since the last check there is no earlier score, but that is the last step.
        done = F.lit(step >= max_iter) | (change < tol)
        status = scratch.put(scores.groupBy("graph_id").agg(done.alias("done")))
        ended = join_per_graph(scores, status.where("done").select("graph_id"), graph_count, "left_semi")
        finished.append(scratch.put(ended.select("graph_id", "id", "hub", "authority", F.lit(step).alias("iterations"))))
        running = status.where("not done").select("graph_id")
        active = running.count()
        hub = join_per_graph(scores.selectExpr("graph_id", "id", "hub as value"), running, graph_count, "left_semi")
    to_targets.release()
    to_sources.release()
    found = finished[0]
    for more in finished[1:]:
        found = found.unionByName(more)
    stops = found.groupBy("graph_id").agg(F.max("iterations").alias("iterations"))
    nodes = join_per_graph(nodes_set, stops, graph_count)
    scores = nodes.join(found.drop("iterations"), ["graph_id", "id"], "left").selectExpr(
        "graph_id", "id", "coalesce(hub, 0D) as hub", "coalesce(authority, 0D) as authority", "iterations"
    )
    return scores.unionByName(scores_of_whole)
