"""Weighted PageRank by power iteration, for many graphs in one distributed loop.

For a graph with node set of size ``N``, cells ``w(i, j)`` and damping ``a``::

    out(i)  = sum_j |w(i, j)|              cells of rows with out(i) = 0 are dropped
    P(i, j) = w(i, j) / out(i)
    D       = nodes with no remaining cells (dangling)
    r'(j)   = a * sum_i P(i, j) r(i) + (a * d(r) + 1 - a) / N,   d(r) = sum_{i in D} r(i)
    residual_k = sum_j |r_k(j) - r_(k-1)(j)|

A graph stops after the first step ``k`` with ``k % check_every == 0`` and
``residual_k < tol`` (never when ``tol`` is null), or after ``max_iter`` steps.

With preferences, ``1 / N`` in the last term becomes the node's share ``v(j)`` of them.

Graphs of up to ``WHOLE_GRAPH`` nodes and cells are each taken through all steps by one task
(see :mod:`linkrank.operators.whole_graphs`).  Larger ones are spread over all tasks.

Physical plan of one step of these (``_advance``):

* ``P`` and the rank state stay in memory, partitioned by node, so neither is shuffled
  (see :mod:`linkrank.operators.products`); only with hot sources the state is.  The one
  shuffle is that of the partially aggregated contributions.
* A left join keeps every node, also those without in-edges.
* Each step writes one small row per graph: its residual, and the rank that dangling nodes
  hold.  The next step's teleport share, the stopping rule and the trace come from these rows,
  which are broadcast up to a checked number of graphs (see :func:`linkrank.session.join_per_graph`).

The state is checkpointed every ``DURABLE_EVERY`` steps, which cuts its lineage; a lost executor
costs the steps since then at most.  As checkpointed rows don't tell how they are partitioned, they
are dealt out and kept in memory once more, so that the joins of the next step need not do it.
``P`` and the state hold the graphs of ``params`` only.  Graphs that stop leave the loop: their
ranks are written, and ``P`` is kept without them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import ScratchTables, join_per_graph, reliable_checkpoint, shuffle_partitions
from .matrix import row_l1_sums, transition_matrix
from .products import SpreadMatrix, spread_matrix
from .whole_graphs import by_size, rank_whole_graphs

# Defaults of the ranking job: damping, step limit, L1 tolerance, check interval.
ALPHA = 0.85
MAX_ITER = 100
TOL = 1e-6
CHECK_EVERY = 3

# Steps between two checkpoints of the state.  Each names its predecessor twice, so plans double with every step.
DURABLE_EVERY = 3

# share is the part of the teleporting rank that a node receives.
STATE_COLUMNS = ["graph_id", "id", "dangling", "share", "rank"]
PARAM_COLUMNS = ["graph_id", "n", "alpha", "max_iter", "tol", "check_every"]


def initial_ranks(nodes_set: DataFrame) -> DataFrame:
    """Every node of every graph gets ``1 / N`` of its graph."""
    w = nodes_set.groupBy("graph_id").agg(F.count(F.lit(1)).alias("_n"))
    return nodes_set.join(w, "graph_id").select(
        "graph_id", "id", (F.lit(1.0) / F.col("_n")).alias("rank")
    )


def node_out_weights(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Per node: ``out_weight`` (null without cells) and ``dangling`` (no positive row sum)."""
    out = row_l1_sums(edges).select("graph_id", F.col("src").alias("id"), "out_weight")
    return nodes_set.join(out, ["graph_id", "id"], "left").select(
        "graph_id",
        "id",
        "out_weight",
        (F.coalesce(F.col("out_weight"), F.lit(0.0)) == 0).alias("dangling"),
    )


def dangling_nodes(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Nodes with no cell as source, or whose cells all have weight zero."""
    positive = (
        row_l1_sums(edges)
        .where(F.col("out_weight") > 0)
        .select("graph_id", F.col("src").alias("id"))
    )
    return nodes_set.join(positive, ["graph_id", "id"], "left_anti").select("graph_id", "id")


def dangling_mass(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Per graph: number of dangling nodes and the start rank they hold (``count / N``)."""
    flags = node_out_weights(edges, nodes_set)
    return flags.groupBy("graph_id").agg(
        F.count(F.when(F.col("dangling"), 1)).alias("dangling"),
        (F.count(F.when(F.col("dangling"), 1)) / F.count(F.lit(1))).alias("mass"),
    )


def rank_params(
    graph_ids: DataFrame,
    alpha: float = ALPHA,
    max_iter: int = MAX_ITER,
    tol: float | None = TOL,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """The same ranking parameters for every graph in ``graph_ids``."""
    return graph_ids.select("graph_id").distinct().select(
        "graph_id",
        F.lit(float(alpha)).alias("alpha"),
        F.lit(int(max_iter)).alias("max_iter"),
        F.lit(tol).cast("double").alias("tol"),
        F.lit(int(check_every)).alias("check_every"),
    )


@dataclass
class PreparedGraphs:
    """Reusable ranking inputs.

    ``matrix`` is ``P``; ``nodes`` holds ``graph_id, id, out_weight, dangling``; ``sizes``
    holds ``graph_id, n``.
    """

    matrix: SpreadMatrix
    nodes: DataFrame
    sizes: DataFrame

    def release(self) -> None:
        self.matrix.release()


def prepare_graph(edges: DataFrame, nodes_set: DataFrame, persist: bool = True) -> PreparedGraphs:
    """Build ``P`` and per-node dangling flags; with ``persist`` ``P`` is kept for many steps."""
    p = transition_matrix(edges)
    return PreparedGraphs(
        matrix=spread_matrix(p) if persist else SpreadMatrix(p),
        nodes=node_out_weights(edges, nodes_set),
        sizes=nodes_set.groupBy("graph_id").agg(F.count(F.lit(1)).alias("n")),
    )


def preference_shares(preferences: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """``graph_id, id, value``: positive preferences of nodes, divided by their sum in the graph.

    ``preferences`` has one ``value`` per ``graph_id, id``; null, negative and non-finite
    values and ids outside the node set count as 0.  Graphs without a positive one have no rows.
    """
    positive = preferences.where("value > 0 and value < double('infinity')").join(
        nodes_set, ["graph_id", "id"], "left_semi"
    )
    sums = positive.groupBy("graph_id").agg(F.sum("value").alias("_sum"))
    return join_per_graph(positive, sums, sums.count()).selectExpr("graph_id", "id", "value / _sum as value")


def _with_vectors(nodes: DataFrame, **vectors: DataFrame | None) -> DataFrame:
    """Nodes with their value in each vector that is given, 0 when absent or null."""
    for name, vector in vectors.items():
        if vector is not None:
            stored = vector.select("graph_id", "id", F.col("value").alias(name))
            nodes = nodes.join(stored, ["graph_id", "id"], "left").fillna(0.0, [name])
    return nodes


def start_state(
    prepared: PreparedGraphs, graphs: DataFrame, start: DataFrame | None = None, shares: DataFrame | None = None
) -> DataFrame:
    """State rows (``STATE_COLUMNS``) of the graphs in ``graphs`` (``graph_id, n``).

    Without ``start`` every node starts at ``1 / N``.  With ``start`` (``graph_id, id,
    value``) a node takes its stored value, and 0 when absent or null; the vector is not
    renormalised and ids outside the node set are ignored.  ``shares`` are likewise the
    nodes' parts of the teleporting rank, each ``1 / N`` without it.
    """
    state = join_per_graph(prepared.nodes, graphs.select("graph_id", "n"), graphs.count())
    state = _with_vectors(state, rank=start, share=shares)
    even = {name: F.lit(1.0) / F.col("n") for name in ("rank", "share") if name not in state.columns}
    return state.withColumns(even).select(*STATE_COLUMNS)


def _held_by_dangling(state: DataFrame) -> DataFrame:
    return state.groupBy("graph_id").agg(F.expr("sum(if(dangling, rank, 0D))").alias("dangling_mass"))


def _damped(state: DataFrame, received: DataFrame, params: DataFrame, held: DataFrame, graph_count: int) -> DataFrame:
    """State after a step that sent ``received``; ``prev`` is the rank before it.

    ``held`` has the rank that each graph's dangling nodes held before the step.
    """
    jumps = params.join(held, "graph_id").selectExpr(
        "graph_id", "alpha", "alpha * dangling_mass + 1 - alpha as _jump"
    )
    arrived = received.select("graph_id", "id", F.col("value").alias("_received"))
    return join_per_graph(state.join(arrived, ["graph_id", "id"], "left"), jumps, graph_count).selectExpr(
        "graph_id", "id", "dangling", "share", "alpha * coalesce(_received, 0D) + _jump * share as rank", "rank as prev"
    )


def _advance(matrix: SpreadMatrix, state: DataFrame, params: DataFrame, held: DataFrame, graph_count: int) -> DataFrame:
    """One step for every graph in ``state``."""
    received = matrix.product(state.select("graph_id", "id", F.col("rank").alias("value")))
    return _damped(state, received, params, held, graph_count)


def pagerank_step(
    prepared: PreparedGraphs, params: DataFrame, ranks: DataFrame | None = None
) -> DataFrame:
    """One step from ``ranks`` (``graph_id, id, value``; uniform ``1/N`` when omitted)."""
    scratch = ScratchTables(params.sparkSession, "pagerank-step")
    graphs = scratch.put(params.join(prepared.sizes, "graph_id").select(*PARAM_COLUMNS))
    state = scratch.put(start_state(prepared, graphs, ranks))
    new = _advance(prepared.matrix, state, graphs, _held_by_dangling(state), graphs.count())
    return scratch.put(new.select("graph_id", "id", "rank"))


def apply_damping(
    received: DataFrame, ranks: DataFrame, prepared: PreparedGraphs, params: DataFrame
) -> DataFrame:
    """``a * recv(j) + (a * d + 1 - a) / N`` for every node of the graphs in ``params``.

    ``received`` and ``ranks`` are sparse vectors ``graph_id, id, value``; absent ids are 0.
    ``d`` is the rank held by dangling nodes.
    """
    graphs = params.join(prepared.sizes, "graph_id")
    state = start_state(prepared, graphs, ranks)
    new = _damped(state, received, params, _held_by_dangling(state), graphs.count())
    return new.select("graph_id", "id", F.col("rank").alias("value"))


@dataclass
class PageRankRun:
    """Result of a ranking run.

    ``ranks``: ``graph_id, id, rank, iterations``; ``trace``: ``graph_id, iteration,
    residual, dangling_mass``; ``snapshots``: ``graph_id, iteration, id, rank`` at each
    graph's check steps (empty unless requested).  ``complete`` is false when the run
    was stopped early by ``stop_after``; it can be resumed from its ``save_dir``.
    """

    ranks: DataFrame
    trace: DataFrame
    snapshots: DataFrame | None
    complete: bool
    steps: int


@dataclass
class _Progress:
    """``params`` are those of the graphs still running; ``finished`` has the others' ranks."""

    step: int
    state: DataFrame
    params: DataFrame
    finished: list[DataFrame] = field(default_factory=list)
    trace: list[DataFrame] = field(default_factory=list)


def _union_all(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


def _empty_trace(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "graph_id long, iteration int, residual double, dangling_mass double")


def _save(spark: SparkSession, save_dir: str, prog: _Progress) -> None:
    """Write one complete restart point, then its commit marker.

    A restart point holds the running graphs' state and parameters, the ranks of graphs that
    already stopped, and the trace so far.  The marker is written last, so a run stopped
    mid-save resumes from the previous complete point.
    """
    k = prog.step
    base = f"{save_dir}/step={k}"
    ranks = prog.state.limit(0).select("graph_id", "id", "rank", F.lit(0).alias("iterations"))
    prog.state.write.mode("overwrite").parquet(f"{base}/state")
    _union_all(prog.finished, ranks).write.mode("overwrite").parquet(f"{base}/finished")
    prog.params.write.mode("overwrite").parquet(f"{base}/params")
    _union_all(prog.trace, _empty_trace(spark)).write.mode("overwrite").parquet(f"{base}/trace")
    spark.createDataFrame([(k,)], "step int").write.mode("overwrite").parquet(
        f"{save_dir}/commits/step={k}"
    )


def _load(spark: SparkSession, save_dir: str) -> _Progress | None:
    """The last committed restart point in ``save_dir``, or None."""
    try:
        last = spark.read.parquet(f"{save_dir}/commits").agg(F.max("step")).first()[0]
    except AnalysisException:
        return None
    if last is None:
        return None
    state, finished, params, trace = (
        spark.read.parquet(f"{save_dir}/step={last}/{name}") for name in ("state", "finished", "params", "trace")
    )
    return _Progress(int(last), state, params, [finished], [trace])


def run_pagerank(
    edges: DataFrame,
    nodes_set: DataFrame,
    params: DataFrame,
    *,
    start: DataFrame | None = None,
    shares: DataFrame | None = None,
    keep_snapshots: bool = False,
    save_dir: str | None = None,
    save_every: int = CHECK_EVERY,
    stop_after: int | None = None,
) -> PageRankRun:
    """Rank every graph of ``params`` (``graph_id, alpha, max_iter, tol, check_every``).

    ``edges`` must be a clean edge table whose endpoints are nodes of their graph, and
    ``nodes_set`` the distinct ``graph_id, id``.  ``start`` and ``shares`` are those of
    :func:`start_state`.  With ``save_dir`` a restart point is
    written every ``save_every`` steps and an earlier run in the same folder is resumed
    from its last complete restart point.  ``stop_after`` ends this call after that
    many steps in total (a time-boxed run); call again with the same ``save_dir`` to go on.
    The returned DataFrames read tables written under the session's checkpoint folder.
    """
    spark = edges.sparkSession
    scratch = ScratchTables(spark, "graphs")
    asked = scratch.put(params.select("graph_id").distinct())
    count = asked.count()
    edges, nodes_set = (join_per_graph(rows, asked, count, "left_semi") for rows in (edges, nodes_set))
    runs = []
    for whole, graph_ids in zip((True, False), by_size(scratch, nodes_set, edges)):
        chosen = params.join(graph_ids, "graph_id", "left_semi")
        if not whole and chosen.isEmpty():
            continue
        of_run = [join_per_graph(rows, chosen.select("graph_id"), count, "left_semi") for rows in (edges, nodes_set)]
        if whole:
            nodes = _with_vectors(of_run[1], rank=start, share=shares)
            found = rank_whole_graphs(
                nodes, of_run[0], chosen, save_dir, keep_snapshots=keep_snapshots, save_every=save_every, stop_after=stop_after
            )
            runs.append(PageRankRun(*found))
            continue
        prepared = prepare_graph(*of_run)
        try:
            runs.append(_iterate(spark, prepared, chosen, start, shares, keep_snapshots, save_dir, save_every, stop_after))
        finally:
            prepared.release()
    return PageRankRun(
        ranks=reduce(DataFrame.unionByName, [run.ranks for run in runs]),
        trace=reduce(DataFrame.unionByName, [run.trace for run in runs]),
        snapshots=reduce(DataFrame.unionByName, [run.snapshots for run in runs]) if keep_snapshots else None,
        complete=all(run.complete for run in runs),
        steps=max(run.steps for run in runs),
    )


def _resident(state: DataFrame) -> DataFrame:
    """The state, checkpointed and then kept in memory in the partitioning of the products.

    Counted now: rows in memory report their partitioning to later joins only once they are there.
    """
    parts = shuffle_partitions(state.sparkSession)
    kept = reliable_checkpoint(state).repartition(parts, "graph_id", "id").persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def _stop_rules(params: DataFrame) -> list[tuple[int, int, bool]]:
    """Distinct ``(check_every, max_iter, has_tol)`` among running graphs.

    The Spark driver uses these parameter values only to know on which steps some graph may
    stop; their number is bounded by the distinct parameter settings, not by the data.
    """
    rows = params.select("check_every", "max_iter", F.col("tol").isNotNull().alias("t")).distinct()
    return [(int(r[0]), int(r[1]), bool(r[2])) for r in rows.collect()]


def _may_stop(k: int, rules: list[tuple[int, int, bool]]) -> bool:
    return any(k >= mi or (has_tol and k % ce == 0) for ce, mi, has_tol in rules)


def _iterate(
    spark: SparkSession,
    prepared: PreparedGraphs,
    params: DataFrame,
    start: DataFrame | None,
    shares: DataFrame | None,
    keep_snapshots: bool,
    save_dir: str | None,
    save_every: int,
    stop_after: int | None,
) -> PageRankRun:
    scratch = ScratchTables(spark, "pagerank")
    prog = _load(spark, save_dir) if save_dir else None
    if prog is None:
        graphs = scratch.put(params.join(prepared.sizes, "graph_id").select(*PARAM_COLUMNS))
        prog = _Progress(0, start_state(prepared, graphs, start, shares), graphs)
    state = _resident(prog.state)
    running, finished = prog.params, prog.finished
    graph_count = active = running.count()
    rules = _stop_rules(running)
    matrix = prepared.matrix.of_graphs(running, graph_count) if prog.step else prepared.matrix
    held = scratch.put(_held_by_dangling(state))
    k, trace, snapshots, in_memory = prog.step, [*prog.trace], [], [state]

    while active and (stop_after is None or k < stop_after):
        k += 1
        new = _advance(matrix, state, running, held, graph_count).persist(StorageLevel.MEMORY_AND_DISK)
        in_memory.append(new)
        held = scratch.put(
            new.groupBy("graph_id").agg(
                F.lit(k).alias("iteration"),
                F.expr("sum(abs(rank - prev))").alias("residual"),
                F.expr("sum(if(dangling, rank, 0D))").alias("dangling_mass"),
            )
        )
        trace.append(held)
        state = new.select(*STATE_COLUMNS)
        is_check = F.lit(k) % F.col("check_every") == 0
        if keep_snapshots and any(k % every == 0 for every, _, _ in rules):
            shown = join_per_graph(state, running.where(is_check).select("graph_id"), graph_count, "left_semi")
            snapshots.append(scratch.put(shown.select("graph_id", F.lit(k).alias("iteration"), "id", "rank")))
        stopped = 0
        if _may_stop(k, rules):
            done = (F.col("max_iter") <= k) | (is_check & F.coalesce(F.col("residual") < F.col("tol"), F.lit(False)))
            status = scratch.put(running.join(held, "graph_id").select(*PARAM_COLUMNS, done.alias("done")))
            stopped = status.where("done").count()
        if stopped:
            ended = join_per_graph(state, status.where("done").select("graph_id"), graph_count, "left_semi")
            finished.append(scratch.put(ended.select("graph_id", "id", "rank", F.lit(k).alias("iterations"))))
            running = status.where("not done").select(*PARAM_COLUMNS)
            state = join_per_graph(state, running.select("graph_id"), graph_count, "left_semi")
            active -= stopped
        if active and (stopped or k % DURABLE_EVERY == 0):
            state = _resident(state)
            while in_memory:
                in_memory.pop().unpersist()
            in_memory.append(state)
        if active and stopped:
            rules = _stop_rules(running)
            if matrix is not prepared.matrix:
                matrix.release()
            matrix = prepared.matrix.of_graphs(running, graph_count)
        if save_dir and (k % save_every == 0 or not active):
            _save(spark, save_dir, _Progress(k, state, running, finished, trace))

    for kept in in_memory:
        kept.unpersist()
    if matrix is not prepared.matrix:
        matrix.release()
    no_ranks = state.limit(0).select("graph_id", "id", "rank", F.lit(0).alias("iterations"))
    no_snapshots = state.limit(0).select("graph_id", F.lit(0).alias("iteration"), "id", "rank")
    return PageRankRun(
        ranks=_union_all(finished, no_ranks),
        trace=_union_all(trace, _empty_trace(spark)),
        snapshots=_union_all(snapshots, no_snapshots) if keep_snapshots else None,
        complete=active == 0,
        steps=k,
    )


def pagerank(
    edges: DataFrame,
    nodes_set: DataFrame,
    *,
    alpha: float = ALPHA,
    max_iter: int = MAX_ITER,
    tol: float | None = TOL,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Ranks ``graph_id, id, rank, iterations`` of every graph in ``nodes_set``."""
    params = rank_params(nodes_set, alpha, max_iter, tol, check_every)
    return run_pagerank(edges, nodes_set, params).ranks
