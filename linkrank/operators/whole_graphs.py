"""PageRank of the many graphs that fit into one task each.

Most of a catalog's graphs are small.  Each is packed into one row, and one task takes it through
all of its steps, so nodes and cells are shuffled once whatever the number of steps.  Graphs
above ``WHOLE_GRAPH`` nodes and cells are spread over all tasks instead
(see :mod:`linkrank.operators.ranking`).

A run that can be resumed keeps the packed graphs in memory and takes them from save to save in
rounds; one that keeps the vectors of check steps does so too, in a single round.  Every round writes one table of the graphs it moved; together they hold the ranks at which
graphs stopped, the trace of every step and the vectors at check steps, and a later run goes on from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import ScratchTables, join_per_graph, shuffle_partitions

# Nodes and cells of the largest graph that one task takes: some 250 MB.
WHOLE_GRAPH = 16_000_000

PACKED = (
    "graph_id bigint, ids array<bigint>, dangling binary, share array<double>, ranks array<double>, "
    "src binary, dst binary, weight binary"
)
RULES = ["alpha", "max_iter", "tol", "check_every"]
ROUND = "graph_id bigint, step int, done boolean, ids array<bigint>, ranks array<double>, residuals array<double>, masses array<double>"


def by_size(scratch: ScratchTables, *tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``graph_id`` of the graphs with at most ``WHOLE_GRAPH`` rows in all tables together, and of the others."""
    rows = reduce(DataFrame.unionByName, [table.select("graph_id") for table in tables])
    sizes = scratch.put(rows.groupBy("graph_id").agg((F.count(F.lit(1)) <= WHOLE_GRAPH).alias("whole")))
    return sizes.where("whole").select("graph_id"), sizes.where("not whole").select("graph_id")


def apply_whole(
    scratch: ScratchTables, nodes_set: DataFrame, edges: DataFrame, scored: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``scored(nodes, cells)`` of all graphs that fit into one task each, and the nodes and cells of the others."""
    whole, spread = by_size(scratch, nodes_set, edges)
    graph_count = whole.count() + spread.count()
    nodes, cells = (join_per_graph(rows, whole, graph_count, "left_semi").groupBy("graph_id") for rows in (nodes_set, edges))
    found = scratch.put(nodes.cogroup(cells).applyInArrow(scored, schema))
    return found, *(join_per_graph(rows, spread, graph_count, "left_semi") for rows in (nodes_set, edges))


def _packed(nodes: pa.Table, cells: pa.Table) -> pa.Table:
    """One row of a graph: its nodes by id, and its transition probabilities by target.

    Without the columns ``rank`` and ``share``, ranks start and teleport evenly.
    """
    nodes = nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    even = np.full(len(ids), 1 / max(1, len(ids)))
    share, ranks = (nodes[name].to_numpy() if name in nodes.column_names else even for name in ("share", "rank"))
    src, dst = (np.searchsorted(ids, cells[end].to_numpy()).astype(np.int32) for end in ("src", "dst"))
    weight = cells["weight"].to_numpy()
    sums = np.bincount(src, np.abs(weight), len(ids))
    order = np.argsort(dst, kind="stable")
    order = order[sums[src[order]] > 0]
    src, dst, weight = src[order], dst[order], weight[order]
    row = {
        "graph_id": nodes["graph_id"][0].as_py(),
        "ids": ids,
        "dangling": np.flatnonzero(sums == 0).astype(np.int32).tobytes(),
        "share": share,
        "ranks": ranks,
        "src": src.tobytes(),
        "dst": dst.tobytes(),
        "weight": (weight / sums[src]).tobytes(),
    }
    return pa.table({name: pa.array([value]) for name, value in row.items()})


def _advanced(batches: Iterator[pa.RecordBatch], keep_checks: bool) -> Iterator[pa.RecordBatch]:
    """Each graph's row after its steps up to ``until``, or up to the one at which it stops.

    With ``keep_checks`` there is a row for every check step on the way.  Rows that are only
    there to go on from have no ids.
    """
    schema = pa.schema([
        ("graph_id", pa.int64()), ("step", pa.int32()), ("done", pa.bool_()), ("ids", pa.list_(pa.int64())),
        *[(name, pa.list_(pa.float64())) for name in ("ranks", "residuals", "masses")],
    ])
    for batch in batches:
        for i in range(batch.num_rows):
            graph, step, until, alpha, max_iter, tol, check_every = (
                batch[name][i].as_py() for name in ("graph_id", "step", "until", *RULES)
            )
            src, dst, dangling = (np.frombuffer(batch[name][i].as_buffer(), np.int32) for name in ("src", "dst", "dangling"))
            weight = np.frombuffer(batch["weight"][i].as_buffer())
            ids, ranks, share = (batch[name][i].values.to_numpy() for name in ("ids", "ranks", "share"))
            residuals, masses, held, done = [], [], ranks[dangling].sum(), False
            while step < until and not done:
                step, before = step + 1, ranks
                received = np.bincount(dst, weight * ranks[src], len(ranks))
                ranks = alpha * received + (alpha * held + 1 - alpha) * share
                held = ranks[dangling].sum()
                residuals.append(float(np.abs(ranks - before).sum()))
                masses.append(float(held))
                done = step >= max_iter or (tol is not None and step % check_every == 0 and residuals[-1] < tol)
                shown = done or (keep_checks and step % check_every == 0)
                if shown or step == until:
                    row = [graph, step, done, ids if shown else None, ranks, residuals, masses]
                    yield pa.RecordBatch.from_arrays([pa.array([value], kind.type) for value, kind in zip(row, schema)], schema=schema)
                    residuals, masses = [], []


class Rounds:
    """The tables of all rounds of a run, each complete once its marker is written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        try:
            self.ends = sorted(r.step for r in spark.read.schema("step int").parquet(f"{folder}/commits").collect())
        except AnalysisException:
            self.ends = []

    def add(self, rows: DataFrame, step: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.folder}/step={step}")
        self.spark.range(step, step + 1, 1, 1).selectExpr("cast(id as int) as step").write.mode("overwrite").parquet(f"{self.folder}/commits/end={step}")
        self.ends.append(step)
        return self.read(step)

    def read(self, *steps: int) -> DataFrame:
        return self.spark.read.schema(ROUND).parquet(*[f"{self.folder}/step={step}" for step in steps])


def _in_rounds(
    packed: DataFrame, params: DataFrame, rounds: Rounds, advanced: Callable, save_every: int, stop_after: int | None
) -> tuple[DataFrame, bool]:
    """The rows of all rounds, also of earlier runs, and whether all graphs stopped."""
    # Dealt out once by graph, as rows from Python don't tell how they are partitioned: no round moves them again.
    packed = packed.repartition(shuffle_partitions(packed.sparkSession), "graph_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not rounds.ends:
            nothing = F.array().cast("array<double>")
            start = packed.withColumns({"step": F.lit(0), "done": F.lit(False), "ids": F.lit(None).cast("array<bigint>"), "residuals": nothing, "masses": nothing})
            rounds.add(start.select("graph_id", "step", "done", "ids", "ranks", "residuals", "masses"), 0)
        step = rounds.ends[-1]
        static = packed.drop("ranks").join(F.broadcast(params), "graph_id")

        def unfinished(rows: DataFrame) -> DataFrame:
            return rows.where(~F.col("done") & (F.col("step") == step)).select("graph_id", "step", "ranks")

        running = unfinished(rounds.read(step))
        while not running.isEmpty() and (stop_after is None or step < stop_after):
            saved = (step // save_every + 1) * save_every
            step = min(saved, stop_after or saved)
            moved = static.join(running.hint("shuffle_hash"), "graph_id").withColumn("until", F.lit(step))
            running = unfinished(rounds.add(moved.mapInArrow(advanced, ROUND), step))
        return rounds.read(*rounds.ends), running.isEmpty()
    finally:
        packed.unpersist()


def rank_whole_graphs(
    nodes: DataFrame,
    edges: DataFrame,
    params: DataFrame,
    save_dir: str | None,
    *,
    keep_snapshots: bool,
    save_every: int,
    stop_after: int | None,
) -> tuple[DataFrame, DataFrame, DataFrame | None, bool, int]:
    """Ranks, trace, snapshots, whether all graphs stopped, and the last step.

    ``nodes`` has ``graph_id, id`` of every node, and ``rank`` and ``share`` where ranks don't start
    or teleport evenly.  ``params`` has one row of ranking parameters for each of the graphs.
    """
    spark = edges.sparkSession
    scratch = ScratchTables(spark, "whole-graphs")
    params = scratch.put(params.select("graph_id", *RULES))
    packed = nodes.groupBy("graph_id").cogroup(edges.groupBy("graph_id")).applyInArrow(_packed, PACKED)

    def advanced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _advanced(batches, keep_snapshots)

    if save_dir or stop_after is not None or keep_snapshots:
        rounds = Rounds(spark, f"{save_dir or scratch.run_dir}/whole")
        every = save_every if save_dir else params.agg(F.greatest(F.max("max_iter"), F.lit(1))).first()[0]
        found, complete = _in_rounds(packed, params, rounds, advanced, every, stop_after)
    else:
        whole_run = packed.join(F.broadcast(params), "graph_id").withColumns({"step": F.lit(0), "until": F.greatest("max_iter", F.lit(1))})
        found, complete = scratch.put(whole_run.mapInArrow(advanced, ROUND)), True

    def by_node(rows: DataFrame, iteration: str) -> DataFrame:
        each = rows.select("graph_id", F.col("step").alias(iteration), F.inline(F.arrays_zip("ids", "ranks")))
        return each.select("graph_id", iteration, F.col("ids").alias("id"), F.col("ranks").alias("rank"))

    trace = found.select("graph_id", F.expr("step - size(residuals)").alias("_before"), F.posexplode(F.arrays_zip("residuals", "masses")).alias("_place", "_of"))
    trace = trace.selectExpr("graph_id", "_before + _place + 1 as iteration", "_of.residuals as residual", "_of.masses as dangling_mass")
    ranks = by_node(found.where("done"), "iterations").select("graph_id", "id", "rank", "iterations")
    snapshots = None
    if keep_snapshots:
        checks = F.broadcast(params.select("graph_id", "check_every"))
        snapshots = by_node(found.join(checks, "graph_id").where("step > 0 and step % check_every = 0"), "iteration")
    return ranks, trace, snapshots, complete, found.agg(F.coalesce(F.max("step"), F.lit(0))).first()[0]
