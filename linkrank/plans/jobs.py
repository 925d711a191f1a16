"""Ready-to-run jobs over a table folder, one function per job, each ``(spark, tables_dir)``.

``tables_dir`` holds the service's tables as ``<name>.parquet``.  Jobs that need the
clean edge table or a finished ranking share them: the ingest and the standard
converged ranking run once per session and table folder, write their results under
the session's checkpoint folder, and later jobs read those written tables.  A change of a
table's files makes them run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import blocks as B
from ..operators import communities as CM
from ..operators import components as CC
from ..operators import edges as E
from ..operators import history as HI
from ..operators import hubs as H
from ..operators import matrix as M
from ..operators import neighbours as N
from ..operators import numbering as NU
from ..operators import positions as P
from ..operators import ranking as R
from ..operators import reach as RE
from ..operators import related as RL
from ..operators import reports as RP
from ..operators import updates as U
from ..operators import vector as V
from ..operators.matrix_product import sparse_product
from ..session import ScratchTables, join_per_graph, new_run_dir
from ..functions.parsing import MALFORMED, NON_FINITE
from ..sources.tables import Tables, table_path
from . import commerce as C
from .export import export_edge_lines as _export_edge_lines
from .export import write_rank_lines
from .ingest import read_edge_table, run_edge_ingest, write_edge_table
from .params import valid_rank_params
from .ranking_inputs import write_ranking_inputs
from .params import validate_graph_params as _validate
from .publish import publish_ranking as _publish_ranking

# Moment for the point-in-time edge table job.
AS_OF = "2026-04-15 00:00:00"
# Factor of the vector scaling job and value of the constant vector job.
SCALE_FACTOR = 0.5
CONSTANT = 1.0
# Slice length of the blocked vector job.
VECTOR_BLOCK = 64
# Tolerance used when a job must land within 1e-5 (L1) of the fixed point: stopping at
# residual r bounds the error by r * a / (1 - a), about 5.7 r for a = 0.85.
REFRESH_TOL = 1e-6

_MEMO: dict[tuple, object] = {}


def _files_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Sizes and times of change of the files of the tables that shared results come from."""
    context = spark.sparkContext
    found = []
    for name in ("edge_lines", "nodes", "graphs", "cell_updates"):
        path = context._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(context._jsc.hadoopConfiguration())
        if files.exists(path):
            found += [(name, f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(found)


def _memo(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], object]):
    key = (spark.sparkContext.applicationId, tables_dir, name, _files_state(spark, tables_dir))
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _nodes_set(spark, tables_dir) -> DataFrame:
    def build():
        return ScratchTables(spark, "nodes").put(E.node_set(_t(spark, tables_dir).nodes))

    return _memo(spark, tables_dir, "nodes", build)


def _ingest(spark, tables_dir):
    def build():
        t = _t(spark, tables_dir)
        return run_edge_ingest(t.edge_lines, t.nodes, new_run_dir(spark, "ingest"))

    return _memo(spark, tables_dir, "ingest", build)


def _edges(spark, tables_dir) -> DataFrame:
    return _ingest(spark, tables_dir).edges


def _converged(spark, tables_dir) -> R.PageRankRun:
    def build():
        ns = _nodes_set(spark, tables_dir)
        return R.run_pagerank(_edges(spark, tables_dir), ns, R.rank_params(ns))

    return _memo(spark, tables_dir, "converged", build)


def _merged(spark, tables_dir) -> DataFrame:
    def build():
        t = _t(spark, tables_dir)
        merged = U.merge_cell_updates(_edges(spark, tables_dir), t.cell_updates, _nodes_set(spark, tables_dir))
        out = new_run_dir(spark, "merged")
        U.quarantine_cell_updates(t.cell_updates, _nodes_set(spark, tables_dir)).write.parquet(f"{out}/quarantine")
        write_edge_table(merged, f"{out}/edges")
        return read_edge_table(spark, f"{out}/edges")

    return _memo(spark, tables_dir, "merged", build)


def _vector(spark, tables_dir, role: str) -> DataFrame:
    return V.vector_of(_t(spark, tables_dir).vectors, role)


def _block_sizes(spark, tables_dir) -> DataFrame:
    return B.valid_block_sizes(_t(spark, tables_dir).graphs)


# ---- ingest -------------------------------------------------------------------------


def read_edge_lines(spark, tables_dir):
    """Every raw line with graph, file and line number, unchanged."""
    return E.read_edge_lines(_t(spark, tables_dir).edge_lines)


def drop_comment_lines(spark, tables_dir):
    """Raw lines without comment lines."""
    return E.drop_comment_lines(E.read_edge_lines(_t(spark, tables_dir).edge_lines))


def parse_edges(spark, tables_dir):
    """Typed rows of the lines that parse (endpoints unchecked); the others are written to quarantine."""
    lines = _t(spark, tables_dir).edge_lines
    bad = E.classify_lines(lines).where(F.col("outcome").isin(MALFORMED, NON_FINITE))
    bad.select("graph_id", "file_path", "line_no", "value", F.col("outcome").alias("reason")).write.parquet(
        new_run_dir(spark, "parse") + "/quarantine"
    )
    return E.parse_edges(lines)


def quarantine_edge_lines(spark, tables_dir):
    """Bad lines with their reason."""
    return _ingest(spark, tables_dir).quarantine


def edge_line_report(spark, tables_dir):
    """Per-graph line counts by outcome."""
    return _ingest(spark, tables_dir).report


def dedupe_cells(spark, tables_dir):
    """Last-wins cells of the parsed lines, endpoints unchecked."""
    return E.dedupe_cells(E.parse_edges(_t(spark, tables_dir).edge_lines))


def load_edge_table(spark, tables_dir):
    """The clean edge table written by the ingest job."""
    return _edges(spark, tables_dir)


def conflicting_cells(spark, tables_dir):
    """Cells written with differing weights, and the winner."""
    t = _t(spark, tables_dir)
    return E.conflicting_cells(t.edge_lines, t.nodes)


def validate_graph_params(spark, tables_dir):
    """First problem of each catalog graph's parameters."""
    return _validate(_t(spark, tables_dir).graphs)


# ---- structure reports --------------------------------------------------------------


def graph_stats(spark, tables_dir):
    return RP.graph_stats(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def isolated_nodes(spark, tables_dir):
    return RP.isolated_nodes(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def out_degree_histogram(spark, tables_dir):
    return RP.out_degree_histogram(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def connected_components(spark, tables_dir):
    return CC.connected_components(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def clustering(spark, tables_dir):
    return N.clustering(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def core_numbers(spark, tables_dir):
    return N.core_numbers(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def bow_tie(spark, tables_dir):
    """Strongly connected groups, and what leads into and out of the largest one."""
    return RE.bow_tie(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def harmonic_centrality(spark, tables_dir):
    return RE.harmonic_centrality(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def communities(spark, tables_dir):
    return CM.communities(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def related_nodes(spark, tables_dir):
    """For every node, the others that matter most to walks that restart there."""
    return RL.related_nodes(_edges(spark, tables_dir))


def approx_distinct_endpoints(spark, tables_dir):
    return RP.approx_distinct_endpoints(_edges(spark, tables_dir))


# ---- matrix operators ---------------------------------------------------------------


def row_l1_sums(spark, tables_dir):
    return M.row_l1_sums(_edges(spark, tables_dir))


def column_l1_sums(spark, tables_dir):
    return M.column_l1_sums(_edges(spark, tables_dir))


def transpose(spark, tables_dir):
    return M.transpose(_edges(spark, tables_dir))


def divide_rows(spark, tables_dir):
    return M.divide_rows(_edges(spark, tables_dir), _vector(spark, tables_dir, "x"))


def matvec(spark, tables_dir):
    return M.matvec(_edges(spark, tables_dir), _vector(spark, tables_dir, "x"))


def transpose_matvec(spark, tables_dir):
    return M.transpose_matvec(_edges(spark, tables_dir), _vector(spark, tables_dir, "x"))


def transition_matrix(spark, tables_dir):
    return M.transition_matrix(_edges(spark, tables_dir))


def matrix_product(spark, tables_dir):
    """Each graph's matrix times itself: weighted two-step links."""
    edges = _edges(spark, tables_dir)
    return sparse_product(edges, edges)


def renumber_graph(spark, tables_dir):
    """Edges between nodes numbered from 0; every node's number and id are written beside them."""
    numbers = ScratchTables(spark, "renumbered").put(NU.number_nodes(_nodes_set(spark, tables_dir)), "mapping")
    return NU.renumber_edges(_edges(spark, tables_dir), numbers)


# ---- tiles --------------------------------------------------------------------------


def assign_blocks(spark, tables_dir):
    return B.assign_blocks(_edges(spark, tables_dir), _block_sizes(spark, tables_dir)).drop("block_size")


def block_matrix(spark, tables_dir):
    return B.block_matrix(_edges(spark, tables_dir), _block_sizes(spark, tables_dir))


def tile_occupancy(spark, tables_dir):
    return B.tile_occupancy(_edges(spark, tables_dir), _block_sizes(spark, tables_dir))


def block_transpose(spark, tables_dir):
    return B.block_transpose(block_matrix(spark, tables_dir))


def block_matvec(spark, tables_dir):
    return B.block_matvec(_edges(spark, tables_dir), _block_sizes(spark, tables_dir), _vector(spark, tables_dir, "x"))


# ---- vectors ------------------------------------------------------------------------


def constant_vector(spark, tables_dir):
    return V.constant_vector(_nodes_set(spark, tables_dir), CONSTANT)


def vector_set(spark, tables_dir):
    return V.vector_set(_vector(spark, tables_dir, "x"), _vector(spark, tables_dir, "y"))


def vector_add(spark, tables_dir):
    return V.vector_add(_vector(spark, tables_dir, "x"), _vector(spark, tables_dir, "y"))


def vector_subtract(spark, tables_dir):
    return V.vector_subtract(_vector(spark, tables_dir, "x"), _vector(spark, tables_dir, "y"))


def vector_abs(spark, tables_dir):
    return V.vector_abs(_vector(spark, tables_dir, "x"))


def vector_scale(spark, tables_dir):
    return V.vector_scale(_vector(spark, tables_dir, "y"), SCALE_FACTOR)


def vector_norm1(spark, tables_dir):
    vectors = _t(spark, tables_dir).vectors
    return V.vector_norm1(_vector(spark, tables_dir, "x"), V.graphs_with_roles(vectors))


def vector_dot(spark, tables_dir):
    vectors = _t(spark, tables_dir).vectors
    return V.vector_dot(
        _vector(spark, tables_dir, "x"), _vector(spark, tables_dir, "y"), V.graphs_with_roles(vectors, "x", "y")
    )


def l1_residual(spark, tables_dir):
    vectors = _t(spark, tables_dir).vectors
    return V.l1_distance(
        _vector(spark, tables_dir, "x"), _vector(spark, tables_dir, "y"), V.graphs_with_roles(vectors, "x", "y")
    )


def zero_indicator(spark, tables_dir):
    x = _vector(spark, tables_dir, "x")
    return V.zero_indicator(x, _nodes_set(spark, tables_dir), x.select("graph_id").distinct())


def vector_compact(spark, tables_dir):
    return V.vector_compact(_vector(spark, tables_dir, "x"))


def block_vector(spark, tables_dir):
    return V.block_vector(_vector(spark, tables_dir, "x"), VECTOR_BLOCK)


def unfold_vector(spark, tables_dir):
    blocks = _t(spark, tables_dir).vector_blocks.dropDuplicates(["graph_id", "block"])
    return V.unfold_vector(blocks, _nodes_set(spark, tables_dir))


# ---- ranking building blocks --------------------------------------------------------


def initial_ranks(spark, tables_dir):
    return R.initial_ranks(_nodes_set(spark, tables_dir))


def dangling_nodes(spark, tables_dir):
    return R.dangling_nodes(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def dangling_mass(spark, tables_dir):
    return R.dangling_mass(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def prepare_graph(spark, tables_dir):
    """Per-node ranking state; the transition matrix and start dangling mass are written beside it."""
    return write_ranking_inputs(_edges(spark, tables_dir), _nodes_set(spark, tables_dir), new_run_dir(spark, "ranking-inputs")).nodes


def _prepared(spark, tables_dir, params: DataFrame) -> R.PreparedGraphs:
    """Ranking inputs of the graphs in ``params``; cells and nodes of others are dropped before any shuffle."""
    asked = ScratchTables(spark, "asked").put(params.select("graph_id"))
    count = asked.count()
    tables = (_edges(spark, tables_dir), _nodes_set(spark, tables_dir))
    return R.prepare_graph(*[join_per_graph(rows, asked, count, "left_semi") for rows in tables], persist=False)


def apply_damping(spark, tables_dir):
    params = R.rank_params(V.graphs_with_roles(_t(spark, tables_dir).vectors))
    prepared = _prepared(spark, tables_dir, params)
    return R.apply_damping(_vector(spark, tables_dir, "x"), _vector(spark, tables_dir, "prior"), prepared, params)


def pagerank_step(spark, tables_dir):
    params = R.rank_params(V.graphs_with_roles(_t(spark, tables_dir).vectors, "prior"))
    return R.pagerank_step(_prepared(spark, tables_dir, params), params, _vector(spark, tables_dir, "prior"))


# ---- ranking runs -------------------------------------------------------------------


def pagerank(spark, tables_dir):
    """Exactly 100 steps for every graph."""
    ns = _nodes_set(spark, tables_dir)
    params = R.rank_params(ns, tol=None)
    return R.run_pagerank(_edges(spark, tables_dir), ns, params).ranks.select("graph_id", "id", "rank")


def pagerank_converged(spark, tables_dir):
    return _converged(spark, tables_dir).ranks


def pagerank_trace(spark, tables_dir):
    return _converged(spark, tables_dir).trace


def pagerank_snapshots(spark, tables_dir):
    """Ranks at every check step; only this job writes them, as they are many times the final ranks."""

    def build():
        ns = _nodes_set(spark, tables_dir)
        return R.run_pagerank(_edges(spark, tables_dir), ns, R.rank_params(ns), keep_snapshots=True).snapshots

    return _memo(spark, tables_dir, "snapshots", build)


def pagerank_warm_start(spark, tables_dir):
    ns = _nodes_set(spark, tables_dir)
    vectors = _t(spark, tables_dir).vectors
    params = R.rank_params(V.graphs_with_roles(vectors, "prior"))
    prior = V.vector_of(vectors, "prior")
    return R.run_pagerank(_edges(spark, tables_dir), ns, params, start=prior).ranks


def pagerank_personalized(spark, tables_dir):
    """Converged ranking in which teleporting rank follows the 'prior' vector."""
    ns = _nodes_set(spark, tables_dir)
    shares = ScratchTables(spark, "shares").put(R.preference_shares(_vector(spark, tables_dir, "prior"), ns))
    return R.run_pagerank(_edges(spark, tables_dir), ns, R.rank_params(shares), shares=shares).ranks


def hubs_and_authorities(spark, tables_dir):
    return H.hubs_and_authorities(_edges(spark, tables_dir), _nodes_set(spark, tables_dir))


def pagerank_restart(spark, tables_dir, first_run_steps: int = 4):
    """A converged ranking run that is stopped after a few steps and resumed from its save."""
    ns = _nodes_set(spark, tables_dir)
    edges = _edges(spark, tables_dir)
    params = R.rank_params(ns)
    save_dir = new_run_dir(spark, "pagerank-restart")
    first = R.run_pagerank(edges, ns, params, save_dir=save_dir, stop_after=first_run_steps)
    if first.complete:
        return first.ranks
    return R.run_pagerank(edges, ns, params, save_dir=save_dir).ranks


def pagerank_from_text(spark, tables_dir):
    """Each valid catalog graph ranked with its own parameters; ranks and trace written."""

    def build():
        t = _t(spark, tables_dir)
        ns = _nodes_set(spark, tables_dir)
        run = R.run_pagerank(_edges(spark, tables_dir), ns, valid_rank_params(t.graphs))
        out = new_run_dir(spark, "ranks")
        _validate(t.graphs).where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/rejected_graphs")
        run.ranks.write.mode("overwrite").partitionBy("graph_id").parquet(f"{out}/ranks")
        run.trace.write.mode("overwrite").parquet(f"{out}/trace")
        return spark.read.schema("id bigint, rank double, graph_id bigint").parquet(f"{out}/ranks").select("graph_id", "id", "rank")

    return _memo(spark, tables_dir, "from_text", build)


def write_ranks(spark, tables_dir):
    return write_rank_lines(pagerank_from_text(spark, tables_dir), new_run_dir(spark, "rank-lines"))


def publish_ranking(spark, tables_dir):
    """Release of the ranks of all valid catalog graphs on their updated edges."""
    t = _t(spark, tables_dir)
    return _publish_ranking(
        _merged(spark, tables_dir),
        t.nodes,
        _nodes_set(spark, tables_dir),
        t.graphs,
        _vector(spark, tables_dir, "prior"),
        new_run_dir(spark, "published"),
    )


# ---- rank reports -------------------------------------------------------------------


def top_ranked_nodes(spark, tables_dir):
    return RP.top_ranked(_converged(spark, tables_dir).ranks, 10)


def ranked_node_labels(spark, tables_dir):
    return RP.ranked_node_labels(_converged(spark, tables_dir).ranks, _t(spark, tables_dir).nodes)


def rank_summary(spark, tables_dir):
    return RP.rank_summary(_converged(spark, tables_dir).ranks)


def approx_rank_quantiles(spark, tables_dir):
    return RP.approx_rank_quantiles(_converged(spark, tables_dir).ranks)


def rank_aggregation(spark, tables_dir):
    """Consensus of PageRank, the earlier 'prior' estimate and weighted in-degree."""
    ranks = _converged(spark, tables_dir).ranks.select("graph_id", "id", F.col("rank").alias("score"))
    prior = _vector(spark, tables_dir, "prior").select("graph_id", "id", F.col("value").alias("score"))
    indeg = M.column_l1_sums(_edges(spark, tables_dir)).select(
        "graph_id", F.col("dst").alias("id"), F.col("in_weight").alias("score")
    )
    nodes = _nodes_set(spark, tables_dir)
    known = {
        "pagerank": ranks,
        "prior": prior.join(nodes, ["graph_id", "id"], "left_semi"),
        "in_weight": indeg,
    }
    return RP.rank_aggregation(known)


def rank_aggregation_borda(spark, tables_dir):
    """Points and positions by PageRank, the earlier 'prior' estimate and weighted in-degree."""
    in_weight = M.column_l1_sums(_edges(spark, tables_dir)).selectExpr("graph_id", "dst as id", "in_weight as value")
    rankings = {
        "pagerank": _converged(spark, tables_dir).ranks.selectExpr("graph_id", "id", "rank as value"),
        "prior": _vector(spark, tables_dir, "prior"),
        "in_weight": in_weight,
    }
    return P.borda_consensus(rankings, _nodes_set(spark, tables_dir))


# ---- updates ------------------------------------------------------------------------


def merge_cell_updates(spark, tables_dir):
    return _merged(spark, tables_dir)


def quarantine_cell_updates(spark, tables_dir):
    return U.quarantine_cell_updates(_t(spark, tables_dir).cell_updates, _nodes_set(spark, tables_dir))


def edges_as_of(spark, tables_dir):
    t = _t(spark, tables_dir)
    return U.edges_as_of(_edges(spark, tables_dir), t.cell_updates, _nodes_set(spark, tables_dir), AS_OF)


def edge_history(spark, tables_dir):
    """Every weight of every cell, from the loaded edges through all valid updates."""
    valid = U.valid_updates(_t(spark, tables_dir).cell_updates, _nodes_set(spark, tables_dir))
    return HI.edge_history(_edges(spark, tables_dir), valid)


def pagerank_after_updates(spark, tables_dir):
    """Re-rank the graphs touched by valid updates on the merged edge table."""
    t = _t(spark, tables_dir)
    ns = _nodes_set(spark, tables_dir)
    touched = U.updated_graphs(t.cell_updates, ns)
    params = R.rank_params(touched, tol=REFRESH_TOL, check_every=1)
    return R.run_pagerank(_merged(spark, tables_dir), ns, params).ranks.select("graph_id", "id", "rank")


def export_edge_lines(spark, tables_dir):
    return _export_edge_lines(_merged(spark, tables_dir), new_run_dir(spark, "edge-lines"))


# ---- graphs from order data ---------------------------------------------------------


def copurchase_edges(spark, tables_dir):
    return C.copurchase_edges(_t(spark, tables_dir).lineitem)


def trade_edges(spark, tables_dir):
    t = _t(spark, tables_dir)
    return C.trade_edges(t.lineitem, t.orders, t.customer, t.supplier)


def supply_edges(spark, tables_dir):
    t = _t(spark, tables_dir)
    return C.supply_edges(t.lineitem, t.part)


def copurchase_rank(spark, tables_dir):
    """Ten PageRank steps on the co-purchase graph of returned parts."""
    t = _t(spark, tables_dir)
    nodes = t.part.select(F.col("p_partkey").alias("id"))
    ranks = C.rank_single_graph(C.copurchase_edges(t.lineitem), nodes, max_iter=10, tol=None)
    return ranks.select("id", "rank")


def trade_rank_converged(spark, tables_dir):
    t = _t(spark, tables_dir)
    nodes = t.nation.select(F.col("n_nationkey").cast("bigint").alias("id"))
    return C.rank_single_graph(trade_edges(spark, tables_dir), nodes)


def supply_rank(spark, tables_dir):
    t = _t(spark, tables_dir)
    return C.rank_single_graph(C.supply_edges(t.lineitem, t.part), C.supply_nodes(t.part, t.supplier))


# ---- streaming ----------------------------------------------------------------------


def stream_edge_lines(spark, tables_dir):
    """Edge lines ingested as a stream; ends equal to the batch edge table."""
    from ..streaming.cells import stream_edge_lines as run

    return run(spark, tables_dir, _nodes_set(spark, tables_dir), new_run_dir(spark, "stream-edges"))


def stream_cell_updates(spark, tables_dir):
    """Update feed applied as a stream on top of the loaded edge table."""
    from ..streaming.cells import stream_cell_updates as run

    table = run(
        spark, tables_dir, _edges(spark, tables_dir), _nodes_set(spark, tables_dir), new_run_dir(spark, "stream-updates")
    )
    return table.live_edges()


def stream_pagerank_refresh(spark, tables_dir):
    """Ranks of updated graphs refreshed after every micro-batch of the update feed."""
    from ..streaming.refresh import stream_rank_refresh

    return stream_rank_refresh(
        spark,
        tables_dir,
        _edges(spark, tables_dir),
        _nodes_set(spark, tables_dir),
        new_run_dir(spark, "stream-refresh"),
        tol=REFRESH_TOL,
    )
