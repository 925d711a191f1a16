"""Numbering a graph's nodes from 0, as tiled matrices and dense vectors need."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ScratchTables, join_by_key
from .edges import EDGE_COLUMNS
from .positions import with_lower_counts
from .whole_graphs import apply_whole

CELLS = "graph_id bigint, src bigint, dst bigint, weight double"


def number_nodes(nodes_set: DataFrame) -> DataFrame:
    """``graph_id, id, number``: each node's number is the count of smaller ids in its graph."""
    scratch = ScratchTables(nodes_set.sparkSession, "numbers")
    return with_lower_counts(nodes_set.selectExpr("graph_id", "id", "id as value"), scratch).selectExpr("graph_id", "id", "lower as number")


def _renumbered(nodes: pa.Table, cells: pa.Table) -> pa.Table:
    """The cells of a whole graph; ends without a number drop out."""
    ids, numbers = nodes["id"].combine_chunks(), nodes["number"].combine_chunks()
    src, dst = (numbers.take(pc.index_in(cells[end].combine_chunks(), ids)) for end in ("src", "dst"))
    found = pa.table([cells["graph_id"], src, dst, cells["weight"]], EDGE_COLUMNS)
    return found.filter(pc.and_(src.is_valid(), dst.is_valid()))


def renumber_edges(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """The edge table with the numbers of its nodes in place of their ids.

    One task takes a graph of up to ``WHOLE_GRAPH`` nodes and cells whole, so its cells are
    shuffled once; those of larger graphs are joined to the numbers of either end in turn.
    """
    scratch = ScratchTables(edges.sparkSession, "renumbered-edges")
    of_whole, numbers, edges = apply_whole(scratch, numbers, edges.select(*EDGE_COLUMNS), _renumbered, CELLS)
    if numbers.isEmpty():
        return of_whole
    for end in ("src", "dst"):
        named = numbers.select("graph_id", F.col("id").alias(end), "number")
        edges = join_by_key(edges, named, ["graph_id", end]).drop(end).withColumnRenamed("number", end)
    return of_whole.unionByName(edges.select(*EDGE_COLUMNS))
