"""Connected components of many graphs at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ScratchTables, join_by_key
from .local_reach import indexed
from .whole_graphs import apply_whole

NODE = ["graph_id", "a"]
MEMBER = "graph_id bigint, id bigint, component bigint, size bigint"


def _joined(nodes: pa.Table, cells: pa.Table) -> pa.Table:
    """Components of a whole graph: those that a cell joins take the lower name until none is left to join."""
    ids, src, dst = indexed(nodes, cells)
    names = np.arange(len(ids))
    while len(src):
        src, dst = names[src], names[dst]
        apart = src != dst
        src, dst = src[apart], dst[apart]
        np.minimum.at(names, np.maximum(src, dst), np.minimum(src, dst))
        while (names[names] != names).any():
            names = names[names]
    sizes = np.bincount(names, minlength=len(ids))
    return pa.table({"graph_id": pa.repeat(nodes["graph_id"][0], len(ids)), "id": ids, "component": ids[names], "size": sizes[names]})


def _below_lowest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Each link's ``a`` and ``b`` with ``low``, the smallest neighbour of ``a``."""
    return join_by_key(links, lowest.select(*NODE, "low"), NODE, counts=lowest)


def connected_components(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """``graph_id, id, component, size`` of every node; the smallest node names a component.

    Links hold whatever the direction and weight of their cell.  One task takes a graph of up to
    ``WHOLE_GRAPH`` nodes and cells whole.  In larger ones, each round hangs a node's
    larger neighbours, then its smaller ones, below its smallest neighbour, until every
    component is a star around its smallest node.  Rounds grow with the logarithm of the
    longest chain, and each writes its links, at most as many as there are cells.
    """
    scratch = ScratchTables(edges.sparkSession, "components")
    of_whole, nodes_set, edges = apply_whole(scratch, nodes_set, edges.select("graph_id", "src", "dst"), _joined, MEMBER)
    if nodes_set.isEmpty():
        return of_whole
    links = scratch.put(
        edges.where("src != dst").selectExpr("graph_id", "greatest(src, dst) as a", "least(src, dst) as b").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(graph_id, a, b))")).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.selectExpr("graph_id", "b as a", "a as b"))
        lowest = scratch.put(both.groupBy(*NODE).agg(F.expr("least(min(b), a)").alias("low"), F.count("b").alias("cells")))
        larger = scratch.put(_below_lowest(both, lowest).where("b > a").selectExpr("graph_id", "b as a", "low as b").distinct())
        lowest = scratch.put(larger.groupBy(*NODE).agg(F.min("b").alias("low"), F.count("b").alias("cells")))
        moved = _below_lowest(larger, lowest).where("b > low").selectExpr("graph_id", "b as a", "low as b")
        links = scratch.put(moved.unionByName(lowest.selectExpr("graph_id", "a", "low as b")).distinct())
    found = nodes_set.join(links.selectExpr("graph_id", "a as id", "b as component"), ["graph_id", "id"], "left")
    members = found.selectExpr("graph_id", "id", "coalesce(component, id) as component")
    sizes = members.groupBy("graph_id", "component").agg(F.count(F.lit(1)).alias("cells"))
    named = sizes.selectExpr("graph_id", "component", "cells as size")
    found = join_by_key(members, named, ["graph_id", "component"], counts=sizes).select("graph_id", "id", "component", "size")
    return of_whole.unionByName(found)
