"""Which nodes of a graph lead to which: strongly connected groups, regions around the core, and distances.

A node leads to another if a chain of cells goes from the one to the other, from ``src`` to
``dst`` at every cell.  Weights don't matter, and cells of weight 0 count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ScratchTables, join_by_key
from .local_reach import BOW_TIE, HARMONIC, bow_tie_of, harmonic_of
from .whole_graphs import apply_whole

NODE = ["graph_id", "id"]
# Ways in which labels travel: along the cells, or against them.
ALONG, AGAINST = 0, 1
WAY = ["graph_id", "way"]
# The label of a graph's core, below all others.
LOWEST = -(2**63)

# 2^12 registers: a standard error of 1.6%.
SKETCH_SIZE = 12


def _lowest_labels(cells: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``graph_id, id, before, after`` of every node with a cell in ``cells`` (``graph_id, src, dst``).

    ``before`` is the smallest id that leads to the node and ``after`` the smallest one that the
    node leads to, itself included.

    In each pass a node takes the smallest label among its own and its neighbours', and then the
    label of the node which that label names, since what leads there leads here as well.  With
    ids in random order the stretch that a label covers thus grows by a factor in each pass.
    """
    along = cells.selectExpr("graph_id", f"{ALONG} as way", "dst as id", "src as other")
    links = scratch.put(along.unionByName(cells.selectExpr("graph_id", f"{AGAINST} as way", "src as id", "dst as other")))
    heard_by = scratch.put(links.groupBy(*WAY, "other").agg(F.count(F.lit(1)).alias("cells")))
    ends = cells.select("graph_id", F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = scratch.put(ends.select("graph_id", F.explode(F.array(F.lit(ALONG), F.lit(AGAINST))).alias("way"), "id", F.col("id").alias("low")))
    moved = True
    while moved:
        told = join_by_key(links, labels.withColumnRenamed("id", "other"), [*WAY, "other"], counts=heard_by)
        own = labels.select(*WAY, "id", "low", F.col("low").alias("was"))
        lower = own.unionByName(told.select(*WAY, "id", "low", F.lit(None).cast("bigint").alias("was")))
        lower = scratch.put(lower.groupBy(*WAY, "id").agg(F.min("low").alias("low"), F.max("was").alias("was")))
        named = labels.selectExpr(*WAY, "id as low", "low as lower")
        labels = scratch.put(join_by_key(lower, named, [*WAY, "low"], "left").selectExpr(*WAY, "id", "coalesce(lower, low) as low", "was"))
        moved = not labels.where("low < was").isEmpty()
        labels = labels.drop("was")
    return labels.groupBy(*NODE).agg(F.max(F.when(F.col("way") == ALONG, F.col("low"))).alias("before"), F.max(F.when(F.col("way") == AGAINST, F.col("low"))).alias("after"))


def _at_both_ends(cells: DataFrame, by_node: DataFrame, value: str) -> DataFrame:
    """Cells with the value of their ``src`` as ``_src`` and that of their ``dst`` as ``_dst``."""
    for end in ("src", "dst"):
        cells = join_by_key(cells, by_node.selectExpr("graph_id", f"id as {end}", f"{value} as _{end}"), ["graph_id", end])
    return cells


def _strong_groups(cells: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``graph_id, id, strong``: the smallest id of the group of each node that shares a cycle with others.

    A node whose smallest id before and after it is the same one is in the group of that id.  All
    others of a group agree in both ids, so only cells between such nodes stay for the next round.
    """
    found = None
    while not cells.isEmpty():
        labels = scratch.put(_lowest_labels(cells, scratch))
        settled = labels.where("before = after").selectExpr(*NODE, "before as strong")
        found = settled if found is None else scratch.put(found.unionByName(settled))
        open_nodes = labels.where("before != after").select(*NODE, F.struct("before", "after").alias("pair"))
        cells = scratch.put(_at_both_ends(cells, open_nodes, "pair").where("_src = _dst").select("graph_id", "src", "dst"))
    return found


def bow_tie(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """``graph_id, id, component, size, region`` of every node.

    Nodes that lead to each other share a component, named by its smallest id.  The largest one
    of a graph (of equal ones that of the smallest id) is its ``core``; nodes that lead there are
    ``in``, those to which it leads ``out``, and the rest ``other``.

    One task takes a graph of up to ``WHOLE_GRAPH`` nodes and cells whole.  In larger ones,
    nodes go by a hash of their id meanwhile, which maps 64-bit ids one to one, so that no order of
    ids along a chain makes labels travel slowly.
    """
    scratch = ScratchTables(edges.sparkSession, "bow-tie")
    of_whole, nodes_set, edges = apply_whole(scratch, nodes_set, edges.select("graph_id", "src", "dst"), bow_tie_of, BOW_TIE)
    return of_whole if nodes_set.isEmpty() else of_whole.unionByName(_spread_bow_tie(edges, nodes_set, scratch))


def _spread_bow_tie(edges: DataFrame, nodes_set: DataFrame, scratch: ScratchTables) -> DataFrame:
    """:func:`bow_tie` of graphs that are spread over all tasks."""
    cells = scratch.put(edges.where("src != dst").selectExpr("graph_id", "xxhash64(src) as src", "xxhash64(dst) as dst").distinct())
    nodes = nodes_set.selectExpr("graph_id", "id as named", "xxhash64(id) as id")
    groups = _strong_groups(cells, scratch)
    if groups is not None:
        nodes = nodes.join(groups, NODE, "left")
    else:
        nodes = nodes.withColumn("strong", F.lit(None).cast("bigint"))
    nodes = scratch.put(nodes.selectExpr("graph_id", "named", "id", "coalesce(strong, id) as strong"))
    sizes = scratch.put(nodes.groupBy("graph_id", "strong").agg(F.min("named").alias("component"), F.count(F.lit(1)).alias("size")))
    cores = sizes.groupBy("graph_id").agg(F.max_by("strong", F.struct("size", -F.col("component").cast("decimal(20)"))).alias("strong"))
    sizes = scratch.put(sizes.join(cores.withColumn("core", F.lit(True)), ["graph_id", "strong"], "left").fillna(False, ["core"]))
    # Groups as nodes: the core takes the lowest label, so it is what a node hears of if it can.
    label = F.when(F.col("core"), F.lit(LOWEST)).otherwise(F.col("strong"))
    named = scratch.put(join_by_key(nodes, sizes, ["graph_id", "strong"]).select(*NODE, "named", "component", "size", "core", label.alias("label")))
    between = _at_both_ends(cells, named, "label").where("_src != _dst").selectExpr("graph_id", "_src as src", "_dst as dst").distinct()
    reach = _lowest_labels(scratch.put(between), scratch).selectExpr("graph_id", "id as label", f"before = {LOWEST} as led", f"after = {LOWEST} as leads")
    region = F.when(F.col("core"), "core").when(F.col("leads"), "in").when(F.col("led"), "out").otherwise("other")
    return join_by_key(named, reach, ["graph_id", "label"], "left").select(
        "graph_id", F.col("named").alias("id"), "component", "size", region.alias("region")
    )


def harmonic_centrality(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """``graph_id, id, harmonic``: the sum of ``1 / distance`` over all nodes that lead to each node.

    One task takes a graph of up to ``WHOLE_GRAPH`` nodes and cells whole, exactly or from a sample
    of starting nodes with a standard error below 2%.

    In larger ones, every node holds a sketch of the nodes within a growing distance before it, of at most 4 KB,
    and passes it on along its cells when it changed.  Counts of up to some hundred nodes are
    exact, larger ones have a standard error of 1.6%, and so has the score at most.
    The number of steps is the longest distance in any graph.
    """
    scratch = ScratchTables(edges.sparkSession, "harmonic")
    of_whole, nodes_set, edges = apply_whole(scratch, nodes_set, edges.select("graph_id", "src", "dst"), harmonic_of, HARMONIC)
    return of_whole if nodes_set.isEmpty() else of_whole.unionByName(_spread_harmonic(edges, nodes_set, scratch))


def _spread_harmonic(edges: DataFrame, nodes_set: DataFrame, scratch: ScratchTables) -> DataFrame:
    """:func:`harmonic_centrality` of graphs that are spread over all tasks."""
    cells = scratch.put(edges.where("src != dst").select("graph_id", "src", "dst").distinct())
    counts = scratch.put(cells.groupBy("graph_id", "src").agg(F.count(F.lit(1)).alias("cells")))
    start = nodes_set.groupBy(*NODE).agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("sketch"))
    state = scratch.put(start.select(*NODE, "sketch", F.lit(1).cast("bigint").alias("reached"), F.lit(0.0).alias("harmonic"), F.lit(True).alias("changed")))
    distance = 0
    while not (changed := state.where("changed")).isEmpty():
        distance += 1
        sent = join_by_key(cells, changed.selectExpr("graph_id", "id as src", "sketch"), ["graph_id", "src"], counts=counts)
        received = sent.groupBy("graph_id", F.col("dst").alias("id")).agg(F.hll_union_agg("sketch").alias("received"))
        state = state.join(received, NODE, "left").withColumn("sketch", F.expr("if(received is null, sketch, hll_union(sketch, received))"))
        state = state.withColumn("now", F.expr("if(received is null, reached, hll_sketch_estimate(sketch))"))
        state = scratch.put(
            state.selectExpr(*NODE, "sketch", "now as reached", f"harmonic + (now - reached) / {distance}D as harmonic", "now != reached as changed")
        )
    return state.select(*NODE, "harmonic")
