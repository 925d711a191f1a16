"""Communities: groups of nodes linked more strongly among themselves than chance would have it.

Nodes start alone and move to neighbouring communities while that raises the modularity; then
communities become nodes and move in turn.  All nodes move at once, which must not make moves spoil
each other:

* in each round a community either takes nodes in or lets them go, by the toss of a coin;
* nodes that move from or to one community get classes at random, each half as likely as the one
  before.  A node moves only if its gain outweighs the worst that its own and rarer classes can do to
  it.  However many nodes want to move, some class has few enough of them.

So each round raises the modularity by what its moves gain at least, and no community is ever gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ScratchTables, join_by_key

NODE = ["graph_id", "id"]
COMMUNITY = ["graph_id", "c"]
# A level ends once all moves that nodes still wish for would add less than this to any graph's modularity.
NEGLIGIBLE = 0.005


def _takes_in(community: str, turn: int) -> str:
    return f"pmod(xxhash64({community}, {turn}), 2) = 0"


def _wishes(nodes: DataFrame, links: DataFrame, cells: DataFrame, turn: int) -> DataFrame:
    """Each node with the best community ``to`` that takes nodes in, the ``gain``, and what the best of all would gain."""
    members = nodes.groupBy(*COMMUNITY).agg(F.sum("k").alias("total"), F.count(F.lit(1)).alias("cells"))
    near = join_by_key(links.where("id != b"), nodes.selectExpr("graph_id", "id as b", "c"), ["graph_id", "b"], counts=cells)
    options = near.select(*NODE, "c", "w").unionByName(nodes.selectExpr(*NODE, "c", "0D as w")).groupBy(*NODE, "c").agg(F.sum("w").alias("w"))
    weighed = join_by_key(options, members.drop("cells"), COMMUNITY, counts=members).join(nodes.withColumnRenamed("c", "own"), NODE)
    weighed = weighed.withColumn("score", F.expr("w - k * (total - if(c = own, k, 0D)) / m"))
    best = weighed.groupBy(*NODE, "k", "m", "own").agg(
        F.expr("max(score) filter (where c = own)").alias("stay"),
        F.max("score").alias("best"),
        F.expr(f"max(struct(score, c)) filter (where c != own and {_takes_in('c', turn)})").alias("move"),
    )
    return best.selectExpr(*NODE, "k", "m", "own", "move.c as to", "move.score - stay as gain", "best - stay as open")


def _moves(wishes: DataFrame, scratch: ScratchTables, turn: int) -> DataFrame:
    """``graph_id, id, to`` of the nodes that may move together."""
    bits = f"xxhash64(id, {turn}, 'class')"
    wanted = wishes.where(f"gain > 1e-12 * m and not {_takes_in('own', turn)}").drop("open")
    wanted = scratch.put(wanted.withColumn("class", F.expr(f"bit_count(({bits} & -{bits}) - 1)")))
    sides = wanted.select("graph_id", F.explode(F.array("own", "to")).alias("c"), "class", "k")
    by_class = sides.groupBy(*COMMUNITY, "class").agg(F.sum("k").alias("load"), F.count(F.lit(1)).alias("cells"))
    # At most 64 rows per community.
    rarer = Window.partitionBy(*COMMUNITY).orderBy(F.desc("class"))
    loads = scratch.put(by_class.withColumn("load", F.sum("load").over(rarer)))
    for side in ("own", "to"):
        here = loads.selectExpr("graph_id", f"c as {side}", "class", f"load as load_{side}", "cells")
        wanted = scratch.put(join_by_key(wanted, here.drop("cells"), ["graph_id", side, "class"], counts=here))
    return wanted.where("gain > k * (load_own + load_to - 2 * k) / m").select(*NODE, "to")


def _settled(nodes: DataFrame, links: DataFrame, scratch: ScratchTables, turn: int) -> tuple[DataFrame, int]:
    """Nodes with their communities once hardly any move gains, and the number of rounds so far."""
    cells = scratch.put(links.groupBy("graph_id", "b").agg(F.count(F.lit(1)).alias("cells")))
    while True:
        turn += 1
        wishes = scratch.put(_wishes(nodes, links, cells, turn))
        left = wishes.groupBy("graph_id").agg(F.sum(2 * F.col("open") / F.col("m")).alias("left")).agg(F.max("left")).first()[0]
        if left is None or left < NEGLIGIBLE:
            return nodes, turn
        moved = nodes.join(_moves(wishes, scratch, turn), NODE, "left")
        nodes = scratch.put(moved.selectExpr(*NODE, "k", "m", "coalesce(to, c) as c"))


def communities(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """``graph_id, id, community, size, modularity`` of every node.

    Links count in both directions by their absolute weight.  ``community`` is the smallest id in the
    node's community and ``modularity`` that of the graph's whole split, null for a graph without
    weight.  Nodes without links to others are alone.  Reruns give the same split.
    """
    scratch = ScratchTables(edges.sparkSession, "communities")
    both = edges.selectExpr("graph_id", "src as id", "dst as b", "abs(weight) as w").unionByName(
        edges.selectExpr("graph_id", "dst as id", "src as b", "abs(weight) as w")
    )
    links = scratch.put(both.where("w > 0").groupBy(*NODE, "b").agg(F.sum("w").alias("w")))
    degrees = scratch.put(links.groupBy(*NODE).agg(F.sum("w").alias("k")))
    mass = scratch.put(degrees.groupBy("graph_id").agg(F.sum("k").alias("m"), F.count(F.lit(1)).alias("cells")))
    nodes = scratch.put(join_by_key(degrees, mass.drop("cells"), ["graph_id"], counts=mass).selectExpr(*NODE, "k", "m", "id as c"))
    placed, turn = nodes.selectExpr(*NODE, "id as c"), 0
    while True:
        nodes, turn = _settled(nodes, links, scratch, turn)
        if nodes.where("c != id").isEmpty():
            break
        names = nodes.select(*NODE, "c")
        placed = scratch.put(join_by_key(placed.withColumnRenamed("c", "at"), names.withColumnRenamed("id", "at"), ["graph_id", "at"]).select(*NODE, "c"))
        ends = join_by_key(links, names, NODE).selectExpr("graph_id", "c as one", "b", "w")
        ends = join_by_key(ends, names.withColumnRenamed("id", "b"), ["graph_id", "b"])
        links = scratch.put(ends.groupBy("graph_id", F.col("one").alias("id"), F.col("c").alias("b")).agg(F.sum("w").alias("w")))
        nodes = scratch.put(nodes.groupBy(*COMMUNITY).agg(F.sum("k").alias("k"), F.first("m").alias("m")).selectExpr("graph_id", "c as id", "k", "m", "c"))
    inside = links.where("id = b").select(*NODE, "w")
    quality = nodes.join(inside, NODE, "left").groupBy("graph_id").agg(F.expr("sum(coalesce(w, 0D) / m - (k / m) * (k / m))").alias("modularity"))
    found = nodes_set.join(placed, NODE, "left").selectExpr(*NODE, "coalesce(c, id) as c")
    groups = scratch.put(found.groupBy(*COMMUNITY).agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("size")))
    named = join_by_key(found, groups, COMMUNITY, counts=groups.withColumnRenamed("size", "cells"))
    graphs = nodes_set.groupBy("graph_id").agg(F.count(F.lit(1)).alias("cells"))
    scores = graphs.join(quality, "graph_id", "left")
    return join_by_key(named, scores.drop("cells"), ["graph_id"], counts=graphs).select(*NODE, "community", "size", "modularity")
