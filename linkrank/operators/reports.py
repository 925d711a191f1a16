"""Structure and rank reports per graph.

Every report is a per-graph aggregation that combines map-side, so a graph holding a
large share of all nodes never lands whole in one task.  Top-k is computed in two
rounds: first within salted slices of each graph, then over the few survivors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of slices each graph is split into for the first top-k round.
TOP_K_SLICES = 64


def graph_stats(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Per graph: nodes, cells, dangling, nodes without in-edges, self-loops, isolated nodes."""
    out = edges.groupBy("graph_id", "src").agg(F.sum(F.abs("weight")).alias("_out"))
    out = out.select("graph_id", F.col("src").alias("id"), "_out")
    inn = edges.select("graph_id", F.col("dst").alias("id")).distinct().withColumn("_in", F.lit(True))
    flags = nodes_set.join(out, ["graph_id", "id"], "left").join(inn, ["graph_id", "id"], "left")
    per_node = flags.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.coalesce(F.col("_out"), F.lit(0.0)) == 0, 1)).alias("dangling"),
        F.count(F.when(F.col("_in").isNull(), 1)).alias("no_in_edges"),
        F.count(F.when(F.col("_out").isNull() & F.col("_in").isNull(), 1)).alias("isolated"),
    )
    per_cell = edges.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    return per_node.join(per_cell, "graph_id", "left").select(
        "graph_id",
        "nodes",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        "dangling",
        "no_in_edges",
        F.coalesce("self_loops", F.lit(0)).cast("bigint").alias("self_loops"),
        "isolated",
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct ``graph_id, id`` that are the source or target of a cell."""
    return (
        edges.select("graph_id", F.col("src").alias("id"))
        .unionByName(edges.select("graph_id", F.col("dst").alias("id")))
        .distinct()
    )


def isolated_nodes(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Nodes that are neither source nor target of any cell."""
    return nodes_set.join(endpoints(edges), ["graph_id", "id"], "left_anti").select("graph_id", "id")


def out_degree_histogram(edges: DataFrame, nodes_set: DataFrame) -> DataFrame:
    """Per graph and out-degree value: how many nodes have it (0 for nodes without cells)."""
    deg = edges.groupBy("graph_id", F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_d"))
    per_node = nodes_set.join(deg, ["graph_id", "id"], "left").select(
        "graph_id", F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("out_degree")
    )
    return per_node.groupBy("graph_id", "out_degree").agg(F.count(F.lit(1)).alias("nodes"))


def top_ranked(ranks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest ranks per graph with positions 1..k; ties by id ascending.

    Round one keeps the top ``k`` of each slice ``(graph_id, hash(id) mod S)``; round two
    ranks at most ``k * S`` candidates per graph.  The result is exact.
    """
    order = [F.col("rank").desc(), F.col("id").asc()]
    sliced = ranks.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(TOP_K_SLICES)))
    w1 = Window.partitionBy("graph_id", "_slice").orderBy(*order)
    cands = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("graph_id").orderBy(*order)
    return (
        cands.withColumn("position", F.row_number().over(w2))
        .where(F.col("position") <= k)
        .select("graph_id", F.col("position").cast("int"), "id", "rank")
    )


def clean_label(label):
    """Trim leading and trailing white space (Unicode aware); empty becomes null."""
    trimmed = F.regexp_replace(label, r"(?U)^\s+|\s+$", "")
    return F.when(F.length(trimmed) > 0, trimmed)


def node_labels(nodes: DataFrame) -> DataFrame:
    """``graph_id, id`` and cleaned ``label`` of every node (repeated node rows count once)."""
    labels = nodes.groupBy("graph_id", F.col("node_id").alias("id")).agg(F.max("label").alias("label"))
    return labels.withColumn("label", clean_label(F.col("label")))


def ranked_node_labels(ranks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each ranked node with its cleaned label."""
    return ranks.join(node_labels(nodes), ["graph_id", "id"], "left").select("graph_id", "id", "label", "rank")


def rank_summary(ranks: DataFrame) -> DataFrame:
    """Per graph: node count, rank sum, smallest and largest rank, iterations used."""
    return ranks.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum("rank").alias("rank_sum"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.max("iterations").cast("int").alias("iterations"),
    )


def approx_rank_quantiles(ranks: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 1000) -> DataFrame:
    """Approximate rank quantiles per graph from a mergeable quantile sketch.

    ``accuracy`` bounds the position error to about ``N / accuracy``.
    """
    qs = [float(q) for q in quantiles]
    per = ranks.groupBy("graph_id").agg(
        F.percentile_approx("rank", qs, accuracy).alias("_v")
    )
    return per.select(
        "graph_id",
        F.posexplode("_v").alias("_i", "rank_at"),
    ).select(
        "graph_id",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
        "rank_at",
    )


def approx_distinct_endpoints(edges: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimate of distinct endpoints per graph (relative std. error ``rsd`` at most).

    The sketches grow with what they hold, so those of small graphs are small.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    ends = edges.select("graph_id", F.explode(F.array("src", "dst")).alias("id"))
    sketches = ends.groupBy("graph_id").agg(F.hll_sketch_agg("id", size).alias("_ids"))
    return sketches.select("graph_id", F.hll_sketch_estimate("_ids").alias("endpoints"))


def rank_aggregation(rankings: dict[str, DataFrame]) -> DataFrame:
    """Consensus of several rankings of the same nodes (CombSUM of L1-normalised scores).

    Each ranking is ``graph_id, id, score`` with non-negative scores; absent nodes score
    0.  A ranking's scores are divided by their per-graph sum so every ranking carries
    equal weight; the consensus score is their mean.  Output: ``graph_id, id, score``
    plus one normalised column per input ranking.
    """
    parts = []
    names = sorted(rankings)
    for name in names:
        r = rankings[name].select("graph_id", "id", F.abs(F.col("score")).alias("_s"))
        total = r.groupBy("graph_id").agg(F.sum("_s").alias("_t"))
        norm = r.join(total, "graph_id").select(
            "graph_id",
            "id",
            *[
                (F.when(F.col("_t") > 0, F.col("_s") / F.col("_t")).otherwise(F.lit(0.0)) if n == name else F.lit(0.0)).alias(n)
                for n in names
            ],
        )
        parts.append(norm)
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    agg = allp.groupBy("graph_id", "id").agg(*[F.sum(n).alias(n) for n in names])
    score = sum((F.col(n) for n in names), F.lit(0.0)) / F.lit(float(len(names)))
    return agg.select("graph_id", "id", score.alias("score"), *names)
