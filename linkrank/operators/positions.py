"""Exact positions of nodes within their graph, and the position-based consensus of rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ScratchTables, join_by_key, shuffle_partitions


def with_lower_counts(rows: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Add ``lower`` and ``equal``: how many rows of the graph have a smaller ``value``, and the same.

    Equal values are counted first.  The distinct values are then sorted over all tasks, and
    each task's running count starts from the counts of the tasks before it, so no graph has
    to fit into one task.
    """
    key = ["graph_id", "value"]
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("cells"))
    dealt = counts.repartitionByRange(shuffle_partitions(rows.sparkSession), *key)
    dealt = scratch.put(dealt.withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("graph_id", "part").agg(F.sum("cells").alias("_all"))
    earlier = Window.partitionBy("graph_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("graph_id", "part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("graph_id", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = dealt.withColumn("_within", F.coalesce(F.sum("cells").over(within), F.lit(0))).join(parts, ["graph_id", "part"])
    lower = scratch.put(lower.selectExpr(*key, "_before + _within as lower", "cells as equal", "cells"))
    return join_by_key(rows, lower.drop("cells"), key, counts=lower.select(*key, "cells"))


def borda_consensus(rankings: dict[str, DataFrame], nodes_set: DataFrame) -> DataFrame:
    """Points of every node in each ranking, their sum ``score``, and the node's ``position`` by it.

    Each ranking is ``graph_id, id, value``, the greatest value best; null, absent and
    non-finite values are 0, and values count as equal when they agree in 9 significant
    digits.  A node gets a point per node of smaller value in its graph, and half a point per
    other node of equal value.  Equal scores share a position.
    """
    scratch = ScratchTables(nodes_set.sparkSession, "positions")
    points = []
    for name, ranking in rankings.items():
        stored = ranking.where("abs(value) < double('infinity')").selectExpr(
            "graph_id", "id", "cast(format_string('%.8e', value) as double) as value"
        )
        values = scratch.put(nodes_set.join(stored, ["graph_id", "id"], "left").fillna(0.0, ["value"]))
        counted = with_lower_counts(values, scratch)
        points.append(counted.selectExpr("graph_id", "id", f"lower + (equal - 1) / 2D as {name}_points"))
    table = reduce(lambda a, b: a.join(b, ["graph_id", "id"]), points)
    names = [f"{name}_points" for name in rankings]
    table = scratch.put(table.withColumn("value", F.expr("-(" + " + ".join(names) + ")")))
    return with_lower_counts(table, scratch).selectExpr("graph_id", "id", *names, "-value as score", "lower + 1 as position")
