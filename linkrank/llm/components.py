"""Connected groups of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

# A key that holds a large share of the rows is dealt over this many tasks.
SPREAD = 16


def spread_join(rows: DataFrame, by_key: DataFrame, keys: list[str], turn: str) -> DataFrame:
    """Inner join of ``rows`` with the one row per key of ``by_key``.

    The rows of one key are dealt over ``SPREAD`` tasks by a hash of their column ``turn``,
    and the small side is repeated for each, so a hot key does not fill one task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(turn), F.lit(SPREAD)))
    repeated = by_key.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, of all linked nodes.

    ``links`` has the columns ``a`` and ``b``, two different nodes of any type that has an
    order.  Each round hangs larger
    neighbours, then smaller ones, below the smallest neighbour of a node, until every group
    is a star around its smallest node.  The number of rounds grows with the logarithm of the
    group sizes, and each round's links are written to the checkpoint folder.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = spread_join(both, lowest, ["a"], "b").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = spread_join(edges, lowest, ["a"], "b")
        edges = stored(joined.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low")).distinct(), "links")
