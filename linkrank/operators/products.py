"""A matrix kept in memory for repeated products with vectors, as iterative rankings need.

The cells are hash-partitioned once by their source, so a product never shuffles them, and
neither a vector that is partitioned by ``(graph_id, id)`` in the same number of parts.
Products are partially aggregated by target before their shuffle, so targets of many cells
are combined where the cells are.

Hot sources, those with more than ``cells / (4 * partitions)`` cells, have their cells spread
over all partitions by a salt; there are at most ``4 * partitions`` of them, so their list is
broadcast, and a product repeats only their vector rows, once per salt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ScratchTables, join_per_graph, shuffle_partitions


@dataclass
class SpreadMatrix:
    """``cells`` are ``graph_id, src, dst, weight, salt``; ``hot`` lists hot ``graph_id, src`` or is None."""

    cells: DataFrame
    hot: DataFrame | None = None
    salts: int = 1

    def product(self, x: DataFrame, *vectors: str) -> DataFrame:
        """``graph_id, id, value``: sums of ``weight * x(src)`` for every target, given ``x`` as such rows.

        If ``x`` holds many vectors, told apart by the columns ``vectors``, so does the product.
        """
        sent = x.select("graph_id", F.col("id").alias("src"), *vectors, F.col("value").alias("_x"))
        keys = ["graph_id", "src"]
        if self.hot is not None:
            hot = F.broadcast(self.hot.withColumn("_hot", F.lit(True)))
            salts = F.expr(f"explode(if(_hot, sequence(0, {self.salts - 1}), array(0)))")
            sent = sent.join(hot, keys, "left").select(*keys, *vectors, "_x", salts.alias("salt"))
            keys = [*keys, "salt"]
        return (
            self.cells.join(sent.hint("shuffle_hash"), keys)
            .groupBy("graph_id", F.col("dst").alias("id"), *vectors)
            .agg(F.expr("sum(weight * _x)").alias("value"))
        )

    def of_graphs(self, graphs: DataFrame, graph_count: int) -> SpreadMatrix:
        """The matrix of some graphs only, kept in memory beside this one."""
        cells = join_per_graph(self.cells, graphs.select("graph_id"), graph_count, "left_semi")
        return SpreadMatrix(_in_memory(cells), self.hot, self.salts)

    def release(self) -> None:
        self.cells.unpersist()


def _in_memory(cells: DataFrame) -> DataFrame:
    # Counted now: rows in memory report their partitioning to later joins only once they are there.
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    cells.count()
    return cells


def spread_matrix(cells: DataFrame) -> SpreadMatrix:
    """Keep ``cells`` (``graph_id, src, dst, weight``) in memory for products.

    They are also written below the checkpoint folder, so a lost executor costs a read.
    """
    spark = cells.sparkSession
    parts = shuffle_partitions(spark)
    scratch = ScratchTables(spark, "matrix")
    cells = scratch.put(cells.select("graph_id", "src", "dst", "weight"), "cells")
    most = max(1, cells.count() // (4 * parts))
    counts = cells.groupBy("graph_id", "src").count()
    hot = scratch.put(counts.where(F.col("count") > most).select("graph_id", "src"), "hot")
    if hot.isEmpty():
        return SpreadMatrix(_in_memory(cells.withColumn("salt", F.lit(0)).repartition(parts, "graph_id", "src")))
    salt = F.expr(f"if(_hot, cast(pmod(xxhash64(dst), {parts}) as int), 0)")
    salted = cells.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), ["graph_id", "src"], "left").select(
        *cells.columns, salt.alias("salt")
    )
    return SpreadMatrix(_in_memory(salted.repartition(parts, "graph_id", "src", "salt")), hot, parts)
