"""Sparse-matrix operators over edge tables ``graph_id, src, dst, weight``.

A graph's weighted adjacency matrix is its edge table: row ``src``, column ``dst``.
Products with a vector are a join on the column key and a partial aggregation on the
row key, so a node with huge in-degree is combined map-side before the shuffle.  Cells of
a hot row or column are joined in place (see :func:`linkrank.session.join_by_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_by_key


def row_l1_sums(edges: DataFrame) -> DataFrame:
    """Weighted out-degree per ``(graph_id, src)``: sum of ``abs(weight)`` and cell count."""
    return edges.groupBy("graph_id", "src").agg(
        F.sum(F.abs("weight")).alias("out_weight"), F.count(F.lit(1)).alias("cells")
    )


def column_l1_sums(edges: DataFrame) -> DataFrame:
    """Weighted in-degree per ``(graph_id, dst)``: sum of ``abs(weight)`` and cell count."""
    return edges.groupBy("graph_id", "dst").agg(
        F.sum(F.abs("weight")).alias("in_weight"), F.count(F.lit(1)).alias("cells")
    )


def transpose(edges: DataFrame) -> DataFrame:
    """Swap rows and columns: ``(src, dst, w)`` becomes ``(dst, src, w)``."""
    return edges.select(
        "graph_id", F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"
    )


def divide_rows(edges: DataFrame, divisors: DataFrame) -> DataFrame:
    """Divide row ``src`` by ``divisors.value`` at ``id = src``.

    Rows without a stored divisor are unchanged; rows whose divisor is zero are dropped,
    so no NaN or infinity is produced.
    """
    d = divisors.select("graph_id", F.col("id").alias("src"), F.col("value").alias("_div"))
    return (
        join_by_key(edges, d, ["graph_id", "src"], "left")
        .where(F.col("_div").isNull() | (F.col("_div") != 0))
        .select(
            "graph_id",
            "src",
            "dst",
            F.when(F.col("_div").isNull(), F.col("weight"))
            .otherwise(F.col("weight") / F.col("_div"))
            .alias("weight"),
        )
    )


def transition_matrix(edges: DataFrame) -> DataFrame:
    """Row-normalise by absolute row sums; rows whose sum is zero are dropped.

    Negative weights keep their sign, so such rows need not sum to one.
    """
    sums = row_l1_sums(edges)
    out = sums.where(F.col("out_weight") > 0).select("graph_id", "src", "out_weight")
    return join_by_key(edges, out, ["graph_id", "src"], counts=sums).select(
        "graph_id", "src", "dst", (F.col("weight") / F.col("out_weight")).alias("weight")
    )


def matvec(edges: DataFrame, x: DataFrame) -> DataFrame:
    """``y(i) = sum_j M(i, j) x(j)``; one row per ``src`` with a cell whose ``dst`` is stored in x."""
    xv = x.select("graph_id", F.col("id").alias("dst"), F.col("value").alias("_x"))
    return (
        join_by_key(edges, xv, ["graph_id", "dst"])
        .groupBy("graph_id", "src")
        .agg(F.sum(F.col("weight") * F.col("_x")).alias("value"))
        .withColumnRenamed("src", "id")
    )


def transpose_matvec(edges: DataFrame, x: DataFrame) -> DataFrame:
    """``y(j) = sum_i M(i, j) x(i)``, the direction in which rank flows."""
    return matvec(transpose(edges), x)
